"""Cut a corpus into contiguous shards whose largest byte size is minimal.

Rows with equal text form one atomic group. Groups are ordered by the 64-bit
hash of their text, which mixes sources and lets a group be found again
without a join. ``minimax_cuts`` binary-searches the smallest capacity for
which greedy filling needs no more than the wanted number of shards. The
groups themselves stay in Spark: the search first sees the sizes of 4096 hash
ranges and then asks for finer ranges only where a cut can fall, so the
driver's share of the work has the same small size for any corpus.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.storage import stored

FAN_OUT_BITS = 12
HASH_BITS = 64
SLOT_CELLS = 1024


def with_size_and_group(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns ``size`` (UTF-8 bytes plus one), ``text_crc32`` and ``group_hash``."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(body).cast("long") + 1).alias("size"),
        F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
        F.xxhash64(body).alias("group_hash"),
    )


class _Outline:
    """Known points of the running size: ``ends[i]`` is the running size at the
    last group of range i, and ``closed[i]`` says that the range is one group."""

    def __init__(self, ranges: list[tuple[int, int, int]], width: int):
        self.width = width
        self.starts = [r[0] for r in ranges]
        self.closed = [r[2] == 1 for r in ranges]
        self.ends, total = [], 0
        for _, size, _ in ranges:
            total += size
            self.ends.append(total)
        self.total = total

    def reach(self, limit: int) -> tuple[int, int, int]:
        """Lowest and highest possible last cut at or below ``limit``, and the
        range that stays open (-1 if the cut is known)."""
        i = bisect_right(self.ends, limit)
        low = self.ends[i - 1] if i else 0
        if i == len(self.ends) or self.closed[i]:
            return low, low, -1
        return low, min(limit, self.ends[i] - 1), i

    def fill(self, capacity: int, shards: int, optimistic: bool) -> tuple[int, set[int]]:
        at, opened = 0, set()
        for _ in range(shards):
            low, high, i = self.reach(at + capacity)
            if i >= 0:
                opened.add(i)
            at = high if optimistic else low
        return at, opened


def _smallest(outline: _Outline, shards: int, optimistic: bool) -> int:
    low, high = 0, outline.total
    while low < high:
        middle = (low + high) // 2
        if outline.fill(middle, shards, optimistic)[0] >= outline.total:
            high = middle
        else:
            low = middle + 1
    return low


def _ranges(groups: DataFrame, bits: int, only: list[tuple[int, int]] | None) -> list[tuple[int, int, int]]:
    """(first hash, bytes, groups) of every range of ``2**(64 - bits)`` hashes."""
    width = HASH_BITS - bits
    key = F.shiftright("group_hash", width) if width else F.col("group_hash")
    if only is not None:
        groups = groups.where(_within(only))
    rows = groups.groupBy(key.alias("k")).agg(F.sum("size"), F.count("*")).collect()
    return sorted((k << width, size, n) for k, size, n in rows)


def _within(intervals: list[tuple[int, int]]) -> Column:
    inside = F.lit(False)
    for first, last in intervals:
        inside = inside | F.col("group_hash").between(first, last)
    return inside


def minimax_cuts(groups: DataFrame, shards: int) -> tuple[int, list[int]]:
    """The smallest capacity and the last group hash of each shard but the last.

    ``groups`` holds one row per group: ``group_hash`` and its ``size``. An
    empty table has capacity 0 and no cuts.
    """
    bits = FAN_OUT_BITS
    known = [(start, size, n, bits) for start, size, n in _ranges(groups, bits, None)]
    while True:
        outline = _Outline([(s, size, n) for s, size, n, _ in known], bits)
        low, high = _smallest(outline, shards, True), _smallest(outline, shards, False)
        opened: set[int] = set()
        # Cuts move to the right as the capacity grows, so every range that a
        # capacity between the bounds can cut lies between the cuts of the two.
        at_low = at_high = 0
        for _ in range(shards):
            first, _, _ = outline.reach(at_low + low)
            _, last, _ = outline.reach(at_high + high)
            a, b = bisect_right(outline.ends, at_low + low), bisect_right(outline.ends, at_high + high)
            opened |= {i for i in range(a, min(b, len(known) - 1) + 1) if not outline.closed[i]}
            at_low, at_high = first, last
        if not opened:
            break
        bits = min(HASH_BITS, bits + FAN_OUT_BITS)
        spans = [(known[i][0], known[i][0] + (1 << (HASH_BITS - known[i][3])) - 1) for i in sorted(opened)]
        finer = [(s, size, n, bits) for s, size, n in _ranges(groups, bits, _joined(spans))]
        known = sorted([r for i, r in enumerate(known) if i not in opened] + finer)
    cuts, at = [], 0
    for _ in range(shards - 1):
        i = bisect_right(outline.ends, at + low)
        if i == len(known):
            break
        at = outline.ends[i - 1] if i else 0
        cuts.append(known[i][0] - 1)
    return low, cuts


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in spans:
        if out and out[-1][1] + 1 == first:
            out[-1] = (out[-1][0], last)
        else:
            out.append((first, last))
    return out


def numbered(rows: DataFrame, cells: int = SLOT_CELLS) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... within each ``shard``.

    A shard is numbered in many cells chosen by the hash of doc_id and size,
    each shifted by the number of rows in the cells before it.
    """
    rows = rows.withColumn("cell", F.pmod(F.xxhash64("doc_id"), F.lit(cells)))
    counts = rows.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    # At most shards * cells rows, whatever the size of the corpus.
    within = Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32")
    return (rows.join(F.broadcast(offsets), ["shard", "cell"])
            .withColumn("slot", F.col("offset") + F.row_number().over(within) - 1)
            .drop("cell", "offset"))


def minimax_shards(docs: DataFrame, shards: int = 8, text: str = "text") -> DataFrame:
    """Assign every row a ``shard`` and a ``slot`` by the smallest shard capacity.

    Equal texts (null counts as the empty text) share a shard. Repeated rows
    and rows without doc_id each take a slot of their own. Columns: doc_id,
    size, text_crc32, group_hash, shard, slot. An empty table stays empty.
    """
    rows = stored(with_size_and_group(docs, text), "sizes")
    groups = stored(rows.groupBy("group_hash").agg(F.sum("size").alias("size")), "groups")
    _, cuts = minimax_cuts(groups, shards)
    shard = F.lit(0)
    for cut in cuts:
        shard = shard + (F.col("group_hash") > F.lit(cut)).cast("int")
    return numbered(rows.withColumn("shard", shard))


def corpus_shards(spark, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together.

    Returns doc_id, size, text_crc32, law ('bytes'), shard, slot and
    grown_shard (null: these shards are cut anew when their number changes).
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return minimax_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
