"""Near-duplicate documents by a MinHash LSH forest, confirmed on full sets.

A document is the set of its distinct word shingles. Documents with equal sets
form a class, of which only the smallest id goes on. Each tree of the forest
orders the classes by its own sequence of minimum hashes. Classes that share
the first ``DEPTH`` of them form a region; with 40 trees, two sets of Jaccard
similarity 0.8 miss each other in all but one region with a chance below
3 in a million.

Links are confirmed on the full sets in two passes: first a class and the region
centre it meets most often, then, for pairs not yet in one component, all centres it
meets and its neighbours in two orders of every region. Neighbours have the longest
common prefix of minimum hashes; the order goes on with deeper hashes where a region
is large. A family of near copies thus takes a bounded number of comparisons per
member, however large it is. In a crowded region, a class that is similar neither to
a centre nor to any of its neighbours can stay apart from others that it resembles.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType

from souk.llm.arrow_columns import with_computed
from souk.llm.components import components
from souk.llm.storage import stored

TREES = 40
DEPTH = 5
LEAST_MEETINGS = 2
REGION_ROWS = 1000
OTHER_ORDER = 7
HASHED_AT_ONCE = 1 << 14
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words.

    A-Z count as lower case; words end at ASCII white space. A text with fewer
    words is one run; a text without words has none.
    """
    parts = text.encode().lower().split()
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), dtype=np.uint64, count=len(parts))
    if not len(each):
        return each
    words = min(words, len(each))
    runs = len(each) - words + 1
    mixed = each[:runs].copy()
    for i in range(1, words):
        mixed *= _MIX
        mixed ^= (mixed >> np.uint64(29)) + each[i:i + runs]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX
    mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


class _Forest:
    """Minimum hashes of a set, as region keys and orders of all trees."""

    def __init__(self) -> None:
        random = np.random.default_rng(20)
        self.factors = (random.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32) | np.uint32(1))[:, None]
        self.offsets = random.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32)[:, None]

    def minima(self, hashes: np.ndarray) -> np.ndarray:
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        return np.min([(((short[i:i + HASHED_AT_ONCE] ^ self.offsets) * self.factors).min(axis=1))
                       for i in range(0, len(short), HASHED_AT_ONCE)], axis=0)

    def keys(self, minima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Region keys and the order within the region, per document and tree."""
        levels = minima.reshape(-1, TREES, DEPTH).astype(np.uint64)
        key = np.broadcast_to(np.arange(1, TREES + 1, dtype=np.uint64), levels.shape[:2]).copy()
        for i in range(DEPTH):
            key *= _MIX
            key ^= (key >> np.uint64(31)) + levels[:, :, i]
        deeper = np.roll(levels, -1, axis=1)
        return key.view(np.int64), (deeper[:, :, 0] << np.uint64(31) | deeper[:, :, 1] >> np.uint64(1)).view(np.int64)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * TREES), pa.array(rows.ravel()))


def sketches(docs: DataFrame, text: str, words: int) -> DataFrame:
    """doc_id, n_shingles, set_key (null for empty sets), region keys and orders."""
    def start():
        forest = _Forest()

        def compute(column: pa.Array) -> list[pa.Array]:
            sets = [shingle_hashes(value or "", words) for value in column.to_pylist()]
            none = np.zeros(TREES * DEPTH, dtype=np.uint32)
            keys, orders = forest.keys(np.array([forest.minima(s) if len(s) else none for s in sets], dtype=np.uint32))
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            return [pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()), _lists(keys), _lists(orders)]

        return compute

    return with_computed(docs.select("doc_id", text), text, [
        ("n_shingles", LongType()), ("set_key", BinaryType()),
        ("regions", ArrayType(LongType())), ("orders", ArrayType(LongType()))], start).drop(text)


def full_sets(docs: DataFrame, text: str, words: int) -> DataFrame:
    """doc_id and its shingle hashes as a sorted array."""
    def start():
        def compute(column: pa.Array) -> list[pa.Array]:
            sets = [shingle_hashes(value or "", words).view(np.int64) for value in column.to_pylist()]
            return [pa.array(sets, pa.list_(pa.int64()))]
        return compute

    return with_computed(docs.select("doc_id", text), text, [("shingles", ArrayType(LongType()))], start).drop(text)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    joined = pairs.join(left, "a").join(right, "b")
    shared = joined.select("a", "b", (F.size("of_a") + F.size("of_b")).alias("both"),
                           F.size(F.array_intersect("of_a", "of_b")).alias("shared"))
    return shared.where(F.col("shared") * 100 >= (F.col("both") - F.col("shared")) * percent).select("a", "b")


def _apart(pairs: DataFrame, joined: DataFrame) -> DataFrame:
    """The pairs whose ends are in different components so far."""
    def root(side: str) -> DataFrame:
        return joined.select(F.col("id").alias(side), F.col("component").alias(f"root_{side}"))
    rooted = pairs.join(root("a"), "a", "left").join(root("b"), "b", "left")
    return rooted.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")


def near_duplicate_groups(docs: DataFrame, text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row.

    Documents are linked where the Jaccard similarity of their shingle sets is
    at least ``percent`` / 100. component_id is the smallest doc_id that can be
    reached over links; a row is kept if that is its own. Null and empty texts
    are linked with nothing. Rows that repeat a doc_id count as one document;
    a row without doc_id is kept and has no component.
    """
    sketched = stored(sketches(docs, text, words), "sketches")
    classes = sketched.where("doc_id is not null and set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("head"))
    heads = sketched.join(classes.select(F.col("head").alias("doc_id")), "doc_id", "left_semi")
    # The order within a region goes on with the hashes of the next tree, or of one further on.
    other = F.concat(F.slice("orders", OTHER_ORDER + 1, TREES - OTHER_ORDER), F.slice("orders", 1, OTHER_ORDER))
    zipped = F.arrays_zip(F.col("regions").alias("region"), F.col("orders").alias("order"), other.alias("other"))
    rows = heads.select(F.col("doc_id").alias("id"), F.explode(zipped).alias("r")).select(
        "id", "r.region", "r.order", "r.other").distinct()
    shared = rows.groupBy("region").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(rows.join(shared, "region"), "regions")

    to_centre = _to_centres(members)
    nearest = (to_centre.where(F.col("meetings") >= LEAST_MEETINGS).groupBy("b")
               .agg(F.min_by("a", F.struct(-F.col("meetings"), "a")).alias("a")).select("a", "b"))

    met = members.select("id").distinct().withColumnRenamed("id", "doc_id")
    wanted = docs.select("doc_id", text).join(met, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = stored(full_sets(wanted, text, words), "sets")

    joined = components(_confirmed(nearest, sets, percent))
    near = _neighbours(members, "order").union(_neighbours(members, "other"))
    more = _apart(to_centre.select("a", "b").union(near).distinct(), joined)
    joined = components(_confirmed(more, sets, percent).union(joined.select("component", "id")))

    grouped = (sketched.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
               .join(joined.withColumnRenamed("id", "head"), "head", "left"))
    component = F.coalesce("component", "head", "doc_id")
    own = F.when(F.col("doc_id").isNotNull(), component)
    return grouped.select("doc_id", "n_shingles", own.alias("component_id"),
                          F.coalesce(F.col("doc_id") == own, F.lit(True)).alias("kept"))


def _to_centres(members: DataFrame) -> DataFrame:
    """Pairs of a class (b) and the centre of a region it is in (a), with the number of
    such regions.

    The centre is the member that meets the most others over all trees. Among copies
    that were edited independently, that is the one closest to their common origin.
    """
    weights = members.groupBy("id").agg(F.sum("n").alias("weight"))
    centres = stored(members.select("id", "region").join(weights, "id").groupBy("region").agg(
        F.max_by("id", F.struct("weight", -F.col("id"))).alias("a")), "centres")
    return (members.select(F.col("id").alias("b"), "region").join(centres, "region").where("a <> b")
            .groupBy("a", "b").agg(F.count("*").alias("meetings")))


def _neighbours(members: DataFrame, order: str) -> DataFrame:
    """Pairs (a, b) next to each other in a region: those with the longest common prefix.

    A large region is ordered in parts that share one more minimum hash.
    """
    part = F.when(F.col("n") > REGION_ROWS, F.shiftright(order, 31)).otherwise(F.lit(0))
    before = F.lag("id").over(Window.partitionBy("region", part).orderBy(order, "id"))
    return members.select("id", before.alias("before")).where("before is not null").select(
        F.least("id", "before").alias("a"), F.greatest("id", "before").alias("b"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicate_groups(docs, words=2)
