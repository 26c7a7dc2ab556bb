"""Find benchmark items in documents, also with small edits.

Texts are compared as lower-case words joined by single spaces, so line
breaks, punctuation and case don't hide a copy. By the q-gram lemma, a region
that matches an item of m characters with at most e edits shares at least
m + 1 - q (e + 1) of its q-grams, all near one diagonal. Shared q-grams are
counted in overlapping bands of diagonals; only bands that reach that bound
are aligned, within the band, which decides. Items shorter than one q-gram are
looked up as whole words, without edits.

Benchmark items go to the executors in blocks of bounded size, so a large
benchmark takes more passes and not more memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from souk.llm.arrow_columns import chunks

GRAM = 12
CHARACTERS_PER_EDIT = 20
BLOCK_CHARACTERS = 8 << 20
# Shared q-grams counted at once. Texts that repeat themselves share very many with an item that does.
MEETINGS = 1 << 20
_FILTER_BITS = 24
_words = re.compile(r"\w+").findall


def plain(text: str) -> str:
    """Lower-case words joined by single spaces."""
    return " ".join(_words(text.lower()))


def gram_codes(text: str) -> np.ndarray:
    """A 32-bit code of each run of ``GRAM`` characters."""
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint8).astype(np.uint32)
    if len(letters) < GRAM:
        return np.zeros(0, dtype=np.uint32)
    pairs = letters[:-1] | letters[1:] << np.uint32(8)
    fours = pairs[:-2] | pairs[2:] << np.uint32(16)
    codes = fours[:-8] * np.uint32(0x9E3779B1)
    codes ^= fours[4:-4] * np.uint32(0x85EBCA77)
    codes ^= codes >> np.uint32(15)
    codes += fours[8:] * np.uint32(0xC2B2AE3D)
    codes ^= codes >> np.uint32(13)
    codes *= np.uint32(0x27D4EB2F)
    return codes


def edits_allowed(length: int) -> int:
    """One edit per 20 characters, as far as a shared q-gram stays certain."""
    return min(length // CHARACTERS_PER_EDIT, length // GRAM - 1)


def banded_distance(item: str, text: str, first: int, last: int, most: int) -> int:
    """Fewest edits that turn ``item`` into a part of ``text`` whose alignment
    stays on the diagonals ``first`` to ``last``; ``most`` + 1 if none is close enough."""
    far = most + 1
    width = last - first + 1
    row = [0 if 0 <= first + c <= len(text) else far for c in range(width)]
    for i, letter in enumerate(item):
        left, new = far, []
        for c in range(width):
            k = i + first + c
            best = left + 1
            if c + 1 < width and row[c + 1] < best:
                best = row[c + 1] + 1
            if 0 <= k < len(text):
                step = row[c] + (text[k] != letter)
                best = step if step < best else best
            elif k < 0:
                # The region begins later: what lies before the text is skipped item.
                best = min(best, i + 1)
            left = min(best, far)
            new.append(left)
        row = new
        if min(row) > most:
            return far
    return min(row)


class BenchmarkBlock:
    """The q-grams of some items with their places."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(item_id, text) for item_id, text in items if len(text) >= GRAM]
        # By number of words, then text.
        self.short: dict[int, dict[str, list]] = {}
        for item_id, text in items:
            if 0 < len(text) < GRAM:
                self.short.setdefault(text.count(" ") + 1, {}).setdefault(text, []).append(item_id)
        lengths = np.array([len(text) for _, text in self.items], dtype=np.int64)
        self.edits = np.array([edits_allowed(n) for n in lengths], dtype=np.int64)
        self.least = lengths + 1 - GRAM * (self.edits + 1)
        codes = [gram_codes(text) for _, text in self.items]
        item = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        place = np.concatenate([np.arange(len(c)) for c in codes]) if codes else item
        every = np.concatenate(codes) if codes else np.zeros(0, dtype=np.uint32)
        order = np.argsort(every, kind="stable")
        self.codes, self.item, self.place = every[order], item[order], place[order]
        self.known = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.known[self.codes >> np.uint32(32 - _FILTER_BITS)] = True

    def bands(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(item, first diagonal, last diagonal) of every band that shares enough q-grams."""
        codes = gram_codes(text)
        at = np.flatnonzero(self.known[codes >> np.uint32(32 - _FILTER_BITS)])
        if not len(at):
            return
        low, high = np.searchsorted(self.codes, codes[at]), np.searchsorted(self.codes, codes[at], "right")
        counts = high - low
        at, low, counts = at[counts > 0], low[counts > 0], counts[counts > 0]
        if not len(at):
            return
        ends = np.cumsum(counts)
        cuts = np.unique(np.searchsorted(ends, np.arange(MEETINGS, ends[-1], MEETINGS)))
        keys, shared = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for some in zip(*(np.split(values, cuts) for values in (at, low, counts))):
            more, times = np.unique(self.band_keys(*some), return_counts=True)
            keys, place = np.unique(np.concatenate([keys, more]), return_inverse=True)
            shared = np.bincount(place, np.concatenate([shared, times]), len(keys)).astype(np.int64)
        items = keys >> 32
        enough = shared >= self.least[items]
        for i, start in zip(items[enough].tolist(), ((keys[enough] & 0xFFFFFFFF) - (1 << 31)).tolist()):
            step = int(self.edits[i]) + 1
            yield i, start * step, start * step + 2 * step - 1

    def band_keys(self, at: np.ndarray, low: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Item and band, as one number, of each q-gram that the text shares at the places ``at``."""
        ends = np.cumsum(counts)
        if not len(ends):
            return ends
        posting = np.repeat(low - (ends - counts), counts) + np.arange(ends[-1])
        item = self.item[posting]
        # Bands are 2 (e + 1) diagonals wide and start every e + 1, so any e + 1
        # neighbouring diagonals lie together in one of them.
        band = np.floor_divide(np.repeat(at, counts) - self.place[posting], self.edits[item] + 1)
        key = (item << 32) + band + (1 << 31)
        return np.concatenate([key, key - 1])

    def short_matches(self, text: str) -> dict:
        """The characters before the first copy of each short item."""
        found: dict = {}
        if not self.short:
            return found
        places = [match.span() for match in re.finditer(r"[^ ]+", text)]
        for n, wanted in self.short.items():
            for (begin, _), (_, end) in zip(places, places[n - 1:]):
                for item_id in wanted.get(text[begin:end], ()) if end - begin < GRAM else ():
                    found.setdefault(item_id, begin)
        return found

    def matches(self, text: str) -> list[tuple[int, int, int]]:
        """(item id, edits, words before the copy) of every item in ``text``, once."""
        best = {item_id: (0, begin) for item_id, begin in self.short_matches(text).items()}
        for i, first, last in self.bands(text):
            item_id, item = self.items[i]
            most = int(self.edits[i])
            begin = max(0, first - most)
            found = text.find(item, begin, last + len(item) + most)
            edits = 0 if found >= 0 else banded_distance(item, text, first - most, last + most, most)
            if edits <= most:
                best[item_id] = min(best.get(item_id, (edits, begin)), (edits, max(found, begin)))
        return [(item_id, edits, text.count(" ", 0, at)) for item_id, (edits, at) in best.items()]


def benchmark_matches(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """doc_id, item_id, edits and first_word for every item that a document contains.

    ``items`` has item_id and text. Documents without a match, null texts, and
    items without a word give no rows. Repeated rows of a document give repeated rows. ``first_word`` is about the
    number of words before the copy.
    """
    spark = docs.sparkSession
    characters = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = -(-characters // BLOCK_CHARACTERS) or 1
    read = docs.select("doc_id", text).where(F.col(text).isNotNull())
    schema = StructType([docs.schema["doc_id"], items.schema["item_id"],
                         StructField("edits", LongType()), StructField("first_word", LongType())])
    types = to_arrow_schema(schema)
    found = None
    for block in range(blocks):
        own = items.where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block))
        shared = spark.sparkContext.broadcast([(r.item_id, plain(r.text)) for r in own.select("item_id", "text").collect()])

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            grams = BenchmarkBlock(shared.value)
            for batch in batches:
                for part in chunks(batch, text):
                    rows = [(doc_id, *match) for doc_id, value in zip(part.column(0).to_pylist(), part.column(1).to_pylist())
                            for match in grams.matches(plain(value))]
                    yield pa.RecordBatch.from_pylist([dict(zip(types.names, row)) for row in rows], types)

        some = read.mapInArrow(run, schema)
        found = some if found is None else found.unionByName(some)
    return found


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, over all documents."""
    return benchmark_matches(spark.read.parquet(f"{folder}/documents.parquet"),
                             spark.read.parquet(f"{folder}/benchmark.parquet"))
