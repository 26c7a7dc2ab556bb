"""Byte-level byte-pair encoding with a given table of merge ranks.

A text is split by a pattern; each match is merged on its own. The pairs of a
match live in a segment tree over its byte positions whose root is the
leftmost pair of minimum rank, so a merge costs three point updates of
logarithmic depth, also in a match of many thousand bytes. The trees of short
matches are merged side by side as arrays. Most matches are repeated words,
whose ids each worker remembers in a bounded cache.
"""

from __future__ import annotations

import base64
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from souk.llm.arrow_columns import with_computed

# White space is spelt out because libraries differ on the ASCII separators.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                 rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
REMEMBERED_MATCHES = 200_000
LONG_MATCH = 64
DECODED_AT_ONCE = 1 << 18


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Merge ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class Encoder:
    """Encodes texts by one rank table, where a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.byte_ids = np.array([ranks.get(bytes([b]), 0) for b in range(256)], dtype=np.int64)
        pairs = {ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank
                 for token, rank in ranks.items() for cut in range(1, len(token))
                 if token[:cut] in ranks and token[cut:] in ranks}
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[p] for p in self.pairs.tolist()], dtype=np.int64)
        self.none = (max(ranks.values(), default=0) + 1) << 32

    def merge(self, match: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        ranks, none, n = self.ranks, self.none, len(match)
        if match in ranks:
            return [ranks[match]]
        shift = (n - 1).bit_length()
        size = 1 << shift
        tree = [none] * (2 * size)
        for i in range(n - 1):
            rank = ranks.get(match[i:i + 2])
            if rank is not None:
                tree[size + i] = rank << shift | i
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        # following[i] is where the token that starts at i ends.
        following, preceding = list(range(1, n + 1)), list(range(-1, n - 1))

        def place(i: int, value: int) -> None:
            node = size + i
            tree[node] = value
            while node > 1:
                value = min(value, tree[node ^ 1])
                node >>= 1
                tree[node] = value

        def pair(i: int) -> int:
            middle = following[i]
            rank = ranks.get(match[i:following[middle]]) if middle < n else None
            return none if rank is None else rank << shift | i

        while tree[1] < none:
            i = tree[1] & (size - 1)
            gone = following[i]
            following[i] = end = following[gone]
            if end < n:
                preceding[end] = i
            place(gone, none)
            place(i, pair(i))
            if preceding[i] >= 0:
                place(preceding[i], pair(preceding[i]))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[match[i:following[i]]])
            i = following[i]
        return ids

    def _pair_keys(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, shift: int) -> np.ndarray:
        """Tree keys (rank, position) of the pairs of token ids; ``none`` where they don't merge."""
        wanted = left << 32 | right
        found = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[found] == wanted, self.pair_ranks[found] << shift | at, self.none)

    def merge_short(self, matches: list[bytes], shift: int) -> list[bytes]:
        """Packed ids of many matches of 2 to ``2**shift`` bytes, one tree per match, all merged in step."""
        size, rows = 1 << shift, len(matches)
        length = np.array([len(m) for m in matches])
        letters = np.frombuffer(b"".join(m.ljust(size, b"\0") for m in matches), dtype=np.uint8)
        token = self.byte_ids[letters]
        place = np.tile(np.arange(size), rows)
        end_of = np.repeat(length, size)
        tree = np.full((rows, 2 * size), self.none)
        keys = self._pair_keys(token, np.roll(token, -1), place, shift)
        tree[:, size:] = np.where(place + 1 < end_of, keys, self.none).reshape(rows, size)
        for first in (1 << level for level in range(shift - 1, -1, -1)):
            tree[:, first:2 * first] = tree[:, 2 * first:4 * first].reshape(rows, first, 2).min(axis=2)
        tree = tree.ravel()
        following, preceding, live = place + 1, place - 1, place < end_of

        def update(row: np.ndarray, at: np.ndarray, key: np.ndarray) -> None:
            base, node = row * 2 * size, size + at
            tree[base + node] = key
            while node[0] > 1:
                key = np.minimum(key, tree[base + (node ^ 1)])
                node = node >> 1
                tree[base + node] = key

        row = np.arange(rows)
        while True:
            best = tree[row * 2 * size + 1]
            row, best = row[best < self.none], best[best < self.none]
            if not len(row):
                break
            base, i = row * size, best & (size - 1)
            gone = following[base + i]
            end = following[base + gone]
            token[base + i] = best >> shift
            following[base + i], live[base + gone] = end, False
            more = end < length[row]
            preceding[(base + end)[more]] = i[more]
            update(row, gone, np.full(len(row), self.none))
            key = np.full(len(row), self.none)
            key[more] = self._pair_keys(token[(base + i)[more]], token[(base + end)[more]], i[more], shift)
            update(row, i, key)
            before = preceding[base + i]
            has = before >= 0
            if has.any():
                row_before, at, base = row[has], before[has], base[has]
                update(row_before, at, self._pair_keys(token[base + at], token[base + i[has]], at, shift))
        packed = token[live].astype(np.int32).tobytes()
        ends = np.cumsum(live.reshape(rows, size).sum(axis=1)).tolist()
        return [packed[4 * a:4 * b] for a, b in zip([0, *ends], ends)]

    def merge_all(self, matches: list[str]) -> list[bytes]:
        """Packed 32-bit ids of each match."""
        out: list[bytes] = [b""] * len(matches)
        by_shift: dict[int, list[tuple[int, bytes]]] = {}
        for k, match in enumerate(matches):
            letters = match.encode()
            if letters in self.ranks or len(letters) > LONG_MATCH:
                out[k] = np.array(self.merge(letters), dtype=np.int32).tobytes()
            else:
                by_shift.setdefault((len(letters) - 1).bit_length(), []).append((k, letters))
        for shift, group in by_shift.items():
            for (k, _), ids in zip(group, self.merge_short([m for _, m in group], shift)):
                out[k] = ids
        return out

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Packed 32-bit ids of each text."""
        matches = [self.split(text) for text in texts]
        distinct = set(chain.from_iterable(matches))
        if len(self.known) > REMEMBERED_MATCHES:
            self.known = {}
        unseen = list(distinct.difference(self.known))
        self.known.update(zip(unseen, self.merge_all(unseen)))
        known = self.known.__getitem__
        return [b"".join(map(known, own)) for own in matches]


class Decoder:
    """Turns ids back into bytes by gathering from one flat token table."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.flat = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        out = []
        for first in range(0, len(ids), DECODED_AT_ONCE):
            some = ids[first:first + DECODED_AT_ONCE]
            lengths = self.lengths[some]
            ends = np.cumsum(lengths)
            shifts = np.repeat(self.starts[some] - (ends - lengths), lengths)
            out.append(self.flat[shifts + np.arange(len(shifts))].tobytes())
        return b"".join(out)


_WORKER: dict[int, tuple] = {}


def _for_worker(kind: type, shared):
    """One encoder or decoder per Python worker, kept between its tasks."""
    ranks = shared.value
    held = _WORKER.get(kind)
    if held is None or held[0] is not ranks and held[0] != ranks:
        held = _WORKER[kind] = (ranks, kind(ranks))
    return held[1]


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of ``text`` as an integer array.

    Null and empty texts get an empty array. Special tokens are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # the vocabulary: about a megabyte

    def start():
        encoder = _for_worker(Encoder, shared)

        def compute(column: pa.Array) -> list[pa.Array]:
            packed = encoder.encode_all([value or "" for value in column.to_pylist()])
            offsets = np.zeros(len(packed) + 1, dtype=np.int32)
            np.cumsum([len(p) // 4 for p in packed], out=offsets[1:])
            values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(packed))])
            return [pa.ListArray.from_arrays(pa.array(offsets), values)]

        return compute

    return with_computed(docs, text, [(ids, ArrayType(IntegerType()))], start)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids",
           decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for; a null array gives no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def start():
        decoder = _for_worker(Decoder, shared)

        def compute(column: pa.ListArray) -> list[pa.Array]:
            offsets, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
            return [pa.array([decoder.decode(values[a:b]) for a, b in zip(offsets, offsets[1:])], pa.binary())]

        return compute

    return with_computed(encoded, ids, [(decoded, BinaryType())], start)


def read_ranks(spark: SparkSession, folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the multilingual vocabulary in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return parse_ranks(file.read())


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes per document."""
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    ranks = read_ranks(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encoding_digests(decode(encode(docs, ranks).drop("text"), ranks))
