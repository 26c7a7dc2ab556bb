"""Exact copies against a plain dictionary. All texts are made up."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from souk.llm.exact_copies import exact_copies
from souk.llm.fingerprints import BLOCK, PRIMES, ByteHasher, bases, joined, power


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lowered(text)].append(doc_id)
    out = []
    for doc_id, text in rows:
        ids = groups[lowered(text)]
        keep = max((i for i in ids if i is not None), default=None)
        out.append((doc_id, keep, len(ids), doc_id == keep))
    return sorted(out, key=str)


def texts(rng):
    same = "".join(rng.choices("abcdeäÄ ", k=3000))
    rows = [(i, same[:k]) for i, k in enumerate([3000, 2999, 3000, 1500, 0, 1, 1, 3000])]
    rows += [(20, "ABC"), (21, "abC"), (22, "äbc"), (23, "Äbc"), (24, None), (25, "\0"), (26, "\0\0"), (27, "a\0"), (27, "a\0")]
    return [*rows, (None, "abc"), (None, "alone"), (None, "alone"), (30, same.replace("a", "A")), (31, same[:-1] + "€")]


def test_equals_a_dictionary(spark):
    rows = texts(random.Random(1))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {name: F.lit("taken") for name in ("keep_id", "row", "body", "fingerprint", "number", "at", "lang")})

    def forgetful(seed):
        """Takes all texts for the same in the first two attempts."""
        return ByteHasher(seed) if seed > 1 else lambda data: [1, 2, 3, 1, 1, 1]

    for options in ({}, {"piece_bytes": 700}, {"piece_bytes": 1000, "hasher": forgetful}):
        got = exact_copies(docs, **options)
        assert sorted((tuple(r) for r in got.select("doc_id", "keep_id", "group_size", "kept").collect()), key=str) == expected(rows)
        assert {r.lang for r in got.collect()} == {"taken"}
    assert exact_copies(docs.limit(0)).count() == 0


def test_fingerprints_combine(spark):
    rng = random.Random(2)
    data, hasher = rng.randbytes(3 * BLOCK + 17), ByteHasher(5)
    by_definition = [sum(c * pow(b, i, p) for i, c in enumerate(data[:500])) % p for b, p in zip(bases(5), PRIMES)]
    assert hasher(data[:500])[:3] == by_definition
    cuts = [0, 3, 3, BLOCK + 1, 2 * BLOCK, len(data)]
    parts = [hasher(data[a:b]) for a, b in zip(cuts, cuts[1:])]
    row = spark.createDataFrame([(parts, 700_000_000)], "parts array<array<long>>, e long").select(
        joined(F.col("parts")), power(12345, PRIMES[0], F.col("e"))).first()
    assert list(row[0]) == hasher(data) and row[1] == pow(12345, 700_000_000, PRIMES[0])
