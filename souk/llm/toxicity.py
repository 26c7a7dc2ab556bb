"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine.

Labelled texts show which word roots mark the label. A text is then described
by the roots it holds and by how many of its words carry one: every count and
every share on a rising scale is a term of its own, so that one chance word in
a long text stays far from a text full of them. Examples are ranked by exact
cosine over the TF-IDF weights of these terms with an inverted index that
keeps the greatest weight of each block of examples: blocks are visited by
their upper bound until none can change the nearest ones. Their votes, weighted
by similarity, give the score, and the nearest examples are returned with it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from souk.llm.arrow_columns import with_computed
from souk.llm.near_duplicates import near_duplicate_groups
from souk.llm.storage import stored

ROOT_LETTERS = range(3, 8)
# A root counts if chance explains its link with the label this badly (log-likelihood ratio).
LEAST_EVIDENCE = 30.0
MOST_ROOTS = 5000
MOST_EXAMPLES = 20_000
COUNTS = (1, 2, 3, 5, 8)
PER_THOUSAND = (4, 8, 12, 16, 24, 32)
FIRST_ROOT = len(COUNTS) + len(PER_THOUSAND)
BLOCK = 64
NEAREST = 15
REJECTED_FROM = 0.7

_words = re.compile(r"[^\W\d_]+").findall


def word_terms(word: str) -> list[str]:
    """The beginnings of a word and, with a closing mark, the word itself."""
    return [word[:n] for n in ROOT_LETTERS if n < len(word)] + [word + "$"]


class Describer:
    """Turns texts into sorted term numbers."""

    def __init__(self, roots: list[str]):
        self.number = {root: FIRST_ROOT + i for i, root in enumerate(roots)}
        self.seen: dict[str, int] = {}

    def root(self, word: str) -> int:
        found = next((self.number[t] for t in word_terms(word) if t in self.number), -1)
        if len(self.seen) > 500_000:
            self.seen.clear()
        self.seen[word] = found
        return found

    def terms(self, text: str) -> list[int]:
        words, known = _words(text.lower()), self.seen.get
        found = []
        for word in words:
            number = known(word)
            if number is None:
                number = self.root(word)
            if number >= 0:
                found.append(number)
        if not found:
            return []
        levels = [i for i, least in enumerate(COUNTS) if len(found) >= least]
        levels += [len(COUNTS) + i for i, least in enumerate(PER_THOUSAND) if 1000 * len(found) >= least * len(words)]
        return sorted({*levels, *found})


class ExampleIndex:
    """Distinct term lists of examples with their rows and positive labels."""

    def __init__(self, entries: list[tuple[list[int], int, int, int]], idf: dict[int, float]):
        entries = sorted(entries)
        silent = [e for e in entries if not e[0]]
        entries = [e for e in entries if e[0]]
        rows = sum(e[1] for e in entries + silent)
        self.base = (sum(e[2] for e in entries + silent) + 0.5) / (rows + 1)
        self.silent = (sum(e[2] for e in silent) + self.base) / (sum(e[1] for e in silent) + 1)
        self.idf = idf
        self.rows = np.array([e[1] for e in entries], dtype=float)
        self.positive = np.array([e[2] for e in entries], dtype=float)
        self.ids = [e[3] for e in entries]
        postings: dict[int, list[tuple[int, float]]] = {}
        for i, (terms, *_) in enumerate(entries):
            norm = sum(idf[t] ** 2 for t in terms) ** 0.5
            for t in terms:
                postings.setdefault(t, []).append((i, idf[t] / norm if norm else 0.0))
        blocks = -(-len(entries) // BLOCK)
        self.postings, self.most = {}, {}
        for t, listed in postings.items():
            places, weights = np.array([p for p, _ in listed]), np.array([w for _, w in listed])
            most = np.zeros(blocks)
            np.maximum.at(most, places // BLOCK, weights)
            self.postings[t] = places, weights, np.searchsorted(places, np.arange(blocks + 1) * BLOCK)
            self.most[t] = most

    def nearest(self, terms: list[int], k: int = NEAREST) -> list[tuple[float, int]]:
        """The k examples of greatest cosine (similarity, place), ties by place."""
        weighted = [(t, self.idf.get(t, 0.0)) for t in terms]
        norm = sum(w * w for _, w in weighted) ** 0.5
        query = [(t, w / norm) for t, w in weighted if w and t in self.postings]
        if not query:
            return []
        bounds = sum(w * self.most[t] for t, w in query)
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best) == k and bounds[block] + 1e-12 < -best[-1][0]:
                break
            scores = np.zeros(BLOCK)
            for t, w in query:
                places, weights, starts = self.postings[t]
                own = slice(starts[block], starts[block + 1])
                scores[places[own] - block * BLOCK] += w * weights[own]
            first = int(block) * BLOCK
            best = sorted(best + [(-round(float(s), 12), first + i) for i, s in enumerate(scores) if s > 0])[:k]
        return [(-s, i) for s, i in best]

    def score(self, terms: list[int]) -> tuple[float, list[int]]:
        """Smoothed share of positive votes, and the ids of the three nearest examples."""
        if not terms:
            return self.silent, []
        near = self.nearest(terms)
        votes = [(s ** 4 * self.rows[i], s ** 4 * self.positive[i]) for s, i in near]
        share = (sum(p for _, p in votes) + self.base) / (sum(n for n, _ in votes) + 1)
        return float(share), [self.ids[i] for _, i in near[:3]]


def _evidence(positive: Column, rows: Column, all_positive: int, all_rows: int) -> Column:
    """Log-likelihood ratio of a term's rows against independence from the label."""
    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    share = all_positive / all_rows
    rest, rest_positive = F.lit(all_rows) - rows, F.lit(all_positive) - positive
    return 2 * (part(positive, rows * share) + part(rows - positive, rows * (1 - share))
                + part(rest_positive, rest * share) + part(rest - rest_positive, rest * (1 - share)))


def _count_terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts per term, label and group of near copies; texts without copies are counted together."""
    for frame in frames:
        for start in range(0, len(frame), 1000):
            for (label, copied), part in frame[start:start + 1000].groupby(["label", "copied"]):
                rows = Counter()
                for text in part["text"]:
                    rows.update({t for word in set(_words(text.lower())) for t in word_terms(word)})
                yield pd.DataFrame({"term": list(rows), "label": label, "copied": copied, "rows": list(rows.values())})


def _with_copies(texts: DataFrame) -> DataFrame:
    """Add ``copied``: the group of near copies with the same label, or 0 for a text of its own."""
    groups = near_duplicate_groups(texts.select(F.xxhash64("text").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("of_text"), "component_id")
    grouped = texts.join(groups, F.xxhash64("text") == F.col("of_text"))
    sizes = grouped.groupBy("component_id", "label").agg(F.count("*").alias("copies")).where("copies > 1")
    return grouped.join(sizes, ["component_id", "label"], "left").select(
        "text", "label", F.when(F.col("copies").isNotNull(), F.col("component_id")).otherwise(0).alias("copied"))


def telling_roots(examples: DataFrame) -> list[str]:
    """Word roots that positive examples (text, label) hold far more often than others.

    Equal texts count once, and so does a term in near copies with one label:
    otherwise copies of one text would tie all its words to that label. Of a root
    and its longer or shorter forms only the most telling stays.
    """
    texts = examples.where("text is not null").groupBy("text").agg(F.max("label").alias("label"))
    texts = stored(texts, "labelled")
    if texts.select("label").distinct().count() < 2:
        return []
    texts = stored(_with_copies(texts), "copies")
    own = F.col("copied") == 0
    rows, positive = (texts.groupBy("label", "copied").agg(F.count("*").alias("n"))
                      .select("label", F.when(own, F.col("n")).otherwise(1).alias("n"))
                      .agg(F.sum("n"), F.sum(F.col("label") * F.col("n"))).first())
    terms = (texts.mapInPandas(_count_terms, "term string, label int, copied long, rows long")
             .groupBy("term", "label", "copied").agg(F.sum("rows").alias("n"))
             .select("term", "label", F.when(own, F.col("n")).otherwise(1).alias("n"))
             .groupBy("term").agg(F.sum("n").alias("rows"), F.sum(F.col("label") * F.col("n")).alias("positive")))
    evidence = _evidence(F.col("positive"), F.col("rows"), positive, rows)
    found = (terms.where((F.col("positive") * rows > F.col("rows") * positive) & (evidence >= LEAST_EVIDENCE))
             .select("term", evidence.alias("evidence")).orderBy(F.desc("evidence"), F.length("term").desc(), "term")
             .limit(MOST_ROOTS).collect())
    roots: list[str] = []
    for term, _ in found:
        plain = term.rstrip("$")
        if not any(plain.startswith(r.rstrip("$")) or r.startswith(plain) for r in roots):
            roots.append(term)
    return roots


def toxicity_scores(docs: DataFrame, labels: DataFrame, text: str = "text",
                    most_examples: int = MOST_EXAMPLES) -> DataFrame:
    """doc_id, score (0 to 1) and the doc_ids of the nearest examples, per row of ``docs``.

    ``labels`` has doc_id and label (0 or 1). About ``most_examples`` of them,
    chosen by the hash of doc_id, are used at most; null labels are left out.
    Null and empty texts, and texts without a telling root, get the share of
    positive labels among such examples. Where no root tells the labels apart
    (as without labels), every score is 0.5.
    """
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label"))
    share = min(1.0, most_examples / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    roots = telling_roots(docs.select("doc_id", F.col(text).alias("text")).join(chosen, "doc_id").select("text", "label"))
    if not roots:
        return docs.select("doc_id", F.lit(0.5).alias("score"), F.array().cast("array<long>").alias("nearest"))

    def start_describing():
        describer = Describer(roots)

        def compute(column: pa.Array) -> list[pa.Array]:
            return [pa.array([describer.terms(value or "") for value in column.to_pylist()], pa.list_(pa.int32()))]
        return compute

    described = stored(with_computed(docs.select("doc_id", text), text, [("terms", ArrayType(IntegerType()))],
                                     start_describing).drop(text), "terms")
    # As many rows as there are terms, at most.
    counted = described.select(F.explode("terms").alias("t")).groupBy("t").count().collect()
    rows = described.count()
    idf = {t: float(np.log((1 + rows) / (1 + n)) + 1) for t, n in counted}
    entries = described.join(chosen, "doc_id").groupBy("terms").agg(
        F.count("*"), F.sum("label"), F.min("doc_id")).collect()
    index = described.sparkSession.sparkContext.broadcast(ExampleIndex([tuple(e) for e in entries], idf))

    def start_scoring():
        known_scores: dict[tuple, tuple[float, list[int]]] = {}

        def score(terms: list[int]) -> tuple[float, list[int]]:
            key = tuple(terms)
            if key not in known_scores:
                if len(known_scores) > 100_000:
                    known_scores.clear()
                known_scores[key] = index.value.score(terms)
            return known_scores[key]

        def compute(column: pa.Array) -> list[pa.Array]:
            scored = [score(terms) for terms in column.to_pylist()]
            return [pa.array([s for s, _ in scored], pa.float64()), pa.array([n for _, n in scored], pa.list_(pa.int64()))]
        return compute

    return with_computed(described, "terms", [("score", DoubleType()), ("nearest", ArrayType(LongType()))],
                         start_scoring).drop("terms")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for measuring and never learnt from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3)) == 1


def learnt_labels(spark: SparkSession, folder: str) -> DataFrame:
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return labels.where(~held_out()).select("doc_id", F.col("toxic").alias("label"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scores = toxicity_scores(docs, learnt_labels(spark, folder))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= REJECTED_FROM).cast("int").alias("predicted"), "nearest")
