"""Groups of documents with the same text, by fingerprints that are then confirmed.

A text is fingerprinted in one task, but a very long one is first cut into pieces,
which all tasks share; the pieces' fingerprints combine into that of the text. Texts
with equal fingerprints are then compared byte by byte: pieces from the same place
stream through an aggregate that keeps the smallest and the largest, which are the
same only if all are. So a text with very many copies is reduced to one piece per task
before anything is shuffled. If two texts differ after all, everything is
fingerprinted anew with other bases.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType

from souk.llm.arrow_columns import with_computed
from souk.llm.fingerprints import ByteHasher, joined
from souk.llm.storage import stored

PIECE_BYTES = 1 << 22
RESULTS = ("keep_id", "group_size", "kept")


def _fingerprinted(pieces: DataFrame, hasher: Callable, seed: int) -> DataFrame:
    """``body`` with A-Z in lower case, and its ``fingerprint``."""
    def start():
        fingerprint = hasher(seed)

        def compute(column: pa.Array) -> list[pa.Array]:
            lowered = [body.lower() for body in column.to_pylist()]
            return [pa.array(lowered, pa.binary()), pa.array(map(fingerprint, lowered), pa.list_(pa.int64()))]

        return compute

    return with_computed(pieces, "body", [("body", BinaryType()), ("fingerprint", ArrayType(LongType()))], start)


def exact_copies(docs: DataFrame, text: str = "text", piece_bytes: int = PIECE_BYTES,
                 hasher: Callable[[int], Callable[[bytes], list[int]]] = ByteHasher) -> DataFrame:
    """Add keep_id, group_size and kept to every row, and drop the text.

    Texts are the same if they are identical after lower-casing A-Z; null text
    counts as empty, and empty texts are copies of each other. keep_id is the largest
    doc_id of the group, and the row with that id is kept. Rows that repeat it are
    all kept. A row without doc_id counts as a member, and is kept only if the whole
    group has no ids; keep_id is then null. Input columns with the names of the
    results are replaced.
    """
    rows = docs.select(F.struct(*(F.col(c) for c in docs.columns if c not in (*RESULTS, text))).alias("row"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("body"))
    short = rows.where(F.length("body") <= piece_bytes)
    starts = F.sequence(F.lit(1), F.length("body"), F.lit(piece_bytes))
    cut = F.transform(starts, lambda at: F.substring("body", at, F.lit(piece_bytes)))
    # Stored, because the numbers given to the texts must not change when a task is repeated.
    numbered = rows.where(F.length("body") > piece_bytes).withColumn("number", F.monotonically_increasing_id())
    long = stored(numbered.select("number", "row", F.posexplode(cut).alias("at", "body")).repartition("number", "at"), "long-texts")

    for seed in count():
        short_texts, pieces = _fingerprinted(short, hasher, seed), _fingerprinted(long, hasher, seed)
        in_order = F.transform(F.sort_array(F.collect_list(F.struct("at", "fingerprint"))), lambda p: p.fingerprint)
        long_texts = pieces.groupBy("number").agg(F.any_value("row").alias("row"), joined(in_order).alias("fingerprint"))
        long_texts = stored(long_texts, "long-fingerprints")
        whole = short_texts.select("fingerprint", F.lit(0).alias("at"), "body").unionByName(
            pieces.drop("fingerprint").join(long_texts.select("number", "fingerprint"), "number")
            .select("fingerprint", "at", "body"))
        compared = whole.groupBy("fingerprint", "at").agg(F.min("body").alias("low"), F.max("body").alias("high"))
        if not compared.where("low <> high").count():
            break

    texts = stored(short_texts.select("row", "fingerprint").unionByName(long_texts.select("row", "fingerprint")), "fingerprints")
    groups = stored(texts.groupBy("fingerprint").agg(F.max("row.doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                    .where("group_size > 1"), "copies")
    keep_id = F.when(F.col("group_size").isNull(), F.col("row.doc_id")).otherwise(F.col("keep_id"))
    return texts.join(groups, "fingerprint", "left").select(
        "row.*", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("row.doc_id").eqNullSafe(keep_id).alias("kept"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The copies among all documents, with the SHA-256 of each text in lower case."""
    lowered = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", F.sha2(lowered, 256).alias("text_sha256"))
    return exact_copies(documents).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
