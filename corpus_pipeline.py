"""From raw documents to token ids in five stages.

Each stage is a function of (spark, docs, folder) that returns the documents it
keeps, with their columns; the last one returns token ids. ``folder`` holds the
tables that some stages need besides the documents. ``run`` stores the result
of every stage before the next one reads it, so a stage can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.byte_bpe import decode, encode, read_ranks
from souk.llm.decontamination import benchmark_matches
from souk.llm.line_dedup import without_repeated_passages
from souk.llm.near_duplicates import near_duplicate_groups
from souk.llm.storage import stored
from souk.llm.toxicity import REJECTED_FROM, learnt_labels, toxicity_scores


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose nearest labelled examples are mostly toxic; those without an id stay."""
    scores = toxicity_scores(docs, learnt_labels(spark, folder))
    return docs.join(scores.where(F.col("score") >= REJECTED_FROM).select("doc_id"), "doc_id", "left_anti")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop documents that held nothing else.

    Documents without a text or an id stay as they are.
    """
    removed = f"lines_removed_beside_{max(docs.columns, key=len)}"  # longer than any other name, so it replaces none
    shorter = without_repeated_passages(docs, removed_lines=removed)
    emptied = (F.col(removed) > 0) & (F.trim("text") == "")
    cut = F.when(F.col(removed) > 0, F.length("text")).otherwise(F.col("n_chars"))
    return (shorter.where(~F.coalesce(emptied, F.lit(False)))
            .withColumn("n_chars", cut.cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates; those without words are alike to none."""
    groups = near_duplicate_groups(docs)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item; those without a text contain none."""
    leaks = benchmark_matches(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to; without a text, no ids and an empty one."""
    ranks = read_ranks(spark)
    decoded = decode(encode(docs, ranks).drop("text", "n_chars"), ranks)
    return decoded.withColumn("n_tokens", F.size("token_ids")).withColumn(
        "text", F.col("decoded").cast("string")).drop("decoded")


STAGES = [
    ("toxicity", without_toxic),
    ("line deduplication", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("byte-level BPE", tokenised),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
