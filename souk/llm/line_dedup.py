"""Remove passages of whole lines that repeat across documents.

A window is the shortest run of lines that begins, or ends, at a given line and
holds at least ``min_chars`` characters. It depends on its own lines only, so
whatever surrounds a passage shifts none of its windows. Every line of a shared
passage of ``min_chars`` or more lies in a window that begins in the passage or
in the one that ends with it: comparing all windows finds each such passage
from its first line to its last.

Windows are compared by their SHA-256. The document with the smallest id keeps
its copy; all others lose it. Passages below ``min_chars`` (headings,
signatures and other short lines that many clean texts share) always stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.storage import stored

MIN_CHARS = 160


def _windows(text: Column, min_chars: int) -> Column:
    """The window that begins at each line, in order; the last lines have none."""
    return F.regexp_extract_all(text, F.lit(rf"(?dms)^(?=(.{{{min_chars}}}[^\n]*+))"), F.lit(1))


def _lines(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1


def line_windows(docs: DataFrame, text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """All windows but blank ones: doc_id, text_hash, first line, the line after it, digest."""
    def window(content: Column, first: Column) -> Column:
        return F.when(F.trim(content) != "", F.struct(
            first.alias("first"), (first + _lines(content)).alias("after"), F.unhex(F.sha2(content, 256)).alias("digest")))

    beginning = F.transform(_windows(F.col(text), min_chars), window)
    # Read backwards, the windows that begin at a line are those that end there.
    ending = F.transform(_windows(F.reverse(F.col(text)), min_chars), lambda c, i: window(
        F.reverse(c), F.col("n_lines") - i - _lines(c)))
    found = (docs.withColumn("n_lines", _lines(F.col(text)))
             .select("doc_id", F.xxhash64(text).alias("text_hash"), beginning.alias("beginning"), ending.alias("ending")))
    # Most windows are found from both ends.
    new = F.filter("ending", lambda w: ~F.get("beginning", w["first"])["after"].eqNullSafe(w["after"]))
    # explode() would have the optimiser compute the windows once more, to leave out empty lists beforehand.
    return (found.select("doc_id", "text_hash", F.explode_outer(F.concat("beginning", new)).alias("w"))
            .where("w is not null").select("doc_id", "text_hash", "w.first", "w.after", "w.digest"))


def without_repeated_passages(docs: DataFrame, text: str = "text", min_chars: int = MIN_CHARS,
                              removed_lines: str = "removed_lines") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus ``removed_lines``, the number of lines cut.

    Rows with the same doc_id count as one document, so they take nothing from
    each other. Rows with a null doc_id or a null text stay as they are. A text
    that consists of repeated passages only becomes empty. A column named
    ``removed_lines`` is replaced; all others pass through, whatever their names.
    """
    windows = stored(line_windows(docs.where(F.col("doc_id").isNotNull()).select("doc_id", text), text, min_chars), "windows")
    repeated = (windows.groupBy("digest").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
                .where("keeper < last").select("digest", "keeper"))
    held = windows.join(repeated, "digest").where("doc_id <> keeper")
    removed = (held.groupBy(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"))
               .agg(F.collect_set(F.struct("first", "after")).alias("held")))
    # The input's columns stay together in one, so that none can clash with those added here.
    row = F.col("row")
    marked = docs.select(F.struct("*").alias("row")).join(
        removed, (row["doc_id"] == F.col("of_doc")) & (F.xxhash64(row[text]) == F.col("of_text")), "left")
    lines = marked.select("row", "held", F.when(F.col("held").isNotNull(), F.split(row[text], "\n")).alias("all_lines"))
    gone = F.flatten(F.transform("held", lambda w: F.sequence(w["first"], w["after"] - 1)))
    kept = lines.select("row", "all_lines", F.array_except(F.sequence(F.lit(0), F.size("all_lines") - 1), gone).alias("kept_lines"))
    shorter = F.array_join(F.transform("kept_lines", lambda i: F.get("all_lines", i)), "\n")
    return kept.select(
        *((F.coalesce(shorter, row[c]) if c == text else row[c]).alias(c) for c in docs.columns if c != removed_lines),
        F.coalesce(F.size("all_lines") - F.size("kept_lines"), F.lit(0)).alias(removed_lines))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document already holds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return without_repeated_passages(docs)
