"""Quality rules from how well a public tokeniser's vocabulary fits a text.

Real prose of a language takes about the same number of characters per token;
markup, symbol noise, shouting and foreign scripts take fewer, falls back to
single bytes more often, or uses few tokens again and again. The normal range
of each measure is taken from all documents of a language: its middle and its
quartiles, scaled by text length because short texts vary more. Texts beyond
the band are rejected, as are very short and very repetitive ones.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from souk.llm.arrow_columns import with_computed
from souk.llm.storage import stored

VOCABULARY_FILE = "piece_bpe_32k.model"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# Beyond so many quartile ranges from the middle of its language, a text is rejected.
BAND = 3.0
STEADY_TOKENS = 1000
LEAST_DOCUMENTS = 20
# So many single-byte tokens above the middle are normal in any text, and in any STEADY_TOKENS of
# a long one: three characters that the vocabulary lacks.
STRAY_BYTES = 12
LINE_ENDS = ("<0x0A>", "<0x0D>")
SALTS = 32
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\v\f"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens"]
MEASURES = ["chars_per_token", "byte_share", "token_entropy"]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three words which the text holds more than once."""
    if len(words) < 4:
        return 0
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    runs = (each[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ each[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) ^ each[2:]
    _, group, size = np.unique(runs, return_inverse=True, return_counts=True)
    again = size[group] > 1
    inside = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        inside[shift:len(words) - 2 + shift] |= again
    return int(inside.sum())


def text_counts(text: str) -> list[int]:
    """Words, their code points, symbols, repeated lines and repeated words."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    spaces = len(data) - len(data.translate(None, SPACES))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return [len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated_words(words)]


def token_measures(ids: np.ndarray, is_byte: np.ndarray, characters: int) -> list[float | None]:
    """Characters per token, share of single-byte tokens (``is_byte``), and entropy as a share of its maximum."""
    if len(ids) < 2:
        return [None, None, None]
    share = np.bincount(ids) / len(ids)
    share = share[share > 0]
    entropy = -float((share * np.log2(share)).sum()) / float(np.log2(len(ids)))
    return [characters / len(ids), float(is_byte[ids].mean()), entropy]


def with_measures(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add the counts and token measures of ``text``; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # the vocabulary: half a megabyte

    def start():
        tokeniser = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        # The vocabulary has line ends as bytes only; they say nothing about the fit.
        is_byte = np.array([tokeniser.is_byte(i) and tokeniser.id_to_piece(i) not in LINE_ENDS
                            for i in range(tokeniser.get_piece_size())])

        def row(value: str) -> list:
            ids = np.array(tokeniser.encode(value, num_threads=1), dtype=np.int32)
            return [*text_counts(value), len(ids), *token_measures(ids, is_byte, len(value))]

        def compute(column: pa.Array) -> list[pa.Array]:
            columns = zip(*(row(value or "") for value in column.to_pylist()))
            return [pa.array(values, kind) for values, kind in
                    zip(columns, [pa.int64()] * len(COUNTS) + [pa.float64()] * len(MEASURES))]

        return compute

    return with_computed(docs, text, [*((c, LongType()) for c in COUNTS), *((m, DoubleType()) for m in MEASURES)], start)


def language_bands(measured: DataFrame, language: str = "lang") -> DataFrame:
    """Per language: the middle and the quartile range of each measure.

    Only texts that pass the base rules count. Distances from the middle are
    multiplied by the root of the text length, up to ``STEADY_TOKENS``, so that
    texts of any length share one range. Few documents give no band.
    """
    sound = measured.where("not base_failed").withColumn("language", F.coalesce(F.col(language), F.lit("")))
    middles = sound.groupBy("language").agg(F.count("*").alias("n"), *(
        F.percentile_approx(m, 0.5, 10_000).alias(f"{m}_middle") for m in MEASURES)).where(F.col("n") >= LEAST_DOCUMENTS)
    spread = _beside(sound, middles).groupBy("language").agg(*(
        F.percentile_approx(_distance(m), [0.25, 0.75], 10_000).alias(f"{m}_quartiles") for m in MEASURES))
    return middles.join(spread, "language").select("language", *(f"{m}_middle" for m in MEASURES), *(
        (F.get(f"{m}_quartiles", F.lit(1)) - F.get(f"{m}_quartiles", F.lit(0))).alias(f"{m}_range") for m in MEASURES))


def _distance(measure: str) -> Column:
    return (F.col(measure) - F.col(f"{measure}_middle")) * F.sqrt(F.least("n_tokens", F.lit(STEADY_TOKENS)))


def _beside(rows: DataFrame, bands: DataFrame) -> DataFrame:
    """Left join by language; the few rows of ``bands`` are repeated so that a
    frequent language is dealt to many tasks."""
    salted = bands.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")).join(
        salted, ["language", "salt"], "left").drop("salt")


def quality_verdicts(docs: DataFrame, model: bytes, text: str = "text", language: str = "lang") -> DataFrame:
    """doc_id, counts, measures, base_failed and kept for every row.

    Rejected are texts with few words, texts mostly of repeated runs of words,
    and texts with fewer characters per token, more single bytes or less
    entropy than the band of their language allows. A measure that is the same in
    most texts of a language rejects none of the others by that alone. A null
    language is one of its own. An empty text fails.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)
    measured = stored(with_measures(docs.select("doc_id", F.col(language).alias("lang"), F.col(text).alias("text")), model)
                      .drop("text").withColumn("base_failed", failed), "measures")
    judged = _beside(measured.withColumn("language", F.coalesce("lang", F.lit(""))), language_bands(measured))
    limits = {m: BAND * F.col(f"{m}_range") for m in MEASURES}
    stray = STRAY_BYTES / F.sqrt(F.least("n_tokens", F.lit(STEADY_TOKENS)))
    odd = ((F.abs(_distance("chars_per_token")) > limits["chars_per_token"]) & (limits["chars_per_token"] > 0)
           | (_distance("byte_share") > F.greatest(2 * limits["byte_share"], stray))
           | (_distance("token_entropy") < -limits["token_entropy"]) & (limits["token_entropy"] > 0))
    return judged.select("doc_id", *COUNTS, *MEASURES, "base_failed",
                         (~F.col("base_failed") & ~F.coalesce(odd, F.lit(False))).alias("kept"))


def read_model(folder: str | None = None) -> bytes:
    """The vocabulary with byte fallback in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return file.read()


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, token measures and the verdict of every document."""
    verdicts = quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet"), read_model())
    return verdicts.select("doc_id", *COUNTS[:5], "base_failed", "kept", *MEASURES)
