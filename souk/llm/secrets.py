"""Find credentials in texts and tell copied examples from live-looking ones.

Three patterns find candidates: assignments to a secret-sounding name, access
key ids and long hexadecimal strings. The hashes of all candidate values are
counted over the whole corpus by distinct owners and documents. A value that
many owners hold is a copied example; one that few hold looks live. Where the
bare value of a live-looking assignment turns up again outside any candidate,
that occurrence is reported too (kind ``reused``).

Everything is DataFrame operations. Positions are code points: the text
between two matches comes from splitting by the same pattern, and a running
sum over the lengths gives every start.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm.storage import stored

ASSIGNMENT = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A bare word that could be the value of an assignment: 12 characters or more, a digit among them.
BARE_VALUE = r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*+[0-9])[A-Za-z0-9+/_.=-]{12,}+"
# Kinds in the order in which spans with the same start are listed.
PATTERNS = {"assign": ASSIGNMENT, "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+", "reused": BARE_VALUE}
SHORTEST = {"assign": 12, "access": 18, "hex": 16, "reused": 12}
# Cheaper patterns with the same long matches; short ones never hide a long one in these kinds.
SEARCHED = PATTERNS | {"access": r"AKIA[A-Z0-9]{14,}+", "hex": r"[0-9a-f]{16,}+"}
EXAMPLE_OWNERS = 3

_KEY = ["doc_id", "text_hash"]


def candidates(docs: DataFrame, text: str = "text", owner: str = "source") -> DataFrame:
    """One row per match: doc_id, text_hash, owner, kind, start, end, value_hash.

    Rows that repeat doc_id, text and owner give their spans once.
    """
    read = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.col(owner).alias("owner"),
                       F.col(text).alias("body"))
    found = read.select(*_KEY, "owner", "body", *(
        F.regexp_extract_all("body", F.lit(pattern), F.lit(0)).alias(kind) for kind, pattern in SEARCHED.items()))
    # The text before each match, beside the match; the rest after the last match has no partner.
    zipped = F.array(*(F.struct(F.lit(kind).alias("kind"), F.when(
        F.size(kind) > 0, F.arrays_zip(F.split("body", pattern, -1).alias("gap"), F.col(kind).alias("match")))
        .alias("matches")) for kind, pattern in SEARCHED.items()))
    per_kind = (found.where(" or ".join(f"size({kind}) > 0" for kind in SEARCHED))
                .select(*_KEY, "owner", F.explode(zipped).alias("k")))
    listed = (per_kind.select(*_KEY, "owner", "k.kind", F.posexplode("k.matches").alias("i", "m"))
              .where("m.match is not null")
              .select(*_KEY, "owner", "kind", "i", F.length("m.gap").alias("gap"), F.col("m.match").alias("match"))
              .distinct())
    order = Window.partitionBy(*_KEY, "owner", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("match")).over(order)
    value = F.when(F.col("kind") == "assign", F.regexp_extract("match", ASSIGNMENT, 2)).otherwise(F.col("match"))
    shortest = F.create_map(*(F.lit(x) for pair in SHORTEST.items() for x in pair))
    return (listed.select(*_KEY, "owner", "kind", (end - F.length("match")).alias("start"), end.alias("end"),
                          value.alias("value"))
            .where(F.length("value") >= shortest[F.col("kind")])
            .withColumn("value_hash", F.unhex(F.sha2("value", 256))).drop("value"))


def value_owners(found: DataFrame) -> DataFrame:
    """Distinct owners and documents per value hash, over the whole corpus.

    A null owner counts as one owner.
    """
    per_document = found.select("value_hash", "owner", "doc_id").distinct()
    per_owner = per_document.groupBy("value_hash", "owner").agg(F.count("*").alias("documents"))
    return per_owner.groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("documents").alias("documents"))


def secret_spans(docs: DataFrame, text: str = "text", owner: str = "source",
                 example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Every credential span of the corpus with the reach of its value.

    Columns: doc_id, text_hash, kind, start, end (exclusive), owners,
    documents, live. ``live`` is false for values that ``example_owners``
    owners or more hold. Kind ``reused`` marks the bare value of a live
    assignment, found outside the spans of the other kinds.
    """
    found = stored(candidates(docs, text, owner), "secrets")
    base, bare = found.where("kind <> 'reused'"), found.where("kind = 'reused'")
    owners = value_owners(base).withColumn("live", F.col("owners") < example_owners)
    assigned = base.where("kind = 'assign'").select("value_hash").distinct()
    reused = bare.join(owners.where("live").join(assigned, "value_hash", "left_semi"), "value_hash", "left_semi")
    before = (Window.partitionBy(*_KEY, "owner").orderBy("start")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    covered_to = F.max(F.when(F.col("kind") != "reused", F.col("end"))).over(before)
    spans = (base.unionByName(reused).withColumn("covered_to", covered_to)
             .where("kind <> 'reused' or covered_to is null or covered_to <= start").drop("covered_to"))
    return spans.join(owners, "value_hash", "left").drop("value_hash")


def span_digests(docs: DataFrame, spans: DataFrame, text: str = "text") -> DataFrame:
    """One row per row of ``docs``: counts by kind and all spans as kind:start:end.

    Rows without a text or a credential have zeros and empty lists.
    """
    place = F.create_map(*(F.lit(x) for i, kind in enumerate(PATTERNS) for x in (kind, i)))
    own = spans.select(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"),
                       F.struct("start", place[F.col("kind")].alias("place"), "kind", "end", "live").alias("span"))
    lists = own.distinct().groupBy("of_doc", "of_text").agg(F.sort_array(F.collect_list("span")).alias("found"))
    joined = docs.select("doc_id", F.xxhash64(text).alias("text_hash")).join(
        lists, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_hash") == F.col("of_text")), "left")

    def count(test: Callable[[Column], Column]) -> Column:
        return F.coalesce(F.size(F.filter("found", test)), F.lit(0)).cast("long")

    def of_kind(kind: str) -> Column:
        return count(lambda s: s["kind"] == kind)

    def written(chosen: Column) -> Column:
        return F.coalesce(F.array_join(F.transform(chosen, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","), F.lit(""))

    return joined.select(
        "doc_id", *(of_kind(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(written(F.filter("found", lambda s: s["kind"] != "reused")), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
        of_kind("reused").alias("n_reused"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, each judged by how many sources hold its value."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return span_digests(docs, secret_spans(docs))
