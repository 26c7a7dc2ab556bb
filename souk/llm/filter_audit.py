"""How document filters interact: what each one removes, in every order.

Whether a filter removes a document depends only on which filters the document
fails and which ran before. So the table is first counted by failure pattern (at
most 32 per part for five filters), and everything else follows from what each
coalition of filters removes together.

A filter's fair share of the removals is its Shapley value. It comes from the
potential of the removal game, which needs one value per coalition instead of a
walk through all orders: the potential of a coalition is what the coalition removes
plus the potentials of the coalitions with one filter less, divided by its size, and
a filter's share is the potential of all filters minus that of all but this one.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.storage import stored

SPACES = r"[\x20\x09-\x0D]+"


def _zero() -> Column:
    return F.lit(0).cast("long")


def text_failures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns A to E, true where a document fails the filter, beside doc_id.

    A: under 200 words. B: under half of the words are distinct. C: over 3% of the
    characters are A-Z. D: holds one of ``#$%&*|``. E: a smaller doc_id has the
    same text. Null text counts as empty. A row without doc_id never fails E, and
    neither do rows that repeat the smallest doc_id. Other columns are kept;
    columns named A to E are replaced.
    """
    # Packed into one column, the names of the others cannot clash with those used here.
    rows = docs.select(F.struct(*(F.col(c) for c in docs.columns if c not in (*"ABCDE", text))).alias("row"),
                       "doc_id", F.coalesce(F.col(text), F.lit("")).alias("body"))
    words = rows.select("*", F.filter(F.split("body", SPACES), lambda w: w != "").alias("words"))
    counted = words.select("row", "doc_id", "body", F.size("words").alias("n"), F.size(F.array_distinct("words")).alias("distinct"))
    checked = stored(counted.select(
        "row", "doc_id", F.unhex(F.sha2("body", 256)).alias("same"), (F.col("n") < 200).alias("A"),
        (F.col("distinct") * 100 < F.col("n") * 50).alias("B"),
        (F.regexp_count("body", F.lit("[A-Z]")) * 100 > F.length("body") * 3).alias("C"),
        F.col("body").rlike("[#$%&*|]").alias("D")), "failures")
    first = checked.groupBy("same").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    # Joined on the id as well, the many copies of one text do not meet in one task.
    return checked.join(first, ["same", "doc_id"], "left").select(
        "row.*", "A", "B", "C", "D", (F.col("is_first").isNull() & F.col("doc_id").isNotNull()).alias("E"))


def _bits(names: Column, filters: list[str]) -> Column:
    """The coalition of the filters whose letters are in ``names``, as a bit set."""
    return sum((F.when(F.contains(names, F.lit(f)), F.lit(1 << i)).otherwise(0) for i, f in enumerate(filters)), F.lit(0))


def _removed_together(patterns: str, measure: str, coalitions: int) -> Column:
    """For each coalition, the documents that fail at least one of its filters."""
    def total(coalition: Column) -> Column:
        return F.aggregate(patterns, _zero(), lambda n, p: n + F.when(
            p.failed.bitwiseAND(coalition) != 0, p[measure]).otherwise(_zero()))
    return F.transform(F.sequence(F.lit(0), F.lit(coalitions - 1)), total)


def _potentials(removed: Column, size: int) -> Column:
    """Potential times the factorial of the coalition's size, for each coalition.

    That product is a whole number. A coalition's number is larger than that of
    any coalition within it, so the ones needed are there already.
    """
    factorials = F.lit([factorial(max(0, i - 1)) for i in range(size + 1)])

    def with_next(known: Column, coalition: Column) -> Column:
        smaller = sum((F.when(coalition.bitwiseAND(1 << i) != 0, F.get(known, coalition - (1 << i))).otherwise(_zero())
                       for i in range(size)), _zero())
        own = F.get(factorials, F.bit_count(coalition)) * F.get(removed, coalition)
        return F.concat(known, F.array(own + smaller))

    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << size) - 1)), F.array(_zero()), with_next)


def filter_interactions(rows: DataFrame, filters: list[str], part: str, losses: list[str]) -> DataFrame:
    """What every filter removes at every step of every order, per part.

    ``rows`` has a boolean column for each filter (true: the document fails it)
    and for each loss to watch; null counts as false. Filters have one-letter
    names. Rows without part form the part ''. Repeated rows count each time, and
    an empty table gives no rows.

    Returns part, filter_order, step, kept, removed, redundant (fails this filter
    but is gone already), unique_fails (fails no other filter), a count for each
    loss among the removed, and shapley: this filter's removals summed over all
    orders.
    """
    everything = (1 << len(filters)) - 1
    failed = sum((F.when(F.col(f), F.lit(1 << i)).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    patterns = rows.groupBy(F.coalesce(F.col(part), F.lit("")).alias("part"), failed.alias("failed")).agg(
        F.count("*").alias("n"), *(F.count_if(F.col(loss)).alias(f"loss_{i}") for i, loss in enumerate(losses)))
    measures = ["n", *(f"loss_{i}" for i in range(len(losses)))]
    games = patterns.groupBy("part").agg(F.collect_list(F.struct("failed", *measures)).alias("patterns")).select(
        "part", "patterns", *(_removed_together("patterns", m, everything + 1).alias(m) for m in measures))
    games = games.select("*", _potentials(F.col("n"), len(filters)).alias("potential"),
                         F.aggregate("patterns", _zero(), lambda n, p: n + p.n).alias("documents"))

    orders = F.explode(F.lit(["".join(order) for order in permutations(filters)]))
    steps = games.select("*", orders.alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
    steps = steps.withColumns({
        "own": _bits(F.substring("filter_order", F.col("step"), F.lit(1)), filters),
        "before": _bits(F.substring("filter_order", F.lit(1), F.col("step") - 1), filters)})

    def at(values: str, coalition: Column | int) -> Column:
        return F.get(values, F.lit(coalition) if isinstance(coalition, int) else coalition)

    def removed(measure: str) -> Column:
        return at(measure, F.col("before") + F.col("own")) - at(measure, F.col("before"))

    fails_only_this = F.aggregate("patterns", _zero(), lambda n, p: n + F.when(p.failed == F.col("own"), p.n).otherwise(_zero()))
    return steps.select(
        "part", "filter_order", "step", (F.col("documents") - at("n", F.col("before") + F.col("own"))).alias("kept"),
        removed("n").alias("removed"), (at("n", F.col("own")) - removed("n")).alias("redundant"),
        fails_only_this.alias("unique_fails"), *(removed(f"loss_{i}").alias(loss) for i, loss in enumerate(losses)),
        (at("potential", everything) - len(filters) * at("potential", everything - F.col("own"))).alias("shapley"))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The five text filters on all documents, per language, with the good and the
    toxic documents that each step removes."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good_lost"), F.max(F.col("toxic") == 1).alias("toxic_lost"))
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    rows = text_failures(documents).join(labels, "doc_id", "left")
    return filter_interactions(rows, list("ABCDE"), "lang", ["good_lost", "toxic_lost"])
