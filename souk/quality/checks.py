"""Data tests and health checks over the warehouse.

A data test counts failures: NULL rows (not_null), duplicated non-NULL
*values* (unique), distinct values outside a list, NULL passing
(accepted_values), and non-NULL child *rows* without a parent
(relationships). Columns of one model that share a test kind are counted in
one pass over the model.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.dates import date_literal
from souk.functions.money import relative_deviation


class CheckFailed(RuntimeError):
    """A data test or health check found failures."""


def _rows(entries: Sequence[Column], source: DataFrame) -> DataFrame:
    return source.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def not_null_counts(model: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, failures, passed) per column, from one aggregate."""
    totals = model.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"c{i}").alias("failures"),
                        (F.col(f"c{i}") == 0).alias("passed")) for i, c in enumerate(columns)]
    return _rows(entries, totals)


def duplicated_values(model: DataFrame, column: str) -> DataFrame:
    """One row: number of distinct non-NULL values held by more than one row."""
    groups = model.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.count_if(F.col("n") > 1).alias("failures"))


def unique_counts(model: DataFrame, columns: Sequence[str]) -> DataFrame:
    parts = [duplicated_values(model, c).select(F.lit(c).alias("column"), "failures",
                                                (F.col("failures") == 0).alias("passed")) for c in columns]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def rejected_values(model: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values not accepted, with the rows holding each."""
    c = F.col(column)
    return model.where(c.isNotNull() & ~c.isin(*accepted)).groupBy(c.alias("value")).agg(
        F.count(F.lit(1)).alias("n"))


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """One row: child rows whose non-NULL key matches no parent row.

    Child rows are first counted per key (a partial aggregate, so a hot key
    collapses in every map task); the anti join then compares distinct keys.
    """
    keys = parent.select(F.col(field).alias("__parent")).where(F.col("__parent").isNotNull()).distinct()
    per_key = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("__rows"))
    orphans = per_key.join(keys, F.col(column) == F.col("__parent"), "left_anti")
    return orphans.agg(F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("failures"))


def relationship_counts(child: DataFrame, links: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """(column, failures, passed) for each (child column, parent, parent field)."""
    parts = [orphan_rows(child, column, parent, field).select(
        F.lit(column).alias("column"), "failures", (F.col("failures") == 0).alias("passed"))
        for column, parent, field in links]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


@dataclass(frozen=True)
class DeclaredTests:
    """The data tests declared on the warehouse models."""

    not_null: tuple[tuple[str, tuple[str, ...]], ...]
    unique: tuple[tuple[str, tuple[str, ...]], ...]
    accepted_values: tuple[tuple[str, str, tuple[str, ...]], ...]
    relationships: tuple[tuple[str, str, str, str], ...]


def run_tests(models: dict[str, DataFrame], tests: DeclaredTests) -> DataFrame:
    """One row per test: kind, model, column, failures, status ('pass'/'fail').

    Every test runs even when others fail.
    """
    parts = []
    for model, columns in tests.not_null:
        parts.append(not_null_counts(models[model], columns).select(
            F.lit("not_null").alias("kind"), F.lit(model).alias("model"), "column", "failures"))
    for model, columns in tests.unique:
        parts.append(unique_counts(models[model], columns).select(
            F.lit("unique").alias("kind"), F.lit(model).alias("model"), "column", "failures"))
    for model, column, accepted in tests.accepted_values:
        bad = rejected_values(models[model], column, accepted).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(bad.select(F.lit("accepted_values").alias("kind"), F.lit(model).alias("model"),
                                F.lit(column).alias("column"), "failures"))
    for model, column, parent, field in tests.relationships:
        parts.append(orphan_rows(models[model], column, models[parent], field).select(
            F.lit("relationships").alias("kind"), F.lit(model).alias("model"), F.lit(column).alias("column"),
            "failures"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def raise_on_failures(report_rows: Sequence, what: str = "data tests") -> None:
    failed = [f"{r['kind']} {r['model']}.{r['column']} ({r['failures']})" for r in report_rows
              if r["status"] != "pass"]
    if failed:
        raise CheckFailed(f"{len(failed)} {what} failed: " + ", ".join(failed))


# --- health checks -------------------------------------------------------------


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, rows, empty) for each table, in the given order."""
    parts = [df.agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows")) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("empty", F.col("rows") == 0)


def null_keys(fact: DataFrame) -> DataFrame:
    """One pass over the fact: NULL user, product and date keys (0 when empty)."""
    counts = fact.agg(F.count_if(F.col("user_key").isNull()).alias("null_user_key"),
                      F.count_if(F.col("product_key").isNull()).alias("null_product_key"),
                      F.count_if(F.col("date_key").isNull()).alias("null_date_key"))
    return counts.withColumn("passed", (F.col("null_user_key") == 0) & (F.col("null_product_key") == 0)
                             & (F.col("null_date_key") == 0))


def revenue_anomaly(fact: DataFrame, dim_date: DataFrame, as_of: str | dt.date = "2027-01-01",
                    lookback_days: int = 8, threshold: float = 0.8) -> DataFrame:
    """Latest day's delivered revenue against the mean over recent sales days.

    Days from ``as_of - lookback_days`` on (no upper bound, days without
    sales absent) are summed per day; the mean includes the latest day. One
    row with status 'alert' (deviation strictly above ``threshold``), 'ok',
    or 'skipped' when there are no days or the mean is not positive.
    """
    start = F.date_sub(date_literal(str(as_of)), lookback_days)
    days = F.broadcast(dim_date.select("date_key", "full_date"))
    delivered = fact.where(F.col("status") == "delivered").select("date_key", "total_amount")
    daily = delivered.join(days, "date_key").where(F.col("full_date") >= start) \
        .groupBy("full_date").agg(F.sum("total_amount").alias("revenue"))
    summary = daily.agg(
        F.count(F.lit(1)).alias("days"),
        F.max("full_date").alias("latest_day"),
        F.max_by("revenue", "full_date").alias("latest_revenue"),
        (F.sum("revenue").cast("double") / F.count("revenue").cast("double")).alias("mean_revenue"))
    usable = (F.col("days") > 0) & (F.col("mean_revenue") > 0)
    deviation = relative_deviation(F.col("latest_revenue"), F.col("mean_revenue"))
    return summary.select(
        date_literal(str(as_of)).alias("as_of"),
        "days",
        F.when(usable, F.col("latest_day")).alias("latest_day"),
        F.when(usable, F.col("latest_revenue")).cast("decimal(33,2)").alias("latest_revenue"),
        F.when(usable, F.col("mean_revenue")).alias("mean_revenue"),
        F.when(usable, deviation).alias("deviation"),
        F.when(~usable, F.lit("skipped")).when(deviation > threshold, F.lit("alert"))
        .otherwise(F.lit("ok")).alias("status"),
    )
