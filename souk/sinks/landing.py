"""Landing tables: stamped, typed batches that replace or append.

Dimension-like tables are replaced by each load; orders and lines are
appended, so versions (and repeats of a re-run) pile up and the staging
models pick the latest. A replacement is written beside the rows it replaces and
counts only once it is complete, so a load that fails leaves the old rows in
place. A landing table is a Parquet folder; its rows are
stored sorted by key within each file, which keeps Parquet min/max
statistics tight for key lookups.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.dates import ntz_literal
from souk.schemas import KEYS, LOAD_MODES, LOADED_AT, landing_schema
from souk.sinks.counted import write_counted
from souk.sinks.store import _build_id, current_landing, path_exists


def load_stamp(loaded_at: str | dt.datetime | None = None) -> dt.datetime:
    """The load time: the given one, or the current time taken once, to the second."""
    if loaded_at is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    if isinstance(loaded_at, dt.datetime):
        return loaded_at.replace(tzinfo=None)
    return dt.datetime.fromisoformat(str(loaded_at))


def stamp_loaded_at(df: DataFrame, loaded_at: str | dt.datetime | None = None) -> DataFrame:
    """Add ``_loaded_at`` as the last column, one literal for the whole batch,
    so every partition and every task retry carries the same stamp."""
    stamp = load_stamp(loaded_at)
    return df.withColumn(LOADED_AT, ntz_literal(stamp))


def _money(column: str, dtype) -> F.Column:
    c = F.col(column)
    return F.round(c.cast("decimal(38,6)"), dtype.scale).cast(dtype)


def conform_landing(df: DataFrame, table: str, loaded_at: str | dt.datetime | None = None) -> DataFrame:
    """The landing table's columns, in order and with its types, stamped.

    Keys widen to BIGINT; money given as text or floating point holding whole
    cents converts exactly to its decimal type. A landing column the batch
    lacks is an error.
    """
    schema = landing_schema(table)
    missing = [f.name for f in schema.fields if f.name != LOADED_AT and f.name not in df.columns]
    if missing:
        raise KeyError(f"{table}: batch lacks landing column(s) {missing}")
    cols = []
    for field in schema.fields:
        if field.name == LOADED_AT:
            continue
        if field.dataType.typeName() == "decimal":
            cols.append(_money(field.name, field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return stamp_loaded_at(df.select(*cols), loaded_at)


def write_landing(df: DataFrame, path: str, table: str, mode: str) -> None:
    """Store rows sorted by the table's key within each file; ``mode`` is append or overwrite."""
    folder = f"{path.rstrip('/')}/{_build_id()}" if mode == "overwrite" else current_landing(df.sparkSession, path)
    df.sortWithinPartitions(KEYS[table]).write.mode("append").parquet(folder)


def load_full_refresh(df: DataFrame, path: str, table: str, loaded_at=None) -> None:
    """Replace the landing table's contents with the stamped batch."""
    write_landing(conform_landing(df, table, loaded_at), path, table, "overwrite")


def load_append(df: DataFrame, path: str, table: str, loaded_at=None) -> None:
    """Append the stamped batch; earlier rows stay, nothing is de-duplicated."""
    write_landing(conform_landing(df, table, loaded_at), path, table, "append")


@dataclass
class LoadOutcome:
    table: str
    action: str
    rows_after: int | None = None


def load_all(spark: SparkSession, batch: dict[str, DataFrame | None], landing_root: str,
             loaded_at=None, count_after: bool = True) -> list[LoadOutcome]:
    """Route each table to replace or append by its load mode. A missing or
    empty table is skipped and its landing table keeps its contents."""
    stamp = load_stamp(loaded_at)
    outcomes = []
    for table in LOAD_MODES:
        path = f"{landing_root.rstrip('/')}/{table}"
        df = batch.get(table)
        if df is None or df.isEmpty():
            action = "skipped"
        elif LOAD_MODES[table] == "replace":
            load_full_refresh(df, path, table, stamp)
            action = "replaced"
        else:
            load_append(df, path, table, stamp)
            action = "appended"
        rows = None
        if count_after:
            rows = read_landing(spark, path, table).count()
        outcomes.append(LoadOutcome(table, action, rows))
    return outcomes


def read_landing(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A landing table; one that was never written reads as empty, typed."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], landing_schema(table))
    return spark.read.schema(landing_schema(table)).parquet(current_landing(spark, path))


def outcomes_frame(spark: SparkSession, outcomes: list[LoadOutcome]) -> DataFrame:
    return spark.createDataFrame([(o.table, o.action, o.rows_after) for o in outcomes],
                                 "table string, action string, rows_after bigint")


def rows_to_insert(target: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Incoming rows whose non-NULL key the target lacks, one whole row per key."""
    keys = target.select(F.col(key).alias("__key")).where(F.col("__key").isNotNull())
    new = incoming.where(F.col(key).isNotNull()).join(keys, F.col(key) == F.col("__key"), "left_anti")
    return new.dropDuplicates([key]).select(*target.columns)


def insert_if_absent(spark: SparkSession, path: str, incoming: DataFrame, key: str) -> int:
    """Append to the stored table the incoming rows whose key it lacks.

    Stored rows are never updated, and inserting the same rows again adds
    nothing. Returns the number of rows added.
    """
    new = rows_to_insert(spark.read.parquet(path), incoming, key)
    return write_counted(new, lambda rows: rows.write.mode("append").parquet(path))
