"""Move outdated order and line versions out of the landing tables.

Landing tables only grow. This job takes out the old rows that staging no longer
shows, so the warehouse built from what stays is the same. The rows taken out go to
``archive/<table>/<build>/``. They count as archived once the replaced landing table has a
complete build of the same name: that one marker decides about both, so a run
that fails at any point neither loses nor repeats a row. Whoever removes old landing
builds must keep their success markers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.dates import ntz_literal
from souk.schemas import KEYS, LOADED_AT, landing_schema
from souk.sinks.counted import write_counted
from souk.sinks.store import WarehouseStore, _build_id
from souk.warehouse import staging

STAGED = {"orders": staging.stg_orders, "order_items": staging.stg_order_items}


def split_landing(raw: DataFrame, table: str, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The rows that stay and those that move.

    Rows loaded on or after ``cutoff`` stay, and one copy of each older row that
    staging shows. Repeated and invalid old rows move.
    """
    recent = F.col(LOADED_AT) >= ntz_literal(cutoff)
    shown = STAGED[table](raw).where(~recent).select(*raw.columns)
    return raw.where(recent).unionByName(shown), raw.where(~recent).exceptAll(shown)


def archive_table(store: WarehouseStore, table: str, cutoff: dt.datetime) -> int:
    """Archive one landing table; returns the number of rows moved.

    No load may append to the table meanwhile. Where nothing is outdated, the table is left alone.
    """
    kept, outdated = split_landing(store.landing(table), table, cutoff)
    build = _build_id()
    moved = write_counted(outdated, lambda rows: rows.write.parquet(f"{store.root}/archive/{table}/{build}"))
    if moved:
        kept.sortWithinPartitions(KEYS[table]).write.parquet(f"{store.landing_path(table)}/{build}")
        store.refresh_views()
    return moved


def archived(store: WarehouseStore, table: str) -> DataFrame:
    """All rows that were ever moved out of a landing table."""
    landed = {path.rsplit("/", 1)[1] for path in store.complete_builds(store.landing_path(table))}
    parts = [path for path in store.complete_builds(f"{store.root}/archive/{table}") if path.rsplit("/", 1)[1] in landed]
    return store.spark.read.parquet(*parts) if parts else store.spark.createDataFrame([], landing_schema(table))


def rows_by_month(store: WarehouseStore, table: str) -> DataFrame:
    """(load_month, kept, archived): where the rows of each month of loads are now."""
    places = store.landing(table).select(LOADED_AT, F.lit(1).alias("kept"), F.lit(0).alias("archived")).unionByName(
        archived(store, table).select(LOADED_AT, F.lit(0).alias("kept"), F.lit(1).alias("archived")))
    return places.groupBy(F.trunc(F.to_date(LOADED_AT), "month").alias("load_month")).agg(
        F.sum("kept").alias("kept"), F.sum("archived").alias("archived"))
