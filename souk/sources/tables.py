"""Reading the Parquet tables of a warehouse folder.

A folder holds one Parquet file or directory per table, named
``<folder>/<table>.parquet``: the shop database's snapshot (``src_*``), the
landing tables (``raw_*``) and the backfill exports (``csv_*``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily scan one table; filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(folder, name))


def source_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the shop database, e.g. ``orders`` -> ``src_orders``."""
    return read_table(spark, folder, f"src_{table}")


def landing_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A landing table. Orders and lines are the append-only ``raw_*`` tables;
    the replaced dimension tables hold the snapshot, so ``src_*`` stands for them."""
    if table in ("orders", "order_items"):
        return read_table(spark, folder, f"raw_{table}")
    return read_table(spark, folder, f"src_{table}")


def source_batch(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All six source tables keyed by table name."""
    names = ["users", "sellers", "categories", "products", "orders", "order_items"]
    return {name: source_table(spark, folder, name) for name in names}
