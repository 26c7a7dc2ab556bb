"""Extracts, hand-offs, stamps and published models over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.config import fresh_dir
from souk.sinks.landing import stamp_loaded_at as stamp
from souk.sinks.store import WarehouseStore
from souk.sources import extract
from souk.sources.handoff import hand_off
from souk.sources.tables import source_table, table_path
from souk.warehouse import marts, staging
from souk.warehouse.views import staging_view_sql


def source_reader(spark: SparkSession, folder: str) -> extract.TableReader:
    return lambda name: source_table(spark, folder, name)


def _handed_over(spark: SparkSession, batch: dict[str, DataFrame]) -> dict[str, int]:
    """Store every extracted table for the next stage; the rows read back from each."""
    _, handed = hand_off(spark, batch, fresh_dir(spark, "extract"))
    return {name: handed[name].count() if name in handed else 0 for name in batch}


def snapshot_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the four dimension-like tables in full; rows handed over from each."""
    rows = _handed_over(spark, extract.snapshot_extract(source_reader(spark, folder)))
    return spark.createDataFrame(list(rows.items()), "table string, rows bigint")


SNAPSHOT_ROW_COUNTS_SQL = """
SELECT 'users' AS "table", count(*) AS rows FROM src_users
UNION ALL SELECT 'sellers', count(*) FROM src_sellers
UNION ALL SELECT 'categories', count(*) FROM src_categories
UNION ALL SELECT 'products', count(*) FROM src_products
"""


def incremental_orders(spark: SparkSession, folder: str, since: str = "2026-12-31") -> DataFrame:
    return extract.incremental_orders(source_reader(spark, folder), dt.date.fromisoformat(since))


CHANGED_ORDERS_SQL = """
SELECT * FROM src_orders
WHERE created_at >= TIMESTAMP '2026-12-31 00:00:00' OR updated_at >= TIMESTAMP '2026-12-31 00:00:00'
ORDER BY created_at ASC NULLS LAST, order_id
"""


def incremental_order_items(spark: SparkSession, folder: str, since: str = "2026-12-31") -> DataFrame:
    return extract.incremental_order_items(source_reader(spark, folder), dt.date.fromisoformat(since))


LINES_OF_CHANGED_ORDERS_SQL = """
SELECT * FROM src_order_items WHERE order_id IN (
    SELECT order_id FROM src_orders
    WHERE created_at >= TIMESTAMP '2026-12-31 00:00:00' OR updated_at >= TIMESTAMP '2026-12-31 00:00:00')
"""


def daily_extract(spark: SparkSession, folder: str, execution_date: str | None = None,
                  full_load: bool = False, run_date: str = "2026-12-31") -> DataFrame:
    """Extract one day's batch and hand it over; the cut-off and the rows of each table."""
    cutoff, batch = extract.daily_extract(source_reader(spark, folder), execution_date,
                                          full_load=full_load, run_date=dt.date.fromisoformat(run_date))
    rows = _handed_over(spark, batch)
    return spark.createDataFrame([(name, cutoff, n) for name, n in rows.items()], "table string, cutoff date, rows bigint")


def parquet_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Hand orders, lines and an empty extract (cut-off after the last
    change) through Parquet; report which were handed over and rows read back."""
    orders = source_table(spark, folder, "orders")
    last = orders.agg(F.greatest(F.max("created_at"), F.max("updated_at"))).first()[0]
    after_last = (last.date() if last else dt.date(1970, 1, 1)) + dt.timedelta(days=1)
    batch = {
        "src_orders": orders,
        "src_order_items": source_table(spark, folder, "order_items"),
        "incremental_orders": extract.changed_orders(orders, after_last),
    }
    _, handed = hand_off(spark, batch, fresh_dir(spark, "handoff"))
    rows = [(name, name in handed, handed[name].count() if name in handed else 0) for name in batch]
    return spark.createDataFrame(rows, "table string, handed_over boolean, rows bigint")


HANDED_OVER_TABLES_SQL = """
SELECT 'src_orders' AS "table", true AS handed_over, count(*) AS rows FROM src_orders
UNION ALL SELECT 'src_order_items', true, count(*) FROM src_order_items
UNION ALL SELECT 'incremental_orders', false, 0
"""


def stamp_loaded_at(spark: SparkSession, folder: str, loaded_at: str = "2027-01-05 01:00:00") -> DataFrame:
    return stamp(source_table(spark, folder, "order_items"), loaded_at)


STAMPED_LINES_SQL = """
SELECT *, TIMESTAMP '2027-01-05 01:00:00' AS _loaded_at FROM src_order_items
"""


def materialize_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish staged orders as a view over the orders landing table and
    read it back through its name."""
    store = WarehouseStore(spark, fresh_dir(spark, "views"))
    sql = staging_view_sql("stg_orders", {"orders": f"parquet.`{table_path(folder, 'raw_orders')}`"})
    store.publish_view("stg_orders", sql)
    return spark.table("stg_orders")


def materialize_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact in full into a stored table and read the stored rows."""
    store = WarehouseStore(spark, fresh_dir(spark, "tables"))
    fact = marts.fact_orders(
        staging.stg_order_items(spark.read.parquet(table_path(folder, "raw_order_items"))),
        staging.stg_orders(spark.read.parquet(table_path(folder, "raw_orders"))),
        source_table(spark, folder, "products"))
    store.write_table("fact_orders", fact)
    return store.table("fact_orders")
