"""End-to-end jobs over a folder of tables, each in a fresh warehouse folder.

The folder's ``raw_*`` tables serve as the orders and lines landing tables
and its ``src_*`` tables as the shop database and the dimension landing
tables. Jobs write below the session's shared folder.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.config import fresh_dir
from souk.jobs import archive, build, health, incremental, ingest
from souk.plans.io import source_reader
from souk.sinks.landing import write_landing
from souk.sinks.store import WarehouseStore
from souk.sources.tables import landing_table, source_table, table_path
from souk.plans.quality import models_cte
from souk.plans.validation import BATCH_VALIDATION_SQL

log = logging.getLogger(__name__)


def landing_store(spark: SparkSession, folder: str, label: str) -> WarehouseStore:
    """A fresh warehouse whose landing tables are the folder's tables."""
    paths = {t: table_path(folder, f"src_{t}") for t in ("users", "sellers", "categories", "products")}
    paths["orders"] = table_path(folder, "raw_orders")
    paths["order_items"] = table_path(folder, "raw_order_items")
    return WarehouseStore(spark, fresh_dir(spark, label), landing_paths=paths)


def daily_ingest_job(spark: SparkSession, folder: str, execution_date: str | None = None,
                     run_date: str = "2026-12-31", loaded_at: str | None = None) -> DataFrame:
    """Extract, validate and land one day's batch into a fresh landing area.

    The cut-off is ``execution_date`` or else ``run_date``.
    """
    store = WarehouseStore(spark, fresh_dir(spark, "ingest"))
    result = ingest.daily_ingest(spark, source_reader(spark, folder), store, execution_date,
                                 run_date=dt.date.fromisoformat(run_date), loaded_at=loaded_at)
    return result.frame(spark)


def initial_full_load(spark: SparkSession, folder: str, loaded_at: str = "2024-01-02 01:00:00") -> DataFrame:
    """The first ingest with the full-load switch into empty landing tables."""
    store = WarehouseStore(spark, fresh_dir(spark, "fullload"))
    ingest.daily_ingest(spark, source_reader(spark, folder), store, full_load=True, loaded_at=loaded_at)
    rows = [(t, store.landing(t).count()) for t in ("users", "sellers", "categories", "products",
                                                     "orders", "order_items")]
    return spark.createDataFrame(rows, "table string, rows bigint")


def _full_load_sql() -> str:
    """Rows each landing table holds after a full load: what the rule sets
    keep from every order with a timestamp and every line of those orders."""
    changed = ("(SELECT * FROM src_orders WHERE created_at >= TIMESTAMP '1970-01-01 00:00:00' "
               "OR updated_at >= TIMESTAMP '1970-01-01 00:00:00')")
    lines = f"(SELECT * FROM src_order_items WHERE order_id IN (SELECT order_id FROM {changed} AS c))"
    sql = BATCH_VALIDATION_SQL.replace("FROM src_orders\n", f"FROM {changed} AS src_orders\n")
    sql = sql.replace("FROM src_order_items\n", f"FROM {lines} AS src_order_items\n")
    return f'SELECT "table", row_count AS rows FROM (\n{sql}\n) AS kept'


FULL_LOAD_ROWS_SQL = _full_load_sql()


def _report_failures(result: build.BuildResult) -> None:
    for test in result.failed_tests:
        log.error("data test failed: %s %s.%s (%s)", test["kind"], test["model"], test["column"],
                  test["failures"])


def build_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build every layer from the folder's landing tables and run the data
    tests; returns one row per model. Failed tests are logged; the strict
    runner ``souk.jobs.build.build_warehouse`` raises on them."""
    result = build.build_warehouse(landing_store(spark, folder, "build"), strict=False)
    _report_failures(result)
    return result.frame(spark)


def warehouse_layer_run(spark: SparkSession, folder: str, layer: str = "reports") -> DataFrame:
    """Run staging, marts and reports as separate layer runs, each reading
    what the earlier run stored, and return the chosen layer's models."""
    root_store = landing_store(spark, folder, "layers")
    rows = {}
    for name in ("staging", "marts", "reports"):
        store = WarehouseStore(spark, root_store.root, root_store.landing_paths)
        rows[name] = build.build_layer(store, name)
        if name == layer:
            break
    return spark.createDataFrame([(m, n) for m, _, n in rows[layer]], "model string, rows bigint")


def health_checks_job(spark: SparkSession, folder: str, as_of: str = "2027-01-01") -> DataFrame:
    """Build the warehouse, then run the health checks over it."""
    store = landing_store(spark, folder, "health")
    _report_failures(build.build_warehouse(store, strict=False))
    result = health.health_checks(health.stored_tables(store), as_of, strict=False)
    return result.frame(spark)


HEALTH_STATUS_SQL = models_cte("stg_orders", "stg_order_items", "stg_products", "stg_users", "dim_date", "dim_users",
                         "dim_products", "dim_sellers", "fact_orders") + """
, counts AS (
    SELECT (SELECT count(*) FROM dim_users) > 0 AND (SELECT count(*) FROM dim_products) > 0
           AND (SELECT count(*) FROM dim_sellers) > 0 AND (SELECT count(*) FROM dim_date) > 0
           AND (SELECT count(*) FROM fact_orders) > 0 AS ok
), keys AS (
    SELECT count(*) FILTER (WHERE user_key IS NULL OR product_key IS NULL OR date_key IS NULL) = 0 AS ok
    FROM fact_orders
), daily AS (
    SELECT d.full_date, sum(f.total_amount) AS revenue
    FROM fact_orders AS f JOIN dim_date AS d ON f.date_key = d.date_key
    WHERE f.status = 'delivered' AND d.full_date >= DATE '2027-01-01' - INTERVAL 8 DAY
    GROUP BY d.full_date
), anomaly AS (
    SELECT CASE WHEN count(*) = 0 OR NOT coalesce(avg(CAST(revenue AS DOUBLE)) > 0, false) THEN 'skipped'
                WHEN abs(CAST(arg_max(revenue, full_date) AS DOUBLE) - CAST(sum(revenue) AS DOUBLE) / count(*))
                     / (CAST(sum(revenue) AS DOUBLE) / count(*)) > 0.8 THEN 'alert'
                ELSE 'ok' END AS status
    FROM daily
)
SELECT 'row_counts' AS "check", CASE WHEN ok THEN 'pass' ELSE 'fail' END AS status FROM counts
UNION ALL SELECT 'null_keys', CASE WHEN ok THEN 'pass' ELSE 'fail' END FROM keys
UNION ALL SELECT 'revenue_anomaly', CASE WHEN (SELECT ok FROM counts) AND (SELECT ok FROM keys)
                                         THEN (SELECT status FROM anomaly) ELSE 'not_run' END
"""


def incremental_fact_refresh(spark: SparkSession, folder: str, stamp: str | None = None) -> DataFrame:
    """Merge the day of load ``stamp`` (default the latest) into staging and
    the fact built from earlier days; return the stored fact."""
    raw_orders = spark.read.parquet(table_path(folder, "raw_orders"))
    raw_items = spark.read.parquet(table_path(folder, "raw_order_items"))
    at = dt.datetime.fromisoformat(stamp) if stamp else incremental.latest_stamp(raw_orders)
    store = WarehouseStore(spark, fresh_dir(spark, "refresh"))
    return incremental.refresh_fact(store, raw_orders, raw_items, source_table(spark, folder, "products"), at)


def landing_archive(spark: SparkSession, folder: str, cutoff: str = "2026-01-01") -> DataFrame:
    """Archive outdated order and line versions in a copy of the landing tables.

    One row per table and month of loads, with the rows that stay and those that moved.
    """
    store = WarehouseStore(spark, fresh_dir(spark, "archive"))
    months = []
    for table in archive.STAGED:
        write_landing(landing_table(spark, folder, table), store.landing_path(table), table, "append")
        archive.archive_table(store, table, dt.datetime.fromisoformat(cutoff))
        months.append(archive.rows_by_month(store, table).select(F.lit(f"raw_{table}").alias("table"), "*"))
    return months[0].unionByName(months[1])


LANDING_ARCHIVE_SQL = """
WITH orders AS (
    SELECT _loaded_at, order_id IS NOT NULL AND user_id IS NOT NULL AS valid, row_number() OVER (
        PARTITION BY order_id, user_id IS NULL ORDER BY _loaded_at DESC, updated_at DESC NULLS LAST, user_id, status NULLS LAST,
        shipping_fee NULLS LAST, payment_method NULLS LAST, created_at NULLS LAST) AS place
    FROM raw_orders
), lines AS (
    SELECT *, coalesce(item_id IS NOT NULL AND order_id IS NOT NULL AND quantity > 0 AND unit_price > 0, false) AS valid
    FROM raw_order_items
), placed AS (
    SELECT 'raw_orders' AS "table", _loaded_at, valid, place FROM orders
    UNION ALL
    SELECT 'raw_order_items', _loaded_at, valid, row_number() OVER (PARTITION BY item_id, valid
        ORDER BY _loaded_at DESC, order_id, product_id NULLS LAST, quantity, unit_price) FROM lines
)
SELECT "table", CAST(date_trunc('month', _loaded_at) AS DATE) AS load_month,
       count(*) FILTER (WHERE _loaded_at >= TIMESTAMP '2026-01-01' OR (valid AND place = 1)) AS kept,
       count(*) FILTER (WHERE NOT (_loaded_at >= TIMESTAMP '2026-01-01' OR (valid AND place = 1))) AS archived
FROM placed GROUP BY ALL
"""
