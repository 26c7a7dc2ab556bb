"""Job behaviour: ingest accounting, failure before landing, skipped empty
batches, backfill appends and the command line. Rows the tests build
themselves are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from souk.__main__ import main
from souk.jobs import build
from souk.sinks.landing import write_landing
from souk.sinks.store import WarehouseStore
from souk.sources.tables import source_table


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def reader(spark, folder):
    return lambda t: source_table(spark, folder, t)


def test_layer_builds_read_what_earlier_layers_left(spark, small_dir):
    store = WarehouseStore(spark, scratch(), landing_paths={
        "orders": f"{small_dir}/raw_orders.parquet", "order_items": f"{small_dir}/raw_order_items.parquet",
        **{t: f"{small_dir}/src_{t}.parquet" for t in ("users", "sellers", "categories", "products")}})
    with pytest.raises(KeyError):
        build.build_layer(store, "marts")
    staged = dict((m, n) for m, _, n in build.build_layer(store, "staging"))
    marts = dict((m, n) for m, _, n in build.build_layer(WarehouseStore(spark, store.root, store.landing_paths),
                                                        "marts"))
    assert marts["dim_users"] == staged["stg_users"] and marts["dim_products"] == staged["stg_products"]
    assert not store.has_table("rpt_daily_revenue")


def test_staging_counts_move_only_keys(spark, small_dir):
    store = WarehouseStore(spark, scratch(), landing_paths={
        "orders": f"{small_dir}/raw_orders.parquet", "order_items": f"{small_dir}/raw_order_items.parquet",
        **{t: f"{small_dir}/src_{t}.parquet" for t in ("users", "sellers", "categories", "products")}})
    counted = {model: n for model, _, n in build.build_layer(store, "staging")}
    for name, view in build.staging_models(store).items():
        assert counted[name] == view.count()
        assert "Window" not in build.row_count(store, name, view)._jdf.queryExecution().executedPlan().toString()


def test_command_line_build_reports_test_failures(spark, small_dir):
    root = scratch()
    store = WarehouseStore(spark, root)
    for table in ("users", "sellers", "categories", "products"):
        write_landing(source_table(spark, small_dir, table).withColumn("_loaded_at", F.lit(None).cast("timestamp_ntz")),
                      store.landing_path(table), table, "overwrite")
    for table in ("orders", "order_items"):
        spark.read.parquet(f"{small_dir}/raw_{table}.parquet").write.parquet(store.landing_path(table))
    assert main(["build", "--warehouse", root, "--keep-going"]) == 0
    assert main(["build", "--warehouse", root]) == 1
