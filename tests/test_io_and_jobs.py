"""Sources, sinks and jobs: CSV rules, landing loads, the warehouse store,
JDBC round trips, the orders stream and the incremental fact merge. Rows the
tests build themselves are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from decimal import Decimal as D

from pyspark.sql import functions as F

from compare import assert_same_rows
from souk import schemas
from souk.jobs import incremental
from souk.sinks import landing
from souk.sinks.store import WarehouseStore
from souk.sources.tables import table_path
from souk.streaming.current_orders import current_versions, publish_current_orders, run_stream
from souk.warehouse import marts, staging
from souk.warehouse.reference_sql import reference_sql
from souk.warehouse.views import staging_view_sql


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_stamp_is_one_literal_per_batch(spark):
    df = landing.stamp_loaded_at(spark.range(1000).repartition(7))
    assert df.select("_loaded_at").distinct().count() == 1


def test_conform_landing_casts_and_requires_columns(spark):
    loose = spark.createDataFrame([("12.30", 7, 1, "cod", "pending", None, None)],
                                  "shipping_fee string, user_id int, order_id int, payment_method string, "
                                  "status string, created_at timestamp_ntz, updated_at timestamp_ntz")
    out = landing.conform_landing(loose, "orders", "2027-01-05 01:00:00")
    assert [(f.name, f.dataType) for f in out.schema] == \
        [(f.name, f.dataType) for f in schemas.landing_schema("orders")]
    assert out.first().shipping_fee == D("12.30")
    try:
        landing.conform_landing(loose.drop("status"), "orders")
    except KeyError:
        pass
    else:
        raise AssertionError("a missing landing column must fail")


def test_load_all_skips_empty_and_keeps_old_contents(spark):
    root = scratch()
    users = spark.createDataFrame([(1, "a", "a@x", None, None, "male", None)], schemas.USERS)
    first = landing.load_all(spark, {"users": users}, root, "2027-01-01 01:00:00")
    assert {o.table: o.action for o in first}["users"] == "replaced"
    again = landing.load_all(spark, {"users": users.limit(0)}, root, "2027-01-02 01:00:00")
    outcome = {o.table: o for o in again}
    assert outcome["users"].action == "skipped" and outcome["users"].rows_after == 1
    assert outcome["orders"].action == "skipped" and outcome["orders"].rows_after == 0


def test_insert_if_absent_adds_only_new_keys_once(spark):
    path = scratch() + "/target"
    spark.createDataFrame([(1, "old")], "k bigint, v string").write.parquet(path)
    incoming = spark.createDataFrame([(1, "new"), (2, "x"), (2, "y"), (None, "z")], "k bigint, v string")
    assert landing.insert_if_absent(spark, path, incoming, "k") == 1
    assert landing.insert_if_absent(spark, path, incoming, "k") == 0
    stored = sorted((r.k, r.v) for r in spark.read.parquet(path).collect())
    assert stored in ([(1, "old"), (2, "x")], [(1, "old"), (2, "y")])


def test_rebuilt_table_replaces_and_view_reflects_appends(spark):
    store = WarehouseStore(spark, scratch())
    store.write_table("t", spark.range(3))
    store.write_table("t", spark.range(5))
    assert store.table("t").count() == 5
    folder = scratch() + "/orders"
    spark.range(2).write.parquet(folder)
    store.publish_view("v", f"SELECT * FROM parquet.`{folder}`")
    spark.range(4).write.mode("append").parquet(folder)
    assert store.view("v").count() == 6


def test_staging_view_text_matches_dataframe_model(spark, small_dir):
    relations = {"orders": f"parquet.`{table_path(small_dir, 'raw_orders')}`",
                 "order_items": f"parquet.`{table_path(small_dir, 'raw_order_items')}`",
                 "products": f"parquet.`{table_path(small_dir, 'src_products')}`",
                 "categories": f"parquet.`{table_path(small_dir, 'src_categories')}`",
                 "users": f"parquet.`{table_path(small_dir, 'src_users')}`"}
    for name in ("stg_orders", "stg_order_items", "stg_products", "stg_users"):
        assert_same_rows(spark.sql(staging_view_sql(name, relations)), small_dir, reference_sql(name))


def test_stream_restart_matches_batch_result(spark):
    root = scratch()
    loads, out, ckpt = f"{root}/loads", f"{root}/out", f"{root}/ckpt"
    store = WarehouseStore(spark, f"{root}/warehouse")
    rows = []
    for day in range(1, 7):
        for order in range(1, 6):
            rows.append((order, None if (order == 2 and day == 6) else 9, f"s{day}", None, "cod",
                         dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 10 - day), dt.datetime(2024, 1, day, 1)))
    df = spark.createDataFrame(rows, schemas.landing_schema("orders"))
    for wave in (df.where(F.dayofmonth("_loaded_at") <= 3), df.where(F.dayofmonth("_loaded_at") > 3)):
        wave.repartition(3).write.mode("append").parquet(loads)
        run_stream(spark, loads, out, ckpt, files_per_batch=2)
        publish_current_orders(store, out, width=2)
    run_stream(spark, loads, out, ckpt, files_per_batch=2)
    got = sorted(publish_current_orders(store, out).collect())
    assert got == sorted(staging.stg_orders(df).collect()) == sorted(current_versions(df).collect())


def test_incremental_merge_equals_full_build_and_is_idempotent(spark, small_dir):
    raw_o = spark.read.parquet(table_path(small_dir, "raw_orders"))
    raw_i = spark.read.parquet(table_path(small_dir, "raw_order_items"))
    products = spark.read.parquet(table_path(small_dir, "src_products"))
    store = WarehouseStore(spark, scratch())

    def refreshed(stamp):
        """The fact after a refresh, checked against a full build; and its files by range."""
        fact = incremental.refresh_fact(store, raw_o, raw_i, products, stamp, width=64)
        _, end = incremental.day_window(stamp)
        full = marts.fact_orders(staging.stg_order_items(incremental.loads_before(raw_i, end)),
                                 staging.stg_orders(incremental.loads_before(raw_o, end)), products)
        assert sorted(fact.collect()) == sorted(full.collect())
        return incremental.CurrentFact(store).fact.state["ranges"]

    day = dt.datetime(2025, 6, 15, 1, 0)
    first = refreshed(day)
    assert refreshed(day).keys() == first.keys()
    days_later = refreshed(day + dt.timedelta(days=2))
    untouched = [n for n, files in refreshed(day + dt.timedelta(days=3)).items() if days_later.get(n) == files]
    assert len(untouched) > len(first) / 2
    refreshed(day - dt.timedelta(days=30))


def test_a_replacement_that_fails_leaves_the_old_rows(spark):
    store = WarehouseStore(spark, scratch())
    users = spark.createDataFrame([(n, "a", "a@x", None, None, "male", None) for n in range(50)], schemas.USERS)
    path = store.landing_path("users")
    landing.load_full_refresh(users, path, "users", "2027-01-01 01:00:00")
    store.publish_view("emails", "SELECT email FROM {users}")
    broken = users.withColumn("name", F.when(F.col("user_id") == 40, F.raise_error(F.lit("lost connection"))).otherwise("b"))
    try:
        landing.load_full_refresh(broken, path, "users", "2027-01-02 01:00:00")
    except Exception as error:
        assert "lost connection" in str(error)
    else:
        raise AssertionError("the load must fail")
    assert store.landing("users").where("name = 'a'").count() == 50 == landing.read_landing(spark, path, "users").count()
    landing.load_full_refresh(users.limit(3), path, "users", "2027-01-03 01:00:00")
    landing.load_append(users.limit(2), path, "users", "2027-01-03 02:00:00")
    store.refresh_views()
    assert store.landing("users").count() == 5 == spark.table("emails").count()


def test_pairs_of_a_large_order_are_the_same_in_parts(spark):
    from souk.plans.customers import product_pairs
    fact = spark.createDataFrame([(order, product, "pending") for order, n in ((1, 30), (2, 2), (3, 1)) for product in range(n)],
                                 "order_id bigint, product_key bigint, status string")
    whole = sorted(product_pairs(fact).collect())
    assert whole == sorted(product_pairs(fact, part=4).collect()) and len(whole) == 30 * 29 / 2


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    from souk.plans import warehouse
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(warehouse.rpt_seller_ranking(spark, small_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(warehouse.rpt_seller_ranking(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
