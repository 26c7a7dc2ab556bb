"""What the landing history tells about loads, statuses and restated revenue.

The landing tables keep every version that a load saw, so they can answer how
an order went through its statuses, which loads were repeated, what the loads
missed, and how a day's revenue changed after it was first reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.config import fresh_dir
from souk.operators.dedup import first_per_key
from souk.operators.ordering import asc_nulls_last
from souk.plans import warehouse
from souk.sinks.store import WarehouseStore
from souk.sources.tables import landing_table, source_table
from souk.warehouse import marts, staging

ORDER_TIES = ["user_id", "status", "shipping_fee", "payment_method", "created_at"]
LINE_TIES = ["order_id", "product_id", "quantity", "unit_price"]


# The moves between statuses that can happen, also where loads missed steps in between.
POSSIBLE_MOVES = {
    "pending": ["confirmed", "shipped", "delivered", "cancelled", "returned"],
    "confirmed": ["shipped", "delivered", "cancelled", "returned"],
    "shipped": ["delivered", "returned"],
    "delivered": ["returned"],
    "cancelled": [],
    "returned": [],
}


def _status_changes(raw_orders: DataFrame) -> DataFrame:
    """The steps of ``status_steps``, and whether each came with an older version than the load before."""
    valid = raw_orders.where(F.col("order_id").isNotNull() & F.col("user_id").isNotNull())
    per_load = first_per_key(valid, ["order_id", "_loaded_at"],
                             [F.col("updated_at").desc_nulls_last(), *asc_nulls_last(ORDER_TIES)])
    loads = Window.partitionBy("order_id").orderBy("_loaded_at")
    changed = F.lag("order_id").over(loads).isNull() | ~F.col("status").eqNullSafe(F.lag("status").over(loads))
    late = F.col("updated_at") < F.lag("updated_at").over(loads)
    return (per_load.withColumn("changed", changed).withColumn("late_version", late).where("changed")
            .select("order_id", F.row_number().over(loads).alias("step"), "status", F.col("_loaded_at").alias("effective_at"),
                    "late_version"))


def status_steps(raw_orders: DataFrame) -> DataFrame:
    """(order_id, step, status, effective_at): every change of an order's staged status.

    Staging takes the newest load of an order, so the status after a load is that
    of the best row of the load itself. Loads that change nothing give no step.
    """
    return _status_changes(raw_orders).drop("late_version")


def impossible_moves(raw_orders: DataFrame) -> DataFrame:
    """Steps that no order can take, such as from delivered back to pending.

    Steps without a known status are passed over. ``late_version`` tells an old version
    that landed late (true) from a fault in the shop (false); it is NULL where a
    version has no update time.
    """
    known = _status_changes(raw_orders).where(F.col("status").isin(*POSSIBLE_MOVES))
    moves = known.withColumn("from_status", F.lag("status").over(Window.partitionBy("order_id").orderBy("step")))
    possible = F.create_map(*(x for status, then in POSSIBLE_MOVES.items()
                              for x in (F.lit(status), F.array(*map(F.lit, then)).cast("array<string>"))))
    return moves.where((F.col("from_status") != F.col("status"))
                       & ~F.array_contains(possible[F.col("from_status")], F.col("status"))).select(
        "order_id", "step", "from_status", F.col("status").alias("to_status"), "effective_at", "late_version")


def fulfilment_times(steps: DataFrame, fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per seller and category: delivered orders and mean hours from the first
    'pending' step to the first 'delivered' step after it."""
    pending = steps.where("status = 'pending'").groupBy("order_id").agg(F.min("effective_at").alias("pending_at"))
    delivered = (steps.where("status = 'delivered'").join(pending, "order_id").where("effective_at > pending_at")
                 .groupBy("order_id", "pending_at").agg(F.min("effective_at").alias("delivered_at")))
    sold = (fact.select("order_id", F.col("seller_key").alias("seller_id"), F.col("product_key").alias("product_id"))
            .join(products.select("product_id", "category_id"), "product_id", "left")
            .select("order_id", "seller_id", "category_id").distinct())
    seconds = F.timestamp_diff("SECOND", F.col("pending_at"), F.col("delivered_at"))
    return sold.join(delivered, "order_id").groupBy("seller_id", "category_id").agg(
        F.count("*").alias("orders"), (F.sum(seconds) / F.count("*") / 3600.0).alias("mean_hours"))


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every status an order went through and the load that brought it.

    The mean times from pending to delivered per seller and category are stored
    beside it as the table ``fulfilment_times``.
    """
    store = WarehouseStore(spark, fresh_dir(spark, "history"))
    store.write_table("order_status_history", status_steps(landing_table(spark, folder, "orders")))
    steps = store.table("order_status_history")
    store.write_table("fulfilment_times", fulfilment_times(
        steps, warehouse.fact_orders(spark, folder), landing_table(spark, folder, "products")))
    return steps


def status_path_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose status moved in an impossible way."""
    return impossible_moves(landing_table(spark, folder, "orders"))


STATUS_PATH_BREACHES_SQL = """
WITH per_load AS (
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, _loaded_at ORDER BY updated_at DESC NULLS LAST, user_id,
        status NULLS LAST, shipping_fee NULLS LAST, payment_method NULLS LAST, created_at NULLS LAST) = 1
), compared AS (
    SELECT order_id, status, _loaded_at, updated_at < lag(updated_at) OVER loads AS late_version,
           row_number() OVER loads = 1 OR status IS DISTINCT FROM lag(status) OVER loads AS changed
    FROM per_load WINDOW loads AS (PARTITION BY order_id ORDER BY _loaded_at)
), steps AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _loaded_at) AS step FROM compared WHERE changed
), moves AS (
    SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY step) AS before
    FROM steps WHERE status IN ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled', 'returned')
)
SELECT order_id, step, before AS from_status, status AS to_status, _loaded_at AS effective_at, late_version
FROM moves
WHERE before <> status AND (before IN ('cancelled', 'returned') OR status = 'pending'
    OR (status = 'confirmed' AND before <> 'pending') OR (status = 'shipped' AND before = 'delivered')
    OR (status = 'cancelled' AND before IN ('shipped', 'delivered')))
"""


def reloads(raw: DataFrame, table: str) -> DataFrame:
    """Per load of one landing table: its rows and those that repeat others of the day."""
    content = [c for c in raw.columns if c != "_loaded_at"]
    day = F.to_date("_loaded_at")
    distinct = raw.groupBy(day.alias("landing_day"), F.col("_loaded_at").alias("loaded_at"), *content).agg(
        F.count("*").alias("n"))
    earlier = F.row_number().over(Window.partitionBy("landing_day", *content).orderBy("loaded_at")) > 1
    per_load = distinct.withColumn("seen", earlier).groupBy("landing_day", "loaded_at").agg(
        F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("exact_repeats"), F.count_if("seen").alias("later_repeats"),
        (F.count_if((F.col("n") > 1) | F.col("seen")) * 2 > F.count("*")).alias("repeated"))
    any_of_day = F.max("repeated").over(Window.partitionBy("landing_day"))
    return per_load.select(F.lit(table).alias("table"), "landing_day", "loaded_at", "rows", "exact_repeats",
                           "later_repeats", any_of_day.alias("day_repeated"))


def landing_reload_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Loads of orders and lines with the rows that an earlier load of the day, or the load itself, held already."""
    return reloads(landing_table(spark, folder, "orders"), "raw_orders").unionByName(
        reloads(landing_table(spark, folder, "order_items"), "raw_order_items"))


def _reload_sql(table: str, content: str) -> str:
    return f"""
SELECT '{table}' AS "table", landing_day, loaded_at, rows, exact_repeats, later_repeats,
       bool_or(repeated) OVER (PARTITION BY landing_day) AS day_repeated
FROM (
    SELECT landing_day, loaded_at, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS exact_repeats,
           count(*) FILTER (WHERE place > 1) AS later_repeats,
           2 * count(*) FILTER (WHERE n > 1 OR place > 1) > count(*) AS repeated
    FROM (
        SELECT CAST(_loaded_at AS DATE) AS landing_day, _loaded_at AS loaded_at, count(*) AS n,
               row_number() OVER (PARTITION BY CAST(_loaded_at AS DATE), {content} ORDER BY _loaded_at) AS place
        FROM {table} GROUP BY _loaded_at, {content}
    ) AS versions GROUP BY landing_day, loaded_at
) AS loads
"""


LANDING_RELOADS_SQL = (
    _reload_sql("raw_orders", "order_id, user_id, status, shipping_fee, payment_method, created_at, updated_at")
    + "UNION ALL" + _reload_sql("raw_order_items", "item_id, order_id, product_id, quantity, unit_price"))


def differences(source: DataFrame, staged: DataFrame, key: str, table: str, valid: Column) -> DataFrame:
    """Rows that the source and the staged table do not share, with the columns that differ."""
    columns = [c for c in source.columns if c != key]
    left = source.select(F.col(key).alias("id"), F.struct(*columns).alias("now"), F.coalesce(valid, F.lit(False)).alias("valid"))
    right = staged.select(F.col(key).alias("staged_id"), F.struct(*columns).alias("then"))
    changed = F.filter(F.array(*(F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"then.{c}")), c) for c in columns)),
                       lambda c: c.isNotNull())
    both = left.join(right, F.col("id") == F.col("staged_id"), "full")
    difference = (F.when(F.col("id").isNull(), "gone").when(F.col("staged_id").isNotNull(), "changed")
                  .when(F.col("valid"), "missing").otherwise("invalid"))
    return (both.select(F.lit(table).alias("table"), F.coalesce("id", "staged_id").alias("id"), difference.alias("difference"),
                        F.when(difference == "changed", changed).otherwise(F.array().cast("array<string>"))
                        .alias("changed_columns"))
            .where("difference <> 'changed' or size(changed_columns) > 0"))


def warehouse_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and lines that staging lacks, holds in another state, or kept after deletion."""
    items_valid = F.col("order_id").isNotNull() & (F.col("quantity") > 0) & (F.col("unit_price") > 0)
    return differences(source_table(spark, folder, "orders"), warehouse.stg_orders(spark, folder), "order_id", "orders",
                       F.col("user_id").isNotNull()).unionByName(
        differences(source_table(spark, folder, "order_items"), warehouse.stg_order_items(spark, folder), "item_id",
                    "order_items", items_valid))


def first_load_after(raw_orders: DataFrame) -> DataFrame:
    """(order_date, first_load_date): per day of creation, the first later day with a load.

    Two passes over dates only; their number is that of the days, not of the orders.
    """
    created = raw_orders.where(F.col("created_at").isNotNull()).select(F.to_date("created_at").alias("date")).distinct()
    loaded = raw_orders.select(F.to_date("_loaded_at").alias("date")).distinct()
    days = created.withColumn("load", F.lit(None).cast("date")).unionByName(loaded.withColumn("load", F.col("date")))
    numbered = days.withColumn("day", F.datediff("date", F.lit("1970-01-01").cast("date")))
    later = Window.orderBy("day").rangeBetween(1, Window.unboundedFollowing)
    return numbered.withColumn("first_load_date", F.min("load").over(later)).where("load is null").select(
        F.col("date").alias("order_date"), "first_load_date")


def _revenue(orders: DataFrame, lines: DataFrame, on: list[str]) -> DataFrame:
    sold = orders.where("status <> 'cancelled' and to_date(created_at) = order_date")
    return (lines.join(sold.select(*on), on).groupBy("order_date")
            .agg(F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(33,2)").alias("revenue")))


def restated_revenue(raw_orders: DataFrame, raw_items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order day: revenue as first reported and as known now.

    Orders and lines are staged per order day from the versions loaded by the
    end of that day's first load date, so each day sees its own past.
    """
    days = first_load_after(raw_orders)
    valid_orders = raw_orders.where(F.col("order_id").isNotNull() & F.col("user_id").isNotNull())
    valid_items = raw_items.where(F.col("item_id").isNotNull() & F.col("order_id").isNotNull()
                                  & (F.col("quantity") > 0) & (F.col("unit_price") > 0))
    by_then = F.to_date("_loaded_at") <= F.col("first_load_date")
    order_days = (valid_orders.where(F.col("created_at").isNotNull())
                  .select("order_id", F.to_date("created_at").alias("order_date")).distinct().join(days, "order_date"))
    orders_then = first_per_key(valid_orders.join(order_days, "order_id").where(by_then), ["order_date", "order_id"], [
        F.col("_loaded_at").desc(), F.col("updated_at").desc_nulls_last(), *asc_nulls_last(ORDER_TIES)])
    item_days = valid_items.select("item_id", "order_id").distinct().join(order_days, "order_id").select(
        "item_id", "order_date", "first_load_date").distinct()
    items_then = first_per_key(valid_items.join(item_days, "item_id").where(by_then), ["order_date", "item_id"], [
        F.col("_loaded_at").desc(), *asc_nulls_last(LINE_TIES)])
    first = _revenue(orders_then, items_then, ["order_date", "order_id"]).withColumnRenamed("revenue", "first")
    fact = marts.fact_orders(staging.stg_order_items(raw_items), staging.stg_orders(raw_orders), products)
    now = (fact.where("status <> 'cancelled'").groupBy(F.to_date("order_created_at").alias("order_date"))
           .agg(F.sum("total_amount").cast("decimal(33,2)").alias("now")))
    zero = F.lit(0).cast("decimal(33,2)")
    joined = days.join(first, "order_date", "left").join(now, "order_date", "left").select(
        "order_date", "first_load_date",
        F.when(F.col("first_load_date").isNotNull(), F.coalesce("first", zero)).alias("first_revenue"),
        F.coalesce("now", zero).alias("current_revenue"))
    return joined.withColumn("change", (F.col("current_revenue") - F.col("first_revenue")).cast("decimal(34,2)"))


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How each order day's revenue changed between its first report and today."""
    return restated_revenue(landing_table(spark, folder, "orders"), landing_table(spark, folder, "order_items"),
                            landing_table(spark, folder, "products"))
