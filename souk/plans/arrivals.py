"""Order lines that land after their order, and what they change in past revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.schemas import LOADED_AT
from souk.sources.tables import landing_table, read_table
from souk.streaming.current_orders import version_rank_key
from souk.warehouse import staging


def late_lines(raw_orders: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Per day on which lines landed: those whose order had landed on an earlier day.

    Orders and lines arrive with their first valid row. Both are valued as staging
    shows them at the end of the line's day: a join of two version histories by key and
    time, made only for the late lines. A past day counts as reported once orders landed
    on a later day before this one.
    """
    orders = raw_orders.where("order_id is not null and user_id is not null").withColumn("landed", F.to_date(LOADED_AT))
    lines = raw_lines.where("item_id is not null and order_id is not null and quantity > 0 and unit_price > 0").withColumn(
        "landed", F.to_date(LOADED_AT))
    arrival = lines.groupBy("item_id").agg(F.min("landed").alias("landed"))
    arrived = staging.stg_order_items(lines.join(arrival, ["item_id", "landed"], "left_semi")).select(
        "item_id", "order_id", "line_total", F.to_date(LOADED_AT).alias("landing_day"))
    first = orders.groupBy("order_id").agg(F.min("landed").alias("order_landed"))
    late = arrived.join(first, "order_id").where("order_landed < landing_day")

    versions = late.join(orders, "order_id").where("landed <= landing_day")
    valued = versions.groupBy("landing_day", "item_id", "order_id", "line_total").agg(
        F.min(F.struct(version_rank_key().alias("key"), "status", F.to_date("created_at").alias("order_day"))).alias("order"))

    # One row per day: a single window partition stays small.
    load_days = orders.select(F.col("landed").alias("landing_day")).distinct().withColumn("load", F.col("landing_day"))
    days = lines.select(F.col("landed").alias("landing_day")).distinct().withColumn("lines", F.lit(True)).join(
        load_days, "landing_day", "full")
    earlier = Window.orderBy("landing_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("last_load", F.max("load").over(earlier)).where("lines").select("landing_day", "last_load")

    restated = F.when((F.col("order.status") != "cancelled") & (F.col("order.order_day") < F.col("last_load")), True)
    return days.join(valued, "landing_day", "left").groupBy("landing_day").agg(
        F.count("item_id").alias("late_lines"), F.count_distinct("order_id").alias("late_orders"),
        F.coalesce(F.sum(F.when(restated, F.col("line_total"))), F.lit(0)).cast("decimal(33,2)").alias("revenue_added"),
        F.count_distinct(F.when(restated, F.col("order.order_day"))).alias("days_changed"))


def late_arriving_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Late lines of every landing day, with those that packing stations add."""
    lines = landing_table(spark, folder, "order_items").unionByName(read_table(spark, folder, "raw_late_items"))
    return late_lines(landing_table(spark, folder, "orders"), lines)


LATE_LINES_SQL = """
WITH lines AS (
    SELECT *, CAST(_loaded_at AS DATE) AS landed
    FROM (SELECT * FROM raw_order_items UNION ALL SELECT * FROM raw_late_items) AS landed_lines
    WHERE item_id IS NOT NULL AND order_id IS NOT NULL AND quantity > 0 AND unit_price > 0
), orders AS (
    SELECT *, CAST(_loaded_at AS DATE) AS landed FROM raw_orders WHERE order_id IS NOT NULL AND user_id IS NOT NULL
), arrived AS (
    SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY landed, _loaded_at DESC,
        order_id, product_id NULLS LAST, quantity, unit_price) = 1
), late AS (
    SELECT a.* FROM arrived AS a
    WHERE a.landed > (SELECT min(o.landed) FROM orders AS o WHERE o.order_id = a.order_id)
), valued AS (
    SELECT l.landed AS day, l.item_id, l.order_id, l.quantity * l.unit_price AS amount, o.status,
           CAST(o.created_at AS DATE) AS order_day
    FROM late AS l JOIN orders AS o ON o.order_id = l.order_id AND o.landed <= l.landed
    QUALIFY row_number() OVER (PARTITION BY l.item_id ORDER BY o._loaded_at DESC, o.updated_at DESC NULLS LAST, o.user_id,
        o.status NULLS LAST, o.shipping_fee NULLS LAST, o.payment_method NULLS LAST, o.created_at NULLS LAST) = 1
), judged AS (
    SELECT *, coalesce(status <> 'cancelled', false) AND EXISTS (
        SELECT 1 FROM orders AS o WHERE o.landed > v.order_day AND o.landed < v.day) AS restated
    FROM valued AS v
)
SELECT d.landed AS landing_day, count(j.item_id) AS late_lines, count(DISTINCT j.order_id) AS late_orders,
       CAST(coalesce(sum(amount) FILTER (WHERE restated), 0) AS DECIMAL(33,2)) AS revenue_added,
       count(DISTINCT order_day) FILTER (WHERE restated) AS days_changed
FROM (SELECT DISTINCT landed FROM lines) AS d LEFT JOIN judged AS j ON j.day = d.landed
GROUP BY d.landed
"""
