"""Monthly payout statements of sellers, which later loads never change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.operators.joins import lookup
from souk.sources.tables import landing_table
from souk.warehouse import staging


def with_month(raw: DataFrame) -> DataFrame:
    return raw.withColumn("month", F.trunc(F.to_date("_loaded_at"), "month"))


def until_next(versions: DataFrame, key: str) -> DataFrame:
    """Add ``until``, the month of the key's next version; NULL while there is none."""
    return versions.withColumn("until", F.lead("month").over(Window.partitionBy(key).orderBy("month")))


def statements(raw_orders: DataFrame, raw_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per seller and month: newly delivered amounts, and corrections to earlier months.

    A line is due to its seller while its own version and that of its order, as
    staging shows them at a month's end, say that it is delivered. The two version
    histories meet where their months overlap; the months in which such a span begins or
    ends are those in which the due changes.
    """
    orders = until_next(staging.stg_orders(with_month(raw_orders), ["month"]), "order_id").where("status = 'delivered'").select(
        "order_id", F.col("month").alias("order_month"), F.col("until").alias("order_until"))
    lines = until_next(staging.stg_order_items(with_month(raw_lines), ["month"]), "item_id")
    spans = lines.join(orders, "order_id").select(
        "item_id", "product_id", F.col("line_total").alias("due"),
        F.greatest("month", "order_month").alias("begins"), F.least("until", "order_until").alias("ends")).where(
        "ends is null or begins < ends")
    sold = lookup(spans, products, "product_id", "product_id", ["seller_id"])
    begun = F.struct(F.col("begins").alias("month"), F.col("due").alias("after"), F.lit(None).cast("decimal(23,2)").alias("before"))
    ended = F.struct(F.col("ends").alias("month"), F.lit(None).cast("decimal(23,2)").alias("after"), F.col("due").alias("before"))
    per_line = sold.select("item_id", "seller_id", F.explode(F.array(begun, ended)).alias("e")).where("e.month is not null").groupBy(
        "item_id", "seller_id", "e.month").agg(*(
            F.coalesce(F.sum(f"e.{side}"), F.lit(0)).cast("decimal(33,2)").alias(side) for side in ("after", "before")))
    new = F.col("before") == 0

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0))
    return per_line.where("after <> before").groupBy("seller_id", "month").agg(
        total(F.when(new, F.col("after"))).cast("decimal(33,2)").alias("newly_delivered"),
        total(F.when(~new, F.col("after") - F.col("before"))).cast("decimal(34,2)").alias("corrections"),
        total(F.col("after") - F.col("before")).cast("decimal(35,2)").alias("payout"))


def seller_statements(spark: SparkSession, folder: str) -> DataFrame:
    """What every seller is paid each month, and why."""
    return statements(landing_table(spark, folder, "orders"), landing_table(spark, folder, "order_items"),
                      landing_table(spark, folder, "products"))


SELLER_STATEMENTS_SQL = """
WITH months AS (
    SELECT DISTINCT date_trunc('month', _loaded_at)::DATE AS month
    FROM (SELECT _loaded_at FROM raw_orders UNION ALL SELECT _loaded_at FROM raw_order_items) AS loads
), orders AS (
    SELECT m.month, o.order_id, o.status FROM months AS m JOIN raw_orders AS o ON o._loaded_at < m.month + INTERVAL 1 MONTH
    WHERE o.order_id IS NOT NULL AND o.user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY m.month, o.order_id ORDER BY o._loaded_at DESC, o.updated_at DESC NULLS LAST,
        o.user_id, o.status NULLS LAST, o.shipping_fee NULLS LAST, o.payment_method NULLS LAST, o.created_at NULLS LAST) = 1
), lines AS (
    SELECT m.month, i.* FROM months AS m JOIN raw_order_items AS i ON i._loaded_at < m.month + INTERVAL 1 MONTH
    WHERE i.item_id IS NOT NULL AND i.order_id IS NOT NULL AND i.quantity > 0 AND i.unit_price > 0
    QUALIFY row_number() OVER (PARTITION BY m.month, i.item_id ORDER BY i._loaded_at DESC, i.order_id,
        i.product_id NULLS LAST, i.quantity, i.unit_price) = 1
), dues AS (
    SELECT l.month, l.item_id, p.seller_id, l.quantity * l.unit_price AS due
    FROM lines AS l JOIN orders AS o ON o.month = l.month AND o.order_id = l.order_id AND o.status = 'delivered'
    LEFT JOIN src_products AS p ON p.product_id = l.product_id
), sides AS (
    SELECT month, item_id, seller_id, due AS after, 0 AS before FROM dues
    UNION ALL
    SELECT (SELECT min(m.month) FROM months AS m WHERE m.month > d.month), item_id, seller_id, 0, due FROM dues AS d
), changes AS (
    SELECT month, item_id, seller_id, sum(after) AS after, sum(before) AS before FROM sides
    WHERE month IS NOT NULL GROUP BY ALL HAVING sum(after) <> sum(before)
)
SELECT seller_id, month, CAST(coalesce(sum(after) FILTER (WHERE before = 0), 0) AS DECIMAL(33,2)) AS newly_delivered,
       CAST(coalesce(sum(after - before) FILTER (WHERE before <> 0), 0) AS DECIMAL(34,2)) AS corrections,
       CAST(sum(after - before) AS DECIMAL(35,2)) AS payout
FROM changes GROUP BY seller_id, month
"""
