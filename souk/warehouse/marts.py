"""The star schema: four dimensions and the order-line fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.dates import CALENDAR_END, CALENDAR_START, calendar, date_key
from souk.functions.money import line_amount
from souk.operators.joins import lookup

FACT_COLUMNS = ["order_item_key", "item_id", "order_id", "user_key", "product_key", "seller_key",
                "date_key", "quantity", "unit_price", "shipping_fee", "total_amount", "status",
                "payment_method", "order_created_at"]


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Calendar dimension, ``start`` to ``end`` inclusive."""
    return calendar(spark, start, end)


def dim_users(stg_users: DataFrame) -> DataFrame:
    return stg_users.select(F.col("user_id").alias("user_key"), "user_id", "name", "email",
                            "city", "gender", "created_at")


def dim_products(stg_products: DataFrame) -> DataFrame:
    return stg_products.select(F.col("product_id").alias("product_key"), "product_id", "seller_id",
                               "category_id", "category_name", F.col("product_name").alias("name"),
                               "base_price", "is_active")


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Sellers with an id, straight from landing; the e-mail is dropped."""
    return sellers.where(F.col("seller_id").isNotNull()).select(
        F.col("seller_id").alias("seller_key"), "seller_id", "name", "city", "rating", "joined_at")


def fact_orders(stg_order_items: DataFrame, stg_orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per staged line that has a staged order.

    Lines join their order on order_id (both sides large, one shuffle each);
    the product's current seller comes from a lookup in ``products`` (any table
    with product_id and seller_id) that keeps lines of unknown products with a
    NULL seller. Days outside the calendar stay: the
    calendar join would select nothing, so it is left out.
    """
    items = stg_order_items.select("item_id", "order_id", "product_id", "quantity", "unit_price")
    orders = stg_orders.select(F.col("order_id").alias("o_order_id"), "user_id", "status",
                               "shipping_fee", "payment_method", "created_at")
    lines = items.join(orders, items["order_id"] == orders["o_order_id"], "inner")
    lines = lookup(lines, products, "product_id", "product_id",
                   [F.col("seller_id").alias("seller_key")])
    return lines.select(
        F.col("item_id").alias("order_item_key"),
        "item_id",
        "order_id",
        F.col("user_id").alias("user_key"),
        F.col("product_id").alias("product_key"),
        "seller_key",
        date_key(F.col("created_at")).alias("date_key"),
        "quantity",
        "unit_price",
        "shipping_fee",
        line_amount(F.col("quantity"), F.col("unit_price")).alias("total_amount"),
        "status",
        "payment_method",
        F.col("created_at").alias("order_created_at"),
    )
