"""Staging models over the landing tables.

Filters run before de-duplication, so an invalid newest version leaves the
previous valid one visible. "Latest" means last loaded, not last updated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.money import line_amount
from souk.operators.dedup import first_per_key
from souk.operators.joins import lookup
from souk.operators.ordering import asc_nulls_last

ORDER_COLUMNS = ["order_id", "user_id", "status", "shipping_fee", "payment_method",
                 "created_at", "updated_at", "_loaded_at"]
ITEM_COLUMNS = ["item_id", "order_id", "product_id", "quantity", "unit_price", "line_total", "_loaded_at"]


def stg_orders(raw_orders: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Orders with an id and a user, newest load per order.

    Ties on ``_loaded_at`` go to the greatest ``updated_at``, then the other
    columns ascending, NULLs last. With ``per``, such as a column with the month of
    the load, there is one version for each of its values.
    """
    valid = raw_orders.where(F.col("order_id").isNotNull() & F.col("user_id").isNotNull())
    tiebreak = [F.col("updated_at").desc_nulls_last(),
                *asc_nulls_last(["user_id", "status", "shipping_fee", "payment_method", "created_at"])]
    return first_per_key(valid, ["order_id", *per], [F.col("_loaded_at").desc_nulls_last(), *tiebreak]).select(*ORDER_COLUMNS, *per)


def stg_order_items(raw_order_items: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Valid lines (ids present, quantity and price above 0), newest load per
    line (and value of ``per``), with the exact line total."""
    valid = raw_order_items.where(
        F.col("item_id").isNotNull() & F.col("order_id").isNotNull()
        & (F.col("quantity") > 0) & (F.col("unit_price") > 0))
    latest = first_per_key(valid, ["item_id", *per], [
        F.col("_loaded_at").desc_nulls_last(), *asc_nulls_last(["order_id", "product_id", "quantity", "unit_price"])])
    return latest.withColumn("line_total", line_amount(F.col("quantity"), F.col("unit_price"))) \
        .select(*ITEM_COLUMNS, *per)


def stg_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with an id and their category's name (NULL when unknown)."""
    named = lookup(products.where(F.col("product_id").isNotNull()), categories,
                   "category_id", "category_id", [F.col("name").alias("category_name")])
    return named.select("product_id", "seller_id", "category_id", "category_name",
                        F.col("name").alias("product_name"), "base_price", "is_active")


def stg_users(users: DataFrame) -> DataFrame:
    """Users with an id and an e-mail; nothing is de-duplicated or trimmed."""
    return users.where(F.col("user_id").isNotNull() & F.col("email").isNotNull()).select(
        "user_id", "name", "email", "phone", "city", "gender", "created_at")
