"""Table schemas and value lists of the marketplace model.

Keys are BIGINT, quantities INT, money DECIMAL, instants TIMESTAMP_NTZ (wall
clock, whole seconds). Landing tables carry the source columns plus
``_loaded_at``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Accepted order statuses, payment methods and genders of the shop database.
ORDER_STATUSES = ["pending", "confirmed", "shipped", "delivered", "cancelled", "returned"]
PAYMENT_METHODS = ["cod", "credit_card", "e_wallet", "bank_transfer"]
GENDERS = ["male", "female", "other"]

LOADED_AT = "_loaded_at"


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


USERS = _schema(
    ("user_id", LongType()), ("name", StringType()), ("email", StringType()),
    ("phone", StringType()), ("city", StringType()), ("gender", StringType()),
    ("created_at", TimestampNTZType()),
)
SELLERS = _schema(
    ("seller_id", LongType()), ("name", StringType()), ("email", StringType()),
    ("city", StringType()), ("rating", DecimalType(3, 1)), ("joined_at", TimestampNTZType()),
)
CATEGORIES = _schema(
    ("category_id", LongType()), ("name", StringType()), ("parent_id", LongType()),
)
PRODUCTS = _schema(
    ("product_id", LongType()), ("seller_id", LongType()), ("category_id", LongType()),
    ("name", StringType()), ("base_price", DecimalType(12, 2)), ("stock", IntegerType()),
    ("created_at", TimestampNTZType()), ("is_active", BooleanType()),
)
ORDERS = _schema(
    ("order_id", LongType()), ("user_id", LongType()), ("status", StringType()),
    ("shipping_fee", DecimalType(10, 2)), ("payment_method", StringType()),
    ("created_at", TimestampNTZType()), ("updated_at", TimestampNTZType()),
)
ORDER_ITEMS = _schema(
    ("item_id", LongType()), ("order_id", LongType()), ("product_id", LongType()),
    ("quantity", IntegerType()), ("unit_price", DecimalType(12, 2)),
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "users": USERS,
    "sellers": SELLERS,
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
}

# The first column of every source table is its key.
KEYS = {name: schema.fieldNames()[0] for name, schema in SOURCE_SCHEMAS.items()}

# Dimension-like tables are replaced on every load; orders and lines append.
LOAD_MODES = {
    "users": "replace",
    "sellers": "replace",
    "categories": "replace",
    "products": "replace",
    "orders": "append",
    "order_items": "append",
}

TABLE_ORDER = ["users", "sellers", "categories", "products", "orders", "order_items"]


def landing_schema(table: str) -> StructType:
    """Source columns of ``table`` followed by the load stamp."""
    return StructType(SOURCE_SCHEMAS[table].fields + [StructField(LOADED_AT, TimestampNTZType(), True)])


# Backfill CSV exports carry users, orders and lines with the source columns.
CSV_SCHEMAS = {"users": USERS, "orders": ORDERS, "order_items": ORDER_ITEMS}
