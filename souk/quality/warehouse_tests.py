"""The 32 data tests declared on the warehouse models."""

from __future__ import annotations

from souk.quality.checks import DeclaredTests
from souk.schemas import ORDER_STATUSES

WAREHOUSE_TESTS = DeclaredTests(
    not_null=(
        ("stg_orders", ("order_id", "user_id", "status")),
        ("stg_order_items", ("item_id", "order_id", "quantity", "unit_price")),
        ("stg_users", ("user_id", "email")),
        ("stg_products", ("product_id",)),
        ("dim_users", ("user_key",)),
        ("dim_products", ("product_key",)),
        ("dim_sellers", ("seller_key",)),
        ("dim_date", ("date_key",)),
        ("fact_orders", ("order_item_key", "user_key", "product_key", "date_key")),
    ),
    unique=(
        ("stg_orders", ("order_id",)),
        ("stg_order_items", ("item_id",)),
        ("stg_users", ("user_id", "email")),
        ("stg_products", ("product_id",)),
        ("dim_users", ("user_key",)),
        ("dim_products", ("product_key",)),
        ("dim_sellers", ("seller_key",)),
        ("dim_date", ("date_key",)),
        ("fact_orders", ("order_item_key",)),
    ),
    accepted_values=(("stg_orders", "status", tuple(ORDER_STATUSES)),),
    relationships=(
        ("fact_orders", "user_key", "dim_users", "user_key"),
        ("fact_orders", "product_key", "dim_products", "product_key"),
        ("fact_orders", "date_key", "dim_date", "date_key"),
    ),
)
