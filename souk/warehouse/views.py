"""Staging models as Spark SQL text, for publishing as views.

A published view must reflect its landing tables at read time, so it is
stored as SQL text that Spark re-analyzes on every read. The text computes
exactly what the DataFrame functions in ``staging`` compute; tests hold the
two to the same rows. ``{name}`` placeholders are the landing relations.
"""

from __future__ import annotations

# Per model that keeps the latest version: its landing table, its key and the rows that count.
VERSIONED = {
    "stg_orders": ("orders", "order_id", "order_id IS NOT NULL AND user_id IS NOT NULL"),
    "stg_order_items": ("order_items", "item_id",
                        "item_id IS NOT NULL AND order_id IS NOT NULL AND quantity > 0 AND unit_price > 0"),
}

STAGING_VIEW_SQL = {
    "stg_orders": f"""
SELECT order_id, user_id, status, shipping_fee, payment_method, created_at, updated_at, _loaded_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY _loaded_at DESC, updated_at DESC NULLS LAST, user_id ASC NULLS LAST, status ASC NULLS LAST,
                 shipping_fee ASC NULLS LAST, payment_method ASC NULLS LAST, created_at ASC NULLS LAST) AS __rn
    FROM {{orders}}
    WHERE {VERSIONED["stg_orders"][2]}
) AS versions
WHERE __rn = 1
""",
    "stg_order_items": f"""
SELECT item_id, order_id, product_id, quantity, unit_price, quantity * unit_price AS line_total, _loaded_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY item_id
        ORDER BY _loaded_at DESC, order_id ASC NULLS LAST, product_id ASC NULLS LAST, quantity ASC NULLS LAST,
                 unit_price ASC NULLS LAST) AS __rn
    FROM {{order_items}}
    WHERE {VERSIONED["stg_order_items"][2]}
) AS versions
WHERE __rn = 1
""",
    "stg_products": """
SELECT p.product_id, p.seller_id, p.category_id, c.name AS category_name, p.name AS product_name,
       p.base_price, p.is_active
FROM {products} AS p
LEFT JOIN {categories} AS c ON p.category_id = c.category_id
WHERE p.product_id IS NOT NULL
""",
    "stg_users": """
SELECT user_id, name, email, phone, city, gender, created_at
FROM {users}
WHERE user_id IS NOT NULL AND email IS NOT NULL
""",
}


def staging_view_sql(name: str, relations: dict[str, str]) -> str:
    """The view text of staging model ``name`` over the given landing relations."""
    return STAGING_VIEW_SQL[name].format(**relations).strip()
