"""Validation rules applied to the shop tables, as (session, folder) plans,
with reference SQL for DuckDB beside each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.config import fresh_dir
from souk.operators.validation import Validator, orders_rules, validate_all as validate_batch
from souk.schemas import ORDER_STATUSES
from souk.sources.tables import landing_table, source_batch, source_table


def rule_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Users with an id and an e-mail, after not_null(user_id, email, nickname).

    The rows dropped per column are logged as warnings; the column nickname,
    which does not exist, is logged as an error and drops nothing.
    """
    users = source_table(spark, folder, "users")
    path = fresh_dir(spark, "users") + "/clean"
    Validator(users, "users").not_null("user_id", "email", "nickname").write_clean(lambda rows: rows.write.parquet(path))
    return spark.read.schema(users.schema).parquet(path)


USERS_WITH_ID_AND_EMAIL_SQL = """
SELECT * FROM src_users WHERE user_id IS NOT NULL AND email IS NOT NULL
"""


def rule_unique(spark: SparkSession, folder: str) -> DataFrame:
    """unique(order_id) on the orders landing table: the first row per id in
    creation order, then the other columns, NULLs last."""
    return Validator(landing_table(spark, folder, "orders"), "orders").unique("order_id").clean()


FIRST_ROW_PER_ORDER_SQL = """
SELECT order_id, user_id, status, shipping_fee, payment_method, created_at, updated_at, _loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at ASC NULLS LAST,
        order_id ASC NULLS LAST, user_id ASC NULLS LAST, status ASC NULLS LAST, shipping_fee ASC NULLS LAST,
        payment_method ASC NULLS LAST, updated_at ASC NULLS LAST, _loaded_at ASC NULLS LAST) AS rn
    FROM raw_orders) AS t
WHERE rn = 1
"""


def rule_value_in(spark: SparkSession, folder: str) -> DataFrame:
    """value_in(status, the six statuses) on orders; NULL is dropped."""
    return Validator(source_table(spark, folder, "orders"), "orders") \
        .value_in("status", ORDER_STATUSES).clean()


ORDERS_WITH_KNOWN_STATUS_SQL = """
SELECT * FROM src_orders
WHERE status IN ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled', 'returned')
"""


def rule_positive(spark: SparkSession, folder: str) -> DataFrame:
    """positive(base_price) on products; NULL prices stay."""
    return Validator(source_table(spark, folder, "products"), "products").positive("base_price").clean()


PRODUCTS_WITHOUT_BAD_PRICE_SQL = """
SELECT * FROM src_products WHERE base_price IS NULL OR base_price > 0
"""


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows rejected by each rule of the orders rule chain, then rows kept.

    The kept orders are stored beside the report, and rejections are logged.
    """
    path = fresh_dir(spark, "orders") + "/clean"
    checked = orders_rules(source_table(spark, folder, "orders")).write_clean(lambda rows: rows.write.parquet(path))
    rows = [(rule.kind, rule.column, n) for rule, n in checked.rejected] + [("kept", "*", checked.kept)]
    return spark.createDataFrame(rows, "rule string, column string, rejected bigint")


_ORDER_FIRST_FAILURE = """
WITH tagged AS (
    SELECT *, CASE WHEN order_id IS NULL THEN 0 WHEN user_id IS NULL THEN 1 WHEN status IS NULL THEN 2
                   WHEN status NOT IN ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled', 'returned')
                       THEN 3
                   WHEN payment_method IS NULL
                        OR payment_method NOT IN ('cod', 'credit_card', 'e_wallet', 'bank_transfer') THEN 4
              END AS r
    FROM src_orders
), ranked AS (
    SELECT *, CASE WHEN r IS NULL AND row_number() OVER (PARTITION BY order_id, r IS NULL
                   ORDER BY created_at ASC NULLS LAST, order_id ASC NULLS LAST, user_id ASC NULLS LAST,
                   status ASC NULLS LAST, shipping_fee ASC NULLS LAST, payment_method ASC NULLS LAST,
                   updated_at ASC NULLS LAST) > 1 THEN 5 ELSE r END AS failed
    FROM tagged
)
"""

ORDER_RULE_REJECTIONS_SQL = _ORDER_FIRST_FAILURE + """
SELECT rule, "column", rejected FROM (
    SELECT 0 AS pos, 'not_null' AS rule, 'order_id' AS "column", count(*) FILTER (WHERE failed = 0) AS rejected
    FROM ranked
    UNION ALL SELECT 1, 'not_null', 'user_id', count(*) FILTER (WHERE failed = 1) FROM ranked
    UNION ALL SELECT 2, 'not_null', 'status', count(*) FILTER (WHERE failed = 2) FROM ranked
    UNION ALL SELECT 3, 'value_in', 'status', count(*) FILTER (WHERE failed = 3) FROM ranked
    UNION ALL SELECT 4, 'value_in', 'payment_method', count(*) FILTER (WHERE failed = 4) FROM ranked
    UNION ALL SELECT 5, 'unique', 'order_id', count(*) FILTER (WHERE failed = 5) FROM ranked
    UNION ALL SELECT 6, 'kept', '*', count(*) FILTER (WHERE failed IS NULL) FROM ranked
) AS t ORDER BY pos
"""


def validate_all(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and store every source table; kept and rejected rows of each."""
    _, checked = validate_batch(source_batch(spark, folder), fresh_dir(spark, "validated"))
    return spark.createDataFrame([(c.table, c.passed, c.kept, c.total_rejected) for c in checked],
                                 "table string, passed boolean, row_count bigint, rejected_count bigint")


_BATCH_VALIDATION_BODY = """
users AS (
    SELECT CASE WHEN user_id IS NULL OR email IS NULL THEN 1
                WHEN row_number() OVER (PARTITION BY user_id, (user_id IS NULL OR email IS NULL)
                     ORDER BY created_at NULLS LAST, user_id NULLS LAST, name NULLS LAST, email NULLS LAST,
                     phone NULLS LAST, city NULLS LAST, gender NULLS LAST) > 1 THEN 1 ELSE 0 END AS bad
    FROM src_users
), sellers AS (
    SELECT CASE WHEN seller_id IS NULL OR email IS NULL THEN 1
                WHEN row_number() OVER (PARTITION BY seller_id, (seller_id IS NULL OR email IS NULL)
                     ORDER BY seller_id NULLS LAST, name NULLS LAST, email NULLS LAST, city NULLS LAST,
                     rating NULLS LAST, joined_at NULLS LAST) > 1 THEN 1 ELSE 0 END AS bad
    FROM src_sellers
), products AS (
    SELECT CASE WHEN product_id IS NULL OR seller_id IS NULL OR base_price IS NULL OR base_price <= 0 THEN 1
                WHEN row_number() OVER (PARTITION BY product_id,
                     (product_id IS NULL OR seller_id IS NULL OR base_price IS NULL OR base_price <= 0)
                     ORDER BY created_at NULLS LAST, product_id NULLS LAST, seller_id NULLS LAST,
                     category_id NULLS LAST, name NULLS LAST, base_price NULLS LAST, stock NULLS LAST,
                     is_active NULLS LAST) > 1 THEN 1 ELSE 0 END AS bad
    FROM src_products
), orders AS (
    SELECT CASE WHEN failed IS NULL THEN 0 ELSE 1 END AS bad FROM ranked
), order_items AS (
    SELECT CASE WHEN item_id IS NULL OR order_id IS NULL OR product_id IS NULL OR quantity IS NULL
                     OR unit_price IS NULL OR quantity <= 0 OR unit_price <= 0 THEN 1 ELSE 0 END AS bad
    FROM src_order_items
), categories AS (
    SELECT CASE WHEN category_id IS NULL OR name IS NULL THEN 1
                WHEN row_number() OVER (PARTITION BY category_id, (category_id IS NULL OR name IS NULL)
                     ORDER BY category_id NULLS LAST, name NULLS LAST, parent_id NULLS LAST) > 1 THEN 1
                ELSE 0 END AS bad
    FROM src_categories
)
SELECT 'users' AS "table", true AS passed, count(*) FILTER (WHERE bad = 0) AS row_count,
       count(*) FILTER (WHERE bad = 1) AS rejected_count FROM users
UNION ALL SELECT 'sellers', true, count(*) FILTER (WHERE bad = 0), count(*) FILTER (WHERE bad = 1) FROM sellers
UNION ALL SELECT 'categories', true, count(*) FILTER (WHERE bad = 0), count(*) FILTER (WHERE bad = 1)
    FROM categories
UNION ALL SELECT 'products', true, count(*) FILTER (WHERE bad = 0), count(*) FILTER (WHERE bad = 1) FROM products
UNION ALL SELECT 'orders', true, count(*) FILTER (WHERE bad = 0), count(*) FILTER (WHERE bad = 1) FROM orders
UNION ALL SELECT 'order_items', true, count(*) FILTER (WHERE bad = 0), count(*) FILTER (WHERE bad = 1)
    FROM order_items
"""

BATCH_VALIDATION_SQL = _ORDER_FIRST_FAILURE.rstrip() + ",\n" + _BATCH_VALIDATION_BODY.lstrip()
