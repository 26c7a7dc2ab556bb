"""Data tests, health checks and the source audit as (session, folder) plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.plans import warehouse
from souk.quality import checks
from souk.quality.audit import constraint_audit
from souk.quality.warehouse_tests import WAREHOUSE_TESTS
from souk.schemas import ORDER_STATUSES
from souk.sources.tables import source_batch
from souk.warehouse.reference_sql import reference_sql

MODEL_NAMES = ["stg_orders", "stg_order_items", "stg_products", "stg_users", "dim_date", "dim_users",
               "dim_products", "dim_sellers", "fact_orders"]


def warehouse_models(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Staging and mart models built lazily from the folder's tables."""
    return {name: getattr(warehouse, name)(spark, folder) for name in MODEL_NAMES}


def models_cte(*models: str) -> str:
    """A WITH clause defining the named models by their reference SQL."""
    return "WITH " + ",\n".join(f"{m} AS (\n{reference_sql(m)}\n)" for m in models) + "\n"


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return checks.not_null_counts(warehouse.stg_orders(spark, folder), ["order_id", "user_id", "status"])


NULLS_IN_STAGED_ORDERS_SQL = models_cte("stg_orders") + """
SELECT 'order_id' AS "column", count(*) FILTER (WHERE order_id IS NULL) AS failures,
       count(*) FILTER (WHERE order_id IS NULL) = 0 AS passed FROM stg_orders
UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL),
       count(*) FILTER (WHERE user_id IS NULL) = 0 FROM stg_orders
UNION ALL SELECT 'status', count(*) FILTER (WHERE status IS NULL),
       count(*) FILTER (WHERE status IS NULL) = 0 FROM stg_orders
"""


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return checks.unique_counts(warehouse.stg_users(spark, folder), ["user_id", "email"])


DUPLICATED_USER_VALUES_SQL = models_cte("stg_users") + """
, d AS (
    SELECT 'user_id' AS "column", count(*) AS failures FROM (
        SELECT user_id FROM stg_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1) AS t
    UNION ALL
    SELECT 'email', count(*) FROM (
        SELECT email FROM stg_users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1) AS t
)
SELECT "column", failures, failures = 0 AS passed FROM d
"""


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return checks.rejected_values(warehouse.stg_orders(spark, folder), "status", ORDER_STATUSES)


UNACCEPTED_STATUSES_SQL = models_cte("stg_orders") + """
SELECT status AS value, count(*) AS n FROM stg_orders
WHERE status IS NOT NULL
  AND status NOT IN ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled', 'returned')
GROUP BY status
"""


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    models = warehouse_models(spark, folder)
    return checks.relationship_counts(models["fact_orders"], [
        ("user_key", models["dim_users"], "user_key"),
        ("product_key", models["dim_products"], "product_key"),
        ("date_key", models["dim_date"], "date_key"),
    ])


_ORPHANS = """
SELECT '{col}' AS "column", count(*) AS failures, count(*) = 0 AS passed FROM fact_orders AS f
WHERE f.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dim} AS d WHERE d.{col} = f.{col})
"""

FACT_ORPHAN_KEYS_SQL = models_cte("fact_orders", "dim_users", "dim_products", "dim_date") + "\nUNION ALL\n".join(
    _ORPHANS.format(col=c, dim=d) for c, d in
    [("user_key", "dim_users"), ("product_key", "dim_products"), ("date_key", "dim_date")])


def check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """All 32 declared data tests with their failure counts."""
    return checks.run_tests(warehouse_models(spark, folder), WAREHOUSE_TESTS)


def _suite_sql() -> str:
    parts = []
    for model, columns in WAREHOUSE_TESTS.not_null:
        for c in columns:
            parts.append(f"SELECT 'not_null' AS kind, '{model}' AS model, '{c}' AS \"column\", "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {model}")
    for model, columns in WAREHOUSE_TESTS.unique:
        for c in columns:
            parts.append(f"SELECT 'unique', '{model}', '{c}', count(*) FROM (SELECT {c} FROM {model} "
                         f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1) AS t")
    for model, c, values in WAREHOUSE_TESTS.accepted_values:
        listed = ", ".join(f"'{v}'" for v in values)
        parts.append(f"SELECT 'accepted_values', '{model}', '{c}', count(DISTINCT {c}) FROM {model} "
                     f"WHERE {c} IS NOT NULL AND {c} NOT IN ({listed})")
    for model, c, parent, field in WAREHOUSE_TESTS.relationships:
        parts.append(f"SELECT 'relationships', '{model}', '{c}', count(*) FROM {model} AS f "
                     f"WHERE f.{c} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM {parent} AS p WHERE p.{field} = f.{c})")
    body = "\nUNION ALL\n".join(parts)
    return (models_cte(*MODEL_NAMES) + f", t AS (\n{body}\n)\n"
            "SELECT kind, model, \"column\", failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status "
            "FROM t")


DECLARED_TEST_FAILURES_SQL = _suite_sql()


def check_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    models = warehouse_models(spark, folder)
    return checks.row_counts({name: models[name] for name in
                              ["dim_users", "dim_products", "dim_sellers", "dim_date", "fact_orders"]})


MART_ROW_COUNTS_SQL = models_cte(*MODEL_NAMES) + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", count(*) AS rows, count(*) = 0 AS empty FROM {t}"
    for t in ["dim_users", "dim_products", "dim_sellers", "dim_date", "fact_orders"])


def check_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    return checks.null_keys(warehouse.fact_orders(spark, folder))


FACT_NULL_KEYS_SQL = models_cte(*MODEL_NAMES) + """
SELECT count(*) FILTER (WHERE user_key IS NULL) AS null_user_key,
       count(*) FILTER (WHERE product_key IS NULL) AS null_product_key,
       count(*) FILTER (WHERE date_key IS NULL) AS null_date_key,
       count(*) FILTER (WHERE user_key IS NULL OR product_key IS NULL OR date_key IS NULL) = 0 AS passed
FROM fact_orders
"""


def revenue_anomaly(spark: SparkSession, folder: str, as_of: str = "2027-01-01") -> DataFrame:
    return checks.revenue_anomaly(warehouse.fact_orders(spark, folder), warehouse.dim_date(spark), as_of)


LATEST_DAY_REVENUE_DEVIATION_SQL = models_cte(*MODEL_NAMES) + """
, daily AS (
    SELECT d.full_date, sum(f.total_amount) AS revenue
    FROM fact_orders AS f JOIN dim_date AS d ON f.date_key = d.date_key
    WHERE f.status = 'delivered' AND d.full_date >= DATE '2027-01-01' - INTERVAL 8 DAY
    GROUP BY d.full_date
), s AS (
    SELECT count(*) AS days, max(full_date) AS latest_day, arg_max(revenue, full_date) AS latest_revenue,
           CAST(sum(revenue) AS DOUBLE) / count(revenue) AS mean_revenue
    FROM daily
), d AS (
    SELECT *, days > 0 AND coalesce(mean_revenue > 0, false) AS usable,
           abs(CAST(latest_revenue AS DOUBLE) - mean_revenue) / NULLIF(mean_revenue, 0) AS dev
    FROM s
)
SELECT DATE '2027-01-01' AS as_of, days,
       CASE WHEN usable THEN latest_day END AS latest_day,
       CASE WHEN usable THEN latest_revenue END AS latest_revenue,
       CASE WHEN usable THEN mean_revenue END AS mean_revenue,
       CASE WHEN usable THEN dev END AS deviation,
       CASE WHEN NOT usable THEN 'skipped' WHEN dev > 0.8 THEN 'alert' ELSE 'ok' END AS status
FROM d
"""


def source_constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    return constraint_audit(source_batch(spark, folder))


def _audit_sql() -> str:
    from souk.quality.audit import FOREIGN_KEYS, NOT_NULL
    from souk.schemas import GENDERS, KEYS, PAYMENT_METHODS

    def listed(values):
        return ", ".join(f"'{v}'" for v in values)

    parts = []
    for table, key in KEYS.items():
        parts.append(f"SELECT 'primary_key' AS kind, '{table}' AS \"table\", '{key}' AS \"column\", "
                     f"coalesce(sum(CASE WHEN {key} IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS violations "
                     f"FROM (SELECT {key}, count(*) AS n FROM src_{table} GROUP BY {key}) AS g")
    for table in ("users", "sellers"):
        parts.append(f"SELECT 'unique_email', '{table}', 'email', coalesce(sum(n), 0) FROM "
                     f"(SELECT email, count(*) AS n FROM src_{table} WHERE email IS NOT NULL GROUP BY email "
                     f"HAVING count(*) > 1) AS g")
    for table, columns in NOT_NULL.items():
        for c in columns:
            parts.append(f"SELECT 'not_null', '{table}', '{c}', count(*) FILTER (WHERE {c} IS NULL) "
                         f"FROM src_{table}")
    checks_sql = [("sellers", "rating", "rating < 1.0 OR rating > 5.0"),
                  ("users", "gender", f"gender NOT IN ({listed(GENDERS)})"),
                  ("orders", "status", f"status NOT IN ({listed(ORDER_STATUSES)})"),
                  ("orders", "payment_method", f"payment_method NOT IN ({listed(PAYMENT_METHODS)})"),
                  ("order_items", "quantity", "quantity <= 0")]
    for table, c, pred in checks_sql:
        parts.append(f"SELECT 'check', '{table}', '{c}', count(*) FILTER (WHERE {pred}) FROM src_{table}")
    for child, c, parent, field in FOREIGN_KEYS:
        parts.append(f"SELECT 'foreign_key', '{child}', '{c}', count(*) FROM src_{child} AS ch "
                     f"WHERE ch.{c} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM src_{parent} AS p WHERE p.{field} = ch.{c})")
    return "\nUNION ALL\n".join(parts)


SOURCE_RULE_BREACHES_SQL = _audit_sql()
