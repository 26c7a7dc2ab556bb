"""Audit of the shop database's declared rules over its snapshot.

The database declares primary keys, unique e-mails, NOT NULL columns,
foreign keys and CHECK constraints, but old and imported rows break them.
The audit counts breaking rows per rule. Rules on one table that are row
predicates share one aggregate pass; key rules group by the key; foreign
keys are anti joins against the distinct parent keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.schemas import GENDERS, KEYS, ORDER_STATUSES, PAYMENT_METHODS

NOT_NULL = {
    "sellers": ["name", "email"],
    "categories": ["name"],
    "products": ["seller_id", "category_id", "name", "base_price"],
    "users": ["name", "email"],
    "orders": ["user_id", "status"],
    "order_items": ["order_id", "product_id", "quantity", "unit_price"],
}

# (child table, column, parent table, parent column)
FOREIGN_KEYS = [
    ("products", "seller_id", "sellers", "seller_id"),
    ("products", "category_id", "categories", "category_id"),
    ("categories", "parent_id", "categories", "category_id"),
    ("orders", "user_id", "users", "user_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
]


def _check_constraints() -> dict[str, list[tuple[str, Column]]]:
    """CHECK constraints as "row breaks the rule" predicates; NULL passes."""
    return {
        "sellers": [("rating", ~F.col("rating").between(1.0, 5.0))],
        "users": [("gender", ~F.col("gender").isin(*GENDERS))],
        "orders": [("status", ~F.col("status").isin(*ORDER_STATUSES)),
                   ("payment_method", ~F.col("payment_method").isin(*PAYMENT_METHODS))],
        "order_items": [("quantity", ~(F.col("quantity") > 0))],
    }


def _entry(kind: str, table: str, column: str, count: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), F.lit(table).alias("table"), F.lit(column).alias("column"),
                    count.cast("bigint").alias("violations"))


def _row_rules(table: str, df: DataFrame) -> DataFrame | None:
    rules = [("not_null", c, F.col(c).isNull()) for c in NOT_NULL.get(table, [])]
    rules += [("check", c, pred) for c, pred in _check_constraints().get(table, [])]
    if not rules:
        return None
    totals = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(f"r{i}")
                      for i, (_, _, pred) in enumerate(rules)])
    entries = [_entry(kind, table, c, F.col(f"r{i}")) for i, (kind, c, _) in enumerate(rules)]
    return totals.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def _shared_rows(df: DataFrame, column: str, count_nulls: bool) -> DataFrame:
    """Rows whose value is shared with another row (plus NULL rows if asked)."""
    groups = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    shared = F.when(F.col(column).isNull(), F.col("n") if count_nulls else F.lit(0)) \
        .when(F.col("n") > 1, F.col("n")).otherwise(F.lit(0))
    return groups.agg(F.coalesce(F.sum(shared), F.lit(0)).alias("v"))


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared rule: kind, table, column, violations (rows)."""
    parts: list[DataFrame] = []
    for table, df in tables.items():
        key = KEYS[table]
        parts.append(_shared_rows(df.select(key), key, True).select(
            _entry("primary_key", table, key, F.col("v")).alias("e")).select("e.*"))
    for table in ("users", "sellers"):
        emails = tables[table].select("email").where(F.col("email").isNotNull())
        parts.append(_shared_rows(emails, "email", False).select(
            _entry("unique_email", table, "email", F.col("v")).alias("e")).select("e.*"))
    for table, df in tables.items():
        rows = _row_rules(table, df)
        if rows is not None:
            parts.append(rows)
    for child, column, parent, field in FOREIGN_KEYS:
        keys = tables[parent].select(F.col(field).alias("__p")).where(F.col("__p").isNotNull()).distinct()
        per_key = tables[child].where(F.col(column).isNotNull()).groupBy(column).agg(
            F.count(F.lit(1)).alias("__rows"))
        orphans = per_key.join(keys, F.col(column) == F.col("__p"), "left_anti")
        parts.append(orphans.agg(_entry("foreign_key", child, column,
                                        F.coalesce(F.sum("__rows"), F.lit(0))).alias("e")).select("e.*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
