"""Relational building blocks over the shop tables: joins, aggregates,
windows, sorts and top-k, each as a (session, folder) plan.

Each plan has a reference query in SQL beside it (``*_SQL``), written for
DuckDB over views named like the tables, as an independent check of results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.dates import date_key, day_of
from souk.functions.money import line_amount, mean_of
from souk.operators.dedup import latest_per_key
from souk.operators.joins import anti_join, lookup, semi_join
from souk.operators.ordering import asc_nulls_last
from souk.operators.windows import mean_over_all, ordered_rank, rolling_mean, sequence_in_group
from souk.sources.tables import landing_table, source_table
from souk.warehouse.marts import dim_date

# --- joins -------------------------------------------------------------------


def join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with their order; both sides are large, so each shuffles once on
    order_id. Lines without a matching order drop out."""
    items = source_table(spark, folder, "order_items")
    orders = source_table(spark, folder, "orders").select(
        F.col("order_id").alias("o_id"), "user_id", "status", "created_at")
    joined = items.join(orders, items["order_id"] == orders["o_id"], "inner")
    return joined.select("item_id", "order_id", "user_id", "status", "created_at", "quantity", "unit_price")


LINES_WITH_THEIR_ORDER_SQL = """
SELECT i.item_id, i.order_id, o.user_id, o.status, o.created_at, i.quantity, i.unit_price
FROM src_order_items AS i JOIN src_orders AS o ON i.order_id = o.order_id
"""


def join_left_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every line once, with its product's seller, category and list price
    (NULL for unknown or missing products)."""
    items = source_table(spark, folder, "order_items").select("item_id", "product_id")
    products = source_table(spark, folder, "products")
    return lookup(items, products, "product_id", "product_id", ["seller_id", "category_id", "base_price"])


LINES_WITH_PRODUCT_ATTRIBUTES_SQL = """
SELECT i.item_id, i.product_id, p.seller_id, p.category_id, p.base_price
FROM src_order_items AS i LEFT JOIN src_products AS p ON i.product_id = p.product_id
"""


def join_star(spark: SparkSession, folder: str) -> DataFrame:
    """Lines joined to their product, and the product to its seller.

    The seller is attached to the product table first (products x sellers,
    both dimension-sized), so the lines are joined once.
    """
    items = source_table(spark, folder, "order_items").select("item_id", "product_id", "quantity", "unit_price")
    products = source_table(spark, folder, "products").select(
        F.col("product_id").alias("p_id"), "seller_id", "category_id")
    sellers = source_table(spark, folder, "sellers").select(
        F.col("seller_id").alias("s_id"), F.col("name").alias("seller_name"))
    owned = products.join(sellers, products["seller_id"] == sellers["s_id"], "inner")
    joined = items.join(owned, items["product_id"] == owned["p_id"], "inner")
    return joined.select("item_id", "product_id", "seller_id", "seller_name", "category_id",
                         "quantity", "unit_price")


LINES_WITH_PRODUCT_AND_SELLER_SQL = """
SELECT i.item_id, i.product_id, p.seller_id, s.name AS seller_name, p.category_id, i.quantity, i.unit_price
FROM src_order_items AS i
JOIN src_products AS p ON i.product_id = p.product_id
JOIN src_sellers AS s ON p.seller_id = s.seller_id
"""


def join_computed_key(spark: SparkSession, folder: str) -> DataFrame:
    """Orders left-joined to the calendar on the yyyyMMdd key of created_at."""
    orders = source_table(spark, folder, "orders").select(
        "order_id", date_key(F.col("created_at")).alias("date_key"))
    days = F.broadcast(dim_date(spark).select(F.col("date_key").alias("d_key"), "full_date", "year",
                                              "week_of_year"))
    joined = orders.join(days, orders["date_key"] == days["d_key"], "left")
    return joined.select("order_id", "date_key", "full_date", "year", "week_of_year")


ORDERS_ON_THE_CALENDAR_SQL = """
WITH calendar AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
           CAST(year(d) AS INTEGER) AS year, CAST(weekofyear(d) AS INTEGER) AS week_of_year
    FROM generate_series(DATE '2023-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS t(d)
), keyed AS (
    SELECT order_id, CAST(strftime(created_at, '%Y%m%d') AS INTEGER) AS date_key FROM src_orders
)
SELECT k.order_id, k.date_key, c.full_date, c.year, c.week_of_year
FROM keyed AS k LEFT JOIN calendar AS c ON k.date_key = c.date_key
"""


def join_semi(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of returned orders, each once, with only the line's columns."""
    items = source_table(spark, folder, "order_items")
    returned = source_table(spark, folder, "orders").where(F.col("status") == "returned")
    return semi_join(items, returned, "order_id", "order_id")


LINES_OF_RETURNED_ORDERS_SQL = """
SELECT i.* FROM src_order_items AS i
WHERE i.order_id IN (SELECT order_id FROM src_orders WHERE status = 'returned')
"""


def join_anti(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose non-NULL order_id names no order."""
    return anti_join(source_table(spark, folder, "order_items"), source_table(spark, folder, "orders"),
                     "order_id", "order_id")


ORPHAN_LINES_SQL = """
SELECT i.* FROM src_order_items AS i
WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_orders AS o WHERE o.order_id = i.order_id)
"""

# --- aggregates ----------------------------------------------------------------


def agg_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Exact units and amounts per product (NULL product is one group)."""
    items = source_table(spark, folder, "order_items")
    return items.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).alias("amount"))


UNITS_AND_AMOUNT_PER_PRODUCT_SQL = """
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units,
       sum(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS amount
FROM src_order_items GROUP BY product_id
"""


def agg_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean unit price per product from the exact sum, each line weighing one."""
    items = source_table(spark, folder, "order_items")
    return items.groupBy("product_id").agg(
        F.count("unit_price").alias("lines"), mean_of("unit_price").alias("avg_unit_price"))


MEAN_UNIT_PRICE_PER_PRODUCT_SQL = """
SELECT product_id, count(unit_price) AS lines,
       CAST(sum(unit_price) AS DOUBLE) / NULLIF(count(unit_price), 0) AS avg_unit_price
FROM src_order_items GROUP BY product_id
"""


def agg_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct orders and lines per product."""
    items = source_table(spark, folder, "order_items")
    return items.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"))


DISTINCT_ORDERS_PER_PRODUCT_SQL = """
SELECT product_id, count(DISTINCT order_id) AS orders, count(*) AS lines
FROM src_order_items GROUP BY product_id
"""


def agg_count_if(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, returned and cancelled orders per user."""
    orders = source_table(spark, folder, "orders")
    return orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status") == "returned").alias("returned"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled"))


RETURNS_AND_CANCELLATIONS_PER_USER_SQL = """
SELECT user_id, count(*) AS orders,
       count(*) FILTER (WHERE status = 'returned') AS returned,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled
FROM src_orders GROUP BY user_id
"""


def agg_global(spark: SparkSession, folder: str) -> DataFrame:
    """One row over all orders: rows and NULL counts (0 on an empty table)."""
    orders = source_table(spark, folder, "orders")
    return orders.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_id"),
        F.count_if(F.col("status").isNull()).alias("null_status"),
        F.count_if(F.col("payment_method").isNull()).alias("null_payment_method"))


ORDER_NULL_COUNTS_SQL = """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
       count(*) FILTER (WHERE status IS NULL) AS null_status,
       count(*) FILTER (WHERE payment_method IS NULL) AS null_payment_method
FROM src_orders
"""


def agg_having(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail addresses (compared exactly) used by more than one user row."""
    users = source_table(spark, folder, "users").where(F.col("email").isNotNull())
    return users.groupBy("email").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


SHARED_EMAILS_SQL = """
SELECT email, count(*) AS n FROM src_users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
"""

# --- windows -------------------------------------------------------------------


def latest_per_key_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Newest loaded version of every line of the landing table, unfiltered."""
    raw = landing_table(spark, folder, "order_items")
    return latest_per_key(raw, "item_id", "_loaded_at",
                          asc_nulls_last(["order_id", "product_id", "quantity", "unit_price"]))


NEWEST_LINE_VERSIONS_SQL = """
SELECT item_id, order_id, product_id, quantity, unit_price, _loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY _loaded_at DESC, order_id ASC NULLS LAST,
        product_id ASC NULLS LAST, quantity ASC NULLS LAST, unit_price ASC NULLS LAST) AS rn
    FROM raw_order_items) AS t
WHERE rn = 1
"""


def item_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Position of each line within its order by item_id (NULL order is a group)."""
    items = source_table(spark, folder, "order_items").select("item_id", "order_id")
    return sequence_in_group(items, "order_id", "item_id", "item_seq")


LINE_POSITIONS_SQL = """
SELECT item_id, order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY item_id) AS INTEGER) AS item_seq
FROM src_order_items
"""


def _product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Exact revenue per product that has lines, with its category.

    Lines are aggregated per product first (a partial aggregate in every map
    task, so the best seller's many lines collapse early); the product join
    then sees one row per product.
    """
    items = source_table(spark, folder, "order_items").where(F.col("product_id").isNotNull())
    revenue = items.groupBy("product_id").agg(
        F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).alias("revenue"))
    products = source_table(spark, folder, "products").select(F.col("product_id").alias("p_id"), "category_id")
    joined = revenue.join(products, revenue["product_id"] == products["p_id"], "inner")
    return joined.select("product_id", "category_id", "revenue")


def rank_in_group(spark: SparkSession, folder: str) -> DataFrame:
    """Rank with gaps of product revenue within the category, NULL last."""
    return ordered_rank(_product_revenue(spark, folder), ["category_id"], "revenue", rank_col="rank")


PRODUCT_REVENUE_SQL = """
WITH revenue AS (
    SELECT p.product_id, p.category_id, sum(CAST(i.quantity AS DECIMAL(10,0)) * i.unit_price) AS revenue
    FROM src_order_items AS i JOIN src_products AS p ON i.product_id = p.product_id
    GROUP BY p.product_id, p.category_id
)
"""

PRODUCT_RANK_IN_CATEGORY_SQL = PRODUCT_REVENUE_SQL + """
SELECT product_id, category_id, revenue,
       CAST(rank() OVER (PARTITION BY category_id ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank
FROM revenue
"""


def running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative revenue within the category, best product first."""
    ranked = ordered_rank(_product_revenue(spark, folder), ["category_id"], "revenue", rank_col="__rank",
                          cumsum_col="cumulative", tiebreak=[F.col("product_id").asc()])
    return ranked.select("product_id", "category_id", "revenue", "cumulative")


CUMULATIVE_PRODUCT_REVENUE_SQL = PRODUCT_REVENUE_SQL + """
SELECT product_id, category_id, revenue,
       CAST(sum(revenue) OVER (PARTITION BY category_id ORDER BY revenue DESC NULLS LAST, product_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative
FROM revenue
"""


def percent_rank_global(spark: SparkSession, folder: str) -> DataFrame:
    """Percentile of every seller by revenue over all sellers, best first.

    Revenue is summed per product, then per seller, so the join to products
    carries one row per product; the ranking over all sellers is spread over
    magnitude buckets instead of one task.
    """
    items = source_table(spark, folder, "order_items").where(F.col("product_id").isNotNull())
    per_product = items.groupBy("product_id").agg(
        F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).alias("amount"))
    products = source_table(spark, folder, "products").where(F.col("seller_id").isNotNull()).select(
        F.col("product_id").alias("p_id"), "seller_id")
    per_seller = per_product.join(products, per_product["product_id"] == products["p_id"], "inner") \
        .groupBy("seller_id").agg(F.sum("amount").cast("decimal(33,2)").alias("revenue"))
    ranked = ordered_rank(per_seller, [], "revenue", rank_col="__rank", percent_col="pct")
    return ranked.select("seller_id", "revenue", "pct")


SELLER_REVENUE_PERCENTILE_SQL = """
WITH revenue AS (
    SELECT p.seller_id, sum(CAST(i.quantity AS DECIMAL(10,0)) * i.unit_price) AS revenue
    FROM src_order_items AS i JOIN src_products AS p ON i.product_id = p.product_id
    WHERE p.seller_id IS NOT NULL
    GROUP BY p.seller_id
)
SELECT seller_id, revenue, percent_rank() OVER (ORDER BY revenue DESC NULLS LAST) AS pct FROM revenue
"""


def rolling_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily revenue over this row and up to 6 earlier sales days, per
    category; rows count, days without sales are skipped."""
    items = source_table(spark, folder, "order_items").select("order_id", "product_id", "quantity", "unit_price")
    orders = source_table(spark, folder, "orders").where(F.col("created_at").isNotNull()).select(
        F.col("order_id").alias("o_id"), day_of(F.col("created_at")).alias("day"))
    products = source_table(spark, folder, "products").where(F.col("category_id").isNotNull()).select(
        F.col("product_id").alias("p_id"), "category_id")
    lines = items.join(orders, items["order_id"] == orders["o_id"], "inner") \
        .join(products, F.col("product_id") == F.col("p_id"), "inner")
    daily = lines.groupBy("category_id", "day").agg(
        F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).alias("revenue"))
    return rolling_mean(daily, ["category_id"], [F.col("day").asc()], "revenue", 6, "rolling_avg")


CATEGORY_ROLLING_REVENUE_SQL = """
WITH daily AS (
    SELECT p.category_id, CAST(o.created_at AS DATE) AS day,
           sum(CAST(i.quantity AS DECIMAL(10,0)) * i.unit_price) AS revenue
    FROM src_order_items AS i
    JOIN src_orders AS o ON i.order_id = o.order_id
    JOIN src_products AS p ON i.product_id = p.product_id
    WHERE o.created_at IS NOT NULL AND p.category_id IS NOT NULL
    GROUP BY ALL
)
SELECT category_id, day, revenue,
       CAST(sum(revenue) OVER w AS DOUBLE) / count(revenue) OVER w AS rolling_avg
FROM daily
WINDOW w AS (PARTITION BY category_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def daily_delivered_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Exact revenue per day of delivered orders with a creation time."""
    items = source_table(spark, folder, "order_items").select("order_id", "quantity", "unit_price")
    orders = source_table(spark, folder, "orders").where(
        (F.col("status") == "delivered") & F.col("created_at").isNotNull()).select(
        F.col("order_id").alias("o_id"), day_of(F.col("created_at")).alias("day"))
    lines = items.join(orders, items["order_id"] == orders["o_id"], "inner")
    return lines.groupBy("day").agg(F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).alias("revenue"))


DAILY_DELIVERED_REVENUE_SQL = """
WITH daily AS (
    SELECT CAST(o.created_at AS DATE) AS day, sum(CAST(i.quantity AS DECIMAL(10,0)) * i.unit_price) AS revenue
    FROM src_order_items AS i JOIN src_orders AS o ON i.order_id = o.order_id
    WHERE o.status = 'delivered' AND o.created_at IS NOT NULL
    GROUP BY 1
)
"""


def global_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's delivered revenue with the mean over all days."""
    return mean_over_all(daily_delivered_revenue(spark, folder), "revenue", "mean_revenue")


DAILY_REVENUE_WITH_MEAN_SQL = DAILY_DELIVERED_REVENUE_SQL + """
SELECT day, revenue, CAST(sum(revenue) OVER () AS DOUBLE) / count(revenue) OVER () AS mean_revenue FROM daily
"""


def top_k_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The latest day with delivered revenue (no row when there is none)."""
    return daily_delivered_revenue(spark, folder).orderBy(F.col("day").desc()).limit(1)


LATEST_DELIVERED_DAY_SQL = DAILY_DELIVERED_REVENUE_SQL + """
SELECT day, revenue FROM daily ORDER BY day DESC LIMIT 1
"""

# --- sorts ---------------------------------------------------------------------


def sort_global(spark: SparkSession, folder: str) -> DataFrame:
    """All orders in creation order (NULL last), then by order_id: a total
    order produced by a range-partitioned sort."""
    orders = source_table(spark, folder, "orders").select("order_id", "created_at")
    return orders.orderBy(F.col("created_at").asc_nulls_last(), F.col("order_id").asc())


ORDERS_BY_CREATION_SQL = """
SELECT order_id, created_at FROM src_orders ORDER BY created_at ASC NULLS LAST, order_id ASC
"""
