"""Row-level expressions over the shop tables: money, conditions, dates,
projections and predicates, each as a (session, folder) plan with its
reference SQL for DuckDB beside it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions import dates
from souk.functions.money import flag, line_amount, price_gap, relative_deviation, safe_percentage, zero_if_null
from souk.operators.joins import lookup
from souk.plans.relational import DAILY_DELIVERED_REVENUE_SQL, daily_delivered_revenue
from souk.operators.windows import mean_over_all
from souk.schemas import PAYMENT_METHODS
from souk.sources.tables import source_table


def decimal_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Exact line totals and the gap between price paid and list price."""
    items = source_table(spark, folder, "order_items")
    priced = lookup(items, source_table(spark, folder, "products"), "product_id", "product_id", ["base_price"])
    return priced.select("item_id",
                         line_amount(F.col("quantity"), F.col("unit_price")).alias("line_total"),
                         price_gap(F.col("unit_price"), F.col("base_price")).alias("price_gap"))


LINE_TOTALS_AND_PRICE_GAPS_SQL = """
SELECT i.item_id, CAST(i.quantity AS DECIMAL(10,0)) * i.unit_price AS line_total,
       i.unit_price - p.base_price AS price_gap
FROM src_order_items AS i LEFT JOIN src_products AS p ON i.product_id = p.product_id
"""


def case_when(spark: SparkSession, folder: str) -> DataFrame:
    """A fee defaulting to 0, a delivered flag and a missing-user flag."""
    orders = source_table(spark, folder, "orders")
    return orders.select("order_id", zero_if_null(F.col("shipping_fee")).alias("fee"),
                         flag(F.col("status") == "delivered").alias("delivered"),
                         flag(F.col("user_id").isNull()).alias("no_user"))


FEES_AND_FLAGS_SQL = """
SELECT order_id, CAST(coalesce(shipping_fee, 0) AS DECIMAL(10,2)) AS fee,
       CASE WHEN status = 'delivered' THEN 1 ELSE 0 END AS delivered,
       CASE WHEN user_id IS NULL THEN 1 ELSE 0 END AS no_user
FROM src_orders
"""


def safe_percentage_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Returned share of each user's orders with a status, to 2 places."""
    orders = source_table(spark, folder, "orders")
    counts = orders.groupBy("user_id").agg(
        F.count("status").alias("orders"), F.count_if(F.col("status") == "returned").alias("returned"))
    return counts.withColumn("return_pct", safe_percentage(F.col("returned"), F.col("orders")))


RETURN_SHARE_PER_USER_SQL = """
WITH counts AS (
    SELECT user_id, count(status) AS orders, count(*) FILTER (WHERE status = 'returned') AS returned
    FROM src_orders GROUP BY user_id
), parts AS (
    SELECT *, (10000 * returned) // NULLIF(orders, 0) AS q, (10000 * returned) % NULLIF(orders, 0) AS r
    FROM counts
)
SELECT user_id, orders, returned,
       CAST(q + CASE WHEN 2 * r > orders OR (2 * r = orders AND q % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100
           AS return_pct
FROM parts
"""


def relative_deviation_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's delivered revenue and its deviation from the mean day."""
    daily = mean_over_all(daily_delivered_revenue(spark, folder), "revenue", "mean_revenue")
    return daily.select("day", "revenue",
                        relative_deviation(F.col("revenue"), F.col("mean_revenue")).alias("deviation"))


DAILY_DEVIATION_SQL = DAILY_DELIVERED_REVENUE_SQL + """
, with_mean AS (SELECT *, CAST(sum(revenue) OVER () AS DOUBLE) / count(revenue) OVER () AS m FROM daily)
SELECT day, revenue, abs(CAST(revenue AS DOUBLE) - m) / NULLIF(m, 0) AS deviation FROM with_mean
"""


def _order_days(spark: SparkSession, folder: str) -> DataFrame:
    return source_table(spark, folder, "orders").select(
        "order_id", "created_at", "updated_at", dates.day_of(F.col("created_at")).alias("d"))


def date_key(spark: SparkSession, folder: str) -> DataFrame:
    return _order_days(spark, folder).select("order_id", dates.date_key(F.col("created_at")).alias("date_key"))


ORDER_DAY_KEYS_SQL = """
SELECT order_id, CAST(strftime(created_at, '%Y%m%d') AS INTEGER) AS date_key FROM src_orders
"""


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    d = F.col("d")
    return _order_days(spark, folder).select(
        "order_id", F.dayofmonth(d).alias("day"), F.month(d).alias("month"),
        F.quarter(d).alias("quarter"), F.year(d).alias("year"))


ORDER_DATE_PARTS_SQL = """
SELECT order_id, CAST(day(created_at) AS INTEGER) AS day, CAST(month(created_at) AS INTEGER) AS month,
       CAST(quarter(created_at) AS INTEGER) AS quarter, CAST(year(created_at) AS INTEGER) AS year
FROM src_orders
"""


def iso_week(spark: SparkSession, folder: str) -> DataFrame:
    return _order_days(spark, folder).select("order_id", dates.iso_week(F.col("d")).alias("week"))


ORDER_ISO_WEEKS_SQL = """
SELECT order_id, CAST(weekofyear(created_at) AS INTEGER) AS week FROM src_orders
"""


def weekday_weekend(spark: SparkSession, folder: str) -> DataFrame:
    d = F.col("d")
    return _order_days(spark, folder).select("order_id", dates.weekday_number(d).alias("weekday"),
                                             dates.is_weekend(d).alias("is_weekend"))


ORDER_WEEKDAYS_SQL = """
SELECT order_id, CAST(isodow(created_at) AS INTEGER) AS weekday, isodow(created_at) IN (6, 7) AS is_weekend
FROM src_orders
"""


def calendar_names(spark: SparkSession, folder: str) -> DataFrame:
    d = F.col("d")
    return _order_days(spark, folder).select("order_id", dates.day_name(d).alias("day_name"),
                                             dates.month_name(d).alias("month_name"))


ORDER_DAY_AND_MONTH_NAMES_SQL = """
SELECT order_id, dayname(created_at) AS day_name, monthname(created_at) AS month_name FROM src_orders
"""


def date_arithmetic(spark: SparkSession, folder: str, as_of: str = "2027-01-01") -> DataFrame:
    """Creation day, days until the update, a due day a week later, whether
    the day falls in the 8-day look-back from ``as_of``, and its midnight."""
    day = F.col("d")
    reference_day = F.to_date(F.lit(as_of))
    return _order_days(spark, folder).select(
        "order_id",
        day.alias("created_day"),
        F.datediff(dates.day_of(F.col("updated_at")), day).alias("days_to_update"),
        F.date_add(day, 7).alias("due_day"),
        (day >= F.date_sub(reference_day, 8)).alias("in_window"),
        dates.midnight(day).alias("since_ts"),
    )


ORDER_DATE_ARITHMETIC_SQL = """
SELECT order_id, CAST(created_at AS DATE) AS created_day,
       CAST(date_diff('day', CAST(created_at AS DATE), CAST(updated_at AS DATE)) AS INTEGER) AS days_to_update,
       CAST(CAST(created_at AS DATE) + INTERVAL 7 DAY AS DATE) AS due_day,
       CAST(created_at AS DATE) >= CAST(DATE '2027-01-01' - INTERVAL 8 DAY AS DATE) AS in_window,
       CAST(CAST(created_at AS DATE) AS TIMESTAMP) AS since_ts
FROM src_orders
"""


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers with the natural key copied into ``seller_key``; e-mail dropped."""
    sellers = source_table(spark, folder, "sellers")
    return sellers.select(F.col("seller_id").alias("seller_key"), "seller_id", "name", "city", "rating",
                          "joined_at")


SELLER_KEYS_SQL = """
SELECT seller_id AS seller_key, seller_id, name, city, rating, joined_at FROM src_sellers
"""


def filter_predicates(spark: SparkSession, folder: str,
                      since: str | dt.date = "2026-12-01") -> DataFrame:
    """Orders with a user, not cancelled, a known payment method, created or
    updated since ``since`` and a fee of at least 0; a predicate on NULL is
    unknown, and only rows where the whole condition is true are kept."""
    orders = source_table(spark, folder, "orders")
    start = dates.ntz_literal(str(since))
    condition = (F.col("user_id").isNotNull()
                 & (F.col("status") != "cancelled")
                 & F.col("payment_method").isin(*PAYMENT_METHODS)
                 & ((F.col("created_at") >= start) | (F.col("updated_at") >= start))
                 & ((F.col("shipping_fee") > 0) | (F.col("shipping_fee") == 0)))
    return orders.where(condition)


RECENT_VALID_ORDERS_SQL = """
SELECT * FROM src_orders
WHERE user_id IS NOT NULL AND status != 'cancelled'
  AND payment_method IN ('cod', 'credit_card', 'e_wallet', 'bank_transfer')
  AND (created_at >= TIMESTAMP '2026-12-01 00:00:00' OR updated_at >= TIMESTAMP '2026-12-01 00:00:00')
  AND (shipping_fee > 0 OR shipping_fee = 0)
"""
