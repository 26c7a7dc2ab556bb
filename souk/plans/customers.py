"""Reports on customers, baskets and sellers' contact data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.plans import warehouse
from souk.sources.tables import source_table
from souk.warehouse.reference_sql import reference_sql

WHITE_SPACE = " \t\n\r\v\f"


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Per month of first order and month after it: returning customers and their revenue.

    Lines are summed per customer and month before cohorts are joined, so a
    wholesale customer's many orders meet in no single task.
    """
    sold = fact.where("status <> 'cancelled' and order_created_at is not null and user_key is not null").select(
        "user_key", F.trunc(F.to_date("order_created_at"), "month").alias("month"), "order_id", "total_amount")
    per_month = sold.groupBy("user_key", "month", "order_id").agg(F.sum("total_amount").alias("amount")).groupBy(
        "user_key", "month").agg(F.count("*").alias("orders"), F.sum("amount").alias("amount"))
    first = per_month.groupBy("user_key").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    months = F.months_between("month", "cohort_month").cast("int")
    active = per_month.join(first, "user_key").groupBy("cohort_month", months.alias("months_since")).agg(
        F.count("*").alias("active_customers"), F.sum("orders").alias("orders"),
        F.sum("amount").cast("decimal(33,2)").alias("revenue"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "orders", "revenue")


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first-order month come back, and what they spend."""
    return cohort_retention(warehouse.fact_orders(spark, folder))


def _with_fact(sql: str) -> str:
    return f"WITH fact AS (\n{reference_sql('fact_orders')}\n)" + sql


COHORT_RETENTION_SQL = _with_fact("""
, sold AS (
    SELECT user_key, CAST(date_trunc('month', order_created_at) AS DATE) AS month, order_id, total_amount
    FROM fact WHERE status <> 'cancelled' AND order_created_at IS NOT NULL
), first AS (SELECT user_key, min(month) AS cohort_month FROM sold GROUP BY user_key)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       (SELECT count(*) FROM first AS f WHERE f.cohort_month = c.cohort_month) AS cohort_size,
       count(DISTINCT user_key) AS active_customers,
       count(DISTINCT user_key) / (SELECT count(*) FROM first AS f WHERE f.cohort_month = c.cohort_month) AS retention,
       count(DISTINCT order_id) AS orders, CAST(sum(total_amount) AS DECIMAL(33,2)) AS revenue
FROM sold JOIN first AS c USING (user_key) GROUP BY cohort_month, month
""")


BASKET_PART = 1000


def _pairs_in_baskets(baskets: DataFrame, part: int) -> DataFrame:
    """product_a < product_b for every two products of an order.

    An order of n products has about n * n / 2 pairs. Its products are dealt to one
    part for each ``part`` products, and every part meets all of them, so a
    task gets at most about ``part`` * n pairs of one order.
    """
    parts = baskets.groupBy("order_id").agg(F.ceil(F.count("*") / part).alias("parts")).where("parts > 1")
    dealt = baskets.join(parts, "order_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    left = dealt.select("order_id", F.col("product").alias("product_a"), F.pmod(F.xxhash64("product"), "parts").alias("part"))
    right = dealt.select("order_id", F.col("product").alias("product_b"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    return left.join(right, ["order_id", "part"]).where("product_a < product_b").select("product_a", "product_b")


def product_pairs(fact: DataFrame, part: int = BASKET_PART) -> DataFrame:
    """Every pair of products that share an order, with its lift over chance."""
    baskets = fact.where("status <> 'cancelled' and product_key is not null").select(
        "order_id", F.col("product_key").alias("product")).distinct()
    counts = baskets.groupBy("product").agg(F.count("*").alias("orders"))
    everything = baskets.select("order_id").distinct().agg(F.count("*")).scalar()
    pairs = _pairs_in_baskets(baskets, part).groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    with_counts = pairs.join(counts.toDF("product_a", "orders_a"), "product_a").join(
        counts.toDF("product_b", "orders_b"), "product_b")
    lift = F.col("orders_together") * everything / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return with_counts.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Products that customers buy in the same order, and how much more often than chance."""
    return product_pairs(warehouse.fact_orders(spark, folder))


PRODUCT_PAIRS_SQL = _with_fact("""
, baskets AS (SELECT DISTINCT order_id, product_key AS p FROM fact WHERE status <> 'cancelled' AND product_key IS NOT NULL),
counts AS (SELECT p, count(*) AS n FROM baskets GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders_together, any_value(ca.n) AS orders_a,
       any_value(cb.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (any_value(ca.n)::DOUBLE * any_value(cb.n)) AS lift
FROM baskets AS a JOIN baskets AS b ON a.order_id = b.order_id AND a.p < b.p
JOIN counts AS ca ON ca.p = a.p JOIN counts AS cb ON cb.p = b.p
GROUP BY a.p, b.p
""")


SPANS = (1, 7, 30, 90, 365)


def customers_within(fact: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """Per day and span: the customers with an order on that day or up to span - 1 days before.

    A customer counts from each order day until the span is over or the next order
    takes over. So every order day adds one and takes one away again, and the counts
    are running sums over the days.
    """
    days = fact.where("status <> 'cancelled' and order_created_at is not null and user_key is not null").select(
        "user_key", F.to_date("order_created_at").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("user_key").orderBy("day"))
    counted = days.withColumn("next", following).withColumn("span_days", F.explode(F.lit([int(n) for n in spans])))
    over = F.date_add("day", F.col("span_days"))
    steps = counted.select("span_days", F.explode(F.array(
        F.struct(F.col("day"), F.lit(1).alias("step")), F.struct(F.least(over, "next").alias("day"), F.lit(-1).alias("step")))).alias("s"))
    changes = steps.groupBy("span_days", "s.day").agg(F.sum("s.step").alias("change"))
    every_day = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    every_day = every_day.withColumn("span_days", F.explode(F.lit([int(n) for n in spans])))
    # One row per day and span.
    so_far = Window.partitionBy("span_days").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return every_day.join(changes, ["day", "span_days"], "left").select(
        "day", "span_days", F.sum(F.coalesce("change", F.lit(0))).over(so_far).alias("customers"))


def customers_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers of the last day, week, month, quarter and year, for every day."""
    return customers_within(warehouse.fact_orders(spark, folder))


CUSTOMERS_IN_RANGE_SQL = _with_fact("""
, placed AS (
    SELECT DISTINCT user_key, CAST(order_created_at AS DATE) AS placed_on FROM fact
    WHERE status <> 'cancelled' AND order_created_at IS NOT NULL
), days AS (
    SELECT CAST(unnest(generate_series(min(placed_on), max(placed_on), INTERVAL 1 DAY)) AS DATE) AS day FROM placed
), spans AS (SELECT unnest([1, 7, 30, 90, 365]) AS span_days)
SELECT day, span_days, count(DISTINCT user_key) AS customers
FROM days CROSS JOIN spans LEFT JOIN placed ON placed_on <= day AND placed_on > day - span_days GROUP BY day, span_days
""")


def bursts(orders: DataFrame, lines: DataFrame, minutes: int = 60) -> DataFrame:
    """Two or more orders of one customer, each at most ``minutes`` after the one before.

    ``repeated_products`` are those on lines of at least two of the orders.
    """
    # A session ends when the gap has passed in full; an order exactly then still belongs to it.
    session = F.session_window("created_at", f"{minutes} minutes 1 microsecond")
    placed = F.sort_array(F.collect_list(F.struct("created_at", "order_id")))
    found = orders.where("created_at is not null").groupBy("user_id", session).agg(
        F.min("created_at").alias("started_at"), F.max("created_at").alias("ended_at"), F.count("*").alias("orders"),
        F.transform(placed, lambda o: o.order_id).alias("order_ids"),
        F.sum(F.coalesce("shipping_fee", F.lit(0))).cast("decimal(20,2)").alias("shipping_fees")).where("orders > 1").drop("session_window")
    products = lines.where("product_id is not null").select("order_id", "product_id").distinct()
    repeated = (found.select("user_id", "started_at", F.explode("order_ids").alias("order_id")).join(products, "order_id")
                .groupBy("user_id", "started_at", "product_id").agg(F.count("*").alias("n")).where("n > 1")
                .groupBy("user_id", "started_at").agg(F.sort_array(F.collect_list("product_id")).alias("repeated_products")))
    return found.join(repeated, ["user_id", "started_at"], "left").select(
        "user_id", "started_at", "ended_at", "orders", "order_ids", "shipping_fees",
        F.coalesce("repeated_products", F.array().cast("array<bigint>")).alias("repeated_products"))


def order_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that a customer places close together, to ship as one parcel or to question."""
    return bursts(warehouse.stg_orders(spark, folder), warehouse.stg_order_items(spark, folder))


ORDER_BURSTS_SQL = f"""
WITH orders AS (SELECT * FROM (
{reference_sql("stg_orders")}
) AS o WHERE created_at IS NOT NULL), lines AS (
{reference_sql("stg_order_items")}
), marked AS (
    SELECT *, coalesce(created_at > lag(created_at) OVER w + INTERVAL 60 MINUTE, true) AS starts
    FROM orders WINDOW w AS (PARTITION BY user_id ORDER BY created_at, order_id)
), numbered AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY user_id ORDER BY created_at, order_id) AS burst FROM marked
), repeated AS (
    SELECT user_id, burst, product_id FROM numbered JOIN lines USING (order_id) WHERE product_id IS NOT NULL
    GROUP BY user_id, burst, product_id HAVING count(DISTINCT order_id) > 1
)
SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS orders,
       list(order_id ORDER BY created_at, order_id) AS order_ids,
       CAST(sum(coalesce(shipping_fee, 0)) AS DECIMAL(20,2)) AS shipping_fees,
       coalesce((SELECT list(product_id ORDER BY product_id) FROM repeated AS r WHERE r.user_id = n.user_id AND r.burst = n.burst),
                CAST([] AS BIGINT[])) AS repeated_products
FROM numbered AS n GROUP BY user_id, burst HAVING count(*) > 1
"""


def seller_email_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers whose e-mails differ at most in case and surrounding white space."""
    shared = F.lower(F.btrim("email", F.lit(WHITE_SPACE)))
    sellers = source_table(spark, folder, "sellers").where(F.col("email").isNotNull()).select(
        "seller_id", "email", shared.alias("shared_email"))
    alike = sellers.groupBy("shared_email").agg(F.count("*").alias("sellers")).where("sellers > 1")
    exact = sellers.groupBy("email").agg((F.count("*") > 1).alias("seen_by_audit"))
    return sellers.join(alike, "shared_email").join(exact, "email").select(
        "seller_id", "email", "shared_email", "sellers", "seen_by_audit")


SELLER_EMAIL_CONFLICTS_SQL = """
SELECT * FROM (
    SELECT seller_id, email, shared_email, count(*) OVER (PARTITION BY shared_email) AS sellers,
           count(*) OVER (PARTITION BY email) > 1 AS seen_by_audit
    FROM (SELECT seller_id, email, lower(trim(email, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ')) AS shared_email
          FROM src_sellers WHERE email IS NOT NULL) AS s
) AS counted WHERE sellers > 1
"""
