"""Additional marketplace reports over the warehouse models.

* ``category_tree_revenue``: revenue rolled up to root categories through
  the category tree's parent links, which the product dimension does not
  carry.
* ``delivery_times``: how long each delivered order took from creation to
  its first delivered version, from the status history in the orders
  landing table.
* ``seller_delivery_performance``: delivery times per seller.
* ``revenue_subtotals``: revenue by month, root category and city at every level.
* ``seller_assortment_gaps``: products that no longer sell, per seller and category.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from souk.plans import warehouse
from souk.sources.tables import landing_table
from souk.warehouse.reference_sql import reference_sql

_ANCESTORS = """
WITH RECURSIVE up (category_id, at, parent_id, path) AS (
    SELECT category_id, category_id, parent_id, array(category_id) FROM {tree} WHERE category_id IS NOT NULL
    UNION ALL
    SELECT u.category_id, p.category_id, p.parent_id, array_append(u.path, p.category_id)
    FROM up AS u JOIN {tree} AS p ON u.parent_id = p.category_id
    WHERE NOT array_contains(u.path, p.category_id)
)
SELECT category_id, at AS root_id, size(path) - 1 AS depth FROM up
WHERE parent_id IS NULL OR parent_id NOT IN (SELECT category_id FROM {tree} WHERE category_id IS NOT NULL)
"""


def category_roots(categories: DataFrame) -> DataFrame:
    """(category_id, root_id, depth): the top ancestor over the parent links.

    A parent that names no category ends the walk. Categories whose links lead
    into a cycle have no root: root_id and depth are NULL. Trees deeper than
    Spark's recursion limit (``spark.sql.cteRecursionLevelLimit``) are an error.
    """
    tree = categories.select("category_id", "parent_id")
    roots = tree.sparkSession.sql(_ANCESTORS, tree=tree)
    return tree.select("category_id").join(roots, "category_id", "left")


def category_tree_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per root category: its name, the categories below it with sales, the
    lines, distinct orders and revenue of non-cancelled fact lines.

    Products take their root from the tree before the lines are joined, so the
    lines are joined once. Distinct orders are counted by Spark's two-step
    distinct aggregate, which shuffles on (root, order) and so never gathers a
    root's orders in one task. Categories that lead into a cycle share the row
    without a root.
    """
    categories = landing_table(spark, folder, "categories")
    roots = category_roots(categories)
    names = categories.select(F.col("category_id").alias("r_id"), F.col("name").alias("root_name"))
    products = landing_table(spark, folder, "products").select(
        F.col("product_id").alias("p_key"), "category_id").join(roots, "category_id")
    fact = warehouse.fact_orders(spark, folder).where(F.col("status") != "cancelled").select(
        "order_id", "product_key", "total_amount")
    lines = fact.join(products, fact["product_key"] == products["p_key"], "inner")
    out = lines.groupBy("root_id").agg(
        F.count_distinct("category_id").alias("categories"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_amount").cast("decimal(38,2)").alias("revenue"))
    return out.join(names, out["root_id"] == names["r_id"], "left").select(
        F.col("root_id").alias("root_category_id"), "root_name", "categories", "lines", "orders", "revenue")


def _category_tree_sql() -> str:
    return ("WITH " + ",\n".join(f"{m} AS (\n{reference_sql(m)}\n)" for m in
                                  ["stg_orders", "stg_order_items", "stg_products", "fact_orders"]) + """,
walk AS (
    WITH RECURSIVE up(category_id, root_id, next_id, depth) AS (
        SELECT category_id, category_id, parent_id, 0 FROM src_categories
        UNION ALL
        SELECT u.category_id, p.category_id, p.parent_id, u.depth + 1
        FROM up AS u JOIN src_categories AS p ON u.next_id = p.category_id
    )
    SELECT category_id, arg_max(root_id, depth) AS root_id FROM up GROUP BY category_id
)
SELECT w.root_id AS root_category_id, c.name AS root_name,
       count(DISTINCT p.category_id) AS categories, count(*) AS lines,
       count(DISTINCT f.order_id) AS orders, CAST(sum(f.total_amount) AS DECIMAL(38,2)) AS revenue
FROM fact_orders AS f
JOIN stg_products AS p ON f.product_key = p.product_id
JOIN walk AS w ON p.category_id = w.category_id
LEFT JOIN src_categories AS c ON w.root_id = c.category_id
WHERE f.status != 'cancelled'
GROUP BY w.root_id, c.name
""")


CATEGORY_TREE_REVENUE_SQL = _category_tree_sql()


WHITE_SPACE = " \t\n\r\v\f"


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Unicode form NFC, which Spark has no function for."""
    return text.str.normalize("NFC")


def subtotals(fact: DataFrame, products: DataFrame, categories: DataFrame, users: DataFrame) -> DataFrame:
    """Orders and revenue by month, root category and city, with every subtotal.

    by_month, by_category and by_city tell which columns a row is split by, so a
    subtotal differs from a group of unknown values. Lines are first summed per order
    and root category, so the eight ways to split multiply orders and not lines.
    """
    places = users.select("city").distinct().select(
        F.col("city").alias("written"), composed(F.lower(F.btrim("city", F.lit(WHITE_SPACE)))).alias("city"))
    living = users.select(F.col("user_id").alias("user_key"), F.col("city").alias("written")).join(places, "written", "left").drop("written")
    rooted = products.select(F.col("product_id").alias("product_key"), "category_id").join(
        category_roots(categories), "category_id", "left").select("product_key", F.col("root_id").alias("root_category"))
    sold = fact.where("status <> 'cancelled'").join(rooted, "product_key", "left")
    per_order = sold.groupBy("order_id", "user_key", F.to_date(F.trunc("order_created_at", "month")).alias("month"), "root_category").agg(
        F.sum("total_amount").alias("amount")).join(living, "user_key", "left")
    by = ["month", "root_category", "city"]
    split = [(F.grouping(c) == 0).alias(name) for c, name in zip(by, ("by_month", "by_category", "by_city"))]
    return per_order.cube(*by).agg(*split, F.count_distinct("order_id").alias("orders"),
                                   F.sum("amount").cast("decimal(33,2)").alias("revenue")).select(
        "by_month", "by_category", "by_city", *by, "orders", "revenue")


def revenue_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue that can be opened level by level: month, root category, customer city."""
    return subtotals(warehouse.fact_orders(spark, folder), *(
        landing_table(spark, folder, t) for t in ("products", "categories", "users")))


REVENUE_SUBTOTALS_SQL = f"""
WITH RECURSIVE up AS (
    SELECT category_id, category_id AS root_category, parent_id, [category_id] AS path FROM src_categories
    UNION ALL
    SELECT u.category_id, p.category_id, p.parent_id, list_append(u.path, p.category_id)
    FROM up AS u JOIN src_categories AS p ON u.parent_id = p.category_id WHERE NOT list_contains(u.path, p.category_id)
), roots AS (
    SELECT category_id, root_category FROM up
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT category_id FROM src_categories)
), fact AS (
{reference_sql("fact_orders")}
), sold AS (
    SELECT CAST(date_trunc('month', order_created_at) AS DATE) AS month, root_category,
           nfc_normalize(lower(trim(u.city, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '))) AS city, order_id, total_amount
    FROM fact LEFT JOIN src_products AS p ON p.product_id = product_key LEFT JOIN roots USING (category_id)
    LEFT JOIN src_users AS u ON u.user_id = user_key WHERE status <> 'cancelled'
)
SELECT grouping(month) = 0 AS by_month, grouping(root_category) = 0 AS by_category, grouping(city) = 0 AS by_city,
       month, root_category, city, count(DISTINCT order_id) AS orders, CAST(sum(total_amount) AS DECIMAL(33,2)) AS revenue
FROM sold GROUP BY CUBE (month, root_category, city)
"""


def unsold_products(fact: DataFrame, stg_products: DataFrame, days: int = 90) -> DataFrame:
    """Per seller and category: products on offer that nobody bought in the last ``days``
    days, which end with the latest order. Cancelled orders are no sale, and products
    without an active flag count as on offer."""
    created = F.to_date("order_created_at")
    recent = fact.where(created > F.date_sub(fact.agg(F.max(created)).scalar(), days))
    sold = recent.where("status <> 'cancelled'").select(F.col("product_key").alias("product_id")).distinct().withColumn("sold", F.lit(True))
    offered = stg_products.where("is_active is distinct from false").join(sold, "product_id", "left")
    unsold = F.when(F.col("sold").isNull(), F.col("product_id"))
    return offered.groupBy("seller_id", "category_id", "category_name").agg(
        F.count("*").alias("products"), F.count(unsold).alias("unsold"),
        F.sort_array(F.collect_list(unsold)).alias("unsold_products")).where("unsold > 0")


def seller_assortment_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """What each seller could take out of the catalogue."""
    return unsold_products(warehouse.fact_orders(spark, folder), warehouse.stg_products(spark, folder))


UNSOLD_PRODUCTS_SQL = f"""
WITH fact AS (
{reference_sql("fact_orders")}
), products AS (
{reference_sql("stg_products")}
), sold AS (
    SELECT DISTINCT product_key FROM fact WHERE status <> 'cancelled' AND product_key IS NOT NULL
    AND CAST(order_created_at AS DATE) > (SELECT max(CAST(order_created_at AS DATE)) FROM fact) - 90
)
SELECT seller_id, category_id, category_name, count(*) AS products, count(*) FILTER (WHERE gap) AS unsold,
       list(product_id ORDER BY product_id) FILTER (WHERE gap) AS unsold_products
FROM (SELECT *, product_id NOT IN (SELECT product_key FROM sold) AS gap FROM products WHERE coalesce(is_active, true)) AS offered
GROUP BY seller_id, category_id, category_name HAVING count(*) FILTER (WHERE gap) > 0
"""


def delivery_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per order that ever landed as delivered: its creation time, the
    update time of its first delivered version (first by load), and the
    hours between them (negative when the source clock ran backwards).

    Delivered versions are reduced per order by one aggregate (``min_by``
    with a partial aggregate in every map task), so a long history never
    gathers in one task.
    """
    raw = landing_table(spark, folder, "orders").where(
        F.col("order_id").isNotNull() & (F.col("status") == "delivered"))
    first = raw.groupBy("order_id").agg(
        F.min_by(F.struct("updated_at", "created_at"), F.struct("_loaded_at", "updated_at")).alias("v"))
    out = first.select("order_id", F.col("v.created_at").alias("created_at"),
                       F.col("v.updated_at").alias("delivered_at"))
    hours = F.timestamp_diff("SECOND", F.col("created_at"), F.col("delivered_at")) / F.lit(3600.0)
    return out.withColumn("hours_to_delivery", hours)


DELIVERY_TIMES_SQL = """
WITH firsts AS (
    SELECT order_id, arg_min(struct_pack(updated_at := updated_at, created_at := created_at),
                             struct_pack(l := _loaded_at, u := updated_at)) AS v
    FROM raw_orders WHERE order_id IS NOT NULL AND status = 'delivered' GROUP BY order_id
)
SELECT order_id, v.created_at AS created_at, v.updated_at AS delivered_at,
       date_diff('second', v.created_at, v.updated_at) / 3600.0 AS hours_to_delivery
FROM firsts
"""


def seller_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: delivered orders that hold at least one of its lines, and
    the mean and longest hours from creation to the first delivered version
    (over the orders whose times are both known).

    (seller, order) pairs are made distinct first, so an order with several
    lines of one seller counts once; the pairs join the per-order delivery
    times on order_id, and the per-seller aggregate reduces the flagship
    seller's many orders in every map task.
    """
    pairs = warehouse.fact_orders(spark, folder).where(F.col("seller_key").isNotNull()) \
        .select("seller_key", "order_id").distinct()
    times = delivery_times(spark, folder).select(
        F.col("order_id").alias("d_order"),
        F.timestamp_diff("SECOND", F.col("created_at"), F.col("delivered_at")).alias("seconds"))
    per_seller = pairs.join(times, pairs["order_id"] == times["d_order"], "inner").groupBy("seller_key").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        (F.sum("seconds").cast("double") / F.count("seconds").cast("double") / F.lit(3600.0))
        .alias("mean_hours_to_delivery"),
        (F.max("seconds").cast("double") / F.lit(3600.0)).alias("max_hours_to_delivery"))
    sellers = warehouse.dim_sellers(spark, folder).select(F.col("seller_key").alias("s_key"),
                                                          F.col("name").alias("seller_name"))
    out = per_seller.join(sellers, per_seller["seller_key"] == sellers["s_key"], "left")
    return out.select("seller_key", "seller_name", "delivered_orders", "mean_hours_to_delivery",
                      "max_hours_to_delivery")


SELLER_DELIVERY_PERFORMANCE_SQL = ("WITH " + ",\n".join(
    f"{m} AS (\n{reference_sql(m)}\n)" for m in ["stg_orders", "stg_order_items", "stg_products", "fact_orders"])
    + f""",
times AS (
{DELIVERY_TIMES_SQL}
), pairs AS (
    SELECT DISTINCT seller_key, order_id FROM fact_orders WHERE seller_key IS NOT NULL
), per_seller AS (
    SELECT p.seller_key, count(*) AS delivered_orders,
           CAST(sum(date_diff('second', t.created_at, t.delivered_at)) AS DOUBLE)
               / count(date_diff('second', t.created_at, t.delivered_at)) / 3600.0
               AS mean_hours_to_delivery,
           CAST(max(date_diff('second', t.created_at, t.delivered_at)) AS DOUBLE) / 3600.0
               AS max_hours_to_delivery
    FROM pairs AS p JOIN times AS t ON p.order_id = t.order_id
    GROUP BY p.seller_key
)
SELECT ps.seller_key, s.name AS seller_name, ps.delivered_orders, ps.mean_hours_to_delivery,
       ps.max_hours_to_delivery
FROM per_seller AS ps LEFT JOIN src_sellers AS s ON ps.seller_key = s.seller_id
""")
