"""The three reports over the star schema.

Revenue means different things per report, on purpose: the daily and
product reports leave out cancelled lines (returns count), the seller report
counts every status. Shipping fees repeat on every line of an order and are
summed per line; a return rate divides returned lines by distinct orders and
may pass 100. Per-product and per-seller reports aggregate the fact before
joining the product or seller dimension, so the join sees one row per
product or seller, and a best-selling product never concentrates line rows
in one join task; where a line-level join is needed, adaptive execution
broadcasts a small product side or splits the partition of a hot product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.money import mean_of, safe_percentage
from souk.operators.windows import ordered_rank, rolling_mean

DAILY_REVENUE_COLUMNS = [
    "full_date", "year", "month", "quarter", "day_name", "is_weekend", "week_of_year", "category_name",
    "status", "payment_method", "total_orders", "total_items_sold", "gross_revenue",
    "total_shipping_fees", "avg_order_value", "revenue_7d_rolling_avg", "daily_rank_in_week"]

PRODUCT_PERFORMANCE_COLUMNS = [
    "product_key", "product_name", "category_name", "seller_id", "total_orders", "total_units_sold",
    "total_revenue", "avg_selling_price", "base_price", "avg_discount_amount", "returns",
    "revenue_rank_in_category", "cumulative_revenue_in_category", "return_rate_pct"]

SELLER_RANKING_COLUMNS = [
    "seller_key", "seller_name", "seller_city", "seller_rating", "category_name", "total_orders",
    "total_units_sold", "total_revenue", "avg_order_value", "returned_orders", "cancelled_orders",
    "revenue_rank_in_category", "revenue_percentile", "return_rate_pct"]


def _not_cancelled(fact: DataFrame) -> DataFrame:
    # NULL status is unknown under != and is left out with the cancelled lines.
    return fact.where(F.col("status") != "cancelled")


def rpt_daily_revenue(fact: DataFrame, dim_date: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue by day, category, status and payment method.

    ``revenue_7d_rolling_avg`` is the mean over this row and the 6 rows
    before it in its category (rows, not days), ordered by day, status and
    payment method; ``daily_rank_in_week`` ranks rows by revenue within
    (calendar year, ISO week). Both windows run on report rows, whose number
    is bounded by days x categories x statuses x payment methods.
    """
    lines = _not_cancelled(fact).select("order_id", "product_key", "date_key", "status",
                                        "payment_method", "quantity", "total_amount", "shipping_fee")
    products = dim_products.select(F.col("product_key").alias("p_key"), "category_name")
    groups = ["date_key", "category_name", "status", "payment_method"]
    # Whole groups are dealt out, a small part of one day each, so lines move only once.
    # Without the category in the deal, an order's lines stay side by side and compress well.
    joined = lines.join(products, F.col("product_key") == F.col("p_key")).drop("product_key", "p_key") \
        .repartition("date_key", "status", "payment_method")
    daily = joined.groupBy(*groups).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_items_sold"),
        F.sum("total_amount").alias("gross_revenue"),
        F.sum("shipping_fee").alias("total_shipping_fees"),
        mean_of("total_amount").alias("avg_order_value"),
    )
    days = F.broadcast(dim_date.select("date_key", "full_date", "year", "month", "quarter", "day_name",
                                       "is_weekend", "week_of_year"))
    daily = daily.join(days, "date_key")
    order = [F.col("full_date").asc_nulls_first(), F.col("status").asc_nulls_first(),
             F.col("payment_method").asc_nulls_first()]
    daily = rolling_mean(daily, ["category_name"], order, "gross_revenue", 6, "revenue_7d_rolling_avg")
    week = Window.partitionBy("year", "week_of_year").orderBy(F.col("gross_revenue").desc())
    daily = daily.withColumn("daily_rank_in_week", F.rank().over(week))
    return daily.select(*DAILY_REVENUE_COLUMNS)


def rpt_product_performance(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Sales, price gap, returns, rank and running revenue per product.

    Ranks and running sums are by revenue descending within the category
    (NULL category is one category); the running sum breaks ties by product
    key.
    """
    per_product = _not_cancelled(fact).groupBy("product_key").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        F.sum("total_amount").alias("total_revenue"),
        mean_of("unit_price").alias("avg_selling_price"),
        F.count_if(F.col("status") == "returned").alias("returns"),
    )
    products = dim_products.select(F.col("product_key").alias("p_key"), F.col("name").alias("product_name"),
                                   "category_name", "seller_id", "base_price")
    report = per_product.join(products, per_product["product_key"] == products["p_key"], "inner").drop("p_key")
    report = report.withColumn("avg_discount_amount",
                               F.col("avg_selling_price") - F.col("base_price").cast("double"))
    report = report.withColumn("return_rate_pct", safe_percentage(F.col("returns"), F.col("total_orders")))
    report = ordered_rank(report, ["category_name"], "total_revenue", rank_col="revenue_rank_in_category",
                          cumsum_col="cumulative_revenue_in_category",
                          tiebreak=[F.col("product_key").asc()])
    return report.select(*PRODUCT_PERFORMANCE_COLUMNS)


def rpt_seller_ranking(fact: DataFrame, dim_sellers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Sales, returns and cancellations per seller and category, every status.

    The category comes from the product of each line; the seller attributes
    are joined after aggregation, once per (seller, category) row. The rank
    runs within the category, the percentile over all rows, best first.
    """
    lines = fact.where(F.col("seller_key").isNotNull()).select(
        "seller_key", "product_key", "order_id", "quantity", "total_amount", "status")
    products = dim_products.select(F.col("product_key").alias("p_key"), "category_name")
    with_category = lines.join(products, lines["product_key"] == products["p_key"], "inner")
    per_seller = with_category.groupBy("seller_key", "category_name").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        F.sum("total_amount").alias("total_revenue"),
        mean_of("total_amount").alias("avg_order_value"),
        F.count_if(F.col("status") == "returned").alias("returned_orders"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled_orders"),
    )
    sellers = dim_sellers.select(F.col("seller_key").alias("s_key"), F.col("name").alias("seller_name"),
                                 F.col("city").alias("seller_city"), F.col("rating").alias("seller_rating"))
    report = per_seller.join(sellers, per_seller["seller_key"] == sellers["s_key"], "inner").drop("s_key")
    report = report.withColumn("return_rate_pct",
                               safe_percentage(F.col("returned_orders"), F.col("total_orders")))
    report = ordered_rank(report, ["category_name"], "total_revenue", rank_col="revenue_rank_in_category")
    report = ordered_rank(report, [], "total_revenue", rank_col="__global_rank",
                          percent_col="revenue_percentile")
    return report.select(*SELLER_RANKING_COLUMNS)
