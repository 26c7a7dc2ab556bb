"""Warehouse models over a folder of landing and source tables.

Each function takes a session and the folder holding the tables and returns
the model as a lazy DataFrame. Landing orders and lines are the append-only
``raw_*`` tables; the snapshot ``src_*`` tables stand for the replaced
dimension landing tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.sources.tables import landing_table
from souk.warehouse import marts, reports, staging


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_orders(landing_table(spark, folder, "orders"))


def stg_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_order_items(landing_table(spark, folder, "order_items"))


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_products(landing_table(spark, folder, "products"),
                                landing_table(spark, folder, "categories"))


def stg_users(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_users(landing_table(spark, folder, "users"))


def dim_date(spark: SparkSession, folder: str | None = None) -> DataFrame:
    return marts.dim_date(spark)


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    return marts.dim_users(stg_users(spark, folder))


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return marts.dim_products(stg_products(spark, folder))


def dim_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return marts.dim_sellers(landing_table(spark, folder, "sellers"))


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    return marts.fact_orders(stg_order_items(spark, folder), stg_orders(spark, folder),
                             landing_table(spark, folder, "products"))


def rpt_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rpt_daily_revenue(fact_orders(spark, folder), dim_date(spark),
                                     dim_products(spark, folder))


def rpt_product_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rpt_product_performance(fact_orders(spark, folder), dim_products(spark, folder))


def rpt_seller_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rpt_seller_ranking(fact_orders(spark, folder), dim_sellers(spark, folder),
                                      dim_products(spark, folder))
