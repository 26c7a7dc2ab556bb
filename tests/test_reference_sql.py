"""Every plan with reference SQL returns the same rows as DuckDB running that
SQL over the same Parquet tables, on the smallest scale and on the copy with
nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from souk.plans import arrivals, customers, history, identities, insights, io, jobs, quality, relational, scalars, statements, validation, warehouse
from souk.warehouse.reference_sql import MODEL_INPUTS, reference_sql

WAREHOUSE_MODELS = [m for m in MODEL_INPUTS]

PLANS = [
    (relational, "join_inner", "LINES_WITH_THEIR_ORDER_SQL"),
    (relational, "join_left_lookup", "LINES_WITH_PRODUCT_ATTRIBUTES_SQL"),
    (relational, "join_star", "LINES_WITH_PRODUCT_AND_SELLER_SQL"),
    (relational, "join_computed_key", "ORDERS_ON_THE_CALENDAR_SQL"),
    (relational, "join_semi", "LINES_OF_RETURNED_ORDERS_SQL"),
    (relational, "join_anti", "ORPHAN_LINES_SQL"),
    (relational, "agg_sum", "UNITS_AND_AMOUNT_PER_PRODUCT_SQL"),
    (relational, "agg_avg", "MEAN_UNIT_PRICE_PER_PRODUCT_SQL"),
    (relational, "agg_count_distinct", "DISTINCT_ORDERS_PER_PRODUCT_SQL"),
    (relational, "agg_count_if", "RETURNS_AND_CANCELLATIONS_PER_USER_SQL"),
    (relational, "agg_global", "ORDER_NULL_COUNTS_SQL"),
    (relational, "agg_having", "SHARED_EMAILS_SQL"),
    (relational, "latest_per_key_lines", "NEWEST_LINE_VERSIONS_SQL"),
    (relational, "item_sequence", "LINE_POSITIONS_SQL"),
    (relational, "rank_in_group", "PRODUCT_RANK_IN_CATEGORY_SQL"),
    (relational, "running_sum", "CUMULATIVE_PRODUCT_REVENUE_SQL"),
    (relational, "percent_rank_global", "SELLER_REVENUE_PERCENTILE_SQL"),
    (relational, "rolling_avg", "CATEGORY_ROLLING_REVENUE_SQL"),
    (relational, "global_avg", "DAILY_REVENUE_WITH_MEAN_SQL"),
    (relational, "top_k_latest", "LATEST_DELIVERED_DAY_SQL"),
    (scalars, "decimal_arithmetic", "LINE_TOTALS_AND_PRICE_GAPS_SQL"),
    (scalars, "case_when", "FEES_AND_FLAGS_SQL"),
    (scalars, "safe_percentage_per_user", "RETURN_SHARE_PER_USER_SQL"),
    (scalars, "relative_deviation_per_day", "DAILY_DEVIATION_SQL"),
    (scalars, "date_key", "ORDER_DAY_KEYS_SQL"),
    (scalars, "date_parts", "ORDER_DATE_PARTS_SQL"),
    (scalars, "iso_week", "ORDER_ISO_WEEKS_SQL"),
    (scalars, "weekday_weekend", "ORDER_WEEKDAYS_SQL"),
    (scalars, "calendar_names", "ORDER_DAY_AND_MONTH_NAMES_SQL"),
    (scalars, "date_arithmetic", "ORDER_DATE_ARITHMETIC_SQL"),
    (scalars, "project_rename", "SELLER_KEYS_SQL"),
    (scalars, "filter_predicates", "RECENT_VALID_ORDERS_SQL"),
    (validation, "rule_not_null", "USERS_WITH_ID_AND_EMAIL_SQL"),
    (validation, "rule_unique", "FIRST_ROW_PER_ORDER_SQL"),
    (validation, "rule_value_in", "ORDERS_WITH_KNOWN_STATUS_SQL"),
    (validation, "rule_positive", "PRODUCTS_WITHOUT_BAD_PRICE_SQL"),
    (validation, "validation_report", "ORDER_RULE_REJECTIONS_SQL"),
    (validation, "validate_all", "BATCH_VALIDATION_SQL"),
    (quality, "check_not_null", "NULLS_IN_STAGED_ORDERS_SQL"),
    (quality, "check_unique", "DUPLICATED_USER_VALUES_SQL"),
    (quality, "check_accepted_values", "UNACCEPTED_STATUSES_SQL"),
    (quality, "check_relationships", "FACT_ORPHAN_KEYS_SQL"),
    (quality, "check_suite", "DECLARED_TEST_FAILURES_SQL"),
    (quality, "check_row_counts", "MART_ROW_COUNTS_SQL"),
    (quality, "check_null_keys", "FACT_NULL_KEYS_SQL"),
    (quality, "revenue_anomaly", "LATEST_DAY_REVENUE_DEVIATION_SQL"),
    (quality, "source_constraint_audit", "SOURCE_RULE_BREACHES_SQL"),
    (io, "incremental_orders", "CHANGED_ORDERS_SQL"),
    (io, "incremental_order_items", "LINES_OF_CHANGED_ORDERS_SQL"),
    (io, "stamp_loaded_at", "STAMPED_LINES_SQL"),
    (customers, "customer_cohort_retention", "COHORT_RETENTION_SQL"),
    (customers, "products_bought_together", "PRODUCT_PAIRS_SQL"),
    (customers, "seller_email_conflicts", "SELLER_EMAIL_CONFLICTS_SQL"),
    (customers, "customers_in_range", "CUSTOMERS_IN_RANGE_SQL"),
    (customers, "order_bursts", "ORDER_BURSTS_SQL"),
    (arrivals, "late_arriving_lines", "LATE_LINES_SQL"),
    (insights, "revenue_subtotals", "REVENUE_SUBTOTALS_SQL"),
    (insights, "seller_assortment_gaps", "UNSOLD_PRODUCTS_SQL"),
    (history, "landing_reload_audit", "LANDING_RELOADS_SQL"),
    (insights, "category_tree_revenue", "CATEGORY_TREE_REVENUE_SQL"),
    (insights, "delivery_times", "DELIVERY_TIMES_SQL"),
    (insights, "seller_delivery_performance", "SELLER_DELIVERY_PERFORMANCE_SQL"),
    (history, "status_path_breaches", "STATUS_PATH_BREACHES_SQL"),
    (identities, "customer_identities", "CUSTOMER_IDENTITIES_SQL"),
    (statements, "seller_statements", "SELLER_STATEMENTS_SQL"),
    (jobs, "landing_archive", "LANDING_ARCHIVE_SQL"),
]


@pytest.mark.parametrize("model", WAREHOUSE_MODELS)
def test_models_match_reference(spark, small_dir, odd_dir, model):
    for folder in (small_dir, odd_dir):
        assert_same_rows(getattr(warehouse, model)(spark, folder), folder, reference_sql(model))


@pytest.mark.parametrize("module,plan,sql", PLANS, ids=[p[1] for p in PLANS])
def test_plans_match_reference(spark, small_dir, odd_dir, module, plan, sql):
    for folder in (small_dir, odd_dir):
        assert_same_rows(getattr(module, plan)(spark, folder), folder, getattr(module, sql))


def test_sort_global_is_ordered(spark, odd_dir):
    assert_same_rows(relational.sort_global(spark, odd_dir), odd_dir, relational.ORDERS_BY_CREATION_SQL,
                     ordered=True)


def test_published_view_and_table_match_models(spark, small_dir):
    assert_same_rows(io.materialize_view(spark, small_dir), small_dir, reference_sql("stg_orders"))
    assert_same_rows(io.materialize_table(spark, small_dir), small_dir, reference_sql("fact_orders"))
