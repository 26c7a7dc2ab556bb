"""Edge cases on small rows built by the tests: rule order, NULL handling,
version choice, report arithmetic, checks and thresholds. Every row here is
made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from souk import schemas
from souk.functions.dates import calendar
from souk.functions.money import safe_percentage
from souk.quality import checks
from souk.warehouse import marts, reports, staging

T = dt.datetime


def orders(spark, rows, loaded=False):
    schema = schemas.landing_schema("orders") if loaded else schemas.ORDERS
    return spark.createDataFrame(rows, schema)


def items(spark, rows, loaded=False):
    schema = schemas.landing_schema("order_items") if loaded else schemas.ORDER_ITEMS
    return spark.createDataFrame(rows, schema)


def test_latest_load_wins_even_with_older_update(spark):
    raw = orders(spark, [
        (1, 3, "shipped", None, "cod", T(2024, 1, 1), T(2024, 1, 5), T(2024, 1, 6, 1)),
        (1, 3, "pending", None, "cod", T(2024, 1, 1), T(2024, 1, 2), T(2024, 1, 7, 1)),
        (1, None, "delivered", None, "cod", T(2024, 1, 1), T(2024, 1, 9), T(2024, 1, 8, 1)),
    ], loaded=True)
    (row,) = staging.stg_orders(raw).collect()
    assert row.status == "pending"


def test_invalid_newest_line_keeps_older_version(spark):
    raw = items(spark, [(10, 1, 7, 2, D("5.00"), T(2024, 1, 1)), (10, 1, 7, 0, D("5.00"), T(2024, 1, 2))],
                loaded=True)
    (row,) = staging.stg_order_items(raw).collect()
    assert row.quantity == 2 and row.line_total == D("10.00")


def _fact(spark, lines, status="returned", fee="15.00", day=T(2024, 3, 1)):
    o = orders(spark, [(1, 5, status, D(fee), "cod", day, day, T(2024, 3, 2))], loaded=True)
    i = items(spark, lines, loaded=True)
    p = spark.createDataFrame([(7, 2, 26, "Bag", D("10.00"), 1, None, True)], schemas.PRODUCTS)
    c = spark.createDataFrame([(26, "Bags", None)], schemas.CATEGORIES)
    stg_p = staging.stg_products(p, c)
    return marts.fact_orders(staging.stg_order_items(i), staging.stg_orders(o), stg_p), marts.dim_products(stg_p)


def test_return_rate_counts_lines_and_shipping_repeats(spark):
    fact, products = _fact(spark, [(n, 1, 7, 1, D("10.00"), T(2024, 3, 2)) for n in (1, 2, 3)])
    sellers = spark.createDataFrame([(2, 2, "Shop", "City", D("4.5"), None)],
                                    "seller_key bigint, seller_id bigint, name string, city string, "
                                    "rating decimal(3,1), joined_at timestamp_ntz")
    (seller,) = reports.rpt_seller_ranking(fact, sellers, products).collect()
    assert seller.return_rate_pct == 300.0 and seller.revenue_percentile == 0.0
    (daily,) = reports.rpt_daily_revenue(fact, calendar(spark), products).collect()
    assert daily.total_shipping_fees == D("45.00") and daily.total_orders == 1


def test_daily_report_moves_lines_once(spark):
    fact, products = _fact(spark, [(1, 1, 7, 1, D("10.00"), T(2024, 3, 2))])
    stored = spark.createDataFrame(fact.collect(), fact.schema)
    report = reports.rpt_daily_revenue(stored, calendar(spark), products)
    plan = report._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert any("hashpartitioning(date_key" in line for line in dealt)
    assert not any("order_id" in line or "full_date" in line for line in dealt)


def test_rolling_mean_spans_seven_rows(spark):
    rows = [(D(v), T(2024, 1, 1 + v)) for v in range(8)]
    df = spark.createDataFrame([(1, r[1].date(), r[0]) for r in rows], "c bigint, d date, v decimal(33,2)")
    from souk.operators.windows import rolling_mean
    out = rolling_mean(df, ["c"], [F.col("d")], "v", 6, "m").orderBy("d").collect()
    assert out[-1].m == pytest.approx(sum(range(1, 8)) / 7)
    assert out[0].m == 0.0


def test_week_partition_pairs_calendar_year_with_iso_week(spark):
    cal = {r.full_date: (r.year, r.week_of_year) for r in calendar(spark, "2024-01-01", "2024-12-31").collect()}
    assert cal[dt.date(2024, 1, 1)] == cal[dt.date(2024, 12, 30)] == (2024, 1)


def test_ties_share_rank_and_running_sum_uses_key(spark):
    from souk.operators.windows import ordered_rank
    df = spark.createDataFrame([(2, "a", D("5.00")), (1, "a", D("5.00")), (3, "a", D("1.00")), (4, "a", None)],
                               "k bigint, g string, v decimal(33,2)")
    out = {r.k: r for r in ordered_rank(df, ["g"], "v", cumsum_col="cum", tiebreak=[F.col("k")]).collect()}
    assert out[1].rank == out[2].rank == 1 and out[3].rank == 3 and out[4].rank == 4
    assert out[1].cum == D("5.00") and out[2].cum == D("10.00") and out[3].cum == D("11.00")


def test_ordered_rank_equals_window_rank(spark):
    import random

    from pyspark.sql import Window

    from souk.operators.windows import ordered_rank
    rng = random.Random(7)
    rows = [(i, rng.choice(["x", "y", None]),
             None if rng.random() < 0.05 else D(rng.choice([0, 1, 5, 5, 17, -3, 1000, 123456]) + rng.randint(0, 3)))
            for i in range(400)]
    df = spark.createDataFrame(rows, "k bigint, g string, v decimal(33,2)")
    got = {r.k: (r.rank, r.pct) for r in ordered_rank(df, ["g"], "v", percent_col="pct").collect()}
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    want = {r.k: (r.r, r.p) for r in df.select("k", F.rank().over(w).alias("r"),
                                                   F.percent_rank().over(w).alias("p")).collect()}
    assert got == want


@pytest.mark.parametrize("num,den", [(1, 32), (1, 8), (3, 2), (0, 5), (2469, 20000), (7, 0), (200, 3)])
def test_safe_percentage_is_exact_half_even(spark, num, den):
    (row,) = spark.createDataFrame([(num, den)], "n bigint, d bigint").select(
        safe_percentage(F.col("n"), F.col("d")).alias("p")).collect()
    if den == 0:
        assert row.p is None
        return
    exact = Fraction(100 * num, den)
    expected = round(exact * 100) / 100
    assert row.p == float(expected)


def test_duplicated_values_and_orphan_rows(spark):
    users = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "email string")
    assert checks.duplicated_values(users, "email").first().failures == 1
    child = spark.createDataFrame([(9,), (9,), (9,), (1,), (None,)], "k bigint")
    parent = spark.createDataFrame([(1,)], "k bigint")
    assert checks.orphan_rows(child, "k", parent, "k").first().failures == 3


@pytest.mark.parametrize("revenues,status", [((10, 90), "ok"), ((10, 91), "alert"), ((), "skipped")])
def test_revenue_anomaly_threshold(spark, revenues, status):
    days = [T(2026, 12, 28), T(2026, 12, 29)]
    rows = [(n, n, 1, 1, 1, None, int(dt.date.strftime(days[n].date(), "%Y%m%d")), 1, D(v), D("0"), D(v),
             "delivered", "cod", days[n]) for n, v in enumerate(revenues)]
    fact = spark.createDataFrame(rows, "order_item_key bigint, item_id bigint, order_id bigint, user_key bigint, "
                                       "product_key bigint, seller_key bigint, date_key int, quantity int, "
                                       "unit_price decimal(12,2), shipping_fee decimal(10,2), "
                                       "total_amount decimal(23,2), status string, payment_method string, "
                                       "order_created_at timestamp_ntz")
    (row,) = checks.revenue_anomaly(fact, calendar(spark), "2027-01-01").collect()
    assert row.status == status
    if status == "ok":
        assert row.deviation == pytest.approx(0.8)


def test_empty_fact_fails_row_counts_and_passes_null_keys(spark):
    from souk.jobs.health import health_checks
    fact = spark.createDataFrame([], "user_key bigint, product_key bigint, date_key int, status string, "
                                     "total_amount decimal(23,2)")
    tables = {"dim_users": spark.range(1), "dim_products": spark.range(1), "dim_sellers": spark.range(1),
              "dim_date": calendar(spark), "fact_orders": fact}
    result = health_checks(tables, strict=False)
    assert dict(result.statuses) == {"row_counts": "fail", "null_keys": "pass", "revenue_anomaly": "not_run"}
    assert result.empty_tables == ["fact_orders"]


def test_cutoff_precedence():
    from souk.functions.dates import parse_cutoff
    assert parse_cutoff("2026-12-31", full_load=True) == dt.date(1970, 1, 1)
    assert parse_cutoff("2026-12-31T23:10:00") == dt.date(2026, 12, 31)
    assert parse_cutoff("2026-12-31 05:00:00", run_date=dt.date(2027, 1, 2)) == dt.date(2026, 12, 31)
    assert parse_cutoff(None, run_date=dt.date(2027, 1, 2)) == dt.date(2027, 1, 2)
    assert parse_cutoff(None) == dt.date.today() - dt.timedelta(days=1)
    with pytest.raises(ValueError):
        parse_cutoff("31/12/2026")


def test_category_roots_follow_existing_parents(spark):
    from souk.plans.insights import category_roots
    # Made-up tree: a chain of 20 below category 1; 40 names a missing parent; 51 leads into a cycle.
    chain = [(n, "C", n - 1 if n > 1 else None) for n in range(1, 21)]
    tree = spark.createDataFrame(chain + [(40, "D", 99), (50, "E", 52), (51, "F", 50), (52, "G", 50)],
                                 schemas.CATEGORIES)
    roots = {r.category_id: (r.root_id, r.depth) for r in category_roots(tree).collect()}
    assert [roots[n] for n in range(1, 21)] == [(1, n - 1) for n in range(1, 21)]
    assert roots[40] == (40, 0)
    assert roots[50] == roots[51] == roots[52] == (None, None)


def test_running_sum_carries_the_total_past_null_values(spark):
    from souk.operators.windows import ordered_rank
    df = spark.createDataFrame([(1, "a", D("5.00")), (2, "a", D("3.00")), (3, "a", None), (4, "b", None)],
                               "k bigint, g string, v decimal(33,2)")
    out = {r.k: r.cum for r in ordered_rank(df, ["g"], "v", cumsum_col="cum", tiebreak=[F.col("k")]).collect()}
    assert out == {1: D("5.00"), 2: D("8.00"), 3: D("8.00"), 4: None}


def test_rows_without_a_group_are_numbered_in_ranges(spark):
    from souk.operators.windows import sequence_in_group
    rows = [(n * 3, None if n % 4 else n % 8) for n in range(500)]
    df = spark.createDataFrame(rows, "k bigint, g bigint").repartition(5)
    got = {r.k: r.seq for r in sequence_in_group(df, "g", "k", width_bits=6).collect()}
    seen, want = {}, {}
    for k, g in sorted(rows, key=lambda r: r[0]):
        seen[g] = want[k] = seen.get(g, 0) + 1
    assert got == want


def test_reports_on_a_small_fact(spark):
    day, next_day, load = T(2024, 3, 1), T(2024, 3, 2), T(2024, 3, 3)
    o = orders(spark, [(1, 5, "delivered", D("2.00"), "cod", day, day, load),
                       (2, 5, "returned", D("1.00"), "cod", next_day, next_day, load),
                       (3, 6, "cancelled", D("9.00"), "cod", next_day, next_day, load)], loaded=True)
    i = items(spark, [(1, 1, 7, 2, D("9.00"), load), (2, 1, 8, 1, D("4.00"), load), (3, 2, 7, 1, D("10.00"), load),
                      (4, 3, 8, 5, D("4.00"), load)], loaded=True)
    p = spark.createDataFrame([(7, 2, 26, "Bag", D("10.00"), 1, None, True), (8, 3, 26, "Hat", D("4.00"), 1, None, True)],
                              schemas.PRODUCTS)
    c = spark.createDataFrame([(26, "Wear", None)], schemas.CATEGORIES)
    s = spark.createDataFrame([(2, "Shop", None, "Huế", D("4.5"), None), (3, "Den", None, None, None, None)],
                              schemas.SELLERS)
    fact = marts.fact_orders(staging.stg_order_items(i), staging.stg_orders(o), p)
    products = marts.dim_products(staging.stg_products(p, c))

    daily = [r[0:1] + r[7:] for r in map(tuple, reports.rpt_daily_revenue(fact, calendar(spark), products).collect())]
    assert sorted(daily) == [
        (dt.date(2024, 3, 1), "Wear", "delivered", "cod", 1, 3, D("22.00"), D("4.00"), 11.0, 22.0, 1),
        (dt.date(2024, 3, 2), "Wear", "returned", "cod", 1, 1, D("10.00"), D("1.00"), 10.0, 16.0, 2)]
    assert sorted(map(tuple, reports.rpt_product_performance(fact, products).collect())) == [
        (7, "Bag", "Wear", 2, 2, 3, D("28.00"), 9.5, D("10.00"), -0.5, 1, 1, D("28.00"), 50.0),
        (8, "Hat", "Wear", 3, 1, 1, D("4.00"), 4.0, D("4.00"), 0.0, 0, 2, D("32.00"), 0.0)]
    assert sorted(map(tuple, reports.rpt_seller_ranking(fact, marts.dim_sellers(s), products).collect())) == [
        (2, "Shop", "Huế", D("4.5"), "Wear", 2, 3, D("28.00"), 14.0, 1, 0, 1, 0.0, 50.0),
        (3, "Den", None, None, "Wear", 2, 6, D("24.00"), 12.0, 0, 1, 2, 1.0, 0.0)]


def test_strict_health_checks_name_every_empty_table(spark):
    from souk.jobs.health import health_checks
    fact = spark.createDataFrame([], "user_key bigint, product_key bigint, date_key int, status string, "
                                     "total_amount decimal(23,2)")
    tables = {"dim_users": spark.range(0), "dim_products": spark.range(1), "dim_sellers": spark.range(1),
              "dim_date": calendar(spark), "fact_orders": fact}
    with pytest.raises(Exception, match="dim_users.*fact_orders"):
        health_checks(tables, strict=True)


def test_ordered_running_sum_equals_window_sum(spark):
    import random

    from pyspark.sql import Window

    from souk.operators.windows import ordered_rank
    rng = random.Random(11)
    rows = [(i, rng.choice(["a", "b", None]), D(rng.choice([-50, 0, 3, 3, 40, 700, 90000])) + D(rng.randint(0, 2)))
            for i in range(300)]
    df = spark.createDataFrame(rows, "k bigint, g string, v decimal(33,2)")
    got = {r.k: r.cum for r in ordered_rank(df, ["g"], "v", cumsum_col="cum", tiebreak=[F.col("k")]).collect()}
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("k")).rowsBetween(Window.unboundedPreceding, 0)
    want = {r.k: r.cum for r in df.select("k", F.sum("v").over(w).cast("decimal(38,2)").alias("cum")).collect()}
    assert got == want
