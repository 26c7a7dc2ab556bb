"""Customer reports on small tables whose rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from souk.plans.arrivals import late_lines
from souk.plans.customers import bursts, customers_within
from souk.schemas import landing_schema

DAY = dt.datetime(2024, 5, 1)


def at(minutes, seconds=0):
    return DAY + dt.timedelta(minutes=minutes, seconds=seconds)


def test_bursts_end_after_a_gap_of_more_than_an_hour(spark):
    placed = [(1, 5, at(0)), (2, 5, at(60)), (3, 5, at(120)), (4, 5, at(180, 1)), (5, 6, at(1)), (6, 5, None), (7, 5, at(180, 1))]
    orders = spark.createDataFrame([(o, u, D("1.50") if o != 2 else None, t) for o, u, t in placed],
                                   "order_id bigint, user_id bigint, shipping_fee decimal(10,2), created_at timestamp_ntz")
    lines = spark.createDataFrame([(1, 9), (1, 9), (3, 9), (2, 8), (3, 7), (4, 7), (1, None), (2, None)], "order_id bigint, product_id bigint")
    assert sorted(map(tuple, bursts(orders, lines).collect())) == [
        (5, at(0), at(120), 3, [1, 2, 3], D("3.00"), [9]), (5, at(180, 1), at(180, 1), 2, [4, 7], D("3.00"), [])]
    assert bursts(orders.limit(0), lines).count() == 0


def test_customers_within_any_span(spark):
    days = {1: [0, 1, 5], 2: [3], 3: [3, 3, 5]}
    rows = [(user, DAY + dt.timedelta(days=n, hours=3), "pending") for user, ns in days.items() for n in ns]
    fact = spark.createDataFrame([*rows, (4, DAY, "cancelled"), (4, DAY, None)], "user_key bigint, order_created_at timestamp_ntz, status string")
    got = {((r.day - DAY.date()).days, r.span_days): r.customers for r in customers_within(fact, (1, 2, 4)).collect()}
    assert got == {(d, s): sum(any(d - s < n <= d for n in ns) for ns in days.values()) for d in range(6) for s in (1, 2, 4)}


def test_late_lines_are_valued_as_on_their_day(spark):
    def load(day):
        return DAY + dt.timedelta(days=day, hours=1)

    def order(number, status, day):
        return number, 5, status, D("1.00"), "cod", DAY, load(day), load(day)
    orders = spark.createDataFrame([order(1, "pending", 1), order(1, "shipped", 2), order(1, "cancelled", 6), order(2, "pending", 4)],
                                   landing_schema("orders"))
    lines = spark.createDataFrame([
        (10, 1, 7, 1, D("5.00"), load(1)), (11, 1, 7, 2, D("5.00"), load(2)), (12, 1, 7, 3, D("5.00"), load(5)),
        (12, 1, 7, 9, D("5.00"), load(6)), (13, 1, 7, 1, D("5.00"), load(6)), (14, 2, 7, 1, D("5.00"), load(3)),
        (15, 1, 7, 0, D("5.00"), load(7))], landing_schema("order_items"))
    assert sorted(tuple(r)[1:] for r in late_lines(orders, lines).collect()) == sorted([
        (0, 0, D("0.00"), 0), (1, 1, D("10.00"), 1), (0, 0, D("0.00"), 0), (1, 1, D("15.00"), 1), (1, 1, D("0.00"), 0)])
