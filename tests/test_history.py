"""Landing history reports on small landing tables, made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from souk import schemas
from souk.plans import history
from souk.warehouse import marts, staging

T = dt.datetime


def landed(spark, table, rows):
    return spark.createDataFrame(rows, schemas.landing_schema(table))


def order(day, load, status, order_id=1, user=5):
    return order_id, user, status, D("1.00"), "cod", T(2024, 1, 1), T(2024, 1, day), load


def test_status_steps_follow_the_loads(spark):
    loads = [T(2024, 1, d, 1) for d in range(1, 8)]
    raw = landed(spark, "orders", [
        order(1, loads[0], "pending"), order(1, loads[0], "pending"), order(2, loads[1], "pending"),
        order(3, loads[2], "shipped"), order(4, loads[2], None), order(2, loads[3], "pending"),
        order(6, loads[4], "lost", user=None), order(6, loads[5], "delivered")])
    steps = history.status_steps(raw)
    assert sorted(map(tuple, steps.collect())) == [
        (1, 1, "pending", loads[0]), (1, 2, None, loads[2]), (1, 3, "pending", loads[3]), (1, 4, "delivered", loads[5])]
    items = landed(spark, "order_items", [(n, 1, 7, 1, D("2.00"), loads[0]) for n in (1, 2)])
    products = spark.createDataFrame([(7, 2, 26, "Bag", D("10.00"), 1, None, True)], schemas.PRODUCTS)
    fact = marts.fact_orders(staging.stg_order_items(items), staging.stg_orders(raw), products)
    (row,) = history.fulfilment_times(steps, fact, products).collect()
    assert (row.seller_id, row.category_id, row.orders, row.mean_hours) == (2, 26, 1, 120.0)


def test_differences_between_source_and_staging(spark):
    schema = "order_id bigint, user_id bigint, status string"
    source = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 1, "c"), (4, None, "d"), (6, 1, None)], schema)
    staged = spark.createDataFrame([(1, 1, "a"), (2, 9, "B"), (5, 1, "e"), (6, 1, None)], schema)
    found = history.differences(source, staged, "order_id", "orders", source.user_id.isNotNull())
    assert {r.id: (r.difference, r.changed_columns) for r in found.collect()} == {
        2: ("changed", ["user_id", "status"]), 3: ("missing", []), 4: ("invalid", []), 5: ("gone", [])}


def test_revenue_is_restated_after_late_changes(spark):
    first, later = T(2024, 1, 2, 1), T(2024, 1, 5, 1)
    orders = landed(spark, "orders", [order(1, first, "pending"), order(3, later, "cancelled"),
                                      order(1, first, "pending", 2), order(1, later, "pending", 3)])
    items = landed(spark, "order_items", [(1, 1, 7, 1, D("5.00"), first), (2, 2, 7, 1, D("3.00"), first),
                                          (2, 2, 7, 2, D("3.00"), later), (3, 3, 7, 1, D("1.00"), later)])
    products = spark.createDataFrame([], schemas.PRODUCTS)
    (row,) = history.restated_revenue(orders, items, products).collect()
    assert tuple(row) == (dt.date(2024, 1, 1), dt.date(2024, 1, 2), D("8.00"), D("7.00"), D("-1.00"))


def test_impossible_moves_tell_late_versions_from_faults(spark):
    loads = [T(2024, 1, d, 1) for d in range(1, 9)]
    raw = landed(spark, "orders", [
        order(1, loads[0], "pending"), order(4, loads[1], "delivered"), order(3, loads[2], "shipped"),
        order(5, loads[3], "Lost"), order(6, loads[4], "returned"), order(7, loads[5], None), order(8, loads[6], "pending"),
        order(1, loads[0], "cancelled", 2), order(2, loads[1], "cancelled", 2), order(1, loads[0], "pending", 3), order(2, loads[1], "returned", 3)])
    assert sorted(map(tuple, history.impossible_moves(raw).collect())) == [
        (1, 3, "delivered", "shipped", loads[2], True), (1, 7, "returned", "pending", loads[6], False)]
