"""Seller statements on landing tables made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from souk import schemas
from souk.plans.statements import statements


def load(month, day=2):
    return dt.datetime(2025, month, day)


def test_later_months_correct_earlier_ones(spark):
    def order(number, status, loaded):
        return number, 5, status, D("1.00"), "cod", load(1), load(1), loaded
    orders = spark.createDataFrame([
        order(1, "pending", load(1)), order(1, "delivered", load(2)), order(1, "returned", load(5)),
        order(2, "delivered", load(1)), order(2, "returned", load(1, 9)), order(3, "delivered", load(1))],
        schemas.landing_schema("orders"))
    lines = spark.createDataFrame([
        (10, 1, 7, 2, D("5.00"), load(1)), (10, 1, 7, 3, D("5.00"), load(3)), (11, 2, 7, 1, D("9.00"), load(1)),
        (12, 3, 7, 1, D("4.00"), load(4)), (12, 3, 8, 1, D("4.00"), load(6)), (13, 3, 99, 1, D("2.00"), load(1)),
        (13, 3, 99, 0, D("2.00"), load(2))], schemas.landing_schema("order_items"))
    products = spark.createDataFrame([(7, 1), (8, 2)], "product_id bigint, seller_id bigint")
    assert {(r.seller_id, r.month.month): tuple(r)[2:] for r in statements(orders, lines, products).collect()} == {
        (1, 2): (D("10.00"), D("0.00"), D("10.00")),
        (1, 3): (D("0.00"), D("5.00"), D("5.00")),
        (1, 4): (D("4.00"), D("0.00"), D("4.00")),
        (1, 5): (D("0.00"), D("-15.00"), D("-15.00")),
        (1, 6): (D("0.00"), D("-4.00"), D("-4.00")),
        (2, 6): (D("4.00"), D("0.00"), D("4.00")),
        (None, 1): (D("2.00"), D("0.00"), D("2.00"))}
