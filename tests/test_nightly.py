"""The nightly chain on a small shop whose rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from souk import schemas
from souk.jobs import nightly
from souk.sinks.store import WarehouseStore

NIGHT = dt.date(2024, 3, 2)
CREATED = dt.datetime(2024, 3, 1, 9)


def shop(spark, product_of_line=7, **changes):
    tables = {
        "users": spark.createDataFrame([(1, "An", "an@x", None, "Huế", "male", CREATED)], schemas.USERS),
        "sellers": spark.createDataFrame([(2, "Shop", "s@x", "Huế", D("4.5"), CREATED)], schemas.SELLERS),
        "categories": spark.createDataFrame([(3, "Bags", None)], schemas.CATEGORIES),
        "products": spark.createDataFrame([(7, 2, 3, "Bag", D("9.00"), 5, CREATED, True)], schemas.PRODUCTS),
        "orders": spark.createDataFrame([(10, 1, "delivered", D("1.00"), "cod", CREATED, CREATED)], schemas.ORDERS),
        "order_items": spark.createDataFrame([(100, 10, product_of_line, 2, D("8.00"))], schemas.ORDER_ITEMS),
    } | changes
    return tables.__getitem__


def test_every_step_succeeds(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path))
    result = nightly.nightly_run(spark, shop(spark), store, NIGHT)
    assert result.steps == [("ingest", "succeeded"), ("build", "succeeded"), ("health_checks", "succeeded")], result.errors
    (row,) = store.table("fact_orders").collect()
    assert (row.order_id, row.seller_key, row.date_key, row.total_amount) == (10, 2, 20240301, D("16.00"))
    assert store.table("rpt_seller_ranking").count() == 1


def fails(*_, **__):
    raise RuntimeError("made up")


@pytest.mark.parametrize("failed", nightly.STEPS)
def test_the_chain_stops_at_the_first_failed_step(spark, tmp_path, monkeypatch, failed):
    read = shop(spark)
    if failed == "ingest":
        read = shop(spark, users=spark.createDataFrame([(1, "An")], "user_id bigint, name string"))
    elif failed == "build":
        # No product 8 exists: a data test finds the orphan line.
        read = shop(spark, product_of_line=8)
    else:
        monkeypatch.setattr(nightly, "health_checks", fails)
    store = WarehouseStore(spark, str(tmp_path))
    result = nightly.nightly_run(spark, read, store, NIGHT)
    at = nightly.STEPS.index(failed)
    assert [status for _, status in result.steps] == ["succeeded"] * at + ["failed"] + ["not_run"] * (2 - at)
    assert list(result.errors) == [failed]
    assert store.landing("orders").count() == (0 if failed == "ingest" else 1)
    assert store.has_table("rpt_daily_revenue") == (failed != "ingest")
