"""Archiving landing tables whose rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest

from souk.jobs.archive import archive_table, archived, rows_by_month
from souk.schemas import landing_schema
from souk.sinks.landing import write_landing
from souk.sinks.store import WarehouseStore
from souk.warehouse import staging

OLD, OLDER, NEW = dt.datetime(2025, 12, 3), dt.datetime(2025, 11, 30), dt.datetime(2026, 1, 1)


def order(number, status, loaded, user=5):
    return number, user, status, D("1.00"), "cod", OLDER, OLDER, loaded


ROWS = [order(1, "pending", OLDER), order(1, "shipped", OLD), order(1, "shipped", OLD), order(2, "pending", OLD),
        order(2, "shipped", NEW), order(2, "shipped", NEW), order(3, "pending", OLD, user=None), order(4, None, OLDER),
        order(None, "pending", OLD)]


@pytest.fixture
def store(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path))
    write_landing(spark.createDataFrame(ROWS, landing_schema("orders")), store.landing_path("orders"), "orders", "append")
    return store


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_outdated_versions_move_and_staging_stays(store):
    before = rows(staging.stg_orders(store.landing("orders")))
    assert archive_table(store, "orders", NEW) == 5
    assert rows(store.landing("orders")) == Counter([ROWS[1], *ROWS[4:6], ROWS[7]])
    assert rows(store.landing("orders")) + rows(archived(store, "orders")) == Counter(ROWS)
    assert rows(staging.stg_orders(store.landing("orders"))) == before
    assert {r.load_month.month: (r.kept, r.archived) for r in rows_by_month(store, "orders").collect()} == {11: (1, 1), 12: (1, 4), 1: (2, 0)}
    assert archive_table(store, "orders", NEW) == 0
    assert rows(store.landing("orders")) + rows(archived(store, "orders")) == Counter(ROWS)


def test_a_run_that_fails_after_writing_the_archive_changes_nothing(store, monkeypatch):
    with monkeypatch.context() as broken:
        broken.setattr(store, "landing_path", lambda table: "unknown://nowhere" if broken_now else f"{store.root}/landing/{table}")
        broken_now = False
        landing = store.landing("orders")
        broken.setattr(store, "landing", lambda table: landing)
        broken_now = True
        with pytest.raises(Exception, match="unknown"):
            archive_table(store, "orders", NEW)
    assert rows(store.landing("orders")) == Counter(ROWS)
    assert archived(store, "orders").count() == 0
    assert archive_table(store, "orders", NEW) == 5
    assert rows(store.landing("orders")) + rows(archived(store, "orders")) == Counter(ROWS)
