"""Merging new landing loads into the stored staging and fact tables.

Instead of rebuilding from every load, the new valid versions are merged by key into
the staged orders and lines: the winner over (old winner + new versions) is the winner
over all versions, because the version order is total. The three tables are stored in
key ranges. Only ranges with a changed key are written again, and only fact rows of
changed lines, or of lines of changed orders, are computed again. Merging the same
loads twice changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.dates import ntz_literal
from souk.sinks.ranges import RANGE_WIDTH, RangedTable
from souk.sinks.store import WarehouseStore
from souk.warehouse import marts, staging


def day_window(stamp: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime.combine(stamp.date(), dt.time())
    return start, start + dt.timedelta(days=1)


def loads_between(raw: DataFrame, start: dt.datetime, end: dt.datetime | None) -> DataFrame:
    cond = F.col("_loaded_at") >= ntz_literal(start)
    if end is not None:
        cond = cond & (F.col("_loaded_at") < ntz_literal(end))
    return raw.where(cond)


def loads_before(raw: DataFrame, end: dt.datetime) -> DataFrame:
    return raw.where(F.col("_loaded_at") < ntz_literal(end))


class CurrentFact:
    """The staged orders and lines and the fact, each in ranges of its key."""

    def __init__(self, store: WarehouseStore, width: int = RANGE_WIDTH):
        self.store = store
        self.orders = RangedTable(store, "stg_orders", "order_id", width)
        self.lines = RangedTable(store, "stg_order_items", "item_id", width)
        self.fact = RangedTable(store, "fact_orders", "item_id", width)

    @property
    def merged_until(self) -> dt.datetime | None:
        """All loads before this time are in the fact; None before the first build."""
        return dt.datetime.fromisoformat(self.fact.note) if self.fact.note else None

    def rebuild(self, raw_orders: DataFrame, raw_lines: DataFrame, products: DataFrame, until: dt.datetime) -> None:
        """Build all three tables from the loads before ``until``."""
        self.orders.write(staging.stg_orders(loads_before(raw_orders, until)))
        self.lines.write(staging.stg_order_items(loads_before(raw_lines, until)))
        self.fact.write(marts.fact_orders(self.lines.rows(), self.orders.rows(), products), note=until.isoformat())

    def _stored(self, name: str, rows: DataFrame) -> DataFrame:
        self.store.write_table(name, rows)
        return self.store.table(name)

    def merge(self, new_orders: DataFrame, new_lines: DataFrame, products: DataFrame, until: dt.datetime) -> None:
        """Merge landing rows into the tables.

        Each step stores its result before the next one reads it. The fact is written
        last and notes ``until``, so a merge that failed halfway is simply run again.
        """
        orders = self._stored("new_orders", staging.stg_orders(new_orders))
        lines = self._stored("new_order_items", staging.stg_order_items(new_lines))
        touched_orders, touched_lines = self.orders.ranges_of(orders), self.lines.ranges_of(lines)
        self.orders.write(staging.stg_orders(self.orders.rows(touched_orders).unionByName(orders)), touched_orders)
        self.lines.write(staging.stg_order_items(self.lines.rows(touched_lines).unionByName(lines).drop("line_total")), touched_lines)

        # A changed order changes the fact rows of all its lines, also of those that did not land again.
        of_orders = self.lines.rows().where(self.orders.within(touched_orders, "order_id")).join(
            orders.select("order_id"), "order_id", "left_semi")
        changed = self._stored("changed_lines", of_orders.select("item_id").union(lines.select("item_id")).distinct())
        touched = self.fact.ranges_of(changed)
        again = self._stored("changed_staging", self.lines.rows(touched).join(changed, "item_id", "left_semi"))
        their_orders = self.orders.rows(self.orders.ranges_of(again, "order_id"))
        kept = self.fact.rows(touched).join(changed, "item_id", "left_anti")
        self.fact.write(marts.fact_orders(again, their_orders, products).unionByName(kept), touched, until.isoformat())


def refresh_fact(store: WarehouseStore, raw_orders: DataFrame, raw_order_items: DataFrame, products: DataFrame,
                 stamp: dt.datetime, width: int = RANGE_WIDTH) -> DataFrame:
    """The fact as of the end of ``stamp``'s day.

    Merges what landed since the stored fact was last brought up to date, and that day
    in any case. Where nothing is stored yet, or a later state, the state left by all
    earlier days is built first.
    """
    start, end = day_window(stamp)
    current = CurrentFact(store, width)
    if current.merged_until is None or current.merged_until > end:
        current.rebuild(raw_orders, raw_order_items, products, start)
    since = min(start, current.merged_until)
    current.merge(loads_between(raw_orders, since, end), loads_between(raw_order_items, since, end), products, end)
    return current.fact.rows()


def latest_stamp(raw_orders: DataFrame) -> dt.datetime:
    return raw_orders.agg(F.max("_loaded_at")).first()[0]
