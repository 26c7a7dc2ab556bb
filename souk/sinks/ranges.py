"""A stored table in ranges of its key, so an update rewrites only what it touches.

Layout below the warehouse root::

    ranges/<name>/data/<build>/range=<n>/   Parquet files of one key range
    ranges/<name>/builds/<build>/           which folder holds each range now

An update writes new files for the ranges it touches and then a new list, which names
the old files for all other ranges. The list counts only once it is complete, so
readers see the table as it was until then. Shop ids grow with time: a day's orders
and lines lie in the latest ranges but for a few stragglers.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from souk.sinks.store import SUCCESS, WarehouseStore, _build_id, complete_builds

RANGE_WIDTH = 1 << 20
RANGE = "__range"


class RangedTable:
    """``width`` is the number of key values in a range; it is fixed by the first write."""

    def __init__(self, store: WarehouseStore, name: str, key: str, width: int = RANGE_WIDTH):
        self.store, self.key = store, key
        self.folder = f"{store.root}/ranges/{name}"
        self.state = {"width": width, "schema": None, "ranges": {}, "note": None}
        builds = complete_builds(store.spark, f"{self.folder}/builds")
        if builds:
            self.state = json.loads(store._read_text(f"{builds[-1]}/ranges.json"))

    @property
    def note(self) -> str | None:
        """What the last writer noted about the contents; None if nothing was written yet."""
        return self.state["note"]

    def range_of(self, key: Column) -> Column:
        return F.floor(key / self.state["width"])

    def ranges_of(self, keys: DataFrame, key: str | None = None) -> list[int]:
        """The ranges that hold ``keys``; at most one value per range reaches the driver."""
        found = keys.select(self.range_of(F.col(key or self.key)).alias(RANGE)).distinct()
        return sorted(r[0] for r in found.collect() if r[0] is not None)

    def within(self, ranges: Iterable[int], key: str | None = None) -> Column:
        """A filter for the keys of ``ranges`` that Parquet statistics can apply."""
        column, spans = F.col(key or self.key), []
        for n in sorted(ranges):
            if spans and spans[-1][1] == n:
                spans[-1][1] = n + 1
            else:
                spans.append([n, n + 1])
        inside = F.lit(False)
        for first, end in spans:
            inside = inside | ((column >= first * self.state["width"]) & (column < end * self.state["width"]))
        return inside

    def rows(self, ranges: Iterable[int] | None = None) -> DataFrame:
        """The whole table, or the rows of some ranges."""
        chosen = self.state["ranges"] if ranges is None else [str(n) for n in ranges if str(n) in self.state["ranges"]]
        paths = [f"{self.folder}/data/{self.state['ranges'][n]}" for n in chosen]
        schema = StructType.fromJson(self.state["schema"])
        if not paths:
            return self.store.spark.createDataFrame([], schema)
        return self.store.spark.read.schema(schema).parquet(*paths)

    def write(self, rows: DataFrame, ranges: Iterable[int] | None = None, note: str = "") -> None:
        """Make ``rows`` the contents of ``ranges``, or of the whole table.

        Every row has a key, within ``ranges`` if they are given.
        """
        build = _build_id()
        path = f"{self.folder}/data/{build}"
        keyed = rows.withColumn(RANGE, self.range_of(F.col(self.key)))
        keyed.hint("rebalance", RANGE).write.partitionBy(RANGE).parquet(path)
        kept = {} if ranges is None else {n: p for n, p in self.state["ranges"].items() if int(n) not in set(ranges)}
        fs, folder = self.store._fs(path)
        names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
        written = {name.split("=")[1]: f"{build}/{name}" for name in names if name.startswith(f"{RANGE}=")}
        self.state = self.state | {"schema": rows.schema.jsonValue(), "ranges": kept | written, "note": note}
        self.store._write_text(f"{self.folder}/builds/{build}/ranges.json", json.dumps(self.state))
        self.store._write_text(f"{self.folder}/builds/{build}/{SUCCESS}", "")
