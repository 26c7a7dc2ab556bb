"""The nightly chain: ingest, then build and test, then health checks.

Each step runs only after the previous one succeeded; a failed step stops
the chain and the later steps are reported as not run. A revenue alert
does not fail the chain; a failed data test does.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from souk.jobs.build import build_warehouse
from souk.jobs.health import health_checks, stored_tables
from souk.jobs.ingest import daily_ingest
from souk.sinks.store import WarehouseStore
from souk.sources.extract import TableReader

log = logging.getLogger(__name__)

STEPS = ["ingest", "build", "health_checks"]


@dataclass
class ChainResult:
    steps: list[tuple[str, str]] = field(default_factory=list)
    errors: dict[str, str] = field(default_factory=dict)

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.steps, "step string, status string")


def nightly_run(spark: SparkSession, read: TableReader, store: WarehouseStore, run_date: dt.date,
                loaded_at: str | dt.datetime | None = None) -> ChainResult:
    """Run the chain for ``run_date``: the cut-off is the day before it and
    the health checks look back from ``run_date``."""
    cutoff = run_date - dt.timedelta(days=1)
    stamp = loaded_at or dt.datetime.combine(run_date, dt.time(1, 0, 0))
    actions = {
        "ingest": lambda: daily_ingest(spark, read, store, cutoff, loaded_at=stamp),
        "build": lambda: build_warehouse(store, strict=True),
        "health_checks": lambda: health_checks(stored_tables(store), run_date, strict=True),
    }
    result = ChainResult()
    stopped = False
    for step in STEPS:
        if stopped:
            result.steps.append((step, "not_run"))
            continue
        try:
            actions[step]()
            result.steps.append((step, "succeeded"))
        except Exception as err:
            log.error("nightly step %s failed: %s", step, err)
            result.errors[step] = str(err)
            result.steps.append((step, "failed"))
            stopped = True
    return result
