"""Post-build health checks of the stored warehouse.

Row counts and NULL keys must pass; only then does the revenue anomaly
check run. An anomaly alert is a warning, never a failure; a failed check
fails the job after every result row has been produced.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from souk.quality import checks
from souk.sinks.store import WarehouseStore

log = logging.getLogger(__name__)

COUNTED_TABLES = ["dim_users", "dim_products", "dim_sellers", "dim_date", "fact_orders"]


@dataclass
class HealthResult:
    statuses: list[tuple[str, str]] = field(default_factory=list)
    empty_tables: list[str] = field(default_factory=list)
    anomaly: dict | None = None

    @property
    def failed(self) -> bool:
        return any(status == "fail" for _, status in self.statuses)

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.statuses, "check string, status string")


def health_checks(tables: dict[str, DataFrame], as_of: str | dt.date = "2027-01-01",
                  strict: bool = True) -> HealthResult:
    """Run the checks over ``tables`` (the four dimensions and the fact)."""
    result = HealthResult()
    counts = checks.row_counts({name: tables[name] for name in COUNTED_TABLES}).collect()
    result.empty_tables = [r["table"] for r in counts if r["empty"]]
    result.statuses.append(("row_counts", "fail" if result.empty_tables else "pass"))
    keys = checks.null_keys(tables["fact_orders"]).first()
    result.statuses.append(("null_keys", "pass" if keys["passed"] else "fail"))
    if result.failed:
        result.statuses.append(("revenue_anomaly", "not_run"))
    else:
        row = checks.revenue_anomaly(tables["fact_orders"], tables["dim_date"], as_of).first()
        result.anomaly = row.asDict()
        result.statuses.append(("revenue_anomaly", row["status"]))
        if row["status"] == "alert":
            log.warning("revenue anomaly on %s: deviation %.1f%%", row["latest_day"], 100 * row["deviation"])
    if strict and result.failed:
        problems = []
        if result.empty_tables:
            problems.append("empty tables: " + ", ".join(result.empty_tables))
        if not keys["passed"]:
            problems.append(f"NULL keys: user {keys['null_user_key']}, product {keys['null_product_key']}, "
                            f"date {keys['null_date_key']}")
        err = checks.CheckFailed("health checks failed: " + "; ".join(problems))
        err.result = result
        raise err
    return result


def stored_tables(store: WarehouseStore) -> dict[str, DataFrame]:
    return {name: store.table(name) for name in COUNTED_TABLES}
