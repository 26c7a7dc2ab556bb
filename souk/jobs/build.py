"""Building the warehouse from its landing tables, layer by layer.

Staging models are published as views (SQL text over the landing folders,
so they always reflect the landing tables); marts and reports are rebuilt
in full into new build folders that replace the previous build only when
complete. Each layer reads what the earlier layer left: marts read the
staging views, reports read the stored mart tables. A full build picks the latest
versions once: it stores the staging rows for its own marts and tests, which all see
the same landing rows. The data tests run last; failures are reported for every test
and then fail the job.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.dates import CALENDAR_END, CALENDAR_START
from souk.quality.checks import CheckFailed, raise_on_failures, run_tests
from souk.quality.warehouse_tests import WAREHOUSE_TESTS
from souk.sinks.counted import write_counted
from souk.sinks.store import WarehouseStore
from souk.warehouse import marts, reports
from souk.warehouse.views import STAGING_VIEW_SQL, VERSIONED

LAYERS = {
    "staging": ["stg_orders", "stg_order_items", "stg_products", "stg_users"],
    "marts": ["dim_date", "dim_users", "dim_products", "dim_sellers", "fact_orders"],
    "reports": ["rpt_daily_revenue", "rpt_product_performance", "rpt_seller_ranking"],
}


@dataclass
class BuildResult:
    models: list[tuple[str, str, int]] = field(default_factory=list)
    tests: list[dict] = field(default_factory=list)

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.models, "model string, layer string, rows bigint")

    def tests_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(t["kind"], t["model"], t["column"], t["failures"], t["status"]) for t in self.tests],
            "kind string, model string, column string, failures bigint, status string")

    @property
    def failed_tests(self) -> list[dict]:
        return [t for t in self.tests if t["status"] != "pass"]


def publish_staging(store: WarehouseStore) -> dict[str, DataFrame]:
    return {name: store.publish_view(name, STAGING_VIEW_SQL[name].strip()) for name in LAYERS["staging"]}


def store_staging(store: WarehouseStore) -> list[tuple[str, str, int]]:
    """Publish the four staging views and store their present rows for this build."""
    return _write_all(store, "staging", publish_staging(store))


def row_count(store: WarehouseStore, name: str, view: DataFrame) -> DataFrame:
    """The rows of a staging view. Where it has one row per key, only the keys are
    shuffled, not whole versions to find the latest."""
    rows = F.count(F.lit(1))
    if name in VERSIONED:
        table, key, valid = VERSIONED[name]
        view, rows = store.landing(table).where(valid), F.count_distinct(key)
    return view.agg(F.lit(name).alias("model"), rows.alias("rows"))


def build_staging(store: WarehouseStore) -> list[tuple[str, str, int]]:
    """Publish the four staging views, then count them in one job."""
    parts = [row_count(store, name, df) for name, df in publish_staging(store).items()]
    counted = parts[0]
    for part in parts[1:]:
        counted = counted.unionByName(part)
    rows = {r["model"]: r["rows"] for r in counted.collect()}
    return [(name, "staging", int(rows[name])) for name in LAYERS["staging"]]


def _write_counted(store: WarehouseStore, name: str, df: DataFrame) -> int:
    return write_counted(df, lambda rows: store.write_table(name, rows))


def _write_all(store: WarehouseStore, layer: str, models: dict[str, DataFrame]) -> list[tuple[str, str, int]]:
    """Write the models of one layer as concurrent Spark jobs.

    The models of a layer do not read each other, so their writes are
    submitted together and the scheduler fills idle executors with the
    smaller ones while the largest runs.
    """
    with ThreadPoolExecutor(max_workers=len(models)) as pool:
        counts = {name: pool.submit(_write_counted, store, name, df) for name, df in models.items()}
        return [(name, layer, future.result()) for name, future in counts.items()]


def staging_models(store: WarehouseStore) -> dict[str, DataFrame]:
    return {name: store.view(name) for name in LAYERS["staging"]}


def stored_staging(store: WarehouseStore) -> dict[str, DataFrame]:
    return {name: store.table(name) for name in LAYERS["staging"]}


def build_marts(store: WarehouseStore, calendar_start: str = CALENDAR_START, calendar_end: str = CALENDAR_END,
                stg: dict[str, DataFrame] | None = None) -> list[tuple[str, str, int]]:
    """Rebuild the marts from the staging models ``stg``, by default the published views."""
    stg = stg or staging_models(store)
    models = {
        "dim_date": marts.dim_date(store.spark, calendar_start, calendar_end),
        "dim_users": marts.dim_users(stg["stg_users"]),
        "dim_products": marts.dim_products(stg["stg_products"]),
        "dim_sellers": marts.dim_sellers(store.landing("sellers")),
        "fact_orders": marts.fact_orders(stg["stg_order_items"], stg["stg_orders"], store.landing("products")),
    }
    return _write_all(store, "marts", models)


def build_reports(store: WarehouseStore) -> list[tuple[str, str, int]]:
    fact, days = store.table("fact_orders"), store.table("dim_date")
    products, sellers = store.table("dim_products"), store.table("dim_sellers")
    models = {
        "rpt_daily_revenue": reports.rpt_daily_revenue(fact, days, products),
        "rpt_product_performance": reports.rpt_product_performance(fact, products),
        "rpt_seller_ranking": reports.rpt_seller_ranking(fact, sellers, products),
    }
    return _write_all(store, "reports", models)


BUILDERS = {"staging": build_staging, "marts": build_marts, "reports": build_reports}


def build_layer(store: WarehouseStore, layer: str) -> list[tuple[str, str, int]]:
    """Build one layer alone from what the earlier layer left."""
    if layer not in BUILDERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {sorted(BUILDERS)}")
    return BUILDERS[layer](store)


def test_warehouse(store: WarehouseStore, stg: dict[str, DataFrame] | None = None) -> list[dict]:
    """Run all declared data tests on the stored marts and the staging models
    ``stg``, by default the published views; one dict per test."""
    models = (stg or staging_models(store)) | {name: store.table(name) for name in LAYERS["marts"]}
    return [r.asDict() for r in run_tests(models, WAREHOUSE_TESTS).collect()]


def build_warehouse(store: WarehouseStore, strict: bool = True) -> BuildResult:
    """Staging, marts and reports in full, then the data tests.

    With ``strict`` a failed test raises ``CheckFailed`` after every test
    ran; the built models are kept either way.
    """
    staged = store_staging(store)
    stg = stored_staging(store)
    result = BuildResult([*staged, *build_marts(store, stg=stg), *build_reports(store)])
    result.tests = test_warehouse(store, stg)
    if strict:
        try:
            raise_on_failures(result.tests)
        except CheckFailed as err:
            err.result = result
            raise
    return result
