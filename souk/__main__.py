"""Command line for the warehouse jobs.

    python -m souk ingest   --source DIR --warehouse DIR [--date D | --full-load] [--loaded-at T]
    python -m souk backfill --csv-dir DIR --warehouse DIR [--loaded-at T]
    python -m souk build    --warehouse DIR [--layer staging|marts|reports] [--keep-going]
    python -m souk health   --warehouse DIR [--as-of D]
    python -m souk nightly  --source DIR --warehouse DIR [--run-date D]

``--source`` is a folder of shop tables (``src_<table>.parquet``) or the JDBC URL
of the shop database; ``--property user=etl`` (repeatable) sets connection
properties, and SHOP_DB_PASSWORD in the environment gives the password. The
warehouse folder holds the landing tables, views and rebuilt tables. The
session comes from ``spark-submit`` (master, memory, shared folders). A job
exits with status 1 when a validation error, data test or health check fails.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import os
import sys

from pyspark.sql import SparkSession

from souk.config import build_session
from souk.jobs import archive, backfill, build, health, ingest, nightly
from souk.quality.checks import CheckFailed
from souk.operators.validation import ValidationError
from souk.sinks.landing import write_landing
from souk.sinks.store import WarehouseStore
from souk.sources.extract import TableReader
from souk.sources.jdbc import ShopDatabase
from souk.sources.tables import source_table


def _reader(spark: SparkSession, args: argparse.Namespace) -> TableReader:
    if not args.source.startswith("jdbc:"):
        return lambda table: source_table(spark, args.source, table)
    properties = dict(p.split("=", 1) for p in args.property)
    if os.environ.get("SHOP_DB_PASSWORD"):
        properties["password"] = os.environ["SHOP_DB_PASSWORD"]
    return ShopDatabase(spark, args.source, properties)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="souk", description="Marketplace warehouse jobs on Spark")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("ingest", help="extract, validate and land one day's batch")
    p.add_argument("--source", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--date", help="cut-off date or datetime (default: yesterday)")
    p.add_argument("--full-load", action="store_true")
    p.add_argument("--loaded-at")
    p.add_argument("--property", action="append", default=[])
    p = sub.add_parser("backfill", help="load users, orders and lines from CSV exports")
    p.add_argument("--csv-dir", required=True, help="folder with users.csv, orders.csv, order_items.csv")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--loaded-at", default=backfill.DEFAULT_LOAD_TIME)
    p = sub.add_parser("build", help="build staging, marts and reports, then run the data tests")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--layer", choices=sorted(build.LAYERS))
    p.add_argument("--keep-going", action="store_true", help="report failed data tests without failing the job")
    p = sub.add_parser("health", help="row counts, NULL keys and the revenue anomaly check")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--as-of", default=dt.date.today().isoformat())
    p = sub.add_parser("archive", help="move outdated order and line versions out of the landing tables")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--before", required=True, help="only rows loaded before this date move")
    p = sub.add_parser("nightly", help="ingest, build with tests, health checks")
    p.add_argument("--source", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--property", action="append", default=[])
    p.add_argument("--run-date", default=dt.date.today().isoformat())
    return parser


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"souk-{args.job}")
    store = WarehouseStore(spark, args.warehouse)
    try:
        if args.job == "ingest":
            result = ingest.daily_ingest(spark, _reader(spark, args), store, args.date,
                                         full_load=args.full_load, loaded_at=args.loaded_at)
            result.frame(spark).show(truncate=False)
            result.rules_frame(spark).show(60, truncate=False)
        elif args.job == "backfill":
            paths = {t: f"{args.csv_dir.rstrip('/')}/{t}.csv" for t in ("users", "orders", "order_items")}
            tables = backfill.backfill(
                spark, paths, lambda t, df: write_landing(df, store.landing_path(t), t, "append"), args.loaded_at)
            backfill.backfill_frame(spark, tables).show(truncate=False)
        elif args.job == "build":
            if args.layer:
                spark.createDataFrame(build.build_layer(store, args.layer),
                                      "model string, layer string, rows bigint").show(truncate=False)
            else:
                try:
                    result = build.build_warehouse(store, strict=not args.keep_going)
                except CheckFailed as err:
                    err.result.frame(spark).show(truncate=False)
                    err.result.tests_frame(spark).show(40, truncate=False)
                    raise
                result.frame(spark).show(truncate=False)
                result.tests_frame(spark).show(40, truncate=False)
        elif args.job == "health":
            result = health.health_checks(health.stored_tables(store), dt.date.fromisoformat(args.as_of))
            result.frame(spark).show(truncate=False)
        elif args.job == "archive":
            for table in archive.STAGED:
                moved = archive.archive_table(store, table, dt.datetime.fromisoformat(args.before))
                logging.getLogger("souk").info("%s: %d rows archived", table, moved)
        else:
            result = nightly.nightly_run(spark, _reader(spark, args), store,
                                         dt.date.fromisoformat(args.run_date))
            result.frame(spark).show(truncate=False)
            if result.errors:
                return 1
    except (CheckFailed, ValidationError) as err:
        logging.getLogger("souk").error("%s", err)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
