"""A warehouse folder: landing tables, published views and rebuilt tables.

Layout below the root::

    landing/<table>/            Parquet, appended by loads
    landing/<table>/<build>/    Parquet, one folder per load that replaces the table
    views/<name>/<build>/       the view's SQL text (one version per publish)
    tables/<name>/<build>/      Parquet, one folder per rebuild

Parquet has no atomic overwrite, so a rebuild never touches the previous
build: it writes a new build folder, and Spark's job committer writes the
``_SUCCESS`` marker only after every file is in place. Readers take the
newest build that has the marker, so they see the old table until the new
one is complete. A view is stored as SQL text in which ``{orders}`` stands for the
landing table of that name, and registered as a temporary view. Spark re-analyzes
the text on every read, so the view reflects rows appended after it was published;
a load that replaces a table registers the views anew.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from souk.schemas import TABLE_ORDER, landing_schema

SUCCESS = "_SUCCESS"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))


def _build_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def complete_builds(spark: SparkSession, folder: str) -> list[str]:
    """Build folders below ``folder`` that have a success marker, oldest first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory())
    return [f"{folder}/{n}" for n in names if path_exists(spark, f"{folder}/{n}/{SUCCESS}")]


def current_landing(spark: SparkSession, path: str) -> str:
    """The folder with a landing table's rows: the newest complete replacement,
    or ``path`` itself where nothing ever replaced it."""
    return (complete_builds(spark, path.rstrip("/")) or [path])[-1]


class WarehouseStore:
    """Paths and publishing rules of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str, landing_paths: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.landing_paths = dict(landing_paths or {})

    # -- file system -----------------------------------------------------------

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path

    def exists(self, path: str) -> bool:
        return path_exists(self.spark, path)

    def complete_builds(self, folder: str) -> list[str]:
        return complete_builds(self.spark, folder)

    # -- landing -----------------------------------------------------------------

    def landing_path(self, table: str) -> str:
        return self.landing_paths.get(table, f"{self.root}/landing/{table}")

    def landing(self, table: str) -> DataFrame:
        """A landing table as it is now; never written means empty."""
        path = self.landing_path(table)
        if not self.exists(path):
            return self.spark.createDataFrame([], landing_schema(table))
        return self.spark.read.parquet(current_landing(self.spark, path))

    # -- views ---------------------------------------------------------------------

    def _write_text(self, path: str, text: str) -> None:
        fs, p = self._fs(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _read_text(self, path: str) -> str:
        fs, p = self._fs(path)
        jvm = self.spark.sparkContext._jvm
        stream = fs.open(p)
        try:
            return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _register(self, name: str, sql: str) -> DataFrame:
        tables = {t: f"parquet.`{current_landing(self.spark, self.landing_path(t))}`" for t in TABLE_ORDER if f"{{{t}}}" in sql}
        self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql.format(**tables)}")
        return self.spark.table(name)

    def publish_view(self, name: str, sql: str) -> DataFrame:
        """Store ``sql`` as the view's newest version and register it.

        The text is written first and the success marker last, so a reader
        never takes a half-written definition.
        """
        path = f"{self.root}/views/{name}/{_build_id()}"
        self._write_text(f"{path}/view.sql", sql)
        self._write_text(f"{path}/{SUCCESS}", "")
        return self._register(name, sql)

    def view(self, name: str) -> DataFrame:
        """The published view, registered from its stored text."""
        builds = self.complete_builds(f"{self.root}/views/{name}")
        if not builds:
            raise KeyError(f"view {name} was never published in {self.root}")
        return self._register(name, self._read_text(f"{builds[-1]}/view.sql"))

    def refresh_views(self) -> None:
        """Register every published view over the landing tables as they are now."""
        fs, path = self._fs(f"{self.root}/views")
        for view in fs.listStatus(path) if fs.exists(path) else []:
            self.view(view.getPath().getName())

    # -- tables --------------------------------------------------------------------

    def write_table(self, name: str, df: DataFrame) -> str:
        """Rebuild ``name`` in full into a new build folder; returns its path."""
        path = f"{self.root}/tables/{name}/{_build_id()}"
        df.write.parquet(path)
        return path

    def table(self, name: str) -> DataFrame:
        """The newest complete build of ``name``."""
        builds = self.complete_builds(f"{self.root}/tables/{name}")
        if not builds:
            raise KeyError(f"table {name} was never built in {self.root}")
        return self.spark.read.parquet(builds[-1])

    def has_table(self, name: str) -> bool:
        return bool(self.complete_builds(f"{self.root}/tables/{name}"))
