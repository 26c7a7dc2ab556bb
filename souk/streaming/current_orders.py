"""Current version of every order, kept from the landing loads as a stream.

Loads arrive as Parquet files in a folder. A streaming aggregation keyed by
order_id keeps, as state, the winning version under the staging rule (the
greatest ``_loaded_at``; ties to the greatest ``updated_at``, then the other
columns ascending, NULLs last). The rule is a minimum over a composite
sort key, so the state is one row per order and old versions never
accumulate. Each micro-batch emits the orders it changed; the sink writes
them to a folder named by the batch id, overwriting on replay, so a restart
from the checkpoint neither loses a load nor applies one twice.
``publish_current_orders`` merges the batches since its last call into the
stored current-orders table, of which it rewrites only the key ranges with changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.schemas import landing_schema
from souk.sinks.ranges import RANGE_WIDTH, RangedTable
from souk.sinks.store import WarehouseStore

PAYLOAD = ["order_id", "user_id", "status", "shipping_fee", "payment_method", "created_at", "updated_at",
           "_loaded_at"]
BATCH = "batch_id"
TABLE = "current_orders"


def _micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ, with no zone shift."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def version_rank_key(prefix: str = "k") -> Column:
    """A struct whose minimum is the winning version of an order."""
    def asc(name: str) -> list[Column]:
        return [F.col(name).isNull().alias(f"{prefix}_{name}_null"), F.col(name).alias(f"{prefix}_{name}")]
    parts = [(-_micros(F.col("_loaded_at"))).alias(f"{prefix}_loaded"),
             F.col("updated_at").isNull().alias(f"{prefix}_upd_null"),
             (-_micros(F.col("updated_at"))).alias(f"{prefix}_upd")]
    for name in ["user_id", "status", "shipping_fee", "payment_method", "created_at"]:
        parts += asc(name)
    return F.struct(*parts)


def current_versions(loads: DataFrame) -> DataFrame:
    """Winning version per order over (streaming or batch) landing rows."""
    valid = loads.where(F.col("order_id").isNotNull() & F.col("user_id").isNotNull())
    keyed = valid.select("order_id", F.struct(version_rank_key().alias("key"),
                                              F.struct(*PAYLOAD).alias("row")).alias("v"))
    best = keyed.groupBy("order_id").agg(F.min("v").alias("v"))
    return best.select("v.row.*")


def run_stream(spark: SparkSession, loads_dir: str, output_dir: str, checkpoint_dir: str,
               files_per_batch: int = 1, available_now: bool = True):
    """Process every load file not yet processed, then stop (or keep running
    when ``available_now`` is False). Returns the streaming query.

    With one file per load, a batch is one load, and a restart goes on after the last
    completed one. A long backlog can be taken in larger batches.
    """
    stream = (spark.readStream.schema(landing_schema("orders"))
              .option("maxFilesPerTrigger", files_per_batch).parquet(loads_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/{BATCH}={batch_id}")

    writer = (current_versions(stream).writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def publish_current_orders(store: WarehouseStore, changes_dir: str, width: int = RANGE_WIDTH) -> DataFrame:
    """Bring the stored current-orders table up to date and return it.

    Only batches newer than the stored table are read from ``changes_dir``;
    the last one that holds an order gives its current version.
    """
    current = RangedTable(store, TABLE, "order_id", width)
    merged = int(current.note) if current.note else -1
    new = store.spark.read.parquet(changes_dir).where(F.col(BATCH) > merged)
    newest = new.agg(F.max(BATCH)).first()[0]
    if newest is None:
        return current.rows()
    last = Window.partitionBy("order_id").orderBy(F.col(BATCH).desc())
    store.write_table("changed_orders", new.withColumn("__rn", F.row_number().over(last)).where("__rn = 1").select(*PAYLOAD))
    changes = store.table("changed_orders")
    touched = current.ranges_of(changes)
    if current.note:
        changes = current.rows(touched).join(changes.select("order_id"), "order_id", "left_anti").unionByName(changes)
    current.write(changes, touched, str(newest))
    return current.rows()
