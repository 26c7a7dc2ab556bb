"""Add a column that Arrow-batched Python computes from one other column.

Batches are cut so that each holds about a megabyte of the input column: memory
stays bounded by the longest single value, not by the rows of a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

CHUNK_BYTES = 1 << 20


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``limit`` bytes in ``column`` each."""
    total = max(1, batch.column(column).nbytes)
    rows = max(1, batch.num_rows * limit // total) if batch.num_rows else 1
    for start in range(0, batch.num_rows, rows):
        part = batch.slice(start, rows)
        if part.num_rows > 1 and part.column(column).nbytes > 4 * limit:
            yield from chunks(part, column, limit)
        else:
            yield part


def with_computed(df: DataFrame, source: str, fields: list[tuple[str, DataType]],
                  start: Callable[[], Callable[[pa.Array], list[pa.Array]]]) -> DataFrame:
    """``df`` with new columns ``fields``; a column of the same name is replaced.

    ``start`` runs once per task and returns the function that turns a slice
    of ``source`` into one array per field.
    """
    names = [name for name, _ in fields]
    kept = [name for name in df.columns if name not in names]
    selected = df.select(*dict.fromkeys([*kept, source]))
    schema = StructType([*(selected.schema[name] for name in kept),
                         *(StructField(name, kind) for name, kind in fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in chunks(batch, source):
                arrays = [part.column(name) for name in kept] + compute(part.column(source))
                yield pa.RecordBatch.from_arrays(arrays, names=[*kept, *names])

    return selected.mapInArrow(run, schema)
