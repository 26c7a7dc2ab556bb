"""Intermediate tables of multi-step operators.

A step that later steps read more than once is written below the folder that
all executors share, so a lost executor costs a task retry and never a
recomputation of the whole lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from souk.config import shared_root

import uuid


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh shared folder and read it back."""
    spark = df.sparkSession
    path = f"{shared_root(spark)}/corpus-{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
