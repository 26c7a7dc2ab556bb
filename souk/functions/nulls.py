"""Missing-value markers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Every NaN in a floating-point column becomes NULL; other columns and
    ordinary values are untouched. Applying it twice equals applying it once."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.col(field.name)
            cols.append(F.when(F.isnan(c), F.lit(None).cast(field.dataType)).otherwise(c).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)
