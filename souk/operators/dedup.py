"""One row per key: latest version, first in a given order, or any row.

All three shuffle once on the key. ``row_number() = 1`` plans as a
WindowGroupLimit, so each map task already drops the versions that cannot win
before the shuffle, the way a partial aggregate would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.operators.ordering import asc_nulls_last, remaining

_RN = "__rn"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order``; a NULL key is one group."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(window)).where(F.col(_RN) == 1).drop(_RN)


def latest_per_key(df: DataFrame, key: str, loaded_at: str = "_loaded_at",
                   tiebreak: Sequence[Column] | None = None) -> DataFrame:
    """Newest loaded version per key. Ties on the stamp go to ``tiebreak``,
    by default every other column ascending, NULLs last."""
    if tiebreak is None:
        tiebreak = asc_nulls_last(remaining(df, [key, loaded_at]))
    return first_per_key(df, [key], [F.col(loaded_at).desc_nulls_last(), *tiebreak])


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary whole row per key value (NULL is one value)."""
    return df.dropDuplicates(list(keys))
