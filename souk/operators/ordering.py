"""Total orders used to make "first" and "latest" deterministic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc_nulls_last(columns: Iterable[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def remaining(df: DataFrame, used: Sequence[str]) -> list[str]:
    """Columns of ``df`` in table order, except ``used``."""
    return [c for c in df.columns if c not in used]


def table_order(df: DataFrame, first: str | None = None) -> list[Column]:
    """``first`` ascending, then every other column in table order, all
    ascending with NULLs last: the order in which an extract hands rows over."""
    cols = [first] if first and first in df.columns else []
    return asc_nulls_last(cols + remaining(df, cols))
