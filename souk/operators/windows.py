"""Window operators: sequences, ranks, running sums, rolling and global means.

Ranking inside a few large groups (a category, or all rows) is the classic
window that stops scaling: Spark sorts each window partition in one task.
``ordered_rank`` keeps that work spread out. Each value falls in a magnitude
bucket that only grows with the value, so a bucket holds a contiguous run of
the order and equal values share a bucket. Rows are ranked inside their
(group, bucket) window, and each bucket adds the row count and value sum of
the buckets before it in its group, taken from a small table of per-bucket
counts. The result equals a window over the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__bucket"
_N = "__n"
_S = "__s"
_N_BEFORE = "__n_before"
_S_BEFORE = "__s_before"
_TOTAL = "__total"
_NULL_BUCKET = 1 << 62


def magnitude_bucket(value: Column, resolution: int = 8) -> Column:
    """A monotone, non-decreasing bucket of a numeric value: ``resolution``
    buckets per doubling of ``|value| + 1``, mirrored for negative values."""
    v = value.cast("double")
    mag = F.floor(F.log2(F.abs(v) + F.lit(1.0)) * F.lit(float(resolution))).cast("long")
    return F.signum(v).cast("long") * mag


def ordered_rank(df: DataFrame, partition_by: Sequence[str], value: str, *,
                 descending: bool = True, tiebreak: Sequence[Column] = (),
                 rank_col: str = "rank", cumsum_col: str | None = None,
                 percent_col: str | None = None, resolution: int = 8) -> DataFrame:
    """Rank with gaps by ``value`` inside ``partition_by`` (NULL values last).

    ``cumsum_col`` adds the running sum of ``value`` in that order, ties
    broken by ``tiebreak``; ``percent_col`` adds ``(rank - 1) / (n - 1)``,
    0 when the group has one row. ``partition_by`` may be empty (all rows
    form one group) and its columns may hold NULL, which is one group.
    """
    v = F.col(value)
    sentinel = F.lit(-_NULL_BUCKET if descending else _NULL_BUCKET)
    bucketed = df.withColumn(_BUCKET, F.coalesce(magnitude_bucket(v, resolution), sentinel))

    stats = bucketed.groupBy(*partition_by, _BUCKET).agg(
        F.count(F.lit(1)).alias(_N), F.sum(v).alias(_S))
    bucket_order = F.col(_BUCKET).desc() if descending else F.col(_BUCKET).asc()
    before = Window.partitionBy(*partition_by).orderBy(bucket_order).rowsBetween(
        Window.unboundedPreceding, -1)
    stats = stats.withColumn(_N_BEFORE, F.coalesce(F.sum(_N).over(before), F.lit(0)))
    if cumsum_col:
        stats = stats.withColumn(_S_BEFORE, F.sum(_S).over(before))
    if percent_col:
        stats = stats.withColumn(_TOTAL, F.sum(_N).over(Window.partitionBy(*partition_by)))
    stats = stats.drop(_N, _S)

    cond = [bucketed[c].eqNullSafe(stats[c]) for c in [*partition_by, _BUCKET]]
    joined = bucketed.join(stats, cond, "inner").select(
        bucketed["*"], *[stats[c] for c in stats.columns if c not in [*partition_by, _BUCKET]])

    value_order = v.desc_nulls_last() if descending else v.asc_nulls_last()
    local = Window.partitionBy(*partition_by, _BUCKET).orderBy(value_order)
    out = joined.withColumn(rank_col, (F.rank().over(local) + F.col(_N_BEFORE)).cast("int"))
    if cumsum_col:
        running = Window.partitionBy(*partition_by, _BUCKET).orderBy(value_order, *tiebreak) \
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        # NULL only until the first value has occurred.
        own = F.sum(v).over(running)
        total = F.coalesce(F.col(_S_BEFORE) + F.coalesce(own, F.lit(0)), own)
        out = out.withColumn(cumsum_col, total.cast("decimal(38,2)"))
    if percent_col:
        pct = F.when(F.col(_TOTAL) <= 1, F.lit(0.0)).otherwise(
            (F.col(rank_col) - 1).cast("double") / (F.col(_TOTAL) - 1).cast("double"))
        out = out.withColumn(percent_col, pct)
    return out.drop(_BUCKET, _N_BEFORE, _S_BEFORE, _TOTAL)


def sequence_in_group(df: DataFrame, group: str, order: str, name: str = "seq", width_bits: int = 20) -> DataFrame:
    """1, 2, 3, ... within each group, by the unique integer column ``order``.

    Rows without a group count as one group, which grows with the table. They
    are numbered in ranges of ``2 ** width_bits`` order values, each shifted by
    the number of rows in the ranges before it.
    """
    grouped = df.where(F.col(group).isNotNull()).withColumn(
        name, F.row_number().over(Window.partitionBy(group).orderBy(order)))
    loose = df.where(F.col(group).isNull()).withColumn(_BUCKET, F.shiftright(order, width_bits))
    earlier = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: a single window partition stays small.
    shifts = loose.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias(_N)).select(
        _BUCKET, F.coalesce(F.sum(_N).over(earlier), F.lit(0)).alias(_N_BEFORE))
    place = F.row_number().over(Window.partitionBy(_BUCKET).orderBy(order))
    numbered = loose.join(shifts, _BUCKET).withColumn(name, (F.col(_N_BEFORE) + place).cast("int"))
    return grouped.unionByName(numbered.drop(_BUCKET, _N_BEFORE))


def rolling_mean(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                 value: str, preceding: int, name: str) -> DataFrame:
    """Mean of ``value`` over this row and up to ``preceding`` rows before it.

    The frame sum is exact (decimal) and is divided once as a double.
    """
    frame = Window.partitionBy(*partition_by).orderBy(*order_by).rowsBetween(-preceding, 0)
    mean = F.sum(value).over(frame).cast("double") / F.count(value).over(frame).cast("double")
    return df.withColumn(name, mean)


def mean_over_all(df: DataFrame, value: str, name: str) -> DataFrame:
    """Put the mean of ``value`` over all rows on every row.

    The input is one row per day, so the single window partition holds at
    most a few thousand rows whatever the data volume.
    """
    everything = Window.partitionBy()
    mean = F.sum(value).over(everything).cast("double") / F.count(value).over(everything).cast("double")
    return df.withColumn(name, mean)
