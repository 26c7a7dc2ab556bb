"""Exact money arithmetic and NULL-safe ratios.

Sums stay DECIMAL; a mean is an exact sum divided once as a double. ANSI mode
raises on division by zero, so every ratio guards its divisor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit_price, exact: INT x DECIMAL(12,2) is DECIMAL(23,2)."""
    return quantity * unit_price


def price_gap(paid: Column, listed: Column) -> Column:
    """Price paid minus list price, exact; negative for a discount."""
    return paid - listed


def mean_of(value: str | Column) -> Column:
    """Mean of the non-NULL values: exact sum / count, as a double."""
    v = F.col(value) if isinstance(value, str) else value
    return F.try_divide(F.sum(v).cast("double"), F.count(v).cast("double"))


def safe_percentage(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """100 x numerator / denominator rounded half-to-even to ``places``,
    exactly, from integer counts; NULL when the denominator is 0 or NULL.

    The quotient is formed in integers so no intermediate rounding can move a
    value across a tie (1 in 32 gives 3.12, 1 in 8 gives 12.5).
    """
    scale = 10 ** (places + 2)
    scaled = numerator.cast("long") * F.lit(scale)
    den = denominator.cast("long")
    safe_den = F.when(den == 0, F.lit(None)).otherwise(den)
    rem = F.pmod(scaled, safe_den)
    q = ((scaled - rem) / safe_den).cast("long")
    twice = rem * 2
    up = (twice > safe_den) | ((twice == safe_den) & (F.pmod(q, F.lit(2)) == 1))
    rounded = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return rounded.cast("double") / F.lit(float(10 ** places))


def relative_deviation(value: Column, mean: Column) -> Column:
    """|value - mean| / mean as a double; NULL when mean is 0 or NULL."""
    m = mean.cast("double")
    return F.try_divide(F.abs(value.cast("double") - m), F.when(m == 0, F.lit(None)).otherwise(m))


def zero_if_null(value: Column, dtype: str = "decimal(10,2)") -> Column:
    """A missing amount becomes 0 of the same type."""
    return F.coalesce(value, F.lit(0).cast(dtype)).cast(dtype)


def flag(condition: Column) -> Column:
    """1 when the condition is true, else 0 (NULL gives 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))
