"""Join helpers: lookups, semi and anti joins.

Spark chooses between a broadcast and a shuffle join from the sizes it
estimates for plain scans and, at run time, from the sizes it has measured. In
a shuffle join, adaptive execution splits the partition of a hot key (the
best-selling product carries about a tenth of all lines).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(left: DataFrame, dim: DataFrame, left_key: str, dim_key: str,
           columns: Sequence[str], how: str = "left") -> DataFrame:
    """Add ``columns`` of the dimension row whose key equals the left row's.

    The dimension key must be unique, so the left side keeps its row count in a
    left join. NULL keys never match.
    """
    right = dim.select(F.col(dim_key).alias("__lookup_key"), *columns)
    joined = left.join(right, left[left_key] == right["__lookup_key"], how)
    return joined.drop("__lookup_key")


def semi_join(children: DataFrame, parents: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Children with at least one parent, each once, with only their own columns."""
    keys = parents.select(F.col(parent_key).alias("__parent_key"))
    return children.join(keys, children[child_key] == keys["__parent_key"], "left_semi")


def anti_join(children: DataFrame, parents: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Children whose non-NULL key has no parent."""
    keys = parents.select(F.col(parent_key).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return children.where(F.col(child_key).isNotNull()).join(
        keys, children[child_key] == keys["__parent_key"], "left_anti")
