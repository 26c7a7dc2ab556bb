"""Connected components of a link table, by alternating star contractions.

Each pass points every node at the smallest node beside it. Links, nodes and
components stay in Spark; the driver sees one checksum a pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.storage import stored


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def components(links: DataFrame) -> DataFrame:
    """Columns id and component for every id in ``links`` (a, b) but the smallest
    of each component. Loops and repeated links change nothing."""
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                   "links")
    before = None
    while (now := _checksum(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        down = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = down.groupBy("u").agg(F.min("v").alias("m"))
        up = down.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(up.union(lowest).distinct(), "links")
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
