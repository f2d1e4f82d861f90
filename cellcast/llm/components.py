"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.session import reliable_checkpoint


def _point_larger(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours now point at its smallest neighbour (or at itself)."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    return (
        both.join(least, "high")
        .where(F.col("low") > F.col("high"))
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _point_smaller(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours now point at the smallest of these."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    return (
        edges.join(least, "high")
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
        .where(F.col("high") != F.col("low"))
        .unionByName(least.select("high", F.col("least").alias("low")))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach.

    ``edges`` has long columns ``node`` and ``label``; direction, repeats and loops don't matter and
    rows with a null are ignored. Returns ``node``, ``component`` for every node on an edge to
    another node. Each pass writes the edge table to the shared checkpoint folder; their number
    grows with the logarithm of the longest path. Only a count and a checksum reach the driver.
    """
    now = reliable_checkpoint(
        edges.where(F.col("node") != F.col("label"))
        .select(F.greatest("node", "label").alias("high"), F.least("node", "label").alias("low"))
        .distinct()
    )

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first())

    before = state(now)
    while before[0]:
        now = reliable_checkpoint(_point_smaller(_point_larger(now)))
        after = state(now)
        if after == before:
            break
        before = after
    # Edges are stars now: each node points at the smallest of its component.
    return (
        now.select(F.col("high").alias("node"), F.col("low").alias("component"))
        .unionByName(now.select(F.col("low").alias("node"), F.col("low").alias("component")))
        .distinct()
    )
