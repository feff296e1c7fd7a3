"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardledger.sources.store import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node in ``edges`` (``a``, ``b``).

    Each turn points every node's larger neighbours at its smallest one, then does the same
    among smaller neighbours, so that a long chain shrinks to a star in a few turns. A star's
    centre never gathers its neighbours in one group: only its minimum is aggregated. Loops
    and repeated edges do no harm; without edges the result is empty.
    """

    def turn(edges: DataFrame, larger: bool) -> DataFrame:
        ends = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        if larger:
            ends = ends.union(ends.select("b", "a"))
        least = ends.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = ends.join(least, "a")
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) if larger else (
            moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", "low")))
        return moved.where("a != b").distinct()

    edges = edges.where("a != b")
    mark = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = None
    while True:
        edges = stored(turn(turn(edges, True), False), "components")
        now = mark(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
