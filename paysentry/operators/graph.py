"""Connected components of a large graph, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.sources.tables import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours on the smallest node around it."""
    around = edges.union(edges.select("b", "a")) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = around.join(least, "a")
    hung = moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if larger else moved.select(
        F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return hung.filter("a != b").distinct()


def components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(``id``, ``component``) for every node of the edges (a, b): the smallest id that it is connected with.

    Large and small stars alternate until every component is one star around
    its smallest node, which takes about the logarithm of its size in rounds.
    """
    now, before = stored(edges.select("a", "b").filter("a != b").distinct(), "components"), None
    for _ in range(max_rounds):
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        now, before = stored(_stars(_stars(now, True), False), "components"), state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
