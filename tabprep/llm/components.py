"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.frames import written


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Points neighbours of every node at its smallest neighbour: the larger ones, or the smaller ones and itself."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).withColumn("least", F.least("node", "least"))
    moved = both.join(least, F.col("a") == F.col("node"))
    if large:
        # an edge passes in one direction only, so there are no more rows than edges
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.where("node <> least").select("node", "least")).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node that points at another points at one only, which points nowhere."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("points"), F.lit(0).alias("held"))
    ends = ends.union(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg((F.sum("points") + F.max("held")).alias("n")).where("n > 1").count() == 0


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for every node but those smallest ones.

    ``edges`` has columns ``a`` and ``b``. Alternates two local steps until each component is a star; every round
    is written to the shared folder. No node's neighbours are ever gathered in one place.
    """
    now = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        now = written(_star(_star(now, large=True), large=False), "edges")
        if _all_stars(now):
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
