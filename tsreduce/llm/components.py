"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsreduce.operators.joins import materialize


def _star(edges: DataFrame) -> DataFrame:
    """Link each node's neighbours to the smallest node among it and them."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of ``edges`` (a, b): the smallest node it is connected to.

    Alternates large-star and small-star steps, which turn every component into
    a star around its smallest node.  Each round is a few keyed aggregations over
    a table that never outgrows the edges; it ends when nothing changes.
    """
    now = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .distinct())
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _star(large)
        now = materialize(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                    .unionByName(small.select("a", F.col("least").alias("b")))
                    .where("a <> b").distinct())
