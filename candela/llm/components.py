"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of links (a, b).

    Links are re-hung onto smaller neighbours until every node hangs on the
    smallest of its component; their number never grows, and a node with very
    many links is spread over tasks by the skew join."""
    edges = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        # Larger neighbours move to the smallest neighbour, then smaller ones do.
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.when(F.col("b") > F.col("least"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("least").alias("b"))
        hung = stage(small.where("a <> b").distinct(), "links")
        # Done if nobody hangs on several nodes, or on one that itself hangs.
        ends = hung.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
        ends = ends.unionAll(hung.select("b", F.lit(0), F.lit(1)))
        edges = hung
        if ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select("b", "b").distinct().toDF("node", "component")
    )
