"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_lake.llm.frames import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node it can see."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    return (
        both.join(least, "high")
        .where("low > high")
        .select(F.col("low").alias("high"), F.least("high", "least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    hung = edges.join(least, "high")
    return (
        hung.select("high", F.col("least").alias("low"))
        .unionByName(hung.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low")))
        .distinct()
    )


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, root)`` for every linked node; the root is the smallest node reachable.

    Links may repeat, point either way or join a node to itself; those with a
    null end are ignored. A node that hangs on itself only is not returned.
    """
    edges = saved(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .distinct(),
        "links",
    )
    before = None
    while True:
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if row == before or row[0] == 0:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = row
        edges = saved(_small_star(_large_star(edges)), "stars")
