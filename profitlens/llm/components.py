"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` for every node that is not the smallest of its component.

    Each round attaches the neighbours of every node to its smallest neighbour, first the larger
    ones and then the smaller ones, until all components are stars. Rounds grow with the logarithm
    of a component's size. Only minima are gathered by node, so a node with very many edges is
    reduced before the shuffle. Loops and repeated edges are ignored.
    """
    current = (edges.where(F.col(a) != F.col(b))
               .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
               .distinct().checkpoint())
    mark = None
    while True:
        found = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(found) == mark or not found[0]:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        mark = tuple(found)
        both = current.union(current.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(least, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        current = (large.join(least, "u").where("v != m").select(F.col("v").alias("u"), "m")
                   .union(least).distinct().toDF("u", "v").checkpoint())
