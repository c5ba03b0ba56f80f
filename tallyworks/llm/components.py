"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

No step increases the edge count, and each iteration halves the length of a long path. Neighbours
are only aggregated with ``min``, so a high-degree node's edges are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.steps import Scratch, join_lookup_table


def connected_components(scratch: Scratch, edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the ``source``/``target`` edges to its component's minimum, ``root``."""
    endpoints = F.greatest("source", "target").alias("high"), F.least(
        "source", "target"
    ).alias("low")
    edges = edges.select(*endpoints)
    while True:
        edges = scratch.store(edges.distinct())
        nodes = scratch.store(
            edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
            .groupBy("node")
            .agg(F.min("low").alias("root"), F.count("*").alias("links"))
        )
        if nodes.filter("root < node AND links > 1").isEmpty():
            return nodes.drop("links")

        # Large-star connects each node's larger neighbours to the minimum of its neighbourhood.
        # Small-star then does the same for its smaller neighbours.
        large_star = join_lookup_table(
            edges, nodes.select("node", "root").toDF("low", "root"), "low"
        )
        large_star = scratch.store(large_star.select("high", "root"))
        min_neighbours = scratch.store(
            large_star.groupBy("high").agg(F.min("root").alias("low"))
        )
        small_star = (
            join_lookup_table(large_star, min_neighbours, "high")
            .filter("root != low")
            .select("root", "low")
        )
        edges = min_neighbours.union(small_star)
