"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so the neighbours of a high-degree node are never collected in one task.
The number of steps is logarithmic in the length of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from axlecast.operators.joins import SizedDimension
from axlecast.scratch import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Return ``node`` and ``component`` (the smallest reachable node) for a two-column edge list, ignoring self-loops."""
    src, dst = links.columns
    oriented_edges = links.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges = work.store(oriented_edges.where(col("high") > col("low")).distinct())
    while not _is_star_forest(edges):
        # Large-star: repoint each edge from its lower endpoint to that node's minimum neighbour.
        min_neighbours = SizedDimension.store(
            _find_min_neighbours(edges).withColumnRenamed("high", "low"), work
        )
        edges = work.store(
            min_neighbours.join_to(edges, ["low"]).select(
                "high", coalesce("lowest", "low").alias("low")
            )
        )
        # Small-star: connect each node and its other lower neighbours to its minimum neighbour.
        new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
        joined = SizedDimension.store(_find_min_neighbours(edges), work).join_to(
            edges, ["high"], "inner"
        )
        edges = work.store(
            joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()
        )
    return edges.union(edges.select("low", "low").distinct()).toDF("node", "component")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.where((col("is_high") == 1) & (col("degree") > 1)).count() == 0
