"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and the number of iterations is logarithmic in the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import Lookup, join_lookups
from starloom.storage.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the minimum reachable node id.

    ``input_edges`` has two id columns. The minimum node of each component has no output row.
    """
    endpoint_columns = input_edges.columns
    edges = materialize(
        input_edges.select(
            F.greatest(*endpoint_columns).alias("high"),
            F.least(*endpoint_columns).alias("low"),
        )
        .where("high > low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's lowest neighbour, if it is lower."""
    joined = _with_lowest_neighbour(edges, "low")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its lowest neighbour."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = _with_lowest_neighbour(edges, "high")
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _with_lowest_neighbour(edges: DataFrame, endpoint_column: str) -> DataFrame:
    lowest_neighbours = (
        edges.groupBy("high").agg(F.min("low")).toDF(endpoint_column, "lowest")
    )
    return join_lookups(edges, [Lookup(lowest_neighbours, [endpoint_column], "left")])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"),
        F.bool_or(F.col("end") == "high").alias("points_down"),
    )
    return degrees.where("points_down AND edges > 1").isEmpty()
