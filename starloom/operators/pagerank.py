"""Weighted PageRank on a bipartite graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import Lookup, join_salted
from starloom.operators.skew import find_hot_keys
from starloom.storage.scratch import materialize

# Iterations in one query plan reuse a single shuffle of the edges; scores are then materialized.
_ITERATIONS_PER_CHECKPOINT = 5


def bipartite_pagerank(
    edges: DataFrame,
    node: str,
    neighbour: str,
    weight: str,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Return the degree (``neighbours``) and PageRank ``score`` of each ``node``.

    ``edges`` has one row per ``node`` and ``neighbour`` pair. Scores start uniform and sum to 1.
    Each side's new scores depend only on the other side's previous scores, so each iteration
    computes only the side that contributes to the result, which halves the work.
    """
    edges = materialize(edges.select(node, neighbour, weight))
    hot_keys = dict(zip((node, neighbour), find_hot_keys(edges, [[node], [neighbour]])))
    node_count = sum(
        edges.agg(F.count_distinct(node), F.count_distinct(neighbour)).first()
    )
    uniform_score = F.lit(1 / max(node_count, 1))
    totals = F.count("*").alias("neighbours"), F.sum(weight).alias("total_weight")

    src, dst = (node, neighbour) if iterations % 2 == 0 else (neighbour, node)
    scores = edges.groupBy(src).agg(*totals, uniform_score.alias("score"))
    for iteration in range(iterations):
        contributions = scores.select(
            src, (F.col("score") / F.col("total_weight")).alias("offer")
        )
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            contributions = materialize(contributions)
        score = (1 - damping) * uniform_score + damping * F.sum(
            F.col("offer") * F.col(weight)
        )
        joined = join_salted(
            edges, Lookup(contributions, [src]), hot_keys[src], spread_by=[dst]
        )
        scores = joined.groupBy(dst).agg(*totals, score.alias("score"))
        src, dst = dst, src
    return scores.select(node, "neighbours", "score")
