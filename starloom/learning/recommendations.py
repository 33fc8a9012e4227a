"""Recommend craftsmen that a customer has not ordered from yet.

Customers with the same favourite craftsman form a neighbourhood (the ``circle`` column), and each
is recommended the craftsmen their neighbours order from most. Any remaining slots fall back to
global popularity. No customer or craftsman pairs are generated, so the cost scales only with the
number of orders.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.defaults import TRAINING_CUTOFF
from starloom.operators.joins import Lookup, join_lookups
from starloom.operators.numbering import add_row_numbers
from starloom.operators.ranking import rank_within_group, top_per_group
from starloom.operators.skew import is_small
from starloom.plans.warehouse.star import Star
from starloom.storage.scratch import materialize

_POSITIONS_PER_ROW = 1000


def recommend_craftsmen(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF, top_k: int = 5
) -> DataFrame:
    """Return the ``top_k`` craftsmen new to each customer, based on orders before ``cutoff``."""
    orders = Star.open(spark, folder).orders
    interactions = materialize(
        orders.where(F.col("order_created_date") < F.lit(cutoff))
        .groupBy("customer_id", "craftsman_id")
        .agg(F.count("*").alias("orders"))
    )
    top_craftsman = F.min(F.struct(-F.col("orders"), "craftsman_id"))["craftsman_id"]
    # This ranking depth leaves enough candidates after excluding craftsmen already ordered from.
    depth = F.count("*") + top_k
    customers = materialize(
        interactions.groupBy("customer_id").agg(
            top_craftsman.alias("circle"), depth.alias("depth")
        )
    )

    rankings = [
        Lookup(
            _rank_by_neighbourhood(interactions, customers),
            ["circle", "position"],
            "left",
        ),
        Lookup(_rank_by_popularity(interactions), ["position"], "left"),
    ]
    candidates = (
        join_lookups(_explode_positions(customers), rankings, spread_by=["customer_id"])
        .select("customer_id", F.inline(F.array("in_circle", "overall")))
        .dropna(subset="craftsman_id")
        .groupBy("customer_id", "craftsman_id")
        .agg(F.max("score").alias("score"))
        .join(interactions, ["customer_id", "craftsman_id"], "left_anti")
    )
    order_by = [F.desc("score"), "craftsman_id"]
    recommendations = top_per_group(
        candidates, ["customer_id"], order_by, top_k, "place"
    )
    return recommendations.select("customer_id", "place", "craftsman_id", "score")


def _rank_by_neighbourhood(interactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank craftsmen per neighbourhood by customer count and order frequency. Scores exceed 1."""
    score = F.round(1 + F.sum(F.log1p("orders")), 6)
    scores = (
        join_lookups(interactions, [Lookup(customers, ["customer_id"])])
        .groupBy("circle", "craftsman_id")
        .agg(score.alias("score"))
    )
    order_by = [F.desc("score"), "craftsman_id"]
    ranked = rank_within_group(
        scores, ["circle"], order_by, "position", split=not is_small(interactions)
    )
    return ranked.select(
        "circle", "position", F.struct("craftsman_id", "score").alias("in_circle")
    )


def _rank_by_popularity(interactions: DataFrame) -> DataFrame:
    """Rank all craftsmen by customer count. Scores stay below 1."""
    num_buyers = F.count("*")
    scores = interactions.groupBy("craftsman_id").agg(
        (num_buyers / (num_buyers + 1)).alias("score")
    )
    ranked = add_row_numbers(scores, [F.desc("score"), "craftsman_id"], "position")
    return ranked.select("position", F.struct("craftsman_id", "score").alias("overall"))


def _explode_positions(customers: DataFrame) -> DataFrame:
    """Explode each customer into positions 1 to ``depth``, chunking long ranges to avoid skew."""
    chunk_start = F.explode(F.sequence(F.lit(1), "depth", F.lit(_POSITIONS_PER_ROW)))
    chunk_end = F.least(F.col("first") + _POSITIONS_PER_ROW - 1, "depth")
    return (
        customers.withColumn("first", chunk_start)
        .repartition("customer_id", "first")
        .select(
            "customer_id",
            "circle",
            F.explode(F.sequence("first", chunk_end)).alias("position"),
        )
    )
