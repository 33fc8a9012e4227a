"""Entity resolution for likely duplicate customers in ``folder`` that the load does not merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.nulls import sum_or_zero
from starloom.functions.text import normalize_text
from starloom.operators.components import connected_components
from starloom.operators.joins import Lookup, join_lookups
from starloom.operators.similarity import find_similar_text_pairs
from starloom.plans.warehouse.model import CUSTOMERS
from starloom.plans.warehouse.star import Star
from starloom.storage.scratch import materialize


def similar_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer pairs with the same birthday and normalized names within edit distance 2.

    The similarity search runs on distinct names. Only its matches are expanded to customer pairs.
    """
    customers = (
        Star.open(spark, folder)[CUSTOMERS]
        .select(
            "customer_id",
            F.col("customer_birthday").alias("block"),
            normalize_text("customer_name").alias("text"),
        )
        .dropna()
    )
    exact_matches = (
        customers.groupBy("block", "text")
        .count()
        .where("count > 1")
        .select(
            "block", "text", F.col("text").alias("other"), F.lit(0).alias("distance")
        )
    )
    matches = materialize(
        find_similar_text_pairs(customers, "block", "text").unionByName(exact_matches)
    )

    candidates = Lookup(
        customers.toDF("other_id", "block", "other"), ["block", "other"]
    )
    matched = join_lookups(
        customers, [Lookup(matches, ["block", "text"])], ["customer_id"]
    )
    # A few rows can have very many matches, so repartition before the join fans out.
    pairs = join_lookups(
        matched.repartition("customer_id"), [candidates], ["customer_id"]
    )
    return pairs.where("distance > 0 OR customer_id < other_id").select(
        F.least("customer_id", "other_id").alias("low_id"),
        F.greatest("customer_id", "other_id").alias("high_id"),
        "distance",
    )


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers that are transitively linked by email, or by name and birthday.

    Return each customer with its cluster's id (the lowest member id), size and order count.
    """
    star = Star.open(spark, folder)
    components = connected_components(_build_identity_edges(star[CUSTOMERS]))
    members = materialize(
        star[CUSTOMERS]
        .join(components.toDF("customer_id", "lowest"), "customer_id", "left")
        .join(star.orders.groupBy("customer_id").count(), "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("lowest", "customer_id").alias("cluster_id"),
            "count",
        )
    )
    clusters = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"), sum_or_zero("count").alias("cluster_orders")
    )
    return join_lookups(members, [Lookup(clusters, ["cluster_id"])]).select(
        "customer_id", *clusters.columns
    )


def _build_identity_edges(customers: DataFrame) -> DataFrame:
    """Connect customers that share a match key by linking each to the group's lowest id."""
    match_keys = {"same_email": ["email"], "same_person": ["name", "customer_birthday"]}
    normalized = customers.select(
        "customer_id",
        "customer_birthday",
        normalize_text("customer_email").alias("email"),
        normalize_text("customer_name").alias("name"),
    )

    def build_lookup(rule: str) -> Lookup:
        groups = normalized.dropna(subset=match_keys[rule]).groupBy(match_keys[rule])
        min_ids = groups.agg(
            F.min("customer_id").alias(rule), F.count("*").alias("size")
        )
        return Lookup(min_ids.where("size > 1").drop("size"), match_keys[rule], "left")

    linked = join_lookups(
        normalized, [build_lookup(rule) for rule in match_keys], ["customer_id"]
    )
    return linked.select(
        "customer_id", F.explode(F.array(*match_keys)).alias("linked_id")
    )
