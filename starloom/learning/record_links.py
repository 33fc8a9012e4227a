"""Link customer records from different sources that refer to the same person.

Implements Fellegi and Sunter, "A Theory for Record Linkage" (1969). Training is unsupervised: the
u probabilities (field agreement by chance) are estimated from random pairs, and the m probabilities
(field agreement among matches) from candidate pairs by expectation maximisation. Spark aggregates
the pairs into counts of the few agreement patterns, and the model is fitted on those counts.

Records from one source with identical normalized fields form a profile, and profiles that agree on
all keys of a blocking rule form a block. Every pair in a block that meets the match threshold is
found. Oversized blocks skip pairwise comparison and use similarity joins on the additional fields
that a match requires.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starloom.functions.nulls import any_null
from starloom.functions.text import normalize_unaccented
from starloom.operators.joins import Lookup, join_lookups, union_all
from starloom.operators.similarity import find_similar_text_pairs
from starloom.sources.systems import SYSTEMS, SourceSystem
from starloom.sources.tables import read_table
from starloom.storage.scratch import materialize

# Maps each compared field to the maximum edit distance at which two values count as close.
COMPARISON_FIELDS = {"name": 2, "email": 2, "address": 2, "birthday": 1}
DIFFERENT, CLOSE, EQUAL, UNKNOWN = range(4)

# The part of a blocking key before any underscore is the field it is derived from.
_BLOCKING_RULES = (
    ("email",),
    ("name",),
    ("address",),
    ("birthday", "name_first"),
    ("birthday", "name_last"),
    ("birthday", "address"),
    ("address", "name_first"),
)
_RANDOM_PAIR_RULE = len(_BLOCKING_RULES)
_OUTPUT_COLUMNS = ("source", "customer_id", "customer_name", "customer_email")
_FIT_ITERATIONS = 50


@dataclass(frozen=True)
class LinkModel:
    """Prior log odds of a match, and the match weight for each field and agreement level."""

    prior: float
    weights: np.ndarray

    def log_odds(self, pattern: Column) -> Column:
        field_weights = [
            F.get(F.lit(row.tolist()), pattern[i]) for i, row in enumerate(self.weights)
        ]
        return sum(field_weights, F.lit(self.prior))

    def needed_fields(self, min_log_odds: float) -> list[tuple[str, ...]]:
        """Return minimal field sets such that every match is close or equal on one full set."""
        agree_weights = self.weights[:, [CLOSE, EQUAL]].max(axis=1)
        other_weights = self.weights[:, [DIFFERENT, UNKNOWN]].max(axis=1)
        field_sets: list[tuple[str, ...]] = []
        for size in range(1, len(COMPARISON_FIELDS) + 1):
            for fields in combinations(COMPARISON_FIELDS, size):
                max_weight = np.where(
                    [field in fields for field in COMPARISON_FIELDS],
                    agree_weights,
                    other_weights,
                ).sum()
                is_redundant = any(map(set(fields).issuperset, field_sets))
                if self.prior + max_weight >= min_log_odds and not is_redundant:
                    field_sets.append(fields)
        return field_sets


def link_customers_across_sources(
    spark: SparkSession,
    folder: str,
    systems: Sequence[SourceSystem] = SYSTEMS,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return cross-source customer matches whose name or email differs, with their probability."""
    records = customer_records(spark, folder, systems)
    block_members = assign_blocks(records)
    return link_records(
        records, block_members, fit_link_model(block_members), min_probability
    )


def customer_records(
    spark: SparkSession, folder: str, systems: Sequence[SourceSystem] = SYSTEMS
) -> DataFrame:
    """Return one record per ``profile``, raw name and raw email, with the lowest ``customer_id``.

    Keeping a source's other ids for the same record would only produce duplicate links.
    """
    fields = [
        normalize_unaccented(F.col(f"customer_{f}").cast("string")).alias(f)
        for f in COMPARISON_FIELDS
    ]
    customers = union_all(
        read_table(spark, folder, system.table_with("customer_name"))
        .groupBy(*[f"customer_{field}" for field in COMPARISON_FIELDS])
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.lit(system.name).alias("source"),
        )
        for system in systems
    )
    return materialize(
        customers.withColumn("profile", F.struct("source", *fields))
        .groupBy("profile", "source", "customer_name", "customer_email")
        .agg(F.min("customer_id").alias("customer_id"))
    )


def assign_blocks(records: DataFrame) -> DataFrame:
    """Return one row per ``profile`` and block, with the blocking ``rule`` and block ``size``."""
    profiles = records.select("profile").distinct()
    block_keys = [
        F.when(~any_null(rule), F.xxhash64(F.lit(n), *rule))
        for n, rule in enumerate(_BLOCKING_RULES)
    ]
    # The last key hashes profiles into buckets of about ten, to estimate agreement by chance.
    block_keys.append(F.pmod(F.xxhash64("profile"), F.lit(profiles.count() // 10 + 1)))
    block_members = materialize(
        profiles.select("profile", "profile.*")
        .withColumn("name_first", F.substring_index("name", " ", 1))
        .withColumn("name_last", F.substring_index("name", " ", -1))
        .select("profile", F.posexplode(F.array(*block_keys)).alias("rule", "block"))
        .dropna(subset="block")
    )
    sizes = block_members.groupBy("block").agg(F.count("*").alias("size"))
    return materialize(
        join_lookups(block_members, [Lookup(sizes, ["block"])], spread_by=["profile"])
    )


def fit_link_model(block_members: DataFrame, sub_block_size: int = 100) -> LinkModel:
    """Fit on all profiles, pairing them within sub-blocks of at most about ``sub_block_size``."""
    salt = F.pmod(
        F.xxhash64("profile", "block"), F.ceil(F.col("size") / sub_block_size)
    )
    pairs = _pairs_within_blocks(
        block_members.withColumn("block", F.xxhash64("block", salt))
    )
    counts = (
        pairs.groupBy("rule", _agreement_pattern().alias("pattern")).count().collect()
    )
    return _fit_from_pattern_counts(
        counts, block_members.where(F.col("rule") == _RANDOM_PAIR_RULE).count()
    )


def link_records(
    records: DataFrame,
    block_members: DataFrame,
    model: LinkModel,
    min_probability: float = 0.5,
    crowded_above: int = 200,
) -> DataFrame:
    """Return matching pairs, excluding those the load already matches on exact name and email.

    Blocks larger than ``crowded_above`` use similarity joins; this affects only performance.
    """
    if not 0 < min_probability < 1:
        raise ValueError("min_probability must lie between 0 and 1")
    min_log_odds = math.log(min_probability / (1 - min_probability))
    block_members = block_members.where(F.col("rule") != _RANDOM_PAIR_RULE)
    large_blocks = block_members.where(F.col("size") > crowded_above)
    candidates = [
        _pairs_within_blocks(block_members.where(F.col("size") <= crowded_above)).drop(
            "rule"
        )
    ]
    if not large_blocks.isEmpty():
        similar_values = _find_similar_values(large_blocks)
        candidates += [
            _find_similar_pairs(large_blocks, similar_values, f)
            for f in model.needed_fields(min_log_odds)
        ]
    scored = union_all(candidates).withColumn(
        "match_weight", model.log_odds(_agreement_pattern())
    )
    matches = scored.where(F.col("match_weight") >= min_log_odds).distinct()

    output_cols = {
        side: [f"{side}_{name}" for name in _OUTPUT_COLUMNS]
        for side in ("left", "right")
    }
    for side, names in output_cols.items():
        matches = matches.join(
            records.select("profile", *_OUTPUT_COLUMNS).toDF(side, *names), side
        )
    matched_by_load = " AND ".join(
        f"left_{name} = right_{name}" for name in _OUTPUT_COLUMNS[2:]
    )
    probability = (1 / (1 + F.exp(-F.col("match_weight")))).alias("probability")
    return (
        matches.where(f"({matched_by_load}) IS NOT TRUE")
        .groupBy(*output_cols["left"], *output_cols["right"])
        .agg(F.max("match_weight").alias("match_weight"))
        .select("*", probability)
    )


def _pairs_within_blocks(block_members: DataFrame) -> DataFrame:
    """Self-join each block to generate cross-source pairs. Block sizes must be bounded."""
    left = block_members.select("block", "rule", F.col("profile").alias("left"))
    right = block_members.select("block", F.col("profile").alias("right"))
    return left.join(right, "block").where("left.source < right.source").drop("block")


def _find_similar_values(large_blocks: DataFrame) -> DataFrame:
    """Pair each ``value`` with every close or equal ``other`` per block and field (``place``)."""
    field_structs = [
        F.struct(_block_field_key(f).alias("place"), F.col("profile")[f].alias("value"))
        for f in COMPARISON_FIELDS
    ]
    values = large_blocks.select(F.inline(F.array(*field_structs))).dropna().distinct()
    similar_pairs = materialize(find_similar_text_pairs(values, "place", "value"))
    directed_pairs = [
        values.select("place", "value", "value", F.lit(0)),
        similar_pairs.select("block", "text", "other", "distance"),
        similar_pairs.select("block", "other", "text", "distance"),
    ]
    return materialize(
        union_all(
            df.toDF("place", "value", "other", "distance") for df in directed_pairs
        )
    )


def _find_similar_pairs(
    large_blocks: DataFrame, similar_values: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return cross-source pairs within a block that are close or equal on all ``fields``."""
    left = large_blocks.select("block", F.col("profile").alias("left"))
    for field in fields:
        close_values = similar_values.where(
            F.col("distance") <= COMPARISON_FIELDS[field]
        ).drop("distance")
        lookup = Lookup(
            close_values.withColumnRenamed("other", field), ["place", "value"]
        )
        keyed_left = left.withColumns(
            {"place": _block_field_key(field), "value": F.col("left")[field]}
        )
        left = join_lookups(keyed_left, [lookup], spread_by=["left"])
    right = large_blocks.selectExpr(
        "block", "profile AS right", *[f"profile.{f}" for f in fields]
    )
    pairs = join_lookups(left, [Lookup(right, ["block", *fields])], spread_by=["left"])
    return pairs.where("left.source < right.source").select("left", "right")


def _block_field_key(field: str) -> Column:
    return F.xxhash64("block", F.lit(field))


def _agreement_pattern() -> Column:
    """Return the per-field agreement levels of the ``left`` and ``right`` profiles."""

    def compare_field(field: str, max_edits: int) -> Column:
        left = F.col("left")[field]
        right = F.col("right")[field]
        return (
            F.when(left.isNull() | right.isNull(), UNKNOWN)
            .when(left == right, EQUAL)
            .when(F.levenshtein(left, right, max_edits) >= 0, CLOSE)
            .otherwise(DIFFERENT)
        )

    return F.array(*[compare_field(*field) for field in COMPARISON_FIELDS.items()])


def _fit_from_pattern_counts(
    pattern_counts: list[Row], profile_count: int
) -> LinkModel:
    """Estimate the model from the number of pairs per rule and agreement pattern."""
    pattern_counts = sorted(pattern_counts)
    rule_ids = np.array([row["rule"] for row in pattern_counts], dtype=int)
    counts = np.array([row["count"] for row in pattern_counts], dtype=float)
    levels = np.array([row["pattern"] for row in pattern_counts]).reshape(
        -1, len(COMPARISON_FIELDS)
    )

    # Blocking fields agree by construction, so they are uninformative for that rule's pairs.
    fields_by_rule = [
        {key.partition("_")[0] for key in keys} for keys in (*_BLOCKING_RULES, ())
    ]
    is_blocking_field = np.array(
        [[field in fields for field in COMPARISON_FIELDS] for fields in fields_by_rule]
    )
    levels = np.where(is_blocking_field[rule_ids], UNKNOWN, levels)
    one_hot = levels[:, :, None] == np.arange(UNKNOWN)

    def estimate_level_probs(
        pair_weights: np.ndarray, pseudocounts: Sequence[float]
    ) -> np.ndarray:
        totals = np.tensordot(pair_weights, one_hot, axes=1) + pseudocounts
        return totals / totals.sum(axis=1, keepdims=True)

    u_probs = estimate_level_probs(
        counts * (rule_ids == _RANDOM_PAIR_RULE), pseudocounts=(10, 0.5, 0.5)
    )
    candidate_counts = counts * (rule_ids != _RANDOM_PAIR_RULE)
    posterior = np.full(len(counts), 0.5)
    for _ in range(_FIT_ITERATIONS):
        weights = np.log(
            estimate_level_probs(
                candidate_counts * posterior, pseudocounts=(0.5, 0.5, 10)
            )
            / u_probs
        )
        matches, non_matches = (
            np.bincount(rule_ids, candidate_counts * prob) + 1
            for prob in (posterior, 1 - posterior)
        )
        posterior = 1 / (
            1
            + (non_matches / matches)[rule_ids]
            * np.exp(-np.tensordot(one_hot, weights, axes=2))
        )

    # The prior assumes that each profile has about one match among all profiles.
    return LinkModel(
        -float(np.log(profile_count + 1)), np.pad(weights, ((0, 0), (0, 1)))
    )
