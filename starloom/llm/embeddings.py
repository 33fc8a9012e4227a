"""Find near-duplicate embeddings with an exact dual-tree traversal of cover trees.

Identical vectors are deduplicated into one point. Each label has a tree whose upper levels Spark
builds and traverses: oversized nodes are split around a few sampled centres, node pairs are
expanded into child pairs, and pairs too far apart for their covering radii are pruned. Each leaf
node fits in a single task, which builds its cover tree and completes the traversal.

The result is always exact, but pruning depends on the data. For uniformly distributed
high-dimensional vectors it is ineffective, and the cost per label approaches quadratic.
"""

import pickle
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import UnionFind
from starloom.llm.corpus import deduplicate_by_id, select_and_cast
from starloom.llm.cover_tree import (
    build_tree,
    find_similar_pairs,
    max_distance_for_cosine,
)
from starloom.llm.tasks import map_groups
from starloom.operators.components import connected_components
from starloom.operators.joins import Lookup, join_lookups, union_all
from starloom.storage.scratch import materialize

_COLUMN_TYPES = {"vec_id": "long", "embedding": "array<double>", "label": "string"}
_VALUE_COLUMNS = ["label", "embedding"]
_MAX_CHILDREN = 16


def cluster_embeddings(
    vectors: DataFrame, min_cosine: float = 0.93, node_points: int = 4096
) -> DataFrame:
    """Return each ``vec_id`` with ``n_links``, ``component_id`` (lowest connected id) and ``kept``.

    Two rows are linked if they share a ``label`` and their ``embedding`` cosine similarity is at
    least ``min_cosine`` in double precision. Identical vectors with different ids are linked. A row
    has no links if its label is null, or its vector is null, empty, zero or has a null or non-finite
    element. Vectors of different lengths are never linked. Each task holds two nodes of at most
    ``node_points`` points. See ``llm.corpus`` for the handling of ids, duplicates, extra columns
    and empty tables.
    """
    if not -1 <= min_cosine <= 1 or node_points < 1:
        raise ValueError("min_cosine must be from -1 to 1, and node_points positive")
    deduplicated = deduplicate_by_id(select_and_cast(vectors, _COLUMN_TYPES))
    valid_vectors = deduplicated.where(_is_valid_embedding())
    points = materialize(
        valid_vectors.groupBy(_VALUE_COLUMNS).agg(
            F.min("vec_id").alias("point"), F.count("*").alias("copies")
        )
    )
    point_links = materialize(_link_points(points, min_cosine, node_points))
    components = connected_components(point_links.select("point", "lowest")).toDF(
        "point", "component"
    )
    point_clusters = (
        points.join(
            point_links.groupBy("point").agg(F.sum("links").alias("links")),
            "point",
            "left",
        )
        .join(components, "point", "left")
        .select(
            *_VALUE_COLUMNS,
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "point").alias("component_id"),
        )
    )
    clustered = join_lookups(
        valid_vectors, [Lookup(point_clusters, _VALUE_COLUMNS)], spread_by=["vec_id"]
    )
    invalid_vectors = deduplicated.where(~_is_valid_embedding())
    singletons = invalid_vectors.selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    result = singletons.unionByName(clustered.drop(*_VALUE_COLUMNS))
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _is_valid_embedding() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return F.coalesce(F.isnotnull("label") & is_finite & is_nonzero, F.lit(False))


def _link_points(points: DataFrame, min_cosine: float, node_points: int) -> DataFrame:
    """Return the ``links`` count and ``lowest`` connected id per linked ``point`` and node pair."""
    members, pairs = _partition_points(
        points, max_distance_for_cosine(min_cosine), node_points
    )
    trees = map_groups(
        members,
        ["node"],
        partial(_build_node_tree, min_cosine),
        "node string, tree binary",
    )
    pair_nodes = pairs.withColumn(
        "node", F.explode(F.array_distinct(F.array("a", "b")))
    )
    # Force a sort-merge join: Spark cannot estimate the trees' size and must not broadcast them.
    pair_trees = pair_nodes.join(trees.hint("merge"), "node")
    schema = "point long, links long, lowest long"
    return map_groups(
        pair_trees, ["a", "b"], partial(_link_node_pair, min_cosine), schema
    )


def _partition_points(
    points: DataFrame, max_distance: float, node_points: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points with their leaf node, and the leaf pairs ``a``, ``b`` that may have links."""
    # Scale by the largest absolute element first to avoid overflow or underflow when squaring.
    scaled = _divide_vector(
        F.col("embedding"), F.array_max(F.transform("embedding", lambda x: F.abs(x)))
    )
    members = points.withColumn("scaled", scaled).select(
        F.to_json(F.struct("label", F.size("embedding"))).alias("node"),
        "point",
        "copies",
        _divide_vector(F.col("scaled"), _norm(F.col("scaled"))).alias("unit"),
    )
    nodes = materialize(
        members.groupBy("node")
        .agg(F.count("*").alias("size"))
        .withColumns(
            {"centre": F.lit(None).cast("array<double>"), "radius": F.lit(2.0)}
        )
    )
    pairs = nodes.selectExpr("node AS a", "node AS b")
    leaf_members = []
    for depth in count():
        oversized_nodes = nodes.where(F.col("size") > node_points).select(
            "node", "size"
        )
        if oversized_nodes.isEmpty():
            break
        flagged = join_lookups(
            members, [Lookup(oversized_nodes, ["node"], "left")], spread_by=["point"]
        )
        leaf_members.append(flagged.where("size IS NULL").drop("size"))
        reassigned = materialize(
            _split_nodes(flagged.where("size IS NOT NULL"), node_points, depth)
        )
        children = reassigned.groupBy("parent", "node").agg(
            F.count("*").alias("size"),
            F.first(F.when(F.col("is_centre"), F.col("unit")), ignorenulls=True).alias(
                "centre"
            ),
            F.max("distance").alias("radius"),
        )
        leaf_nodes = nodes.where(F.col("size") <= node_points).withColumn(
            "parent", F.col("node")
        )
        nodes = materialize(children.unionByName(leaf_nodes))
        pairs = materialize(_child_pairs(pairs, nodes, max_distance))
        members = reassigned.select(members.columns)
    return union_all([*leaf_members, members]), pairs


def _split_nodes(members: DataFrame, node_points: int, depth: int) -> DataFrame:
    """Assign each point to the nearest of a few centres sampled from its node."""
    n_children = F.least(F.ceil(2 * F.col("size") / node_points), F.lit(_MAX_CHILDREN))
    sample_hash = F.xxhash64("point", F.lit(depth))
    centres = materialize(
        members.groupBy("node", F.pmod(sample_hash, n_children))
        .agg(F.min_by(F.struct("point", "unit"), sample_hash).alias("centre"))
        .groupBy("node")
        .agg(F.collect_list("centre").alias("centres"))
    )

    def centre_sort_key(centre: Column) -> Column:
        """Assign centres to themselves and break ties by hash, so that every split makes progress."""
        return F.struct(
            (centre["point"] != F.col("point")).alias("is_other"),
            _euclidean_distance(centre["unit"], F.col("unit")).alias("distance"),
            F.xxhash64(centre["point"], "point").alias("tie"),
            centre["point"].alias("point"),
        )

    with_centres = join_lookups(
        members, [Lookup(centres, ["node"])], spread_by=["point"]
    )
    return with_centres.withColumn(
        "best", F.array_min(F.transform("centres", centre_sort_key))
    ).select(
        F.col("node").alias("parent"),
        F.concat_ws("/", F.lit(depth), "best.point").alias("node"),
        "point",
        "copies",
        "unit",
        "best.distance",
        (~F.col("best.is_other")).alias("is_centre"),
    )


def _child_pairs(pairs: DataFrame, nodes: DataFrame, max_distance: float) -> DataFrame:
    for side in ("a", "b"):
        child = F.struct("node", "centre", "radius").alias(f"{side}_child")
        pairs = pairs.join(nodes.select(F.col("parent").alias(side), child), side)
    a, b = F.col("a_child"), F.col("b_child")
    is_canonical = (F.col("a") != F.col("b")) | (a["node"] < b["node"])
    is_in_range = (
        _euclidean_distance(a["centre"], b["centre"])
        <= a["radius"] + b["radius"] + max_distance
    )
    candidate_pairs = pairs.where((a["node"] == b["node"]) | is_canonical & is_in_range)
    return candidate_pairs.select(a["node"].alias("a"), b["node"].alias("b"))


def _norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def _euclidean_distance(left: Column, right: Column) -> Column:
    return _norm(F.zip_with(left, right, lambda x, y: x - y))


def _divide_vector(vector: Column, divisor: Column) -> Column:
    """Divide a vector by a scalar. ``array_repeat`` evaluates the divisor once, not per element."""
    return F.zip_with(
        vector, F.array_repeat(divisor, F.size(vector)), lambda x, y: x / y
    )


def _build_node_tree(min_cosine: float, members: pa.Table) -> tuple:
    members = members.sort_by("point")
    unit_vectors = (
        members["unit"].combine_chunks().flatten().to_numpy().reshape(len(members), -1)
    )
    payload = (
        members["point"].to_numpy(),
        members["copies"].to_numpy(),
        build_tree(unit_vectors, min_cosine),
    )
    return [members["node"][0].as_py()], [pickle.dumps(payload)]


def _link_node_pair(min_cosine: float, pair_trees: pa.Table) -> tuple:
    """Link points across two nodes or within one, returning only link counts and component ids."""
    ids, duplicate_counts, trees = zip(
        *map(pickle.loads, pair_trees["tree"].to_pylist())
    )
    right_offset = sum(map(len, ids[:-1]))
    ids = np.concatenate(ids)
    duplicate_counts = np.concatenate(duplicate_counts)
    link_counts = np.zeros(len(ids), np.int64)
    union_find = UnionFind(ids)
    for left, right in find_similar_pairs(trees[0], trees[-1], min_cosine):
        right = right + right_offset
        np.add.at(link_counts, left, duplicate_counts[right])
        np.add.at(link_counts, right, duplicate_counts[left])
        union_find.link(left, right)
    return (
        ids[link_counts > 0],
        link_counts[link_counts > 0],
        union_find.lowest()[link_counts > 0],
    )
