"""Cover trees of unit vectors, and a dual-tree traversal for finding similar pairs.

See Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006).
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from starloom.llm.arrays import expand_ranges, lengths_to_offsets, find_run_starts

# Distances computed from dot products have errors up to about 1e-8, so bounds add this tolerance.
_DISTANCE_TOLERANCE = 1e-6
_PAIRS_PER_BATCH = 2**18
_VALUES_PER_BATCH = 2**20
# A dense matrix product is about this many times cheaper per entry than individual dot products.
_DENSE_THRESHOLD = 32


class TreeLevel(NamedTuple):
    """The nodes of one level: each centre's point index and the distance to its farthest point.

    The children of node ``n`` in the parent level are the nodes in the half-open range
    ``[bounds[n], bounds[n + 1])``.
    """

    centres: np.ndarray
    radii: np.ndarray
    bounds: np.ndarray


class CoverTree(NamedTuple):
    """A cover tree stored level by level, from a single root down to one leaf per point."""

    points: np.ndarray
    levels: list[TreeLevel]


def max_distance_for_cosine(min_cosine: float) -> float:
    """Return an upper bound on the distance between unit vectors with at least this cosine."""
    return math.sqrt(2 - 2 * min_cosine) + _DISTANCE_TOLERANCE


def build_tree(points: np.ndarray, min_cosine: float) -> CoverTree:
    """Build a cover tree, halving the radius per level until well below the distance threshold.

    A node shares its centre with its first child. Sibling centres are more than the level's
    covering radius apart, and every point lies within that radius of its node's centre.
    """
    nodes, radius = [np.arange(len(points))], 1.0
    root_radius = _cosine_to_distance(points @ points[0]).max(keepdims=True)
    levels = [TreeLevel(np.array([0]), root_radius, np.array([0, 1]))]
    while radius > max_distance_for_cosine(min_cosine) / 4:
        child_groups = [
            list(_greedy_cover(points, members, radius)) for members in nodes
        ]
        nodes, radii = zip(*[child for children in child_groups for child in children])
        centres = np.array([members[0] for members in nodes])
        levels.append(
            TreeLevel(
                centres,
                np.array(radii),
                lengths_to_offsets(list(map(len, child_groups))),
            )
        )
        radius /= 2
    leaves = TreeLevel(
        np.concatenate(nodes),
        np.zeros(len(points)),
        lengths_to_offsets(list(map(len, nodes))),
    )
    return CoverTree(points, [*levels, leaves])


def find_similar_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all (left, right) index pairs with similarity of at least ``min_cosine``.

    A node pair is pruned if its centres are farther apart than the sum of both radii and the
    distance threshold. A self-join yields each pair of distinct points once.
    """
    max_distance = max_distance_for_cosine(min_cosine)
    stack = [(0, np.array([0]), np.array([0]))]
    while stack:
        depth, a, b = stack.pop()
        left_level = left.levels[depth]
        right_level = right.levels[depth]
        a, b = _expand_to_children(a, b, left_level.bounds)
        b, a = _expand_to_children(b, a, right_level.bounds)
        is_leaf_level = depth + 1 == len(left.levels)
        if left is right:
            upper_triangle = a < b if is_leaf_level else a <= b
            a, b = a[upper_triangle], b[upper_triangle]
        cosines = _cosines(
            left.points, left_level.centres[a], right.points, right_level.centres[b]
        )
        if is_leaf_level:
            is_match = cosines >= min_cosine
            yield left_level.centres[a[is_match]], right_level.centres[b[is_match]]
            continue
        is_candidate = (
            _cosine_to_distance(cosines)
            <= left_level.radii[a] + right_level.radii[b] + max_distance
        )
        a, b = a[is_candidate], b[is_candidate]
        left_sizes, right_sizes = (
            np.diff(tree.levels[depth + 1].bounds) for tree in (left, right)
        )
        child_pair_counts = left_sizes[a] * right_sizes[b]
        for start, end in pairwise(
            [*find_run_starts(np.cumsum(child_pair_counts) // _PAIRS_PER_BATCH), len(a)]
        ):
            stack.append((depth + 1, a[start:end], b[start:end]))


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _greedy_cover(
    points: np.ndarray, members: np.ndarray, radius: float
) -> Iterator[tuple]:
    """Split a node greedily: the next uncovered point covers those remaining within ``radius``."""
    if len(members) == 1:
        yield members, 0.0
        return
    node_points = points[members]
    uncovered = np.ones(len(members), bool)
    for centre in range(len(members)):
        if uncovered[centre]:
            distances = _cosine_to_distance(node_points[centre:] @ node_points[centre])
            distances[0] = 0
            covered_offsets = np.flatnonzero(uncovered[centre:] & (distances <= radius))
            uncovered[centre + covered_offsets] = False
            yield members[centre + covered_offsets], distances[covered_offsets].max()


def _expand_to_children(
    nodes: np.ndarray, paired_nodes: np.ndarray, bounds: np.ndarray
) -> tuple:
    counts = bounds[nodes + 1] - bounds[nodes]
    return expand_ranges(bounds[nodes], counts), np.repeat(paired_nodes, counts)


def _cosines(
    left: np.ndarray, a: np.ndarray, right: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute the row-wise dot products of ``left[a]`` and ``right[b]``."""
    row_mask = np.bincount(a, minlength=len(left)) > 0
    col_mask = np.bincount(b, minlength=len(right)) > 0
    if len(a) * _DENSE_THRESHOLD >= row_mask.sum() * col_mask.sum():
        return (left[row_mask] @ right[col_mask].T)[
            np.cumsum(row_mask)[a] - 1, np.cumsum(col_mask)[b] - 1
        ]
    batches = np.array_split(
        np.arange(len(a)), len(a) * left.shape[1] // _VALUES_PER_BATCH + 1
    )
    return np.concatenate(
        [np.einsum("ij,ij->i", left[a[idx]], right[b[idx]]) for idx in batches]
    )
