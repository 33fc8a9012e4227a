"""Test cover tree similarity search against a brute-force all-pairs comparison."""

from itertools import pairwise

import numpy as np
import pytest

from starloom.llm import cover_tree
from starloom.llm.cover_tree import build_tree, find_similar_pairs
from starloom.llm.embeddings import cluster_embeddings
from tests.brute_force import components
from tests.llm.corpora import collect_by_id, make_materialized_df

COLUMNS = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(
    seed: int, size: int, dimensions: int, spread: float = 0.27
) -> np.ndarray:
    """Generate clustered unit vectors with similarities above and below the usual threshold."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(size // 12, dimensions))
    points = rng.choice(centres, size) + rng.normal(
        scale=spread, size=(size, dimensions)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def find_sorted_pairs(left, right, min_cosine: float) -> list[list[int]]:
    pairs = (
        pair
        for batch in find_similar_pairs(left, right, min_cosine)
        for pair in zip(*batch)
    )
    return sorted(map(sorted if left is right else list, pairs))


@pytest.mark.parametrize("dimensions", [2, 5, 64])
@pytest.mark.parametrize("min_cosine", [-0.5, 0.93, 0.999])
def test_traversal_finds_each_similar_pair_once(dimensions, min_cosine):
    left, right = np.split(make_clustered_vectors(dimensions, 900, dimensions), [500])
    left_tree = build_tree(left, min_cosine)
    right_tree = build_tree(right, min_cosine)
    self_join_mask = np.triu(left @ left.T >= min_cosine, 1)
    assert (
        find_sorted_pairs(left_tree, left_tree, min_cosine)
        == np.argwhere(self_join_mask).tolist()
    )
    assert (
        find_sorted_pairs(left_tree, right_tree, min_cosine)
        == np.argwhere(left @ right.T >= min_cosine).tolist()
    )


def test_tree_levels_are_nested_with_halving_radii():
    points = make_clustered_vectors(1, 600, 4)
    levels = build_tree(points, 0.99).levels
    assert sorted(levels[-1].centres) == list(range(600))
    for depth, (parent_level, child_level) in enumerate(pairwise(levels[:-1])):
        assert list(child_level.centres[child_level.bounds[:-1]]) == list(
            parent_level.centres
        )
        assert child_level.radii.max() <= 2**-depth
        for siblings in np.split(points[child_level.centres], child_level.bounds[1:-1]):
            distances = np.linalg.norm(siblings[:, None] - siblings, axis=2)
            assert (distances[np.triu_indices(len(siblings), 1)] > 2**-depth).all()


def test_bounds_prune_most_comparisons(monkeypatch):
    comparison_counts = []
    original_cosines = cover_tree._cosines

    def cosines_spy(left, left_indices, right, right_indices):
        comparison_counts.append(len(left_indices))
        return original_cosines(left, left_indices, right, right_indices)

    monkeypatch.setattr(cover_tree, "_cosines", cosines_spy)
    tree = build_tree(make_clustered_vectors(2, 2400, 64, spread=0.05), 0.93)
    assert find_sorted_pairs(tree, tree, 0.93)
    assert sum(comparison_counts) < 0.05 * 2400**2 / 2


@pytest.mark.parametrize("node_points", [4096, 25])
def test_clusters_match_all_pairs_comparison(spark, as_if_large, node_points):
    points = make_clustered_vectors(3, 480, 6)
    points = np.vstack([points, np.repeat(points[:1], 240, axis=0)])
    labels = np.r_[np.zeros(400, int), np.arange(80) % 5, np.zeros(240, int)]
    ids = np.random.default_rng(3).permutation(len(points)).tolist()
    scaled = (
        points * np.r_[np.resize([1, 3, 1e200, 1e-200], 480), np.ones(240)][:, None]
    )
    rows = list(zip(ids, scaled.tolist(), labels.tolist()))
    invalid_vectors = [
        None,
        [],
        [0.0] * 6,
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
        [-np.inf, 1.0],
    ]
    edge_cases = (
        [(vector, 0) for vector in invalid_vectors] * 2
        + [(rows[0][1], None)] * 2
        + [([1.0], 0)]
    )
    rows += [(-n, *row) for n, row in enumerate(edge_cases, 1)]

    adjacency = (points @ points.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    degrees = dict(zip(ids, adjacency.sum(axis=1)))
    component_ids = components(
        (ids[a], ids[b]) for a, b in np.argwhere(np.triu(adjacency)[:480])
    )
    expected = {
        n: {"n_links": degrees.get(n, 0), "component_id": component_ids.get(n, n)}
        for n, *_ in rows
    }
    actual = collect_by_id(
        cluster_embeddings(
            make_materialized_df(spark, rows, COLUMNS), node_points=node_points
        )
    )
    assert actual == {
        n: row | {"kept": row["component_id"] == n} for n, row in expected.items()
    }
