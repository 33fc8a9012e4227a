"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

from collections import Counter
from collections.abc import Iterable, Mapping


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, start=1):
        previous_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            substitution_cost = previous_costs[column] + (source_char != target_char)
            costs.append(
                min(substitution_cost, previous_costs[column + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


def components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    groups: list[set[int]] = []
    for edge in edges:
        connected = [group for group in groups if group.intersection(edge)]
        groups = [group for group in groups if group not in connected] + [
            set(edge).union(*connected)
        ]
    return {node: min(group) for group in groups for node in group}


def pagerank(
    edge_weights: Mapping[tuple[int, int], int], iterations: int
) -> dict[int, float]:
    """Return the PageRank of a bipartite graph's left nodes, updating both sides per iteration."""
    directed_edges = Counter()
    for (left, right), weight in edge_weights.items():
        directed_edges[("left", left), ("right", right)] = directed_edges[
            ("right", right), ("left", left)
        ] = weight
    out_weights = Counter(src for src, _ in directed_edges.elements())
    scores = {node: 1 / len(out_weights) for node in out_weights}
    for _ in range(iterations):
        previous_scores, scores = scores, {
            node: 0.15 / len(out_weights) for node in out_weights
        }
        for (src, dst), weight in directed_edges.items():
            scores[dst] += 0.85 * previous_scores[src] * weight / out_weights[src]
    return {node: score for (side, node), score in scores.items() if side == "left"}
