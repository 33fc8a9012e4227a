"""NumPy helpers for ragged arrays and for connected components within a single task."""

from collections.abc import Sequence, Sized

import numpy as np


def get_lengths(items: Sequence[Sized]) -> np.ndarray:
    """Return the length of each item."""
    return np.fromiter(map(len, items), np.int64, len(items))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each item's start offset in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


class UnionFind:
    """Disjoint-set forest that tracks connected components of ``ids`` with one parent per id."""

    def __init__(self, ids: np.ndarray):
        self._ids = ids
        self._roots = np.arange(len(ids))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of the ids at indices ``left`` and ``right``, pair by pair."""
        roots = self._roots
        while (is_disjoint := roots[left] != roots[right]).any():
            left = roots[left[is_disjoint]]
            right = roots[right[is_disjoint]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots[:] = grandparents

    def lowest(self) -> np.ndarray:
        """Return the minimum id in each id's connected component."""
        min_ids = self._ids.copy()
        np.minimum.at(min_ids, self._roots, self._ids)
        return min_ids[self._roots]
