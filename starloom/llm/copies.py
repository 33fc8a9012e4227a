"""Cluster exact and near duplicates within a bounded sample of texts using MinHash LSH.

Two texts match if they share a band key. This is guaranteed for identical word sequences, almost
certain at a shingle Jaccard similarity of 0.9, and has a probability of about 0.001 at 0.3. Unlike
a SimHash threshold of a few bits, it tolerates changes to several percent of the words.
"""

from collections.abc import Sequence
from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

from starloom.llm.arrays import UnionFind

_SHINGLE_WORDS = 3
_BANDS, _BAND_ROWS = 16, 8
_BATCH_SIZE = 1024
# Multiplying by an odd number permutes the 64-bit hashes.
_PERMUTATIONS = np.array(
    [xxh64_intdigest(b"", n) | 1 for n in range(_BANDS * _BAND_ROWS)], "<u8"
)


def compute_band_keys(words: Sequence[bytes], seed: int) -> bytes:
    """Return one 64-bit key per LSH band.

    A text shorter than the shingle size forms a single shingle. Different seeds share no keys.
    """
    shingles = zip(*[words[start:] for start in range(min(_SHINGLE_WORDS, len(words)))])
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles)), "<u8")
    signature = np.full(len(_PERMUTATIONS), 2**64 - 1, "<u8")
    for start in range(0, len(hashes), _BATCH_SIZE):
        permuted = _PERMUTATIONS[:, None] * hashes[start : start + _BATCH_SIZE]
        signature = np.minimum(signature, permuted.min(axis=1))
    bands = map(bytes, signature.reshape(_BANDS, _BAND_ROWS))
    return np.fromiter(map(xxh64_intdigest, bands, repeat(seed)), "<u8").tobytes()


def cluster_near_duplicates(ids: np.ndarray, band_keys: Sequence[bytes]) -> np.ndarray:
    """Return the minimum id in each text's cluster, given its keys from ``compute_band_keys``."""
    union_find = UnionFind(ids)
    for band in np.frombuffer(b"".join(band_keys), "<u8").reshape(-1, _BANDS).T:
        _, first_indices, buckets = np.unique(
            band, return_index=True, return_inverse=True
        )
        union_find.link(np.arange(len(ids)), first_indices[buckets])
    return union_find.lowest()
