"""Find near-duplicate documents by self-joining a binary trie of their SimHash fingerprints.

The join traverses pairs of trie nodes top-down. Descending to children with different bits adds one
to the Hamming distance, and a pair is pruned as soon as it exceeds the distance budget. Spark
expands the upper levels while a pair has too many fingerprints for one task, and tasks traverse the
rest locally.

The fingerprint is split into ``max_distance + 1`` equal segments, and the budget grows by one bit
after each. By the cycle lemma, every pair within ``max_distance`` stays within this budget when
rotated to start at some segment, so there is one trie per starting segment. No matches are missed,
and the dense upper levels, where every node has neighbours, are passed before any bit may differ.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starloom.llm.arrays import UnionFind
from starloom.llm.corpus import prepare_document_bytes
from starloom.llm.tasks import Batches, map_batches, map_groups, slice_batches
from starloom.operators.components import connected_components
from starloom.operators.joins import Lookup, join_lookups, union_all
from starloom.storage.scratch import materialize

_FINGERPRINT_BITS = 64
_SEED = 42
_LEVELS_PER_SHUFFLE = 8
_BATCH_SIZE = 2**16
# A node pair is identified by the smaller prefix and the XOR of the two prefixes.
_NODE_PAIR_KEY = ["trie", "depth", "node", "differing"]


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    task_rows: int = 500_000,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the lowest id in its cluster.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Null,
    empty or blank text has fingerprint zero and is matched like any other. Fingerprints are
    deduplicated before they enter the trie. No task processes more than ``task_rows`` fingerprints
    at a time. See ``llm.corpus`` for the handling of ids, duplicates, extra columns, long texts and
    empty tables.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_fn = partial(_fingerprint_batches, shingle_words)
    fingerprints_df = map_batches(
        prepare_document_bytes(docs), fingerprint_fn, "doc_id long, fingerprint long"
    )
    return cluster_fingerprints(materialize(fingerprints_df), max_distance, task_rows)


def cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, task_rows: int
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``."""
    if not 0 <= max_distance < _FINGERPRINT_BITS or task_rows < 2:
        raise ValueError("max_distance must be from 0 to 63, and task_rows at least 2")
    leaves_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("leader"))
    )
    components_df = connected_components(
        _find_trie_edges(leaves_df, max_distance, task_rows)
    )
    lookup_df = leaves_df.join(
        components_df.toDF("leader", "component"), "leader", "left"
    ).select("fingerprint", F.coalesce("component", "leader").alias("component_id"))
    clustered_df = join_lookups(
        fingerprints_df, [Lookup(lookup_df, ["fingerprint"])], spread_by=["doc_id"]
    )
    return clustered_df.select("doc_id", "fingerprint", "component_id")


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in over half of the shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, start, None) for start in range(width)])
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Iterator[tuple]:
    for batch, texts in slice_batches(batches):
        yield batch["doc_id"], [
            compute_fingerprint(text, shingle_words) for text in texts
        ]


def _find_trie_edges(
    leaves_df: DataFrame, max_distance: int, task_rows: int
) -> DataFrame:
    """Return edges between ``leader`` ids that give the same components as all matching pairs."""
    segment_starts = [
        _FINGERPRINT_BITS * segment // (max_distance + 1)
        for segment in range(max_distance + 1)
    ]
    budgets = [
        sum(start < depth for start in segment_starts[1:])
        for depth in range(_FINGERPRINT_BITS + 1)
    ]
    paths = F.array(
        *[_rotate_left(F.col("fingerprint"), start) for start in segment_starts]
    )
    members_df = leaves_df.select(
        "leader",
        F.posexplode(paths).alias("trie", "path"),
        F.expr("0L").alias("differing"),
    )
    ready_dfs = []
    for depth in range(_LEVELS_PER_SHUFFLE, _FINGERPRINT_BITS + 1, _LEVELS_PER_SHUFFLE):
        members_df = _descend(members_df, depth, budgets[depth])
        has_both_nodes = F.min(_prefix(depth)) != F.max(_prefix(depth))
        sizes_df = members_df.groupBy(_NODE_PAIR_KEY).agg(
            F.count("*").alias("rows"), has_both_nodes.alias("two_sided")
        )
        oversized_df = materialize(sizes_df.where(F.col("rows") > task_rows))
        if oversized_df.isEmpty():
            ready_dfs.append(members_df)
            break
        flagged_df = materialize(
            join_lookups(
                members_df, [Lookup(oversized_df, _NODE_PAIR_KEY, "left")], ["leader"]
            )
        )
        ready_dfs.append(flagged_df.where("rows IS NULL").select(members_df.columns))
        members_df = flagged_df.where(
            "rows IS NOT NULL AND (two_sided OR differing = 0)"
        )
    link_fn = partial(_link_node_pair, budgets)
    return map_groups(
        union_all(ready_dfs), _NODE_PAIR_KEY, link_fn, "leader long, lowest long"
    )


def _rotate_left(bits: Column, shift: int) -> Column:
    return (
        F.shiftleft(bits, shift).bitwiseOR(
            F.shiftrightunsigned(bits, _FINGERPRINT_BITS - shift)
        )
        if shift
        else bits
    )


def _prefix(depth: int) -> Column:
    return F.shiftrightunsigned("path", _FINGERPRINT_BITS - depth)


def _descend(members_df: DataFrame, depth: int, budget: int) -> DataFrame:
    """Expand each fingerprint to the descendant node pairs within the distance budget."""
    xor_masks = [
        mask for mask in range(2**_LEVELS_PER_SHUFFLE) if mask.bit_count() <= budget
    ]
    prefix_xor = F.shiftleft("differing", _LEVELS_PER_SHUFFLE).bitwiseOR(F.col("step"))
    node = F.least(_prefix(depth), _prefix(depth).bitwiseXOR(F.col("differing")))
    return (
        members_df.withColumn("step", F.explode(F.lit(xor_masks)))
        .select("leader", "trie", "path", prefix_xor.alias("differing"))
        .where(F.bit_count("differing") <= budget)
        .withColumns({"depth": F.lit(depth), "node": node})
    )


def _link_node_pair(budgets: Sequence[int], members: pa.Table) -> tuple:
    """Traverse one node pair locally and return a spanning forest instead of every matching pair."""
    paths = members["path"].to_numpy().view(np.uint64)
    order = np.argsort(paths)
    paths = paths[order]
    doc_ids = members["leader"].to_numpy()[order]
    depth = members["depth"][0].as_py()
    prefix_xor = members["differing"][0].as_py() % 2**_FINGERPRINT_BITS
    prefixes = paths >> np.uint64(_FINGERPRINT_BITS - depth)
    split = np.count_nonzero(prefixes == prefixes[0])
    pair = [0, split, split if prefix_xor else 0, len(paths), prefix_xor.bit_count()]
    union_find = UnionFind(doc_ids)
    for left, right in _find_close_leaf_pairs(
        paths, np.array(pair)[:, None], depth, budgets
    ):
        union_find.link(left, right)
    component_ids = union_find.lowest()
    return doc_ids[component_ids < doc_ids], component_ids[component_ids < doc_ids]


def _find_close_leaf_pairs(
    paths: np.ndarray, pairs: np.ndarray, depth: int, budgets: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse node pairs in batches and yield the leaf pairs within the distance budget.

    A node is a range of the sorted ``paths``. Each column of ``pairs`` holds two ranges and the
    Hamming distance between their prefixes.
    """
    stack = [(depth, pairs)]
    while stack:
        depth, pairs = stack.pop()
        a_start, a_end, b_start, b_end, distances = pairs
        non_empty = (a_start < a_end) & (b_start < b_end)
        has_ordered_leaf_pair = (a_start <= b_start) & (b_end - a_start > 1)
        pairs = pairs[
            :, non_empty & has_ordered_leaf_pair & (distances <= budgets[depth])
        ]
        if depth == _FINGERPRINT_BITS:
            yield pairs[0], pairs[2]
            continue
        for start in range(0, pairs.shape[1], _BATCH_SIZE):
            stack.append(
                (
                    depth + 1,
                    _expand_child_pairs(
                        paths, pairs[:, start : start + _BATCH_SIZE], depth
                    ),
                )
            )


def _expand_child_pairs(paths: np.ndarray, pairs: np.ndarray, depth: int) -> np.ndarray:
    a_start, a_end, b_start, b_end, distances = pairs
    shift = np.uint64(_FINGERPRINT_BITS - 1 - depth)
    a_split, b_split = paths.searchsorted(
        (paths[[a_start, b_start]] >> shift | np.uint64(1)) << shift
    )
    return np.hstack(
        [
            [a_start, a_split, b_start, b_split, distances],
            [a_split, a_end, b_split, b_end, distances],
            [a_start, a_split, b_split, b_end, distances + 1],
            [a_split, a_end, b_start, b_split, distances + 1],
        ]
    )
