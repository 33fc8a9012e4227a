"""Find the candidate blocks of earlier documents to parse each document against.

Parsing every document against every block would be quadratic. A block can only yield a long match
if it contains one of the document's windows, and one earlier occurrence per window is enough. All
windows are therefore indexed by hash, and each duplicate becomes a candidate match that points to
the first occurrence.

Each task resolves duplicates within its own slice of the corpus and emits each hash once. Even a
passage shared by a third of all documents is thus shuffled only once per slice.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starloom.llm.arrays import (
    expand_ranges,
    get_lengths,
    lengths_to_offsets,
    find_run_starts,
)
from starloom.llm.tasks import (
    Batches,
    checkpoint,
    map_batches,
    map_groups,
    slice_batches,
)

BLOCK_WINDOWS = 512

_TEXT_BYTES_PER_BUCKET = 6 * 2**20
_BUCKETS_PER_SHUFFLE = 2**14
# Two odd multipliers give two hashes. One selects the bucket and the other is the key within it, so
# the collision rate stays constant as the corpus and the number of buckets grow.
_KEY_BASE = np.uint64(0x9E3779B97F4A7C15)
_BUCKET_BASE = np.uint64(0xD6E8FEB86659FD93)
_WINDOW_DTYPE = np.dtype([("key", "<u8"), ("doc_id", "<i8"), ("at", "<i4")])
_CANDIDATE_COLUMNS = [
    "doc_id",
    "first",
    "last",
    "reference_id",
    "reference_first",
    "reference_last",
]
_PAYLOAD_SCHEMA = "bucket int, windows binary, leads binary"


def find_candidate_matches(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per pair of a document block and a matching ``block`` of an earlier document.

    ``first`` and ``last`` are the starting word positions of the first and last matching windows.
    ``reference_first`` and ``reference_last`` are the equivalents in document ``reference_id``.
    """
    payloads_df = _bucket_windows(docs, window)
    candidates_df = map_groups(
        payloads_df,
        ["bucket"],
        _merge_payloads,
        ", ".join(f"{c} long" for c in _CANDIDATE_COLUMNS),
    )
    merged_df = candidates_df.groupBy(
        "doc_id",
        F.expr(f"first div {BLOCK_WINDOWS}").alias("own_block"),
        "reference_id",
        F.expr(f"reference_first div {BLOCK_WINDOWS}").alias("block"),
    ).agg(
        *[F.min(name).alias(name) for name in ("first", "reference_first")],
        *[F.max(name).alias(name) for name in ("last", "reference_last")],
    )
    return checkpoint(merged_df.drop("own_block"))


def _bucket_windows(docs: DataFrame, window: int) -> DataFrame:
    """Pack all windows into payloads and partition them into buckets that fit in task memory.

    Splitting a slice across too many buckets would leave only a window or two per payload. A very
    large corpus is therefore shuffled into coarse buckets first, where windows from different
    slices are packed together.
    """
    total_bytes = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(num_partitions, total_bytes // _TEXT_BYTES_PER_BUCKET)
    coarse_buckets = min(buckets, _BUCKETS_PER_SHUFFLE)
    payloads_df = map_batches(
        docs, partial(_index_slices, window, coarse_buckets), _PAYLOAD_SCHEMA
    )
    if coarse_buckets < buckets:
        salt = F.pmod(
            F.hash("windows", "leads"), F.lit(ceil(4 * num_partitions / coarse_buckets))
        )
        shuffled_df = payloads_df.repartition(
            num_partitions, "bucket", salt
        ).sortWithinPartitions("bucket")
        payloads_df = map_batches(
            shuffled_df,
            partial(_split_buckets, ceil(buckets / coarse_buckets)),
            _PAYLOAD_SCHEMA,
        )
    return payloads_df.repartitionById(num_partitions, "bucket")


def _index_slices(window: int, buckets: int, batches: Batches) -> Iterator[tuple]:
    for batch, texts in slice_batches(batches):
        hashes_by_doc = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in texts
        ]
        lengths = get_lengths(hashes_by_doc)
        word_hashes = np.concatenate(hashes_by_doc)
        window_counts = np.maximum(lengths - window + 1, 0)
        starts = expand_ranges(lengths_to_offsets(lengths)[:-1], window_counts)
        if not len(starts):
            continue
        windows = np.empty(len(starts), _WINDOW_DTYPE)
        windows["key"] = _window_hashes(word_hashes, window, _KEY_BASE)[starts]
        windows["doc_id"] = np.repeat(batch["doc_id"].to_numpy(), window_counts)
        windows["at"] = expand_ranges(0, window_counts)
        bucket_hashes = _window_hashes(word_hashes, window, _BUCKET_BASE)[starts]
        yield from _match_and_bucket_windows(windows, bucket_hashes, range(buckets))


def _split_buckets(fanout: int, batches: Batches) -> Iterator[tuple]:
    for batch, payloads in slice_batches(batches, "windows", _TEXT_BYTES_PER_BUCKET):
        coarse_ids = batch["bucket"].to_numpy()
        candidates = batch["leads"].to_pylist()
        for start, end in pairwise([*find_run_starts(coarse_ids), len(coarse_ids)]):
            windows = _unpack_windows(payloads[start:end])
            first_bucket = int(coarse_ids[start]) * fanout
            buckets = range(first_bucket, first_bucket + fanout)
            yield from _match_and_bucket_windows(
                windows, windows["key"], buckets, b"".join(candidates[start:end])
            )


def _match_and_bucket_windows(
    windows: np.ndarray, spread: np.ndarray, buckets: range, candidates: bytes = b""
) -> Iterator[tuple]:
    """Emit duplicate windows as candidate matches and bucket the rest by their ``spread`` hash."""
    first_indices = _find_first_occurrences(windows)
    if (
        candidates := candidates
        + _merge_adjacent_candidates(
            _build_candidates(windows, first_indices)
        ).tobytes()
    ):
        yield [buckets[xxh3_64_intdigest(candidates) % len(buckets)]], [b""], [
            candidates
        ]
    if len(unmatched := _unmatched_window_indices(windows, first_indices)):
        bucket_offsets = (spread[unmatched] >> np.uint64(16)).astype(np.int64) % len(
            buckets
        )
        order = np.argsort(
            bucket_offsets.astype(np.min_scalar_type(len(buckets))), kind="stable"
        )
        starts = find_run_starts(bucket_offsets[order])
        payloads = list(
            map(_pack_windows, np.split(windows.take(unmatched[order]), starts[1:]))
        )
        yield buckets.start + bucket_offsets[order[starts]], payloads, [b""] * len(
            payloads
        )


def _window_hashes(word_hashes: np.ndarray, window: int, base: np.uint64) -> np.ndarray:
    hashes = word_hashes[: len(word_hashes) - window + 1].copy()
    for offset in range(1, window):
        hashes *= base
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes


def _pack_windows(windows: np.ndarray) -> bytes:
    """Serialize windows one byte plane at a time, so that ids and positions compress well."""
    return windows.view(np.uint8).reshape(-1, _WINDOW_DTYPE.itemsize).T.tobytes()


def _unpack_windows(payloads: list[bytes]) -> np.ndarray:
    planes = (
        np.frombuffer(payload, np.uint8).reshape(_WINDOW_DTYPE.itemsize, -1)
        for payload in payloads
    )
    return np.frombuffer(b"".join(plane.T.tobytes() for plane in planes), _WINDOW_DTYPE)


def _merge_payloads(payloads: pa.Table) -> np.ndarray:
    windows = _unpack_windows(payloads["windows"].to_pylist())
    candidates = np.frombuffer(b"".join(payloads["leads"].to_pylist()), np.int64)
    return np.vstack(
        [
            candidates.reshape(-1, len(_CANDIDATE_COLUMNS)),
            _build_candidates(windows, _find_first_occurrences(windows)),
        ]
    ).T


def _find_first_occurrences(windows: np.ndarray) -> np.ndarray:
    """Return, for each window, the index of its hash's first occurrence in ``doc_id`` order."""
    doc_order = np.argsort(windows["doc_id"], kind="stable")
    keys = windows["key"][doc_order]
    key_order = np.argsort(keys)
    starts = find_run_starts(keys[key_order])
    first_per_key = doc_order[np.minimum.reduceat(key_order, starts)]
    first_indices = np.empty_like(key_order)
    first_indices[doc_order[key_order]] = np.repeat(
        first_per_key, np.diff(starts, append=len(keys))
    )
    return first_indices


def _unmatched_window_indices(
    windows: np.ndarray, first_indices: np.ndarray
) -> np.ndarray:
    """Return the indices of windows that appear in no earlier document of the slice.

    Such a window may repeat within its own document. Parsing covers the whole range between two
    candidates, so only the first and last duplicates in each block are needed.
    """
    keep_mask = first_indices == np.arange(len(windows))
    duplicates = np.flatnonzero(
        ~keep_mask & (windows["doc_id"][first_indices] == windows["doc_id"])
    )
    duplicates = duplicates[np.argsort(first_indices[duplicates], kind="stable")]
    starts = find_run_starts(
        first_indices[duplicates], windows["at"][duplicates] // BLOCK_WINDOWS
    )
    keep_mask[duplicates[starts]] = keep_mask[duplicates[starts - 1]] = True
    return np.flatnonzero(keep_mask)


def _build_candidates(windows: np.ndarray, first_indices: np.ndarray) -> np.ndarray:
    """Build a candidate match for each window that first occurs in an earlier document."""
    duplicates = np.flatnonzero(windows["doc_id"][first_indices] < windows["doc_id"])
    sides = windows.take(duplicates), windows.take(first_indices[duplicates])
    return np.column_stack(
        [side[name] for side in sides for name in ("doc_id", "at", "at")]
    )


def _merge_adjacent_candidates(candidates: np.ndarray) -> np.ndarray:
    """Merge adjacent candidates that have the same document block and reference block."""
    starts = find_run_starts(*(candidates // ([1, BLOCK_WINDOWS, BLOCK_WINDOWS] * 2)).T)
    reducers = [np.minimum, np.minimum, np.maximum] * 2
    return np.column_stack(
        [
            reducer.reduceat(column, starts)
            for reducer, column in zip(reducers, candidates.T)
        ]
    )
