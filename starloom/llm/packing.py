"""Pack documents into full context windows that each match the target source mixture.

Each source is a queue of token ids in ``doc_id`` order, and the queues are scheduled by deficit
round-robin: in each round a queue is credited its quantum, emits as many whole tokens as its credit
covers, and carries the remainder to the next round. The quanta sum to one window. The output stream
is split into windows, so only the last window needs padding.

After ``n`` rounds a queue has emitted ``floor(n * quantum)`` tokens, capped at its size. Any task
can therefore compute every deficit at any round, and the result matches that of a single sequential
scheduler regardless of how the documents are partitioned.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import expand_ranges, get_lengths, lengths_to_offsets
from starloom.llm.corpus import prepare_documents, text_bytes
from starloom.llm.tasks import Batches, map_batches, slice_batches
from starloom.llm.tokenizing import ENCODE_BATCH_BYTES, Encoder, task_encoder
from starloom.operators.joins import Lookup, join_lookups
from starloom.operators.numbering import add_running_totals
from starloom.storage.scratch import materialize

_TOKEN_ID_DTYPE = np.dtype("<u4")
_TOKENIZED_SCHEMA = "doc_id long, source string, doc_tokens long, ids binary"
_PIECES_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True)
class SourceMixture:
    """Target proportions of the sources in the packed windows.

    ``shares`` maps sources to their fraction of every window. Unlisted sources split the remainder
    by token count, so by default no source is exhausted early. An exhausted queue's capacity goes
    to the other queues. The ``max_queues`` largest unlisted sources each get a dedicated queue. The
    rest share one queue, where whole documents are interleaved in proportion to each source's token
    count. This keeps each of them within about one document of its target.

    Each queue meets its share within every ``span`` windows. A longer span splits fewer documents.
    """

    shares: Mapping[str, float] | None = None
    max_queues: int = 64
    span: int = 1


@dataclass(frozen=True)
class RoundRobinSchedule:
    """The token count and quantum of each queue, in round-robin order."""

    sizes: np.ndarray
    quanta: np.ndarray

    def stream_places(
        self, queues: np.ndarray, queue_offsets: np.ndarray
    ) -> np.ndarray:
        """Map each token's offset within its queue to its offset in the output stream."""
        quanta = self.quanta[queues]
        rounds = np.ceil((queue_offsets + 1) / quanta) - 1
        rounds += np.floor((rounds + 1) * quanta) <= queue_offsets
        rounds -= np.floor(rounds * quanta) > queue_offsets
        stream_offsets = queue_offsets.copy()
        for other_queue, (size, quantum) in enumerate(zip(self.sizes, self.quanta)):
            credit = np.floor((rounds + (other_queue < queues)) * quantum)
            stream_offsets += np.minimum(credit, size).astype(np.int64) * (
                other_queue != queues
            )
        return stream_offsets


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    mixture: SourceMixture = SourceMixture(),
    separator: int = 0,
) -> DataFrame:
    """Return one row per document piece, with its position and token ``ids`` (little-endian uint32).

    A piece covers ``length`` of the document's ``doc_tokens`` tokens, beginning at ``start``, and
    is placed at ``offset`` in window ``sequence_id``. Every token belongs to exactly one piece.

    Each document ends with ``separator``, so a null or empty text yields only that token. Long
    texts span multiple windows. A null ``source`` is treated as the empty string. See
    ``llm.corpus`` for the handling of ids, duplicates, extra columns and empty tables.
    """
    if window < 1 or mixture.span < 1:
        raise ValueError("window and span must be positive")
    sc = docs.sparkSession.sparkContext
    tokenizer_definition = sc.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    texts = prepare_documents(docs, source="string").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("source"), text_bytes()
    )
    tokenize_fn = partial(_tokenize, tokenizer_definition, separator)
    tokenized = materialize(map_batches(texts, tokenize_fn, _TOKENIZED_SCHEMA))

    source_names, schedule = _build_queues(tokenized, mixture, window * mixture.span)
    queue = F.array_position(F.lit(source_names).cast("array<string>"), F.col("source"))
    doc_sizes = tokenized.select("doc_id", "source", "doc_tokens", queue.alias("queue"))
    dedicated_queue_docs = doc_sizes.where("queue > 0").drop("source")
    queue_ends = add_running_totals(
        dedicated_queue_docs, ["queue"], ["doc_id"], {"queue_end": F.col("doc_tokens")}
    )
    if schedule.sizes[0]:
        queue_ends = queue_ends.union(
            _interleave_sources(doc_sizes.where("queue = 0")).select(queue_ends.columns)
        )
    queued = tokenized.join(queue_ends.drop("doc_tokens"), "doc_id")
    split_fn = partial(
        _split_into_pieces, schedule, window, Encoder(tokenizer_definition.value).dtype
    )
    return map_batches(queued, split_fn, _PIECES_SCHEMA)


def assemble_windows(pieces: DataFrame, window: int = 1024) -> DataFrame:
    """Return one row per window with ``n_tokens``, zero-padded ``ids`` and piece start offsets."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.rpad(concatenated_ids, window * _TOKEN_ID_DTYPE.itemsize, F.lit(b"\0")).alias(
            "ids"
        ),
        sorted_pieces["offset"].alias("offsets"),
        sorted_pieces["doc_id"].alias("doc_ids"),
    )


def _tokenize(
    tokenizer_definition: Broadcast, separator: int, batches: Batches
) -> Iterator[tuple]:
    encoder = task_encoder(tokenizer_definition.value)
    for batch, texts in slice_batches(batches, size=ENCODE_BATCH_BYTES):
        ids, counts = encoder.encode(texts, separator)
        yield batch["doc_id"], batch["source"], counts, _to_binary_array(ids, counts)


def _to_binary_array(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(counts) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


def _build_queues(
    tokenized: DataFrame, mixture: SourceMixture, round_tokens: int
) -> tuple[list[str], RoundRobinSchedule]:
    """Return the source names for queues 1 to n, and the schedule. Other sources share queue 0."""
    shares = dict(mixture.shares or {})
    top_sources = (
        tokenized.groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .orderBy(~F.col("source").isin(*shares), F.desc("tokens"), "source")
        .limit(len(shares) + mixture.max_queues)
    )
    source_tokens = dict(sorted(top_sources.collect()))
    total = tokenized.agg(F.sum("doc_tokens")).first()[0] or 0
    sizes = np.array([total - sum(source_tokens.values()), *source_tokens.values()])
    unassigned_tokens = total - sum(source_tokens.get(name, 0) for name in shares)
    remaining_share = 1 - sum(shares.values())
    if min(shares.values(), default=1) <= 0 or remaining_share < (
        1e-9 if unassigned_tokens else -1e-9
    ):
        raise ValueError(
            "shares must be positive and leave room for the sources without one"
        )
    fractions = [
        shares.get(name, remaining_share * size / max(unassigned_tokens, 1))
        for name, size in zip([None, *source_tokens], sizes)
    ]
    return list(source_tokens), RoundRobinSchedule(
        sizes, np.array(fractions) * round_tokens / (sum(fractions) or 1)
    )


def _interleave_sources(doc_sizes: DataFrame) -> DataFrame:
    """Interleave sources proportionally in the shared queue and add each document's ``queue_end``.

    Documents are ordered by the fraction of their source's tokens that precede their midpoint.
    """
    tokens = F.col("doc_tokens")
    source_ends = add_running_totals(
        doc_sizes, ["source"], ["doc_id"], {"source_end": tokens}
    )
    totals = materialize(
        doc_sizes.groupBy("source").agg(F.sum(tokens).alias("source_tokens"))
    )
    with_totals = join_lookups(
        source_ends, [Lookup(totals, ["source"])], spread_by=["doc_id"]
    )
    with_sort_key = with_totals.withColumn(
        "due", (F.col("source_end") - tokens / 2) / F.col("source_tokens")
    )
    return add_running_totals(
        materialize(with_sort_key), ["queue"], ["due", "doc_id"], {"queue_end": tokens}
    )


def _split_into_pieces(
    schedule: RoundRobinSchedule, window: int, stored: np.dtype, batches: Batches
) -> Iterator[tuple]:
    """Split each document at its queue's round boundaries, then at window boundaries."""
    for batch, packed_ids in slice_batches(batches, "ids"):
        queues = batch["queue"].to_numpy()
        doc_lengths = get_lengths(packed_ids) // stored.itemsize
        doc_starts = batch["queue_end"].to_numpy() - doc_lengths
        quanta = np.maximum(schedule.quanta[queues], 1)
        chunk_doc_indices, queue_offsets, chunk_lengths = _split_ranges(
            doc_starts, doc_lengths, quanta
        )
        stream_offsets = schedule.stream_places(
            queues[chunk_doc_indices], queue_offsets
        )
        chunk_indices, piece_starts, lengths = _split_ranges(
            stream_offsets, chunk_lengths, np.full(len(chunk_lengths), float(window))
        )
        doc_indices = chunk_doc_indices[chunk_indices]
        yield (
            batch["doc_id"].take(doc_indices),
            batch["source"].take(doc_indices),
            queue_offsets[chunk_indices]
            - doc_starts[doc_indices]
            + piece_starts
            - stream_offsets[chunk_indices],
            lengths,
            doc_lengths[doc_indices],
            piece_starts // window,
            piece_starts % window,
            _to_binary_array(
                np.frombuffer(b"".join(packed_ids), stored).astype(_TOKEN_ID_DTYPE),
                lengths,
            ),
        )


def _split_ranges(starts: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> tuple:
    """Split ranges at every ``floor(n * step)``; return each part's range index, start and length."""
    first_bins = (starts / steps).astype(np.int64) - 1
    counts = ((starts + lengths) / steps).astype(np.int64) + 2 - first_bins
    range_indices = np.repeat(np.arange(len(starts)), counts)
    bins = expand_ranges(first_bins, counts)
    low = np.maximum(np.floor(bins * steps[range_indices]), starts[range_indices])
    high = np.minimum(
        np.floor((bins + 1) * steps[range_indices]), (starts + lengths)[range_indices]
    )
    non_empty = low < high
    return (
        range_indices[non_empty],
        low[non_empty].astype(np.int64),
        (high - low)[non_empty].astype(np.int64),
    )
