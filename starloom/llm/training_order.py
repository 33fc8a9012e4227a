"""Write token ids as binary shards, pre-shuffled into training order.

Token ids are concatenated in ``doc_id`` order into one stream, which is split into fixed-length
sequences. A keyed Feistel permutation assigns each sequence a slot, and each range of slots is one
shard. Records have a fixed size, so a trainer reads sequentially and resumes with a single seek.
The output bytes depend only on the documents and the key, not on Spark's partitioning.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.errors import StarloomError
from starloom.llm.corpus import prepare_document_bytes
from starloom.llm.feistel import FeistelPermutation
from starloom.llm.tasks import Batches, checkpoint, map_batches, slice_batches
from starloom.llm.tokenizing import ENCODE_BATCH_BYTES, Encoder, task_encoder
from starloom.storage.files import HadoopFileSystem

_LAYOUT_FILE = "_layout.json"
_SEQUENCES_SCHEMA = "slot long, sequence_id long, shard int, byte_offset long, n_tokens long, ids binary"
_RECORDS_PER_BATCH = 2048


@dataclass(frozen=True)
class ShardLayout:
    """Metadata for reading shards. A record is ``sequence_length`` ids of ``dtype``, then a zero."""

    tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    key: str

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def id_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        return (self.sequence_length + 1) * self.id_bytes

    @property
    def permutation(self) -> FeistelPermutation:
        return FeistelPermutation(self.sequences, self.key)


def write_training_order(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    key: str,
    sequence_length: int = 1024,
    sequences_per_shard: int = 8192,
    separator: int = 0,
) -> ShardLayout:
    """Write one file per shard, then the layout file, under ``location``, which must not exist yet.

    Each document ends with ``separator``, so a null or empty text produces only that id. Long texts
    span multiple sequences. Only the stream's last sequence is zero-padded. An empty table produces a
    layout with no shards. See ``llm.corpus`` for the handling of ids, duplicate rows and extra columns.

    Texts are tokenized twice, with the first pass only counting tokens. This is cheaper than
    materializing all ids, and the ids are shuffled only once, when partitioned into shards.
    """
    if sequence_length < 1 or sequences_per_shard < 1:
        raise ValueError("sequences and shards must not be empty")
    spark = docs.sparkSession
    texts = _range_partition_by_id(prepare_document_bytes(docs))
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    count_partition = partial(_count_tokens, tokenizer_json)
    counts = sorted(
        map_batches(texts, count_partition, "first_id long, tokens long").collect()
    )
    offsets = list(accumulate((row.tokens for row in counts), initial=0))
    token_ranges = {
        row.first_id: token_range for row, token_range in zip(counts, pairwise(offsets))
    }
    dtype = Encoder(tokenizer_json.value).dtype.str
    layout = ShardLayout(offsets[-1], sequence_length, sequences_per_shard, dtype, key)

    split_partition = partial(
        _split_into_sequences,
        tokenizer_json,
        spark.sparkContext.broadcast(token_ranges),
        layout,
        separator,
    )
    _write_shards(
        map_batches(texts, split_partition, "slot long, at long, ids binary"),
        layout,
        location,
    )
    HadoopFileSystem(spark, location).create_text(
        f"{location}/{_LAYOUT_FILE}", json.dumps(asdict(layout))
    )
    return layout


def read_training_order(
    spark: SparkSession, location: str, from_slot: int = 0
) -> DataFrame:
    """Read one row per stored sequence, starting at ``from_slot``. Earlier shards are not opened.

    ``sequence_id`` is the position in the unshuffled stream, and ``n_tokens`` excludes padding.
    """
    layout = ShardLayout(
        **json.loads(
            HadoopFileSystem(spark, location).read_text(f"{location}/{_LAYOUT_FILE}")
        )
    )
    if from_slot >= layout.sequences:
        return spark.createDataFrame([], _SEQUENCES_SCHEMA)
    files = spark.read.format("binaryFile").load(location)
    remaining_shards = files.where(
        F.col("shard") >= from_slot // layout.sequences_per_shard
    )
    split_shards = partial(_split_records, layout, from_slot)
    return map_batches(
        remaining_shards.select("shard", "content"), split_shards, _SEQUENCES_SCHEMA
    )


def resume_sequences(shard_dir: str, from_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences to a trainer from a mounted shard directory, starting at ``from_slot``."""
    layout = ShardLayout(
        **json.loads(Path(shard_dir, _LAYOUT_FILE).read_text(encoding="utf-8"))
    )
    first_shard, records_to_skip = divmod(from_slot, layout.sequences_per_shard)
    for shard in range(first_shard, layout.shards):
        (path,) = Path(shard_dir).glob(f"shard={shard}/part-*")
        with path.open("rb") as file:
            file.seek(records_to_skip * layout.stride if shard == first_shard else 0)
            while record := file.read(layout.stride):
                yield np.frombuffer(record, layout.dtype, layout.sequence_length)


def _range_partition_by_id(texts: DataFrame) -> DataFrame:
    """Range-partition and sort by ``doc_id``, skipping the shuffle if no id ranges overlap.

    Text length is aggregated too, so that Spark uses the same input splits here as in later passes.
    """
    id_bounds = F.min("doc_id").alias("low"), F.max("doc_id").alias("high")
    partition_stats = (
        texts.groupBy(F.spark_partition_id())
        .agg(*id_bounds, F.max(F.length("text")))
        .collect()
    )
    if any(
        a.high > b.low
        for a, b in pairwise(sorted(partition_stats, key=lambda row: row.low))
    ):
        texts = checkpoint(texts.repartitionByRange("doc_id"))
    return texts.sortWithinPartitions("doc_id")


def _count_tokens(tokenizer_json: Broadcast, batches: Batches) -> Iterator[tuple]:
    encoder = task_encoder(tokenizer_json.value)
    slices = slice_batches(batches, size=ENCODE_BATCH_BYTES)
    counts = [
        (batch["doc_id"][0].as_py(), encoder.count(texts)) for batch, texts in slices
    ]
    if counts:
        yield [counts[0][0]], [sum(token_count for _, token_count in counts)]


def _split_into_sequences(
    tokenizer_json: Broadcast,
    token_ranges: Broadcast,
    layout: ShardLayout,
    separator: int,
    batches: Batches,
) -> Iterator[tuple]:
    """Split a partition's tokens at sequence boundaries and assign each fragment to its slot."""
    encoder = task_encoder(tokenizer_json.value)
    sequence_length = layout.sequence_length
    offset = end = None
    for batch, texts in slice_batches(batches, size=ENCODE_BATCH_BYTES):
        if offset is None:
            offset, end = token_ranges.value.get(batch["doc_id"][0].as_py(), (0, 0))
        ids, _ = encoder.encode(texts, separator)
        start, offset = offset, offset + len(ids)
        if offset > end:
            break
        sequence_ids = np.arange(
            start // sequence_length, (offset - 1) // sequence_length + 1
        )
        fragment_starts = np.maximum(sequence_ids * sequence_length, start)
        fragments = [
            fragment.tobytes()
            for fragment in np.split(ids, fragment_starts[1:] - start)
        ]
        yield layout.permutation.forward(sequence_ids), fragment_starts, fragments
    if offset != end:
        raise StarloomError(
            "the documents changed between two passes; store them first"
        )


def _write_shards(fragments: DataFrame, layout: ShardLayout, location: str) -> None:
    """Assemble sequence fragments into padded records and write one file per shard.

    Spark's text writer passes bytes through and commits them safely on any file system. It requires
    a line separator, which is why each record has a trailing zero.
    """
    sorted_fragments = F.sort_array(F.collect_list(F.struct("at", "ids")))["ids"]
    concatenated = F.aggregate(
        sorted_fragments, F.lit(b""), lambda acc, fragment: F.concat(acc, fragment)
    )
    padded = F.rpad(
        concatenated, layout.sequence_length * layout.id_bytes, F.lit(b"\0")
    )
    (
        fragments.withColumn(
            "shard", F.expr(f"int(slot div {layout.sequences_per_shard})")
        )
        .repartitionById(max(layout.shards, 1), "shard")
        .groupBy("shard", "slot")
        .agg(padded.cast("string").alias("record"))
        .sortWithinPartitions("shard", "slot")
        .select("shard", "record")
        .write.partitionBy("shard")
        .text(location, compression="none", lineSep="\0" * layout.id_bytes)
    )


def _split_records(
    layout: ShardLayout, from_slot: int, batches: Batches
) -> Iterator[tuple]:
    sequence_length = layout.sequence_length
    for batch, contents in slice_batches(batches, "content"):
        for shard, content in zip(batch["shard"].to_pylist(), contents):
            records = np.frombuffer(content, layout.dtype).reshape(
                -1, sequence_length + 1
            )
            first_slot = shard * layout.sequences_per_shard
            for start in range(
                max(from_slot - first_slot, 0), len(records), _RECORDS_PER_BATCH
            ):
                indices = np.arange(
                    start, min(start + _RECORDS_PER_BATCH, len(records))
                )
                sequence_ids = layout.permutation.backward(first_slot + indices)
                yield (
                    first_slot + indices,
                    sequence_ids,
                    np.full(len(indices), shard, np.int32),
                    indices * layout.stride,
                    np.minimum(
                        layout.tokens - sequence_ids * sequence_length, sequence_length
                    ),
                    [record.tobytes() for record in records[indices, :sequence_length]],
                )
