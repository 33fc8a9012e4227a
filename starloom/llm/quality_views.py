"""Content and metadata feature views for the quality classifiers. They share no input column."""

import string
from collections import Counter
from collections.abc import Iterator
from functools import partial
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import get_lengths
from starloom.llm.corpus import plain_words, text_bytes
from starloom.llm.cue_words import CueWeights
from starloom.llm.tasks import Batches, map_batches, slice_batches

VIEWS = ("content", "metadata")

_METADATA_HASH_BUCKETS = 256
_WORD_HASH_BUCKETS = 128
_WORD_LENGTH_BINS = 16
# Character classes whose frequencies are used as features. All other bytes form one extra class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:'\"-()",
    b"!?",
    b"|/\\<>[]{}=_",
    b"#$%&*+@^`~",
)
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_CHARACTER_CLASSES, 1)
            if code in members
        ),
        0,
    )
    for code in range(256)
)
_REPETITION_MEASURES, _CUE_MEASURES = 5, 2
_STYLE_WIDTH = len(_CHARACTER_CLASSES) + 1 + _REPETITION_MEASURES + _CUE_MEASURES
_CONTENT_WIDTH = _STYLE_WIDTH + _WORD_LENGTH_BINS + _WORD_HASH_BUCKETS
# All weights share one L2 penalty, so scaling up a feature group lets it be learned from fewer labels.
_STYLE_SCALE, _WORD_SCALE = 10, 3


def extract_document_features(docs: DataFrame, cues: CueWeights) -> DataFrame:
    """Return each document's binary-encoded features for both views, plus a ``blank`` text flag."""
    length_bin = F.floor(F.log2(F.greatest("n_chars", F.lit(1))))
    metadata_cols = [
        F.col("source"),
        F.col("lang"),
        F.when(F.isnotnull("n_chars"), length_bin),
    ]
    buckets = [
        F.pmod(F.hash(F.lit(i), col), F.lit(_METADATA_HASH_BUCKETS))
        for i, col in enumerate(metadata_cols)
    ]
    input_df = docs.select("doc_id", text_bytes(), F.array(buckets).alias("slots"))
    schema = "doc_id long, blank boolean, content binary, metadata binary"
    return map_batches(input_df, partial(_featurize_batches, cues), schema)


def build_feature_matrix(batch: pa.RecordBatch | pa.Table, view: str) -> np.ndarray:
    """Decode a view's features into one row per document, using the smallest dtype that fits."""
    packed = batch[view].to_pylist()
    if view == "content":
        return np.frombuffer(b"".join(packed), "<f2").reshape(-1, _CONTENT_WIDTH)
    features = np.zeros((len(packed), _METADATA_HASH_BUCKETS), np.uint8)
    row_indices = np.repeat(np.arange(len(packed)), get_lengths(packed))
    features[row_indices, np.frombuffer(b"".join(packed), np.uint8)] = 1
    return features


def _featurize_batches(cues: CueWeights, batches: Batches) -> Iterator[tuple]:
    for batch, texts in slice_batches(batches):
        yield (
            batch["doc_id"],
            [not text.strip() for text in texts],
            [_content_features(text, cues).astype("<f2").tobytes() for text in texts],
            list(map(bytes, batch["slots"].to_pylist())),
        )


def _content_features(text: bytes, cues: CueWeights) -> np.ndarray:
    """Compute character class, repetition, cue word, word length and hashed bag-of-words features."""
    words = text.lower().split()
    if not words:
        return np.zeros(_CONTENT_WIDTH)
    class_ids = np.frombuffer(text.translate(_BYTE_CLASS_TABLE), np.uint8)
    class_freqs = np.bincount(class_ids, minlength=len(_CHARACTER_CLASSES) + 1) / len(
        text
    )
    counts = Counter(words)
    word_freqs = np.fromiter(counts.values(), np.float64, len(counts)) / len(words)
    lines = list(filter(None, text.splitlines()))
    repetition = [
        1 - len(counts) / len(words),
        word_freqs.max() - 1 / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        1 - (len(set(zip(words, words[1:]))) + 1) / len(words),
        1 - len(set(lines)) / len(lines),
    ]
    length_freqs = np.bincount(
        np.minimum(get_lengths(counts), _WORD_LENGTH_BINS) - 1,
        word_freqs,
        _WORD_LENGTH_BINS,
    )
    buckets = (
        np.fromiter(map(crc32, counts), np.int64, len(counts)) % _WORD_HASH_BUCKETS
    )
    bag_of_words = np.bincount(buckets, word_freqs, _WORD_HASH_BUCKETS)
    matched_weights = (
        [cues[word] for word in cues.keys() & plain_words(text)] if cues else []
    )
    cue_features = [max(matched_weights, default=0), np.log1p(len(matched_weights))]
    style = np.concatenate([np.sqrt(class_freqs), repetition, cue_features])
    return np.concatenate(
        [_STYLE_SCALE * style, length_freqs, _WORD_SCALE * np.sqrt(bag_of_words)]
    )
