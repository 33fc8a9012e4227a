"""Detect benchmark contamination in a corpus using word-level Wu-Manber search.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994).
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import (
    prepare_document_bytes,
    select_and_cast,
    plain_words,
    text_bytes,
)
from starloom.llm.tasks import Batches, map_batches, slice_batches
from starloom.operators.joins import union_all
from starloom.operators.numbering import add_running_totals
from starloom.storage.scratch import materialize

Words = tuple[bytes, ...]

_BLOCK_WORDS = 3
_HITS_SCHEMA = "doc_id long, n_words long, hit_words array<int>, item_ids array<string>"


class WuManber:
    """Multi-pattern matcher for patterns of equal length.

    The block of words at the end of the search window determines how far the window can shift
    without skipping a match. When the shift is zero, the block's hash and the window's first word
    select a bucket of patterns, which are compared directly.
    """

    def __init__(self, patterns: Iterable[Words], length: int):
        self._length = length
        self._block = min(_BLOCK_WORDS, (length + 1) // 2)
        self._shifts: dict[int, int] = {}
        self._buckets: dict[tuple[int, bytes], list[Words]] = {}
        for pattern in patterns:
            for end in range(self._block, length + 1):
                block_hash = hash(pattern[end - self._block : end])
                self._shifts[block_hash] = min(
                    self._shifts.get(block_hash, length), length - end
                )
            suffix_hash = hash(pattern[-self._block :])
            self._buckets.setdefault((suffix_hash, pattern[0]), []).append(pattern)

    def search(self, words: Words) -> Iterator[tuple[int, Words]]:
        """Yield ``(start, pattern)`` for every match, including overlapping matches."""
        length = self._length
        block_size = self._block
        get_shift = self._shifts.get
        end = length
        n_words = len(words)
        max_shift = length - block_size + 1
        while end <= n_words:
            suffix_hash = hash(words[end - block_size : end])
            shift = get_shift(suffix_hash, max_shift)
            if not shift:
                start = end - length
                for pattern in self._buckets.get((suffix_hash, words[start]), ()):
                    if words[start:end] == pattern:
                        yield start, pattern
            end += shift or 1


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, pass_bytes: int = 4 * 2**20
) -> DataFrame:
    """Return each document's ``n_words``, sorted ``hit_words`` and sorted matching ``item_ids``.

    A word is a hit if it is part of a match of ``window`` consecutive words from a benchmark item,
    or of an entire shorter item. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lowercased. Item ids are returned as strings.

    Executors load ``pass_bytes`` of the benchmark at a time, plus at most one item, and need about
    100 times that much memory. A larger benchmark requires multiple passes over the corpus.

    Null and empty texts have no words in either input. Null item ids are reported as the empty
    string, and duplicate item ids are reported once. See ``llm.corpus`` for the handling of ids,
    duplicates, extra columns, long texts and empty tables.
    """
    if window < 1 or pass_bytes < 1:
        raise ValueError("window and pass_bytes must be positive")
    texts = prepare_document_bytes(docs)
    pass_results = []
    for items in _batch_benchmark_items(benchmark, pass_bytes):
        broadcast_items = docs.sparkSession.sparkContext.broadcast(items)
        pass_results.append(
            materialize(
                map_batches(
                    texts, partial(_scan, broadcast_items, window), _HITS_SCHEMA
                )
            )
        )
        broadcast_items.unpersist()
    if len(pass_results) == 1:
        return pass_results[0]
    aggregations = [
        F.max("n_words").alias("n_words"),
        _collect_sorted_union("hit_words"),
        _collect_sorted_union("item_ids"),
    ]
    return union_all(pass_results).groupBy("doc_id").agg(*aggregations)


def _collect_sorted_union(column: str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_list(column)))).alias(
        column
    )


def _batch_benchmark_items(
    benchmark: DataFrame, pass_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    """Collect the benchmark items in one or more batches of bounded size."""
    items = select_and_cast(benchmark, {"item_id": "string", "text": "string"}).select(
        F.coalesce("item_id", F.lit("")).alias("item_id"), text_bytes()
    )
    item_bytes = F.length("text").cast("long") + F.octet_length("item_id") + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    batches = [items]
    if total_bytes > pass_bytes:
        with_offsets = materialize(
            add_running_totals(items.distinct(), [], items.columns, {"end": item_bytes})
        )
        starts = range(0, total_bytes, pass_bytes)
        batches = [
            with_offsets.where(F.col("end").between(start + 1, start + pass_bytes))
            for start in starts
        ]
    for batch in batches:
        yield [(row.item_id, bytes(row.text)) for row in batch.collect()]


def _scan(items: Broadcast, window: int, batches: Batches) -> Iterator[tuple]:
    item_ids_by_pattern: dict[Words, list[str]] = defaultdict(list)
    for item_id, text in items.value:
        if words := plain_words(text):
            for start in range(max(len(words) - window, 0) + 1):
                item_ids_by_pattern[words[start : start + window]].append(item_id)
    # Build one matcher per length, since a short pattern would limit the shifts of all longer ones.
    matchers = [
        WuManber(
            [pattern for pattern in item_ids_by_pattern if len(pattern) == length],
            length,
        )
        for length in set(map(len, item_ids_by_pattern))
    ]

    def scan_text(text: bytes) -> tuple:
        words = plain_words(text)
        hit_positions = set()
        matched_patterns = set()
        for matcher in matchers:
            for start, pattern in matcher.search(words):
                hit_positions.update(range(start, start + len(pattern)))
                matched_patterns.add(pattern)
        return (
            len(words),
            sorted(hit_positions),
            sorted(
                {item for key in matched_patterns for item in item_ids_by_pattern[key]}
            ),
        )

    for batch, texts in slice_batches(batches):
        yield batch["doc_id"], *zip(*map(scan_text, texts))
