"""Remove passages duplicated from earlier documents using relative Lempel-Ziv parsing.

Every document is split into overlapping reference blocks. A document is factorized greedily against
each earlier candidate block from the index, and its long factors are the duplicate spans. A greedy
factor can end in the middle of another match, so windows that cross its end are checked too.
Hashes only select candidate blocks: a word is removed only after an exact comparison.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import compress, count, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import prepare_document_bytes
from starloom.llm.reference_index import BLOCK_WINDOWS, find_candidate_matches
from starloom.llm.tasks import Batches, map_batches, slice_batches
from starloom.operators.joins import Lookup, join_lookups

_BLOCKS_SCHEMA = "reference_id long, block long, words binary"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "spans array<struct<start: long, end: long>>, kept_text binary"
)


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a lower id.

    Words are split on ASCII whitespace and compared exactly, always against the original input.
    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` of word positions (end
    exclusive) and ``kept_text``, the remaining words joined by single spaces.

    A null or empty text has no words. Texts shorter than the window and repeats within a single
    document are not deduplicated. Among identical texts, the lowest id keeps its words. See
    ``llm.corpus`` for the handling of ids, duplicate rows, extra columns, long texts and empty tables.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = prepare_document_bytes(docs)
    block_lookup = Lookup(
        map_batches(texts, partial(_split_into_blocks, window), _BLOCKS_SCHEMA),
        ["reference_id", "block"],
    )
    # Trim each block to the range from its first to its last shared window to reduce shuffle size.
    excerpt = F.expr(f"""substring_index(
            substring_index(string(words), ' ', int(reference_last % {BLOCK_WINDOWS}) + {window}),
            ' ', int(reference_first - reference_last) - {window})""")
    reference = F.struct("first", "last", excerpt.cast("binary").alias("words"))
    references = (
        join_lookups(
            find_candidate_matches(texts, window), [block_lookup], spread_by=["doc_id"]
        )
        .groupBy("doc_id")
        .agg(F.collect_list(reference).alias("references"))
    )
    deduplicated = map_batches(
        texts.join(references, "doc_id", "left"),
        partial(_deduplicate_batches, window),
        _RESULT_SCHEMA,
    )
    return deduplicated.withColumn("kept_text", F.col("kept_text").cast("string"))


def find_duplicate_spans(
    words: Sequence[bytes], reference_words: Sequence[bytes], window: int
) -> Iterator[tuple[int, int]]:
    """Yield spans covering exactly the runs of ``window`` words that also occur in the reference."""
    # Encode each word as one character so that matching becomes a plain substring search.
    word_to_char = dict(zip(reference_words, map(chr, count(1))))
    reference = "".join(map(word_to_char.get, reference_words))
    text = "".join(map(word_to_char.get, words, repeat("\0")))
    start, last_start = 0, len(text) - window
    while start <= last_start:
        if text[start : start + window] not in reference:
            start += 1
            continue
        end = _find_longest_match_end(text, start, start + window, reference)
        yield start, end
        for overlap_start in range(min(end - 1, last_start), end - window, -1):
            if text[overlap_start : overlap_start + window] in reference:
                yield overlap_start, overlap_start + window
                break
        start = end


def _find_longest_match_end(
    text: str, start: int, match_end: int, reference: str
) -> int:
    """Binary search for the end of the longest match, given that ``text[start:match_end]`` matches."""
    upper_bound = len(text)
    while match_end < upper_bound:
        middle = (match_end + upper_bound + 1) // 2
        if text[start:middle] in reference:
            match_end = middle
        else:
            upper_bound = middle - 1
    return match_end


def _split_into_blocks(window: int, batches: Batches) -> Iterator[tuple]:
    for batch, texts in slice_batches(batches):
        blocks = []
        for doc_id, words in zip(batch["doc_id"].to_pylist(), map(bytes.split, texts)):
            for block_index, start in enumerate(
                range(0, len(words) - window + 1, BLOCK_WINDOWS)
            ):
                end = start + BLOCK_WINDOWS + window - 1
                blocks.append((doc_id, block_index, b" ".join(words[start:end])))
        if blocks:
            yield tuple(zip(*blocks))


def _deduplicate_batches(window: int, batches: Batches) -> Iterator[tuple]:
    for batch, texts in slice_batches(batches):
        results = map(
            _deduplicate_document,
            texts,
            batch["references"].to_pylist(),
            repeat(window),
        )
        yield batch["doc_id"], *zip(*results)


def _deduplicate_document(
    text: bytes, references: list[dict] | None, window: int
) -> tuple:
    words = text.split()
    if not references:
        return len(words), 0, [], b" ".join(words)
    is_duplicate = np.zeros(len(words), bool)
    for reference in references:
        candidate_range = slice(reference["first"], reference["last"] + window)
        for start, end in find_duplicate_spans(
            words[candidate_range], reference["words"].split(), window
        ):
            is_duplicate[candidate_range][start:end] = True
    span_bounds = np.flatnonzero(
        np.diff(is_duplicate, prepend=False, append=False)
    ).tolist()
    kept_text = b" ".join(compress(words, (~is_duplicate).tolist()))
    return (
        len(words),
        int(is_duplicate.sum()),
        list(zip(span_bounds[::2], span_bounds[1::2])),
        kept_text,
    )
