"""Substring deduplication removes the same words as a brute-force sliding-window comparison."""

import random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from starloom.llm import reference_index
from starloom.llm.substrings import find_duplicate_spans, remove_repeated_passages
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    make_edge_case_texts,
    make_random_text,
)

SHORT_WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=40)


def sliding_windows(words: list[bytes], window: int) -> list[tuple]:
    return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]


def covered_positions(
    words: list[bytes], seen_windows: set[tuple], window: int
) -> set[int]:
    starts = [
        i
        for i, ngram in enumerate(sliding_windows(words, window))
        if ngram in seen_windows
    ]
    return {start + offset for start in starts for offset in range(window)}


@settings(max_examples=300, deadline=None)
@given(SHORT_WORD_LISTS, SHORT_WORD_LISTS, st.integers(1, 5))
@example(b"a b c d".split(), b"a b c x b c d".split(), 3)
def test_duplicate_spans_cover_all_shared_windows(words, reference, window):
    actual = {
        i
        for span in find_duplicate_spans(words, reference, window)
        for i in range(*span)
    }
    assert actual == covered_positions(
        words, set(sliding_windows(reference, window)), window
    )


@pytest.mark.parametrize(("window", "fan_out"), [(13, 100), (13, 3), (2, 3)])
def test_passage_removal_matches_brute_force(
    spark, as_if_large, monkeypatch, window, fan_out
):
    monkeypatch.setattr(reference_index, "_BUCKETS_PER_SHUFFLE", fan_out)
    rng = random.Random(5)
    texts = make_edge_case_texts(5)
    sources = [make_random_text(rng, 1500).split() for _ in range(6)]
    boilerplate = make_random_text(rng, 55)
    passage = make_random_text(rng, 20)
    for doc_id in range(120):
        parts = [boilerplate] if doc_id % 3 == 0 else []
        for _ in range(4):
            start = rng.randrange(1400)
            length = rng.choice([5, 12, 13, 14, 60, 700])
            parts += [
                " ".join(rng.choice(sources)[start:][:length]),
                make_random_text(rng, doc_id % 4),
            ]
        texts[doc_id] = "\n".join(parts)
    texts |= {
        200: f"{passage} {passage}",
        201: passage.upper(),
        202: texts[2**63 - 1][5000:],
        203: texts[7],
    }

    actual = collect_by_id(remove_repeated_passages(make_corpus(spark, texts), window))
    seen_windows = set()
    assert actual.keys() == texts.keys()
    for doc_id in sorted(texts):
        words, row = (texts[doc_id] or "").encode().split(), actual[doc_id]
        removed = covered_positions(words, seen_windows, window)
        expected_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed
        ).decode()
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert row["kept_text"] == expected_text
        assert {i for span in row["spans"] for i in range(*span.values())} == removed
        seen_windows.update(sliding_windows(words, window))
