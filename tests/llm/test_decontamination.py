"""Test Wu-Manber contamination search against a brute-force scan."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.decontamination import WuManber, find_contamination
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    make_edge_case_texts,
    make_random_text,
)
from tests.made_up import create_dataframe

WORD = st.sampled_from([b"a", b"b", b"c"])


def tokenize_words(text: str | None) -> tuple[str, ...]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def reference_hits(text: str | None, items: list[tuple]) -> dict:
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        ngram_size = min(len(item_words), 10)
        ngrams = {
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) if item_words else 0):
            if words[start : start + ngram_size] in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                item_ids.add("" if item_id is None else str(item_id))
    return {
        "n_words": len(words),
        "hit_words": sorted(hit_positions),
        "item_ids": sorted(item_ids),
    }


@settings(max_examples=200, deadline=None)
@given(st.data(), st.integers(1, 7), st.lists(WORD, max_size=60).map(tuple))
def test_wu_manber_finds_every_occurrence(data, length, words):
    ngrams = [words[start : start + length] for start in range(len(words) - length + 1)]
    patterns = data.draw(st.sets(st.tuples(*[WORD] * length), max_size=3)) | set(
        ngrams[3::11]
    )
    expected = [
        (start, ngram) for start, ngram in enumerate(ngrams) if ngram in patterns
    ]
    assert list(WuManber(patterns, length).search(words)) == expected


@pytest.mark.parametrize("pass_bytes", [10**6, 900])
def test_single_and_multi_pass_hits_match_reference(spark, pass_bytes):
    rng = random.Random(7)
    items = [
        (n, make_random_text(rng, size))
        for n, size in enumerate([4, 9, 10, 11, 40, 60, 60], 6)
    ]
    items += [(20, None), (21, "?!"), (22, "École"), (23, "two-words"), (None, "ONE")]
    items += [(24, items[4][1]), items[5], (11, make_random_text(rng, 12))]
    texts = make_edge_case_texts(7)
    for doc_id in range(80):
        excerpts = [
            (text or "").split()[doc_id % 3 :][:25] for _, text in rng.sample(items, 3)
        ]
        texts[doc_id] = f" {make_random_text(rng, doc_id % 7)} ".join(
            map("_\n".join, excerpts)
        ).title()

    benchmark_df = create_dataframe(spark, items, "item_id long, text string")
    actual = collect_by_id(
        find_contamination(
            make_corpus(spark, texts), benchmark_df, pass_bytes=pass_bytes
        )
    )
    assert actual == {
        doc_id: reference_hits(text, items) for doc_id, text in texts.items()
    }
    assert 40 < sum(bool(row["hit_words"]) for row in actual.values()) < len(texts)


def test_empty_benchmark_returns_no_hits(spark):
    benchmark_df = create_dataframe(spark, [], "item_id long, text string")
    actual = collect_by_id(
        find_contamination(make_corpus(spark, {1: "a b"}), benchmark_df)
    )
    assert actual == {1: {"n_words": 2, "hit_words": [], "item_ids": []}}
