"""Trie-based token counts match those from segmenting each pre-token independently."""

import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from starloom.llm.queries import SENTENCEPIECE_MODEL_FILE
from starloom.llm.token_counts import PrefixTrie, count_tokens, load_unigram_vocabulary
from starloom.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    make_edge_case_texts,
    make_random_text,
)

PRE_TOKEN_PATTERN = (
    r" ?[A-Za-z\x80-\U0010ffff]+| ?[!-@\[-`{-~]+| ?[\0-\x08\x0e-\x1f\x7f]+|[\t-\r ]"
)


def all_segmentations(word: str, vocabulary: dict[str, int]):
    """Yield the cost and token count of every possible segmentation of the word."""
    if not word:
        yield 0, 0
        return
    n_bytes = len(word[0].encode())
    prefixes = [
        (len(piece), -vocabulary[piece], 1)
        for piece in vocabulary
        if word.startswith(piece)
    ]
    prefixes.append((1, n_bytes * (10 - min(vocabulary.values(), default=0)), n_bytes))
    for length, cost, n_tokens in prefixes:
        for suffix_cost, n_suffix_tokens in all_segmentations(
            word[length:], vocabulary
        ):
            yield cost + suffix_cost, n_tokens + n_suffix_tokens


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-5, -1), max_size=12
    ),
    st.lists(st.text("abé😀", min_size=1, max_size=8), max_size=8),
    st.sampled_from([3, 1000]),
)
def test_count_uses_most_likely_then_shortest_segmentation(
    vocabulary, words, max_nodes
):
    trie = PrefixTrie(vocabulary, max_nodes)
    for word in words * 2:
        assert trie.tokens(word.encode()) == min(all_segmentations(word, vocabulary))[1]


def test_shared_prefix_is_scored_once():
    trie = PrefixTrie({"wal": -1.0}, max_nodes=100)
    for word in (b"walking", b"walked", b"walk", b"walking"):
        trie.tokens(word)
    assert trie.nodes == len("walking") + len("ed")


def test_counts_match_reference_unigram_tokenizer(spark):
    vocabulary = load_unigram_vocabulary(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    assert sum(map(math.exp, vocabulary.values())) == pytest.approx(1)
    reserved = [
        (piece, -50.0)
        for piece in ["<unk>", *(f"<0x{code:02X}>" for code in range(256))]
    ]
    model = Unigram([*reserved, *vocabulary.items()], unk_id=0, byte_fallback=True)

    def compute_expected_counts(text: str | None) -> dict:
        pre_tokens = re.findall(PRE_TOKEN_PATTERN, f" {text}" if text else "")
        return {
            "n_bytes": len((text or "").encode()),
            "n_pre_tokens": len(pre_tokens),
            "n_tokens": sum(len(model.tokenize(pre_token)) for pre_token in pre_tokens),
        }

    rng = random.Random(8)
    texts = {
        n: make_random_text(rng, 100).title() for n in range(20)
    } | make_edge_case_texts(8)
    actual = collect_by_id(
        count_tokens(make_corpus(spark, texts), vocabulary, max_nodes=5000)
    )
    assert actual == {
        doc_id: compute_expected_counts(text) for doc_id, text in texts.items()
    }
