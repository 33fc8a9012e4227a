"""Count tokens under a unigram model, scoring each shared pre-token prefix only once.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts
its distinct pre-tokens into a trie, computes one Viterbi forward score per new node, and caches each
pre-token's token count. Tokens are never materialized, and no text is shuffled.
"""

import math
from collections import deque
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from starloom.llm.corpus import prepare_document_bytes
from starloom.llm.tasks import Batches, map_batches, slice_batches
from starloom.llm.tokenizing import (
    BREAK,
    LETTER,
    SPACE,
    build_byte_class_table,
    split_texts,
)

# A score packs a cost (in millionths of a nat) into the high bits and a token count into the low
# bits. Integer sums are exact, and the minimum is the most likely segmentation with the fewest tokens.
_COUNT_BITS = 32
_UNITS_PER_NAT = 10**6
_UNKNOWN_PENALTY = 10
_SCORE_KEY = ""
_MAX_TRIE_DEPTH = 64


def load_unigram_vocabulary(model_path: str) -> dict[str, float]:
    """Load a SentencePiece model's pieces and log-probabilities, replacing space markers with spaces.

    BPE models store ranks instead of probabilities, so these are derived using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=model_path)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id).replace("▁", " "): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in reserved_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, 1)
    }


class PrefixTrie:
    """A trie of pre-tokens. Each node maps characters to children and holds a forward score.

    The trie is cleared at about ``max_nodes`` nodes, which costs time but does not affect counts.
    """

    def __init__(self, vocabulary: Mapping[str, float], max_nodes: int):
        # Index every suffix of each piece so that the backward scan can stop at the first miss.
        suffixes = {
            piece[start:]: 0 for piece in vocabulary for start in range(1, len(piece))
        }
        self._steps = suffixes | {
            piece: _encode_token_cost(score) for piece, score in vocabulary.items()
        }
        self._byte_step = _encode_token_cost(
            min(vocabulary.values(), default=0) - _UNKNOWN_PENALTY
        )
        self._longest = max(map(len, vocabulary), default=1)
        self._max_nodes = max_nodes
        self._clear()

    def tokens(self, pre_token: bytes) -> int:
        """Return the number of tokens in the most likely segmentation."""
        return self._terminals.get(pre_token) or self._insert(pre_token)

    def _clear(self) -> None:
        self._root: dict = {_SCORE_KEY: 0}
        self._terminals: dict[bytes, int] = {}
        self.nodes = 0

    def _insert(self, pre_token: bytes) -> int:
        if self.nodes >= self._max_nodes:
            self._clear()
        word = pre_token.decode(errors="replace")
        node = self._root
        prefix_scores = deque([0], self._longest)
        for end, character in enumerate(word, 1):
            child = node.get(character)
            if child is None:
                child = {_SCORE_KEY: self._forward(word, end, prefix_scores)}
                if end <= _MAX_TRIE_DEPTH:
                    node[character] = child
                    self.nodes += 1
            node = child
            prefix_scores.appendleft(node[_SCORE_KEY])
        token_count = node[_SCORE_KEY] % 2**_COUNT_BITS
        if len(word) <= _MAX_TRIE_DEPTH:
            self._terminals[pre_token] = token_count
        return token_count

    def _forward(self, word: str, end: int, prefix_scores: deque) -> int:
        """Return the best score of ``word[:end]``, given its prefixes' scores, longest first."""
        best_score = prefix_scores[0] + self._byte_step * len(word[end - 1].encode())
        start = end
        for score in prefix_scores:
            start -= 1
            piece_cost = self._steps.get(word[start:end])
            if piece_cost is None:
                break
            if piece_cost and score + piece_cost < best_score:
                best_score = score + piece_cost
        return best_score


def count_tokens(
    docs: DataFrame, vocabulary: Mapping[str, float], max_nodes: int = 500_000
) -> DataFrame:
    """Compute ``n_bytes``, ``n_pre_tokens`` and ``n_tokens`` for each document.

    Each text is prefixed with a space. A pre-token is a run of letters (including all non-ASCII
    characters), of punctuation and digits, or of control characters, plus the preceding space. Any
    other whitespace character is its own pre-token. Out-of-vocabulary characters fall back to one
    token per UTF-8 byte. Ties between segmentations go to the one with the fewest tokens. A null or
    empty text has no tokens. See ``llm.corpus`` for the handling of ids, duplicate rows, extra
    columns, long texts and empty tables.
    """
    vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(dict(vocabulary))
    schema = "doc_id long, n_bytes long, n_pre_tokens long, n_tokens long"
    return map_batches(
        prepare_document_bytes(docs),
        partial(_count_batch_tokens, vocabulary_broadcast, max_nodes),
        schema,
    )


def _encode_token_cost(log_probability: float) -> int:
    return (round(-log_probability * _UNITS_PER_NAT) << _COUNT_BITS) + 1


def _begins_pre_token(
    before: np.ndarray, own: np.ndarray, _after: np.ndarray
) -> np.ndarray:
    return (own == SPACE) | (own == BREAK) | (own != before) & (before != SPACE)


def _count_batch_tokens(
    vocabulary: Broadcast, max_nodes: int, batches: Batches
) -> Iterator[tuple]:
    trie = PrefixTrie(vocabulary.value, max_nodes)
    class_table = build_byte_class_table(beyond_ascii=LETTER)
    for batch, texts in slice_batches(batches):
        chunks = split_texts(
            [text and b" " + text for text in texts], class_table, _begins_pre_token
        )
        token_counts = np.fromiter(
            map(trie.tokens, chunks.distinct), np.int64, len(chunks.distinct)
        )
        yield batch["doc_id"], list(map(len, texts)), np.diff(
            chunks.bounds
        ), chunks.per_text(token_counts)
