"""Test parallel sequence packing against a sequential deficit round-robin scheduler."""

import math
import random
from collections import Counter, defaultdict, deque
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.packing import (
    SourceMixture,
    RoundRobinSchedule,
    assemble_windows,
    pack_documents,
)
from starloom.storage.scratch import materialize
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    make_edge_case_texts,
    make_random_text,
)


def deficit_round_robin(queues: list[list], quanta: list[Fraction]) -> list:
    pending = list(map(deque, queues))
    deficits = [0] * len(queues)
    scheduled = []
    while any(pending):
        for index, queue in enumerate(pending):
            deficits[index] += quanta[index]
            num_tokens = min(math.floor(deficits[index]), len(queue))
            scheduled += [queue.popleft() for _ in range(num_tokens)]
            deficits[index] -= num_tokens
    return scheduled


def flatten_token_stream(segments: list[dict], window_size: int) -> list[tuple]:
    """Return (doc id, position in doc, token id) per token, asserting that windows have no gaps."""
    stream = []
    for segment in sorted(
        segments, key=lambda segment: (segment["sequence_id"], segment["offset"])
    ):
        assert divmod(len(stream), window_size) == (
            segment["sequence_id"],
            segment["offset"],
        )
        token_ids = np.frombuffer(segment["ids"], "<u4").tolist()
        assert (
            0 < len(token_ids) == segment["length"] <= window_size - segment["offset"]
        )
        stream += [
            (segment["doc_id"], *indexed_token)
            for indexed_token in enumerate(token_ids, segment["start"])
        ]
    return stream


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 60), st.floats(0.01, 20)), min_size=1, max_size=5)
)
def test_token_positions_are_unique_and_contiguous_for_any_quanta(queues):
    sizes, quanta = map(np.array, zip(*queues))
    queue_ids, offsets = np.array(
        [(n, offset) for n, size in enumerate(sizes) for offset in range(size)]
    ).T
    assert sorted(
        RoundRobinSchedule(sizes, quanta).stream_places(queue_ids, offsets)
    ) == list(range(sum(sizes)))


def test_packing_matches_sequential_scheduler(spark, bpe_path, ids_of, as_if_large):
    rng = random.Random(10)
    texts = {n: make_random_text(rng, rng.randrange(60)) for n in range(150)}
    sources = {n: rng.choice("aaaabbc") for n in texts} | {0: "d"}
    shares = {"a": 70 / 128, "b": 20 / 128, "c": 37 / 128, "d": 1 / 128}
    docs_df = make_corpus(spark, texts, sources)
    segments_df = materialize(
        pack_documents(docs_df, bpe_path, 32, SourceMixture(shares))
    )

    queues = defaultdict(list)
    for doc_id, text in texts.items():
        queues[sources[doc_id]] += [
            (doc_id, *indexed_token) for indexed_token in enumerate(ids_of(text))
        ]
    quanta = [32 * Fraction(share) for share in shares.values()]
    expected = deficit_round_robin([queues[source] for source in shares], quanta)
    assert flatten_token_stream(segments_df.toArrow().to_pylist(), 32) == expected

    windows = collect_by_id(assemble_windows(segments_df, 32))
    token_bytes = b"".join(
        windows[sequence_id]["ids"] for sequence_id in range(len(windows))
    )
    padding = [0] * (-len(expected) % 32)
    assert (
        np.frombuffer(token_bytes, "<u4").tolist()
        == [token_id for *_, token_id in expected] + padding
    )


def test_windows_match_corpus_source_proportions_by_default(spark, bpe_path, ids_of):
    rng = random.Random(11)
    texts = {
        n: make_random_text(rng, rng.randrange(400)) for n in range(300)
    } | make_edge_case_texts(11)
    sources = {n: "hot" if n % 3 else f"tiny {n}" for n in range(300)}
    segments_df = pack_documents(
        make_corpus(spark, texts, sources), bpe_path, 256, SourceMixture(max_queues=2)
    )
    segments = segments_df.toArrow().to_pylist()

    stream = flatten_token_stream(segments, 256)
    token_ids = {doc_id: ids_of(text) for doc_id, text in texts.items()}
    assert sorted(stream) == [
        (n, *indexed_token)
        for n in sorted(token_ids)
        for indexed_token in enumerate(token_ids[n])
    ]
    assert all(
        segment["doc_tokens"] == len(token_ids[segment["doc_id"]])
        for segment in segments
    )
    queues = [sources.get(doc_id, "")[:4] for doc_id, *_ in stream]
    expected_counts = {
        queue: 256 * size / len(queues) for queue, size in Counter(queues).items()
    }
    for start in range(0, len(queues) - 512, 256):
        assert Counter(queues[start : start + 256]) == pytest.approx(
            expected_counts, abs=3
        )


def test_sources_sharing_a_queue_are_interleaved_proportionally(
    spark, bpe_path, ids_of, as_if_large
):
    rng = random.Random(12)
    sources = dict(enumerate(f"site {n}" for n in range(80) for _ in range(20 + n)))
    texts = {doc_id: make_random_text(rng, rng.randrange(3, 9)) for doc_id in sources}
    segments = (
        pack_documents(make_corpus(spark, texts, sources), bpe_path)
        .toArrow()
        .to_pylist()
    )

    stream = flatten_token_stream(segments, 1024)
    token_ids = {doc_id: ids_of(text) for doc_id, text in texts.items()}
    actual = defaultdict(list)
    expected = defaultdict(list)
    positions_by_source = defaultdict(list)
    for doc_id, source in sources.items():
        expected[source] += [
            (doc_id, *indexed_token) for indexed_token in enumerate(token_ids[doc_id])
        ]
    for position, token in enumerate(stream):
        actual[sources[token[0]]].append(token)
        positions_by_source[sources[token[0]]].append(position)
    assert actual == expected
    for positions in positions_by_source.values():
        expected_offsets = np.array(positions) * len(positions) / len(stream)
        assert np.abs(expected_offsets - np.arange(len(positions))).max() <= max(
            map(len, token_ids.values())
        )


def test_rejects_shares_summing_to_one_with_unlisted_sources(spark, bpe_path):
    docs_df = make_corpus(spark, {1: "x", 2: "y"}, {1: "a", 2: "b"})
    with pytest.raises(ValueError, match="leave room"):
        pack_documents(docs_df, bpe_path, mixture=SourceMixture({"a": 1.0}))
