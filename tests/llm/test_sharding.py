"""Shard sizes are as balanced as possible without splitting groups of duplicate documents."""

import random
from collections import defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise
from zlib import crc32

from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.sharding import (
    BoundarySummary,
    BoundaryRange,
    assign_shards,
    find_minimax_boundaries,
)
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    make_edge_case_texts,
    make_random_text,
)
from tests.made_up import create_dataframe


def optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    offsets = [0, *accumulate(sizes)]

    @cache
    def minimax(start: int, remaining_shards: int) -> int:
        if remaining_shards == 1:
            return offsets[-1] - offsets[start]
        splits = range(start, len(offsets))
        return min(
            max(offsets[i] - offsets[start], minimax(i, remaining_shards - 1))
            for i in splits
        )

    return minimax(0, num_shards)


def exact_shard_boundaries(sizes: list[int], num_shards: int) -> list[int]:
    return BoundarySummary(
        BoundaryRange(end, end) for end in [0, *accumulate(sizes)]
    ).cuts(num_shards)


def sizes_from_boundaries(boundaries: list[int]) -> list[int]:
    return [end - start for start, end in pairwise([0, *boundaries])]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 30) | st.integers(1, 3000), max_size=25), st.integers(1, 8)
)
def test_max_shard_size_is_minimal(sizes, num_shards):
    boundaries = exact_shard_boundaries(sizes, num_shards)
    assert set(boundaries) <= {0, *accumulate(sizes)} and boundaries[-1] == sum(sizes)
    assert max(sizes_from_boundaries(boundaries)) == optimal_max_shard_size(
        sizes, num_shards
    )


def test_shards_stay_balanced_with_remainder_or_oversized_group():
    assert set(sizes_from_boundaries(exact_shard_boundaries([1] * 200, 24))) == {8, 9}
    assert sizes_from_boundaries(
        exact_shard_boundaries([1] * 4 + [99] + [1] * 4, 5)
    ) == [2, 2, 99, 2, 2]


def test_summary_boundaries_match_exact_boundaries(spark):
    rng = random.Random(2)
    sizes = [int(8 * rng.paretovariate(1.1)) for _ in range(5000)]
    sizes[1700] = sum(sizes) // 2
    offsets_df = create_dataframe(
        spark, [(end,) for end in accumulate(sizes)], "end long"
    )
    assert find_minimax_boundaries(
        offsets_df, 9, zoom_bits=5
    ) == exact_shard_boundaries(sizes, 9)


def test_shards_keep_groups_intact_and_assign_sequential_slots(spark, as_if_large):
    rng = random.Random(3)
    text_pool = [make_random_text(rng, rng.randrange(1, 300)) for _ in range(150)]
    texts = {
        n: text_pool[0] if n % 3 == 0 else rng.choice(text_pool) for n in range(600)
    } | make_edge_case_texts(3)
    groups = defaultdict(list)
    for doc_id in sorted(texts):
        groups[(texts[doc_id] or "").encode()].append(doc_id)
    sorted_texts = sorted(groups, key=lambda text: sha256(text).digest())
    sizes = [(len(text) + 8) * len(groups[text]) for text in sorted_texts]
    boundaries = exact_shard_boundaries(sizes, 12)

    expected, docs_per_shard = {}, [0] * 12
    for text, end in zip(sorted_texts, accumulate(sizes)):
        shard = sum(boundary < end for boundary in boundaries)
        for doc_id in groups[text]:
            assignment = {"shard": shard, "slot": docs_per_shard[shard]}
            expected[doc_id] = {
                "size": len(text) + 8,
                "text_crc32": crc32(text),
            } | assignment
            docs_per_shard[shard] += 1
    assert collect_by_id(assign_shards(make_corpus(spark, texts), 12)) == expected
    assert all(docs_per_shard)
