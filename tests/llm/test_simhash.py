"""SimHash fingerprints match the reference, and the trie join finds every near-duplicate pair."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64

from starloom.llm.simhash import cluster_fingerprints, cluster_by_simhash
from tests.brute_force import components
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    make_edge_case_texts,
    make_random_text,
    make_materialized_df,
)


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64(" ".join(words[i : i + 3]).encode(), seed=42).intdigest()
        for i in shingle_starts
    ]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_groups(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, dict]:
    pairs = combinations(fingerprints.items(), 2)
    component_ids = components(
        (a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance
    )
    return {
        doc_id: {
            "fingerprint": signed(bits),
            "component_id": component_ids.get(doc_id, doc_id),
        }
        for doc_id, bits in fingerprints.items()
    }


def test_exact_and_near_duplicates_are_clustered(spark):
    rng = random.Random(4)
    originals = [make_random_text(rng, 900) for _ in range(10)]
    edits = [
        str,
        str.title,
        lambda text: f"{text} more",
        lambda text: text.replace(" ", "\n ", 9),
    ]
    texts = dict(
        enumerate(edit(text) for edit in edits for text in originals)
    ) | make_edge_case_texts(4)
    expected = reference_groups(
        {n: reference_fingerprint(text) for n, text in texts.items()}, 2
    )
    assert collect_by_id(cluster_by_simhash(make_corpus(spark, texts))) == expected
    assert any(
        expected[n]["fingerprint"] != expected[n - 20]["fingerprint"]
        for n in range(20, 30)
    )


@pytest.mark.parametrize(
    ("max_distance", "task_rows"), [(0, 999), (2, 999), (2, 60), (5, 999)]
)
def test_trie_join_matches_all_pairs_comparison(spark, max_distance, task_rows):
    rng = random.Random(max_distance)
    values = [0, 2**64 - 1, 2**63, 1]

    def flip_bits(bits: int, positions, count: int) -> int:
        return bits ^ sum(1 << position for position in rng.sample(positions, count))

    for _ in range(200):
        values.append(rng.getrandbits(64))
        values.append(flip_bits(values[-1], range(64), max_distance + rng.randrange(2)))
    # Add skew: a cluster sharing long prefixes in every trie, and a hot key on a third of the rows.
    base = rng.getrandbits(64)
    variable_bits = [n for n in range(64) if n % 21 < 9]
    values += [flip_bits(base, variable_bits, rng.randrange(3, 6)) for _ in range(200)]
    values += [values[10]] * 300
    rng.shuffle(values)

    fingerprints = dict(enumerate(values))
    df = make_materialized_df(
        spark, zip(fingerprints, map(signed, values)), "doc_id long, fingerprint long"
    )
    actual = collect_by_id(cluster_fingerprints(df, max_distance, task_rows))
    assert actual == reference_groups(fingerprints, max_distance)
