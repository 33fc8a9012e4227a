"""Token shards store the full token stream as shuffled, fixed-length sequences."""

import random
from itertools import chain

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from starloom.llm.feistel import FeistelPermutation
from starloom.llm.training_order import (
    read_training_order,
    resume_sequences,
    write_training_order,
)
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    make_edge_case_texts,
    make_random_text,
)
from tests.made_up import create_dataframe


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_a_bijection_with_an_inverse(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    permuted = permutation.forward(indices)
    assert sorted(permuted) == list(indices)
    assert list(permutation.backward(permuted)) == list(indices)
    with pytest.raises(ValueError):
        permutation.forward(np.array([size]))


def test_permutation_is_uncorrelated_across_positions_and_keys():
    indices = np.arange(20_000)
    order_a, order_b = (
        FeistelPermutation(len(indices), key).forward(indices) for key in "ab"
    )
    for left, right in (
        (indices, order_a),
        (order_a, order_b),
        (order_a[1:], order_a[:-1]),
    ):
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.03


def test_permutation_handles_large_range_without_lookup_table():
    permutation = FeistelPermutation(10**15, "key")
    indices = np.array([0, 12345, 10**15 - 1])
    assert list(permutation.backward(permutation.forward(indices))) == list(indices)


def test_shards_round_trip_and_are_independent_of_partitioning(
    spark, tmp_path, bpe_path, ids_of
):
    rng = random.Random(1)
    texts = {
        n: make_random_text(rng, rng.randrange(200)) for n in range(60)
    } | make_edge_case_texts(1)
    token_stream = list(chain(*(ids_of(texts[doc_id]) for doc_id in sorted(texts))))
    inputs = {
        "mixed": make_corpus(spark, texts),
        "ordered": create_dataframe(
            spark, sorted(texts.items()), "doc_id long, text string"
        ),
    }
    contents = {}
    for name, docs in inputs.items():
        layout = write_training_order(
            docs, str(tmp_path / name), bpe_path, "key", 64, 700
        )
        contents[name] = {
            f.parent.name: f.read_bytes() for f in (tmp_path / name).glob("*/part-*")
        }
    assert contents["mixed"] == contents["ordered"]
    assert (
        layout.tokens == len(token_stream)
        and layout.shards == len(contents["mixed"]) > 2
    )

    location = str(tmp_path / "mixed")
    rows_by_slot = collect_by_id(read_training_order(spark, location))
    assert sorted(rows_by_slot) == list(range(layout.sequences))
    assert sum(slot == row["sequence_id"] for slot, row in rows_by_slot.items()) < 10
    for row in rows_by_slot.values():
        expected = token_stream[row["sequence_id"] * 64 :][:64]
        assert row["n_tokens"] == len(expected)
        assert np.frombuffer(row["ids"], "<u2").tolist() == expected + [0] * (
            64 - len(expected)
        )
        assert contents["mixed"][f"shard={row['shard']}"].startswith(
            row["ids"], row["byte_offset"]
        )

    remaining = range(1234, layout.sequences)
    resumed = [sequence.tobytes() for sequence in resume_sequences(location, 1234)]
    assert resumed == [rows_by_slot[slot]["ids"] for slot in remaining]
    assert collect_by_id(read_training_order(spark, location, 1234)) == {
        slot: rows_by_slot[slot] for slot in remaining
    }


def test_existing_location_is_not_overwritten(spark, tmp_path, bpe_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_training_order(
            make_corpus(spark, {1: "a"}), str(tmp_path), bpe_path, "key"
        )
