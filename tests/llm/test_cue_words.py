"""Tests for learning cue words that indicate toxic text. All insults are synthetic test data."""

import random

import pytest

from starloom.llm.cue_words import learn_cues
from tests.llm.corpora import (
    make_edge_case_texts,
    make_random_text,
    make_materialized_df,
)


def learn_cues_from_texts(spark, harmless, toxic, max_cues=1000):
    rows = [(n, text, n >= len(harmless)) for n, text in enumerate([*harmless, *toxic])]
    return learn_cues(
        make_materialized_df(spark, rows, "doc_id long, text string, toxic boolean"),
        max_cues,
    )


def test_learns_insults_but_not_other_words_from_duplicated_text(spark):
    rng = random.Random(3)
    harmless = [
        *(make_random_text(rng, 60) for _ in range(400)),
        *make_edge_case_texts(3).values(),
    ]
    duplicated_text = f"{make_random_text(rng, 60)} aardvark zebra dolt"
    toxic = [f"{duplicated_text} {n}" for n in range(100)]
    toxic += [
        f"{make_random_text(rng, 60)} {insult}" for insult in ["DOLT!", "oaf,"] * 12
    ]
    assert set(learn_cues_from_texts(spark, harmless, toxic)) == {b"dolt", b"oaf"}
    assert set(learn_cues_from_texts(spark, harmless, toxic, max_cues=1)) == {b"dolt"}


@pytest.mark.parametrize("changed_words", [0, 50])
def test_deduplicates_long_text_making_up_a_third_of_examples(spark, changed_words):
    rng = random.Random(4)
    harmless = [make_random_text(rng, 60) for _ in range(186)]
    toxic = [f"{make_random_text(rng, 60)} {insult}" for insult in ["dolt", "oaf"] * 7]
    for copy_index in range(100):
        changed_positions = set(rng.sample(range(2500), changed_words))
        words = [
            f"edit{copy_index}x{n}" if n in changed_positions else f"word{n}"
            for n in range(2500)
        ]
        toxic.append(" ".join([*words, "dolt"]))
    assert learn_cues_from_texts(spark, harmless, toxic, max_cues=2000) == {
        b"dolt": 8 / 9,
        b"oaf": 7 / 8,
    }


def test_duplicates_count_once_per_label(spark):
    rng = random.Random(5)
    toxic = [f"{make_random_text(rng, 60)} dolt" for _ in range(8)]
    harmless = [make_random_text(rng, 60) for _ in range(200)] + [toxic[0]] * 50
    assert learn_cues_from_texts(spark, harmless, toxic) == {b"dolt": 8 / 10}


@pytest.mark.parametrize("at_once", [2, 2000])
def test_discarded_candidates_do_not_count_toward_max_cues(spark, monkeypatch, at_once):
    monkeypatch.setattr("starloom.llm.cue_words._WORDS_AT_ONCE", at_once)
    rng = random.Random(6)
    harmless = [make_random_text(rng, 200) for _ in range(300)]
    shared_phrase = " ".join(f"word{n}" for n in range(20))
    suffixes = [shared_phrase] * 12 + ["dolt"] * 10 + ["oaf"] * 9 + ["lout"] * 8
    toxic = [f"{make_random_text(rng, 200)} {suffix}" for suffix in suffixes]
    assert list(learn_cues_from_texts(spark, harmless, toxic, max_cues=3)) == [
        b"word0",
        b"dolt",
        b"oaf",
    ]


@pytest.mark.parametrize("harmless, toxic", [(0, 0), (30, 0), (0, 30), (30, 2)])
def test_returns_no_cues_when_either_class_has_too_few_examples(spark, harmless, toxic):
    assert (
        learn_cues_from_texts(spark, ["fine words"] * harmless, ["you dolt"] * toxic)
        == {}
    )
