"""Tests for quality scoring: accuracy on held-out documents and co-training between views."""

import random

import numpy as np
import pytest

from starloom.llm.corpus import read_table
from starloom.llm.quality import CoTrainingConfig, fit_logistic, score_quality
from tests.llm.corpora import (
    COLUMNS,
    collect_by_id,
    make_corpus,
    make_edge_case_texts,
    make_random_text,
    make_materialized_df,
)
from tests.made_up import create_dataframe

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_labels_are_predicted_with_calibrated_scores(spark, data_dir):
    docs, labels = (
        read_table(spark, str(data_dir / "sf0.01"), t) for t in ("documents", "labels")
    )
    scores = collect_by_id(score_quality(docs, labels.where("doc_id % 2 = 0")))
    holdout = collect_by_id(labels.where("doc_id % 2 = 1"))
    assert len(scores) == docs.count()
    for quality in (0, 1):
        rows = [
            scores[doc_id]
            for doc_id, label in holdout.items()
            if label["quality"] == quality
        ]
        assert (
            np.mean([(row["quality_score"] >= 0.5) == quality for row in rows]) >= 0.95
        )
        assert np.mean([abs(row["quality_score"] - quality) for row in rows]) <= 0.1
        non_toxic_ids = [
            n
            for n, label in holdout.items()
            if label == {"quality": quality, "toxic": 0}
        ]
        assert (
            np.mean([scores[doc_id]["keep"] == quality for doc_id in non_toxic_ids])
            >= 0.95
        )


def test_drops_toxic_and_keeps_clean_held_out_documents(spark, data_dir):
    docs, labels = (
        read_table(spark, str(data_dir / "sf0.1"), t) for t in ("documents", "labels")
    )
    scores = collect_by_id(score_quality(docs, labels.where("doc_id % 4 != 0")))
    holdout = collect_by_id(labels.where("doc_id % 4 = 0 AND quality = 1"))
    clean, toxic = (
        [scores[n]["keep"] for n in holdout if holdout[n]["toxic"] == t] for t in (0, 1)
    )
    assert np.mean(clean) >= 0.99 and np.mean(toxic) <= 0.1


def test_co_training_learns_unlabelled_patterns(spark):
    rng = random.Random(9)
    # Synthetic spam. Only "shouting" from "farm" is labelled; "numbers" and "mill" must be inferred.
    generators = {
        "good": lambda: make_random_text(rng, 40),
        "shouting": lambda: make_random_text(rng, 40).upper().replace(" ", "!! "),
        "numbers": lambda: make_random_text(rng, 40).replace(" ", " 7 ", 12),
    }
    doc_specs = [("good", "press"), ("shouting", "farm")] * 200
    labels = [(n, int(style == "good")) for n, (style, _) in enumerate(doc_specs)]
    doc_specs += [("good", "press"), ("numbers", "farm"), ("shouting", "mill")] * 150
    doc_specs += [("numbers", "new"), ("good", "new"), ("good", "mill")]
    rows = [
        (n, generators[style](), "en", source, 300)
        for n, (style, source) in enumerate(doc_specs)
    ]
    docs, labels = make_materialized_df(spark, rows, COLUMNS), create_dataframe(
        spark, labels, LABELS_SCHEMA
    )

    baseline, co_trained = (
        collect_by_id(score_quality(docs, labels, CoTrainingConfig(n))) for n in (0, 3)
    )
    numbers_id, good_id, mill_id = range(len(doc_specs) - 3, len(doc_specs))
    assert baseline[numbers_id]["keep"] and not co_trained[numbers_id]["keep"]
    assert (
        baseline[mill_id]["metadata_score"]
        > 0.3
        > 0.1
        > co_trained[mill_id]["metadata_score"]
    )
    assert co_trained[good_id]["keep"]


def test_drops_only_blank_texts_without_valid_labels(spark):
    invalid_labels = [(9004, 0), (9004, 1), (9005, None), (9006, 7), (None, 0), (5, 0)]
    texts = make_edge_case_texts(9)
    labels = create_dataframe(spark, invalid_labels, LABELS_SCHEMA)
    scores = collect_by_id(
        score_quality(make_corpus(spark, texts), labels, CoTrainingConfig(exchanges=1))
    )
    for doc_id, text in texts.items():
        expected = (0.5, True) if (text or "").strip() else (0.0, False)
        assert (scores[doc_id]["quality_score"], scores[doc_id]["keep"]) == expected


def test_logistic_fit_recovers_known_weights():
    rng = np.random.default_rng(9)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < 1 / (1 + np.exp(-(features @ [2, -1] + 0.5)))
    model = fit_logistic(features, labels.astype(float), np.ones(20_000))
    assert [*model.weights, model.intercept] == pytest.approx([2, -1, 0.5], abs=0.1)
