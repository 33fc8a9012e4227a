"""Score document quality by co-training a content classifier and a metadata classifier.

Both are first trained on the labelled documents. In each round, each classifier scores all
unlabelled documents and passes a sample of its confident predictions to the other as pseudo-labels.
Each is calibrated by cross-validation on the true labels, so an uninformative view has low
confidence and contributes little. Well-written text can still be abusive, so quality and toxicity
are modelled separately.

See Blum and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training" (1998).
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import METADATA_TYPES, prepare_documents, select_and_cast
from starloom.llm.cue_words import CueWeights, learn_cues
from starloom.llm.quality_views import (
    VIEWS,
    extract_document_features,
    build_feature_matrix,
)
from starloom.llm.tasks import Batches, map_batches
from starloom.storage.scratch import materialize

_TARGETS = ("good", "harmless")
_NUM_FOLDS = 3
_NEWTON_STEPS = 50
_ROWS_PER_BATCH = 2048
_INTERCEPT_SCALE = 10.0


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. Sampling applies only to training; every document is scored.

    Each classifier is fitted on at most ``max_labelled`` labelled documents and
    ``max_pseudo_labels`` pseudo-labels from the other view. A pseudo-label must reach
    ``confidence`` under both the observed and a balanced class prior. Both samples are selected by
    a hash of ``doc_id``. The total weight of the pseudo-labels never exceeds that of the true
    labels. The content view uses at most ``max_cue_words`` toxicity cue words, also learned from
    up to ``max_labelled`` documents.
    """

    exchanges: int = 3
    confidence: float = 0.97
    max_labelled: int = 20_000
    max_pseudo_labels: int = 5_000
    max_cue_words: int = 2_000


class LinearClassifier(NamedTuple):
    """A linear model of the log-odds of a binary target."""

    weights: np.ndarray
    intercept: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return (features * self.weights).sum(axis=1) + self.intercept


class ViewEnsemble(NamedTuple):
    """The per-view classifiers for one target, with its prior log-odds in the labelled data."""

    models: Mapping[str, LinearClassifier]
    prior: float


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    threshold: float = 0.5,
) -> DataFrame:
    """Return each document's ``quality_score``, ``toxicity_score`` and ``keep`` flag.

    ``content_score`` and ``metadata_score`` are the single-view quality scores. The metadata view
    uses ``source``, ``lang`` and ``n_chars``, treating null as its own category. ``labels`` maps
    ``doc_id`` to a ``quality`` of 1 (good) or 0, with an optional ``toxic`` column of 1 or 0.
    Other values, conflicting labels and labels with no matching document are ignored.

    The scores are probabilities, and the views are combined as independent evidence. A document is
    kept if its probabilities of being good and of being harmless both reach ``threshold``. With no
    labels, all scores are 0.5, so by default only blank documents are rejected.

    Null, empty or blank text has quality 0. See ``llm.corpus`` for the handling of ids, duplicates,
    extra columns, long texts and empty tables.
    """
    prepared_df = prepare_documents(docs, **METADATA_TYPES)
    clean_labels_df = materialize(
        _clean_labels(labels).join(prepared_df, "doc_id", "left_semi")
    )
    cues = _learn_cues_from_sample(prepared_df, clean_labels_df, config)
    features_df = materialize(
        extract_document_features(prepared_df, cues).join(
            clean_labels_df, "doc_id", "left"
        )
    )
    ensembles = {target: _co_train(features_df, target, config) for target in _TARGETS}

    def predict_probability(target: str) -> Column:
        return _sigmoid(
            sum(_log_odds_column(target, view) for view in VIEWS)
            - ensembles[target].prior
        )

    quality = F.when(F.col("blank"), 0.0).otherwise(predict_probability("good"))
    return _with_log_odds(features_df, ensembles, "doc_id", "blank").select(
        "doc_id",
        *[
            _sigmoid(_log_odds_column("good", view)).alias(f"{view}_score")
            for view in VIEWS
        ],
        quality.alias("quality_score"),
        (1 - predict_probability("harmless")).alias("toxicity_score"),
        (F.least(quality, predict_probability("harmless")) >= threshold).alias("keep"),
    )


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    offset: np.ndarray | float = 0,
) -> LinearClassifier:
    """Fit logistic regression with a unit L2 penalty, using Newton's method with step halving."""
    inputs = np.column_stack([features, np.full(len(features), _INTERCEPT_SCALE)])

    def loss(weights: np.ndarray) -> float:
        log_odds = inputs @ weights + offset
        return (
            sample_weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + weights @ weights / 2
        )

    weights = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh((inputs @ weights + offset) / 2)) / 2
        gradient = inputs.T @ (sample_weights * (probs - labels)) + weights
        step = np.linalg.solve(
            _compute_hessian(inputs, sample_weights * probs * (1 - probs)), gradient
        )
        if gradient @ step < 1e-6:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return LinearClassifier(weights[:-1], weights[-1] * _INTERCEPT_SCALE)


def _compute_hessian(inputs: np.ndarray, variances: np.ndarray) -> np.ndarray:
    """Compute the Hessian of the penalized loss in blocks, to avoid copying the full input."""
    hessian = np.eye(inputs.shape[1])
    for start in range(0, len(inputs), _ROWS_PER_BATCH):
        block = slice(start, start + _ROWS_PER_BATCH)
        scaled = inputs[block] * np.sqrt(variances[block, None])
        hessian += scaled.T @ scaled
    return hessian


def _clean_labels(labels: DataFrame) -> DataFrame:
    """Return one row per labelled ``doc_id``, with 1, 0 or null for each target."""
    if "toxic" not in labels.columns:
        labels = labels.select("*", F.lit(None).alias("toxic"))
    typed_df = select_and_cast(
        labels, {"doc_id": "long", "quality": "double", "toxic": "double"}
    )

    def get_unanimous_label(label: Column) -> Column:
        mean = F.avg(F.when(label.isin(0, 1), label))
        return F.when(mean.isin(0, 1), mean)

    return typed_df.groupBy("doc_id").agg(
        get_unanimous_label(F.col("quality")).alias("good"),
        get_unanimous_label(1 - F.col("toxic")).alias("harmless"),
    )


def _learn_cues_from_sample(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> CueWeights:
    """Learn cues from up to ``max_labelled`` documents, broadcasting ids to avoid shuffling text."""
    toxicity_df = labels.selectExpr("doc_id", "harmless = 0 AS toxic").dropna()
    if not (row_count := toxicity_df.count()):
        return {}
    sample_df = _sample(toxicity_df, row_count, config.max_labelled, seed=0)
    return learn_cues(docs.join(F.broadcast(sample_df), "doc_id"), config.max_cue_words)


def _co_train(
    features_df: DataFrame, target: str, config: CoTrainingConfig
) -> ViewEnsemble:
    examples_df = features_df.where("NOT blank").select(
        "doc_id", *VIEWS, F.col(target).alias("label")
    )
    labelled_df = examples_df.where("label IS NOT NULL")
    unlabelled_df = examples_df.where("label IS NULL")
    labelled = _collect_sample(
        labelled_df, labelled_df.count(), config.max_labelled, seed=0
    )
    num_positive = labelled["label"].to_numpy().sum()
    prior = float(np.log((num_positive + 1) / (len(labelled) - num_positive + 1)))

    models = {
        view: _train_view_classifier(view, labelled, labelled.slice(0, 0), prior)
        for view in VIEWS
    }
    for iteration in range(config.exchanges if len(labelled) else 0):
        pseudo_labelled = _generate_pseudo_labels(
            unlabelled_df, target, ViewEnsemble(models, prior), config, iteration + 1
        )
        for view, teacher_view in zip(VIEWS, reversed(VIEWS)):
            if len(pseudo_labelled[teacher_view]):
                models[view] = _train_view_classifier(
                    view, labelled, pseudo_labelled[teacher_view], prior
                )
    return ViewEnsemble(models, prior)


def _sample(df: DataFrame, row_count: int, max_rows: int, seed: int) -> DataFrame:
    """Sample uniformly, independent of partitioning. Each task filters its rows before the sort."""
    sample_key = F.xxhash64("doc_id", F.lit(seed)) / 2.0**64 + 0.5
    sample_df = df.where(sample_key <= max_rows / max(row_count, 1)).orderBy(
        sample_key, "doc_id"
    )
    return sample_df.limit(min(max_rows, row_count))


def _collect_sample(
    df: DataFrame, row_count: int, max_rows: int, seed: int
) -> pa.Table:
    return _sample(df, row_count, max_rows, seed).select(*VIEWS, "label").toArrow()


def _train_view_classifier(
    view: str, labelled: pa.Table, pseudo_labelled: pa.Table, prior: float
) -> LinearClassifier:
    """Fit one model per fold, then calibrate their average on the out-of-fold predictions."""
    tables = labelled.sort_by("label"), pseudo_labelled
    features = np.vstack([build_feature_matrix(table, view) for table in tables])
    labels = np.concatenate([table["label"].to_numpy() for table in tables])
    is_labelled = np.arange(len(labels)) < len(labelled)
    sample_weights = np.where(
        is_labelled, 1, min(1, len(labelled) / max(len(pseudo_labelled), 1))
    )

    fold_models, log_odds = [], np.zeros(len(labels))
    for fold in range(_NUM_FOLDS):
        held_out = is_labelled & (np.arange(len(labels)) % _NUM_FOLDS == fold)
        fold_models.append(
            fit_logistic(
                features[~held_out], labels[~held_out], sample_weights[~held_out], prior
            )
        )
        log_odds[held_out] = fold_models[-1].log_odds(features[held_out])
    (scale,), bias = fit_logistic(
        log_odds[is_labelled, None],
        labels[is_labelled],
        sample_weights[is_labelled],
        prior,
    )
    if scale <= 0:
        return LinearClassifier(np.zeros(features.shape[1]), prior)
    weights, intercept = (np.mean(values, axis=0) for values in zip(*fold_models))
    return LinearClassifier(scale * weights, scale * intercept + bias + prior)


def _generate_pseudo_labels(
    unlabelled_df: DataFrame,
    target: str,
    ensemble: ViewEnsemble,
    config: CoTrainingConfig,
    seed: int,
) -> dict[str, pa.Table]:
    """Sample each view's high-confidence documents and label them with its predictions."""
    scored_df = _with_log_odds(unlabelled_df, {target: ensemble}, "doc_id", *VIEWS)
    margin = math.log(config.confidence / (1 - config.confidence))
    uncertain_range = min(ensemble.prior, 0) - margin, max(ensemble.prior, 0) + margin
    is_confident = {
        view: ~_log_odds_column(target, view).between(*uncertain_range)
        for view in VIEWS
    }
    counts = scored_df.agg(
        *[F.count_if(is_confident[view]).alias(view) for view in VIEWS]
    ).first()
    pseudo_labelled = {}
    for view in VIEWS:
        prediction = (_log_odds_column(target, view) > 0).cast("double")
        confident_df = scored_df.where(is_confident[view]).withColumn(
            "label", prediction
        )
        pseudo_labelled[view] = _collect_sample(
            confident_df, counts[view], config.max_pseudo_labels, seed
        )
    return pseudo_labelled


def _with_log_odds(
    features_df: DataFrame, ensembles: Mapping[str, ViewEnsemble], *kept: str
) -> DataFrame:
    """Return the ``kept`` columns plus a log-odds column for each target and view."""
    log_odds_fields = [
        f"{target}_by_{view} double" for target in ensembles for view in VIEWS
    ]
    schema = ", ".join([features_df.select(*kept).schema.toDDL(), *log_odds_fields])
    return map_batches(
        features_df, partial(_score_batches, list(ensembles.values()), kept), schema
    )


def _score_batches(
    ensembles: list[ViewEnsemble], kept: Sequence[str], batches: Batches
) -> Iterator[tuple]:
    for batch in batches:
        features = {view: build_feature_matrix(batch, view) for view in VIEWS}
        log_odds = [
            ensemble.models[view].log_odds(features[view])
            for ensemble in ensembles
            for view in VIEWS
        ]
        yield *batch.select(kept).columns, *log_odds


def _log_odds_column(target: str, view: str) -> Column:
    return F.col(f"{target}_by_{view}")


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
