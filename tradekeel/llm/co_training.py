"""A semi-supervised document quality classifier using co-training (Blum and Mitchell, 1998).

One logistic model uses content features and another uses page metadata. In each round, both score
all unlabelled documents, and each model's most confident predictions become pseudo-labels for the
other. The two are then calibrated and combined using the ground-truth labels.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradekeel.llm import arrays
from tradekeel.llm.corpus import store, text_or_empty
from tradekeel.llm.quality_views import (
    VIEWS,
    featurize_documents,
    featurize_batch,
    metadata_columns,
    unpack_features,
)
from tradekeel.operators.ranking import get_top_n_per_key
from tradekeel.operators.sizing import get_shuffle_partitions

_MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class CoTrainingConfig:
    """Training hyperparameters and the minimum score required to keep a document.

    The models are fitted on at most ``max_labelled`` labelled documents, sampled by hash. Each of
    the ``exchanges`` rounds allows up to ``lessons`` more pseudo-labels per model, in the same
    class proportions as the labels. A pseudo-label needs a calibrated probability of at least
    ``confidence``, and has sample weight ``lesson_weight`` relative to a ground-truth label.
    """

    max_labelled: int = 10_000
    exchanges: int = 3
    lessons: int = 300
    confidence: float = 0.97
    lesson_weight: float = 0.25
    ridge: float = 0.02
    threshold: float = 0.5


class LogisticModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view models and their ensemble. ``taught`` counts pseudo-labels per view."""

    views: dict[str, LogisticModel]
    combined: LogisticModel
    taught: dict[str, int]

    def scores(self, features: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Return each view's probability of good quality, plus the combined ``score``."""
        logits = {
            view: self.views[view].log_odds(unpack_features(features[view]))
            for view in VIEWS
        }
        combined_logits = self.combined.log_odds(np.column_stack(list(logits.values())))
        return {f"{view}_score": _sigmoid(logits[view]) for view in VIEWS} | {
            "score": _sigmoid(combined_logits)
        }


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Train a quality classifier and score each document.

    Returns ``doc_id``, ``content_score``, ``metadata_score``, ``score`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality``. Multiple labels for an id are resolved by majority
    vote; null labels, ties and null ids are ignored. Unless both classes have labels, the scores
    are null and all documents are kept. Null text is treated as empty, a null source or language
    is its own category, and a null ``n_chars`` is computed from the text. Empty input produces
    empty output.
    """
    examples = with_labels(featurize_documents(documents), labels)
    model = train(examples, config)
    score_cols = [*(f"{view}_score" for view in VIEWS), "score"]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            null_scores = dict.fromkeys(score_cols, pa.nulls(len(batch), pa.float64()))
            scores = model.scores(batch) if model else null_scores
            yield pa.record_batch({"doc_id": batch["doc_id"]} | scores)

    schema = ", ".join(["doc_id bigint", *(f"{name} double" for name in score_cols)])
    should_keep = F.coalesce(F.col("score") >= config.threshold, F.lit(True))
    return examples.mapInArrow(score_batches, schema).withColumn("kept", should_keep)


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return the documents that ``score_quality`` marks as ``kept``, unchanged.

    Features are recomputed in the filter, which avoids shuffling the text to join it with scores.
    """
    model = train(with_labels(featurize_documents(documents), labels), config)
    return (
        documents.filter(quality_score(model) >= config.threshold)
        if model
        else documents
    )


def quality_score(model: QualityModel) -> Column:
    """Return each document's probability of good quality, for batch or streaming DataFrames."""

    @F.arrow_udf("double")
    def score_pages(pages: pa.Array) -> pa.Array:
        chunks = arrays.chunks([pa.RecordBatch.from_struct_array(pages)])
        feature_batches = (pa.record_batch(featurize_batch(chunk)) for chunk in chunks)
        return pa.array(
            np.concatenate([model.scores(batch)["score"] for batch in feature_batches])
        )

    return score_pages(F.struct(text_or_empty().alias("text"), *metadata_columns()))


def train(
    examples: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel | None:
    """Co-train on feature rows with a nullable ``label``. Return None if a class has no labels."""
    labelled = _sample_by_hash(
        examples.filter("label IS NOT NULL"), config.max_labelled
    )
    if len(labelled["label"].unique()) < 2:
        return None
    positive_rate = pc.mean(labelled["label"]).as_py()
    model = _fit_views(labelled, dict.fromkeys(VIEWS, labelled.slice(0, 0)), config)
    for round_num in range(1, config.exchanges + 1):
        target_count = round_num * min(config.lessons, len(labelled))
        quotas = [
            max(round(target_count * rate), 1)
            for rate in (1 - positive_rate, positive_rate)
        ]
        pseudo_labels = _select_pseudo_labels(
            examples.filter("label IS NULL"), model, quotas, config.confidence
        )
        model = _fit_views(labelled, pseudo_labels, config)
    return model


def with_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    votes = labels.groupBy("doc_id").agg(F.expr("avg(int(quality > 0)) AS vote"))
    majority_labels = votes.filter("vote != 0.5").selectExpr(
        "doc_id", "int(vote > 0.5) AS label"
    )
    return store(features.join(store(majority_labels), "doc_id", "left"))


def _sample_by_hash(labelled: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` distinct rows with the lowest hashes."""
    distinct = labelled.select("row_key", "label", *VIEWS).distinct()
    # Pre-filter by hash so that each partition does not contribute a full ``limit`` rows.
    approx_count = labelled.agg(F.approx_count_distinct("row_key")).first()[0]
    fraction = min(1.5 * limit / max(approx_count, 1), 1.0)
    sample_key = F.pmod(F.xxhash64("row_key"), 2**40) / 2**40
    sampled = (
        distinct.filter(sample_key < fraction)
        .orderBy(sample_key, "row_key", "metadata")
        .limit(limit)
    )
    return sampled.select("label", *VIEWS).toArrow()


def _select_pseudo_labels(
    unlabelled: DataFrame, model: QualityModel, quotas: list[int], min_confidence: float
) -> dict[str, pa.Table]:
    """For each view, select the other view's most confident predictions in each class."""

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for teacher, view_model in model.views.items():
                logits = view_model.log_odds(unpack_features(batch[teacher])).round(9)
                for label, margins in enumerate((-logits, logits)):
                    confident_indices = np.flatnonzero(
                        _sigmoid(margins) >= min_confidence
                    )
                    predictions = {
                        "teacher": pa.repeat(teacher, len(confident_indices)),
                        "label": np.full(len(confident_indices), label, np.int32),
                        "margin": margins[confident_indices],
                    }
                    columns = {
                        name: batch[name].take(confident_indices)
                        for name in ("row_key", *VIEWS)
                    }
                    order = [("margin", "descending"), ("row_key", "ascending")]
                    yield pa.record_batch(predictions | columns).sort_by(order).slice(
                        0, quotas[label]
                    )

    candidates = unlabelled.mapInArrow(
        select_candidates,
        "teacher string, label int, margin double, row_key binary, content binary, metadata binary",
    )
    # Take the top N per salted key first, so that no task ranks every partition's candidates.
    salt = F.pmod(F.hash("row_key"), math.isqrt(get_shuffle_partitions(candidates)))
    key_cols = ["teacher", "label"]
    order = [F.desc("margin"), "row_key"]
    max_quota = max(quotas)
    top_per_salt = get_top_n_per_key(
        candidates.withColumn("heat", salt), [*key_cols, "heat"], order, max_quota
    )
    pseudo_labels = (
        get_top_n_per_key(
            top_per_salt.drop("heat", "place"), key_cols, order, max_quota
        )
        .filter(F.col("place") <= F.lit(quotas)[F.col("label")])
        .toArrow()
    )
    return {view: pseudo_labels.filter(pc.field("teacher") != view) for view in VIEWS}


def _fit_views(
    labelled: pa.Table, pseudo_labels: dict[str, pa.Table], config: CoTrainingConfig
) -> QualityModel:
    """Fit a model per view, then calibrate and combine them on leave-one-out predictions."""
    true_labels = labelled["label"].to_numpy()
    # Platt's smoothed targets prevent overconfidence when a view separates the classes perfectly.
    targets = np.where(
        true_labels,
        (true_labels.sum() + 1) / (true_labels.sum() + 2),
        1 / ((1 - true_labels).sum() + 2),
    )
    view_models, calibrated_logits = {}, []
    for view in VIEWS:
        vectors = pa.concat_arrays(
            [*labelled[view].chunks, *pseudo_labels[view][view].chunks]
        )
        labels = np.concatenate((true_labels, pseudo_labels[view]["label"].to_numpy()))
        sample_weights = np.where(
            np.arange(len(labels)) < len(true_labels), 1, config.lesson_weight
        )
        base_model, loo_logits = fit_logistic(
            unpack_features(vectors), labels, sample_weights, config.ridge
        )
        loo_logits = loo_logits[: len(true_labels), None]
        calibrator, _ = fit_logistic(loo_logits, targets, 1, config.ridge)
        slope = calibrator.weights[0]
        view_models[view] = LogisticModel(
            slope * base_model.weights, slope * base_model.bias + calibrator.bias
        )
        calibrated_logits.append(calibrator.log_odds(loo_logits))
    combined, _ = fit_logistic(
        np.column_stack(calibrated_logits), targets, 1, config.ridge
    )
    return QualityModel(
        view_models, combined, {view: len(pseudo_labels[view]) for view in VIEWS}
    )


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray | float,
    ridge: float,
) -> tuple[LogisticModel, np.ndarray]:
    """Fit ridge logistic regression by Newton's method; return the model and leave-one-out logits.

    The logits are approximated with one Newton step per row (Rahnama Rad and Maleki, 2020),
    without refitting.
    """
    design = np.column_stack((features, np.ones(len(features))))
    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = _sigmoid(design @ coefficients)
        errors = sample_weights * (probs - targets)
        curvatures = sample_weights * probs * (1 - probs)
        scaled = design * np.sqrt(curvatures)[:, None]
        inv_hessian = np.linalg.inv(
            scaled.T @ scaled + ridge * np.eye(len(coefficients))
        )
        step = inv_hessian @ (design.T @ errors + ridge * coefficients)
        coefficients -= step
        if np.abs(step).max() < 1e-4:
            break
    leverages = np.einsum("ij,ij->i", design @ inv_hessian, design)
    loo_logits = design @ coefficients + errors * leverages / (
        1 - curvatures * leverages
    )
    return LogisticModel(coefficients[:-1], coefficients[-1]), loo_logits


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
