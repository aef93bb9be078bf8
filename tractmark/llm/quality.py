"""A quality classifier that learns from few labels by co-training (Blum and Mitchell, 1998).

One logistic regression uses a document's content and another its page metadata. In each round, both
score every unlabelled document, and each is refitted on the labels plus the other's confident
pseudo-labels. Spark aggregates those into fixed-size sufficient statistics, so no sampling is needed.
Each view's model is the mean of four cross-validation fits. Their out-of-fold margins are used to
calibrate the two views and to weight them in the combined score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tractmark.functions.basics import aliased_columns, with_columns
from tractmark.llm.quality_features import (
    VIEW_DIMENSIONS,
    extract_features,
    feature_matrix,
)
from tractmark.llm.tables import (
    DOCUMENT_KEY_TYPE,
    Workspace,
    left_join_prefiltered,
    bounded_sample,
    packed,
    unpacked,
)
from tractmark.operators.joins import skew_join

ArraysByView = dict[str, np.ndarray]

_N_FOLDS = 4
_L2_PENALTY = 0.01
# Strength of the prior pulling calibration slopes towards 1, so that a few labels cannot invert a view.
_SLOPE_PRIOR = 16.0
_MAX_NEWTON_STEPS = 50
# The maximum curvature of the logistic loss, so that a pseudo-label has no more influence than a true label.
_HINGE_WEIGHT = 0.25


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    At most ``max_labelled / 2`` documents are sampled per class and weighted to represent the whole class.
    A view pseudo-labels a document when it gives either class a probability of at least ``confidence``,
    unless the other view is more confident of the opposite class. The total weight of the pseudo-labels
    is capped at ``pseudo_weight`` times that of the labelled documents.
    """

    exchanges: int = 3
    confidence: float = 0.95
    pseudo_weight: float = 0.5
    max_labelled: int = 20_000


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Score every row with a model trained on ``labels``, which maps some ``doc_id`` values to a ``quality`` of 0 or 1.

    Returns ``doc_id``, the calibrated ``content_score`` and ``metadata_score``, their combination
    ``quality_score``, and ``kept``: whether the combined score reaches ``threshold``.

    Texts are never truncated. A text that is null or has no words scores 0 and is excluded from training.
    Null metadata is treated as a distinct value. Null or conflicting labels are ignored. If no labels
    remain, every text scores 0.5. If only one class remains, ``ValueError`` is raised, since every text would
    pass or fail regardless of content. Rows with a null id are scored as unlabelled, and duplicate rows
    get the same scores. Other columns are ignored, and empty input gives empty output.
    """
    with Workspace(documents.sparkSession) as workspace:
        scores = _scores(documents, labels, settings, workspace)
        scores = with_columns(scores, kept=f"quality_score >= {threshold!r}D")
        return workspace.keep(scores.select("doc.doc_id", *scores.drop("doc").columns))


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return the rows that :func:`score_quality` keeps, with all their columns."""
    with Workspace(documents.sparkSession) as workspace:
        low_quality = _scores(documents, labels, settings, workspace).filter(
            f"quality_score < {threshold!r}D"
        )
        rejected = workspace.keep(
            low_quality.selectExpr("doc", "true AS rejected").distinct()
        )
    return unpacked(
        left_join_prefiltered(packed(documents), rejected, "doc").filter(
            "rejected IS NULL"
        )
    )


def view_accuracies(
    documents: DataFrame,
    labels: DataFrame,
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> list[dict[str, float]]:
    """Return each view's out-of-fold accuracy before co-training and after each round."""
    with Workspace(documents.sparkSession) as workspace:
        return [
            model.accuracies
            for model in _co_train(
                _build_labelled_features(documents, labels, workspace), settings
            )
        ]


class _TrainingSet(NamedTuple):
    """Features by view, labels, sample weights (``shares``) and fold assignments of the labelled documents."""

    features: ArraysByView
    labels: np.ndarray
    shares: np.ndarray
    folds: np.ndarray


class _CoTrainingModel:
    """Per-fold weights for each view, with calibrations and a combiner fitted on out-of-fold margins."""

    def __init__(self, weights_by_fold: ArraysByView, training_set: _TrainingSet):
        self.by_fold = weights_by_fold
        features, labels, sample_weights, folds = training_set
        margins = {
            view: (features[view] @ weights_by_fold[view].T)[
                np.arange(len(folds)), folds
            ]
            for view in VIEW_DIMENSIONS
        }
        # Label smoothing keeps the slope finite if a view separates the classes perfectly (Platt, 1999).
        targets = (labels * sample_weights.sum() + 1) / (sample_weights.sum() + 2)

        def fit_calibration(*columns: np.ndarray) -> np.ndarray:
            prior = np.append(np.full(len(columns), _SLOPE_PRIOR), 0)
            return _fit_logistic_regression(
                _with_intercept(*columns),
                targets,
                sample_weights,
                np.diag(prior),
                prior,
            )

        self._calibrations = {
            view: fit_calibration(margins[view]) for view in VIEW_DIMENSIONS
        }
        logits = self.log_odds(margins)
        self._combination = fit_calibration(*logits.values())
        self.accuracies = {
            view: float(
                sample_weights
                @ ((logits[view] >= 0) == labels)
                / max(sample_weights.sum(), 1)
            )
            for view in VIEW_DIMENSIONS
        }

    def margins(self, rows: pa.RecordBatch | pa.Table) -> ArraysByView:
        return {
            view: feature_matrix(rows, view) @ self.by_fold[view].mean(axis=0)
            for view in VIEW_DIMENSIONS
        }

    def log_odds(self, margins: ArraysByView) -> ArraysByView:
        return {
            view: _with_intercept(margins[view]) @ self._calibrations[view]
            for view in VIEW_DIMENSIONS
        }

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = self.log_odds(self.margins(batch))
            logits["quality"] = _with_intercept(*logits.values()) @ self._combination
            has_words = batch["has_words"].to_numpy(zero_copy_only=False)
            scores = {
                f"{name}_score": _sigmoid(values) * has_words
                for name, values in logits.items()
            }
            yield pa.record_batch({"doc": batch["doc"], **scores})

    def teach(
        self, confidence: float, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Sum each view's squared hinge loss on the other's pseudo-labels, as a quadratic in its weights."""
        logit_threshold = np.log(confidence / (1 - confidence))
        sums = {}
        for batch in batches:
            margins = self.margins(batch)
            logits = self.log_odds(margins)
            for student_view, teacher_logits in zip(
                VIEW_DIMENSIONS, reversed(logits.values())
            ):
                pseudo_labels = np.sign(teacher_logits)
                is_confident = abs(teacher_logits) >= np.maximum(
                    logit_threshold, -pseudo_labels * logits[student_view]
                )
                # Calibration shrinks an overconfident view's margins, so it needs a larger target margin.
                slope, intercept = self._calibrations[student_view]
                target_margins = (
                    pseudo_labels * logit_threshold - intercept
                ) / slope.clip(0.5, 1)
                violates_margin = is_confident & (
                    pseudo_labels * margins[student_view]
                    < pseudo_labels * target_margins
                )
                features = feature_matrix(batch, student_view)[violates_margin]
                terms = [
                    [is_confident.sum()],
                    target_margins[violates_margin] @ features,
                    np.triu(features.T @ features).ravel(),
                ]
                sums[student_view] = sums.get(student_view, 0) + np.concatenate(terms)
        for view, values in sums.items():
            nonzero_indexes = np.flatnonzero(values)
            yield pa.record_batch(
                {
                    "view": np.full(len(nonzero_indexes), view),
                    "cell": nonzero_indexes,
                    "value": values[nonzero_indexes],
                }
            )


def _scores(
    documents: DataFrame,
    labels: DataFrame,
    settings: CoTrainingConfig,
    workspace: Workspace,
) -> DataFrame:
    features_df = _build_labelled_features(documents, labels, workspace)
    *_, model = _co_train(features_df, settings)
    schema = ", ".join(
        [
            f"doc {DOCUMENT_KEY_TYPE}",
            *(f"{name}_score double" for name in (*VIEW_DIMENSIONS, "quality")),
        ]
    )
    return features_df.mapInArrow(model.score, schema)


def _build_labelled_features(
    documents: DataFrame, labels: DataFrame, workspace: Workspace
) -> DataFrame:
    """Extract each document's features for both views and left join its ``label``."""
    valid_labels = labels.selectExpr("doc_id", "int(quality) AS quality").filter(
        "quality IN (0, 1)"
    )
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(*aliased_columns(label="avg(quality)"))
        .filter("label IN (0, 1)")
    )
    features_df = workspace.stage(
        with_columns(extract_features(documents, workspace), doc_id="doc.doc_id")
    )
    return workspace.stage(
        skew_join(features_df, valid_labels, "doc_id", "doc", "left").drop("doc_id")
    )


def _co_train(
    features_df: DataFrame, settings: CoTrainingConfig
) -> Iterator[_CoTrainingModel]:
    """Yield the initial supervised model, then the model after each co-training round."""
    non_empty = features_df.filter("has_words")
    training_set = _sample_training_set(non_empty, settings.max_labelled)
    unlabelled = non_empty.filter("label IS NULL").select(*VIEW_DIMENSIONS)

    def fit_folds(
        view: str, initial_weights: np.ndarray, *pseudo_label_terms: np.ndarray
    ) -> np.ndarray:
        features, labels, sample_weights, folds = training_set
        fold_weights = (
            _fit_logistic_regression(
                features[view],
                labels,
                sample_weights * (folds != fold),
                *pseudo_label_terms,
                start=start,
            )
            for fold, start in enumerate(initial_weights)
        )
        return np.array(list(fold_weights))

    model = _CoTrainingModel(
        {
            view: fit_folds(view, np.zeros((_N_FOLDS, VIEW_DIMENSIONS[view] + 1)))
            for view in VIEW_DIMENSIONS
        },
        training_set,
    )
    yield model
    for _ in range(settings.exchanges):
        weights_by_fold = {}
        for view, (count, quadratic_term, linear_term) in _exchange_pseudo_labels(
            unlabelled, model, settings.confidence
        ).items():
            loss_weight = _HINGE_WEIGHT * min(
                1, settings.pseudo_weight * training_set.shares.sum() / max(count, 1)
            )
            weights_by_fold[view] = fit_folds(
                view,
                model.by_fold[view],
                loss_weight * quadratic_term,
                loss_weight * linear_term,
            )
        model = _CoTrainingModel(weights_by_fold, training_set)
        yield model


def _sample_training_set(features_df: DataFrame, max_labelled: int) -> _TrainingSet:
    """Take a bounded sample of each class and assign it to folds round-robin."""
    class_counts = dict(
        features_df.filter("label IS NOT NULL").groupBy("label").count().collect()
    )
    if len(class_counts) == 1:
        raise ValueError(
            f"every labelled document has the quality {int(*class_counts)}; both 0 and 1 are needed"
        )
    max_per_class = max(max_labelled // 2, 1)
    samples = [
        bounded_sample(features_df.filter(f"label = {label}"), "doc", max_per_class)
        for label in (0, 1)
    ]
    rows = pa.concat_tables(samples)
    sizes = list(map(len, samples))
    class_weights = np.array(
        [class_counts.get(label, 1) / max(size, 1) for label, size in enumerate(sizes)]
    )
    return _TrainingSet(
        features={view: feature_matrix(rows, view) for view in VIEW_DIMENSIONS},
        labels=np.repeat([0.0, 1.0], sizes),
        shares=np.repeat(class_weights / class_weights.min(), sizes),
        folds=np.concatenate([np.arange(size) % _N_FOLDS for size in sizes]),
    )


def _exchange_pseudo_labels(
    unlabelled: DataFrame, model: _CoTrainingModel, confidence: float
) -> dict[str, tuple]:
    """Return, per view, the count of pseudo-labels from the other view and the quadratic and linear terms of their loss."""
    partial_sums = unlabelled.mapInArrow(
        partial(model.teach, confidence), "view string, cell long, value double"
    )
    totals = (
        partial_sums.groupBy("view", "cell")
        .agg(*aliased_columns(value="sum(value)"))
        .toArrow()
    )
    stats_by_view = {}
    for view in VIEW_DIMENSIONS:
        view_totals = totals.filter(totals["view"].to_numpy() == view)
        size = VIEW_DIMENSIONS[view] + 1
        sums = np.zeros(1 + size + size * size)
        sums[view_totals["cell"].to_numpy()] = view_totals["value"].to_numpy()
        upper_triangle = sums[1 + size :].reshape(size, size)
        stats_by_view[view] = (
            sums[0],
            upper_triangle + np.triu(upper_triangle, 1).T,
            sums[1 : 1 + size],
        )
    return stats_by_view


def _fit_logistic_regression(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    quadratic_term: np.ndarray | float = 0.0,
    linear_term: np.ndarray | float = 0.0,
    start: np.ndarray | None = None,
) -> np.ndarray:
    """Minimise the weighted, L2-regularised logistic loss plus a quadratic, using Newton's method with step halving."""
    quadratic_term = quadratic_term + _L2_PENALTY * np.eye(features.shape[1])

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return sample_weights @ (
            np.logaddexp(0, logits) - targets * logits
        ) + weights @ (quadratic_term @ weights / 2 - linear_term)

    weights = np.zeros(features.shape[1]) if start is None else start
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = _sigmoid(features @ weights)
        gradient = (
            sample_weights * (probabilities - targets) @ features
            + quadratic_term @ weights
            - linear_term
        )
        scaled_features = (
            features
            * np.sqrt(sample_weights * probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(
            scaled_features.T @ scaled_features + quadratic_term, gradient
        )
        if step @ gradient < 1e-6:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def _with_intercept(*columns: np.ndarray) -> np.ndarray:
    return np.column_stack([*columns, np.ones(len(columns[0]))])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
