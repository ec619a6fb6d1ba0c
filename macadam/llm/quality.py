"""Text quality classifier trained with positive-unlabelled (PU) learning, which needs no negative labels.

Unlabelled text is a mixture of positives and negatives, so the loss on the negatives can be written as the
loss on the mixture minus the prior-weighted loss on the positives (du Plessis, Niu and Sugiyama, 2014). With
``s`` the mean score of a dataset, and that difference clamped at zero (Kiryo et al., 2017), the
sigmoid-loss risk is::

    prior * (1 - s(positives)) + max(0, s(unlabelled) - prior * s(positives))

The class prior is estimated from the fraction of unlabelled text in the score range that only positives reach
(Garg et al., 2021). Training is full-batch: every step aggregates all rows in Spark, without sampling.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, tanh, when

from macadam.llm.frames import read_summary, store, write_summary
from macadam.scratch import discard

# Each pass evaluates every combination of step size and weight on the negative risk term.
_STEP_SIZES = (0.5, 2, 6)
_NEGATIVE_WEIGHTS = (1, 0.5, 0)
_MIN_IMPROVEMENT = 1e-5
_DAMPING = 1e-7
# Histogram size for prior estimation, and the tolerated probability of selecting a bin due to sampling noise.
_NUM_BINS = 1_000
_SIGNIFICANCE_LEVEL = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Linear model over a ``features`` column, such as the one added by :func:`~.text_features.with_text_features`.

    Attributes:
        weights: One coefficient per feature, followed by the intercept. If empty, the prior is used as the score.
        prior: The fraction of high-quality texts in the unlabelled data.
    """

    weights: tuple[float, ...]
    prior: float

    @classmethod
    def fit(
        cls,
        positives: DataFrame,
        unlabelled: DataFrame,
        prior: float | None = None,
        ridge: float = 1e-4,
        max_passes: int = 20,
    ) -> QualityModel:
        """Fit the model by minimising the non-negative risk, estimating ``prior`` if it is not provided.

        The positives may overlap with the unlabelled data. Rows with null features are ignored, and duplicate
        rows are counted each time. If either dataset is empty, the returned model has no weights.
        """
        if prior is not None and not 0 < prior <= 1:
            raise ValueError("The prior is a share above 0")
        labelled_df = positives.selectExpr("features", "true AS trusted")
        train_df = store(
            labelled_df.unionByName(
                unlabelled.selectExpr("features", "false AS trusted")
            ).dropna()
        )
        num_labels, num_weights = train_df.selectExpr(
            "count(DISTINCT trusted)", "max(size(features)) + 1"
        ).first()
        if num_labels < 2:
            discard(train_df)
            return cls((), prior or 0.5)
        (initial,) = _evaluate_weights(train_df, np.zeros((1, num_weights)))
        # At zero weights the sigmoid derivative is 1/4, so the curvature is a quarter of the features' second moments.
        moments = 4 * initial.unlabelled.curvature
        penalty = np.diag(ridge * (np.diag(moments) - moments[-1] ** 2) + _DAMPING)
        if prior is None:
            density_ratio = np.linalg.solve(
                moments + penalty, 4 * initial.positives.gradient
            )
            prior = _estimate_prior(train_df, density_ratio)
        weights = _minimise_risk(train_df, initial, prior, penalty, max_passes)
        discard(train_df)
        return cls(tuple(weights.tolist()), prior)

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add or replace ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

        Null features, which indicate a null, empty or blank text, score 0. Rows are scored independently, so
        duplicates are preserved and an empty input produces an empty result.
        """
        probability = (
            F.round(_sigmoid_score(self.weights), 9)
            if self.weights
            else lit(self.prior)
        )
        score = when(col("features").isNotNull(), probability).otherwise(0.0)
        return features_df.withColumns(
            {"score": score, "predicted": (score >= 0.5).cast("int")}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as JSON to a new directory."""
        write_summary(spark, vars(self), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by :meth:`save`."""
        summary = read_summary(spark, path)
        return cls(tuple(summary["weights"]), summary["prior"])


class _ScoreStats(NamedTuple):
    """A dataset's mean score and the mean outer product of its features, weighted by the sigmoid derivative."""

    score: float
    curvature: np.ndarray

    @property
    def gradient(self) -> np.ndarray:
        """Gradient of the mean score, which equals the intercept row of the curvature matrix."""
        return self.curvature[-1]


class _EvaluatedWeights(NamedTuple):
    weights: np.ndarray
    positives: _ScoreStats
    unlabelled: _ScoreStats


def non_negative_risk(
    prior: float, positive_score: float, unlabelled_score: float
) -> float:
    """Compute the non-negative PU risk from the mean scores on the positive and unlabelled data."""
    return prior * (1 - positive_score) + max(
        0.0, unlabelled_score - prior * positive_score
    )


def _minimise_risk(
    train_df: DataFrame,
    current: _EvaluatedWeights,
    prior: float,
    penalty: np.ndarray,
    max_passes: int,
) -> np.ndarray:
    """Minimise the regularised risk with preconditioned gradient descent.

    The risk is non-differentiable where its second term reaches zero, so steps for both sides are evaluated.
    """

    def objective(candidate: _EvaluatedWeights) -> float:
        risk = non_negative_risk(
            prior, candidate.positives.score, candidate.unlabelled.score
        )
        return risk + candidate.weights @ penalty @ candidate.weights / 2

    for _ in range(max_passes):
        weights, positives, unlabelled = current
        candidates = []
        for negative_weight in _NEGATIVE_WEIGHTS:
            gradient = (
                negative_weight * unlabelled.gradient
                - (1 + negative_weight) * prior * positives.gradient
                + penalty @ weights
            )
            curvature = (
                unlabelled.curvature
                + (1 + negative_weight) * prior * positives.curvature
                + penalty
            )
            candidates += [
                weights - step_size * np.linalg.solve(curvature, gradient)
                for step_size in _STEP_SIZES
            ]
        best = min(_evaluate_weights(train_df, np.array(candidates)), key=objective)
        if objective(best) > objective(current) - _MIN_IMPROVEMENT:
            break
        current = best
    return current.weights


def _evaluate_weights(
    train_df: DataFrame, candidates: np.ndarray
) -> list[_EvaluatedWeights]:
    """Evaluate multiple weight vectors in one pass. Each task returns a single array of partial sums."""
    num_weights = candidates.shape[1]
    shape = (len(candidates), 2, 2 + num_weights * num_weights)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            features = (
                batch.column("features")
                .flatten()
                .to_numpy()
                .reshape(len(batch), num_weights - 1)
            )
            features = np.column_stack([features, np.ones(len(batch))])
            is_positive = batch.column("trusted").to_numpy(zero_copy_only=False)
            for group_idx, samples in enumerate(
                [features[is_positive], features[~is_positive]]
            ):
                for candidate_idx, scores in enumerate(
                    (1 + np.tanh(candidates @ samples.T / 2)) / 2
                ):
                    curvature = (samples.T * (scores * (1 - scores))) @ samples
                    sums[candidate_idx, group_idx] += np.append(
                        [len(samples), scores.sum()], curvature
                    )
        yield pa.record_batch({"sums": [sums.ravel()]})

    (total,) = (
        train_df.mapInArrow(aggregate_partition, "sums array<double>")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .first()
    )
    sums = total.toArray().reshape(shape)
    return [
        _EvaluatedWeights(
            weights,
            *(
                _ScoreStats(means[1], means[2:].reshape(num_weights, num_weights))
                for means in group_means
            ),
        )
        for weights, group_means in zip(candidates, sums / sums[:, :, :1], strict=True)
    ]


def _estimate_prior(train_df: DataFrame, ranking_weights: np.ndarray) -> float:
    """Estimate the class prior as the ratio of the unlabelled and positive fractions above a score threshold.

    The threshold is chosen to minimise the ratio's upper confidence bound.
    """
    histogram = (
        train_df.groupBy(
            floor(_sigmoid_score(ranking_weights) * _NUM_BINS).alias("bin")
        )
        .agg(count_if("trusted"), count_if(~col("trusted")))
        .collect()
    )
    tail_counts = np.cumsum(np.array(sorted(histogram, reverse=True))[:, 1:], axis=0)
    positive_rates, unlabelled_rates = (
        tail_counts[tail_counts[:, 0] > 0] / tail_counts[-1]
    ).T
    error_bound = np.sqrt(
        math.log(4 / _SIGNIFICANCE_LEVEL) / (2 * tail_counts[-1])
    ).sum()
    best_bin = np.argmin((unlabelled_rates + error_bound) / positive_rates)
    return float(
        np.clip(unlabelled_rates[best_bin] / positive_rates[best_bin], 1 / _NUM_BINS, 1)
    )


def _sigmoid_score(weights) -> Column:
    *coefficients, intercept = map(float, weights)
    margin = sum(
        (col("features")[index] * coef for index, coef in enumerate(coefficients)),
        lit(intercept),
    )
    return (1 + tanh(margin / 2)) / 2
