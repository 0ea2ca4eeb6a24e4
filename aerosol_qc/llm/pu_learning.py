"""Positive-unlabelled (PU) learning of a linear classifier using the non-negative risk of Kiryo et al. (2017).

Unlabelled data contains both classes, so an unbiased estimate of the loss on negatives is the loss on unlabelled rows
minus the class prior times the loss on positives, with both treated as negative. An estimate below zero indicates
overfitting and is clipped to zero. With logistic loss, the risk is then the maximum of two convex functions, which is
minimised by Newton's method. Every step aggregates over the full dataset.

Each example has `features` (float16 bytes) and a `fold` (0 or 1 for a trusted positive, otherwise -1). The unlabelled
sample consists of all rows, including the trusted positives.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerosol_qc.llm.ragged import arrow_to_bytes

UNLABELLED = -1
RANKING_RIDGE = 0.01
SCORE_BINS = np.linspace(-6, 6, 601)
CONFIDENCE = 0.9
TOLERANCE = 1e-5
MAX_STEPS = 200


class Quadratic(NamedTuple):
    """A second-order Taylor approximation of a function around a point."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    def after(self, step: np.ndarray) -> float:
        return self.value + self.gradient @ step + step @ self.hessian @ step / 2


def _combine_quadratics(*terms: tuple[float, Quadratic]) -> Quadratic:
    return Quadratic(
        *(sum(coefficient * term[i] for coefficient, term in terms) for i in range(3))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def _sum_over_batches(
    examples: DataFrame, statistic: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the flattened sum of `statistic(features, folds)` over all batches, or an empty array for empty input."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            statistic(
                with_intercept(
                    arrow_to_bytes(features)[0].view(np.float16).reshape(len(folds), -1)
                ),
                folds.to_numpy(),
            )
            for features, folds in (batch.columns for batch in batches)
        )
        if np.ndim(total):
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel().astype(float)}
            )

    partial_sums = examples.select("features", "fold").mapInArrow(
        sum_partition, "cell long, value double"
    )
    return (
        partial_sums.groupBy("cell")
        .sum("value")
        .toArrow()
        .sort_by("cell")[1]
        .to_numpy()
    )


def estimate_prior(examples: DataFrame, dim: int) -> float:
    """Estimate the fraction of positives in the unlabelled data using best-bin estimation (Garg et al., 2021).

    A linear ranker is fitted on one fold of positives against the unlabelled data. Above a high enough threshold nearly
    all rows are positive, so the unlabelled tail fraction divided by that of the held-out fold estimates the prior.
    """

    def compute_moments(features: np.ndarray, folds: np.ndarray) -> np.ndarray:
        return np.column_stack([features, folds == 0, folds == 1]).T @ features

    *gram_rows, train_sums, held_out_sums = _sum_over_batches(
        examples, compute_moments
    ).reshape(dim + 2, dim)
    if not train_sums[0] or not held_out_sums[0]:
        return 1.0
    moments = np.array(gram_rows) / gram_rows[0][0]
    covariance = moments - np.outer(moments[0], moments[0])
    direction = np.linalg.solve(
        covariance + RANKING_RIDGE * np.eye(dim),
        train_sums / train_sums[0] - moments[0],
    )
    bin_edges = moments[0] @ direction + SCORE_BINS * np.sqrt(
        abs(direction @ covariance @ direction)
    )

    def compute_histograms(features: np.ndarray, folds: np.ndarray) -> np.ndarray:
        bins = np.searchsorted(bin_edges, features @ direction)
        return np.array(
            [
                np.bincount(subset, minlength=len(bin_edges) + 1)
                for subset in (bins, bins[folds == 1])
            ]
        )

    tail_counts = (
        _sum_over_batches(examples, compute_histograms)
        .reshape(2, -1)[:, ::-1]
        .cumsum(axis=1)
    )
    unlabelled_tail, positive_tail = (tail_counts / tail_counts[:, -1:])[
        :, tail_counts[1] > 0
    ]
    error_bound = np.sqrt(np.log(4 / (1 - CONFIDENCE)) / (2 * tail_counts[:, -1])).sum()
    best_bin = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return min(float(unlabelled_tail[best_bin] / positive_tail[best_bin]), 1.0)


def _compute_loss_sums(
    weights: np.ndarray, features: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Return the count, loss, gradient and Hessian for positives treated as positive, then all rows as negative."""
    stats = []
    for signed_features in (-features[folds != UNLABELLED], features):
        logits = signed_features @ weights
        slopes = sigmoid(logits)
        hessian = signed_features.T * (slopes * (1 - slopes)) @ signed_features
        stats += [
            [len(signed_features), np.logaddexp(0, logits).sum()],
            slopes @ signed_features,
            hessian.ravel(),
        ]
    return np.concatenate(stats)


def _minimax_step(clipped: Quadratic, unbiased: Quadratic) -> np.ndarray:
    """Find the step that minimises the maximum of two convex quadratics by bisecting their mixing weight."""
    low, high, mix_weight = 0.0, 1.0, 1.0
    while high - low > 1e-9:
        combined = _combine_quadratics(
            (1 - mix_weight, clipped), (mix_weight, unbiased)
        )
        step = -np.linalg.solve(combined.hessian, combined.gradient)
        low, high = (
            (mix_weight, high)
            if unbiased.after(step) >= clipped.after(step)
            else (low, mix_weight)
        )
        mix_weight = (low + high) / 2
    return step


def minimise_risk(
    examples: DataFrame, dim: int, prior: float, ridge: float
) -> np.ndarray:
    """Fit `dim` weights, intercept first, minimising non-negative risk with an L2 penalty towards the prior model."""
    positive_sums = _sum_over_batches(
        examples, lambda features, folds: features[folds != UNLABELLED].sum(axis=0)
    )
    positive_mean = positive_sums / positive_sums[0]
    initial_weights = np.append(np.log(prior / (1 - prior)), np.zeros(dim - 1))

    def compute_risks(weights: np.ndarray) -> tuple[Quadratic, Quadratic]:
        positive_loss, unlabelled_loss = (
            Quadratic(
                sums[1] / sums[0],
                sums[2 : dim + 2] / sums[0],
                sums[dim + 2 :].reshape(dim, dim) / sums[0],
            )
            for sums in _sum_over_batches(
                examples, partial(_compute_loss_sums, weights)
            ).reshape(2, -1)
        )
        delta = weights - initial_weights
        penalty = ridge, Quadratic(delta @ delta / 2, delta, np.eye(dim))
        # With logistic loss, a row's negative-label loss minus its positive-label loss equals its logit.
        mean_logit = Quadratic(
            positive_mean @ weights, positive_mean, np.zeros((dim, dim))
        )
        return _combine_quadratics(
            (prior, positive_loss), penalty
        ), _combine_quadratics((1, unlabelled_loss), (-prior, mean_logit), penalty)

    weights, current_risks, step_size = (
        initial_weights,
        compute_risks(initial_weights),
        1.0,
    )
    for _ in range(MAX_STEPS):
        step, risk = _minimax_step(*current_risks), max(
            quadratic.value for quadratic in current_risks
        )
        if risk - max(quadratic.after(step) for quadratic in current_risks) < TOLERANCE:
            return weights
        candidate_risks = compute_risks(weights + step_size * step)
        if max(quadratic.value for quadratic in candidate_risks) < risk:
            weights, current_risks, step_size = (
                weights + step_size * step,
                candidate_risks,
                1.0,
            )
        else:
            step_size /= 2
    raise RuntimeError(f"the risk did not settle in {MAX_STEPS} steps")
