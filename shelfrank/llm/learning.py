"""Labelled sampling, logistic regression and calibration for this package's classifiers."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.ordering import limit_ordered_rows
from shelfrank.workspace import materialize

# Default limit on the number of labelled rows used to fit a classifier.
MAX_LABELLED = 10_000


def collect_labelled_sample(
    docs: DataFrame, features: Column, labels: DataFrame, label_col: str, limit: int
) -> pa.Table:
    """Collect ``doc_id, label, features`` for up to ``limit`` labelled rows, ordered by the hash of ``doc_id``.

    ``labels`` has ``doc_id`` and the binary column ``label_col``. Null labels and ids with conflicting labels
    are ignored, and ids are deduplicated. ``features`` is computed for the sample only.
    """
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col(label_col).cast("int")).alias("label"))
        .where("label IN (0, 1)")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample = F.broadcast(
        materialize(
            limit_ordered_rows(
                valid_labels.withColumn("draw", F.xxhash64("doc_id")), limit, "draw"
            )
        )
    )
    sample_features = docs.join(sample, "doc_id", "left_semi").select(
        "doc_id", features.alias("features")
    )
    deduplicated = sample_features.groupBy("doc_id").agg(
        F.min("features").alias("features")
    )
    return (
        deduplicated.join(sample, "doc_id").toArrow().sort_by("draw").combine_chunks()
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def prior_logit(labels: np.ndarray) -> float:
    """Return the positive-class log odds, smoothed to be finite for single-class input and 0 for empty input."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float = 1.0
) -> LinearModel:
    """Fit a logistic regression with the damped Newton method. ``labels`` may be probabilities."""
    design = np.column_stack((features, np.ones(len(features))))
    penalty = np.append(np.full(features.shape[1], ridge), 1e-2)

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.logaddexp(0, logits).sum() - labels @ logits + penalty @ weights**2 / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(50):
        p = sigmoid(design @ weights)
        hessian = (design.T * (p * (1 - p))) @ design + np.diag(penalty)
        step = np.linalg.solve(hessian, design.T @ (p - labels) + penalty * weights)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return LinearModel(weights[:-1], float(weights[-1]))


def fit_sparse_logistic(
    dense: np.ndarray,
    sparse_coords: tuple[np.ndarray, np.ndarray],
    n_sparse: int,
    labels: np.ndarray,
    ridge: float = 1.0,
) -> LinearModel:
    """Like :func:`fit_logistic`, but for ``dense`` features plus ``n_sparse`` sparse binary features.

    ``sparse_coords`` holds the ``rows, columns`` indices of the nonzero binary entries. The penalty applies
    to standardised features, but the returned weights are on the original scale. Neither the design matrix
    nor the Hessian is materialized, so time and memory scale with the number of nonzero entries.
    """
    (rows, columns), (n_rows, n_dense) = sparse_coords, dense.shape
    row_sums = _make_group_sum(rows, columns, n_rows)
    column_sums = _make_group_sum(columns, rows, n_sparse)
    sparse_means = column_sums(np.ones(n_rows)) / n_rows
    means = np.append(dense.mean(axis=0), sparse_means)
    scales = (
        np.append(dense.std(axis=0), np.sqrt(sparse_means * (1 - sparse_means))) + 0.05
    )
    penalty = np.append(np.full(len(means), ridge), 1e-2)

    def to_original_scale(weights: np.ndarray) -> LinearModel:
        return LinearModel(
            weights[:-1] / scales, float(weights[-1] - weights[:-1] @ (means / scales))
        )

    def design_matvec(weights: np.ndarray) -> np.ndarray:
        model = to_original_scale(weights)
        return (
            dense @ model.weights[:n_dense]
            + row_sums(model.weights[n_dense:])
            + model.bias
        )

    def design_rmatvec(values: np.ndarray) -> np.ndarray:
        sums = np.append(values @ dense, column_sums(values))
        return np.append((sums - means * values.sum()) / scales, values.sum())

    def hessian_matvec(variances: np.ndarray, direction: np.ndarray) -> np.ndarray:
        return (
            design_rmatvec(variances * design_matvec(direction)) + penalty * direction
        )

    def hessian_diagonal(variances: np.ndarray) -> np.ndarray:
        sparse_squares = (
            column_sums(variances) * (1 - 2 * sparse_means)
            + sparse_means**2 * variances.sum()
        )
        squares = np.append(variances @ (dense - means[:n_dense]) ** 2, sparse_squares)
        return np.append(squares / scales**2, variances.sum()) + penalty

    def loss(weights: np.ndarray) -> float:
        logits = design_matvec(weights)
        return (
            np.logaddexp(0, logits).sum() - labels @ logits + penalty @ weights**2 / 2
        )

    weights = np.zeros(len(penalty))
    for _ in range(50):
        p = sigmoid(design_matvec(weights))
        current_loss = loss(weights)
        gradient, variances = design_rmatvec(p - labels) + penalty * weights, p * (
            1 - p
        )
        step = _conjugate_gradients(
            partial(hessian_matvec, variances), hessian_diagonal(variances), gradient
        )
        while loss(weights - step) > current_loss and np.abs(step).max() > 1e-9:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return to_original_scale(weights)


def _make_group_sum(
    groups: np.ndarray, indices: np.ndarray, n_groups: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that sums ``values[indices]`` by ``groups`` into ``n_groups`` totals."""
    indices = indices[
        np.argsort(groups.astype(np.min_scalar_type(n_groups)), kind="stable")
    ]
    sizes = np.bincount(groups, minlength=n_groups)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]

    def sum_by_group(values: np.ndarray) -> np.ndarray:
        totals = np.zeros(n_groups)
        totals[sizes > 0] = np.add.reduceat(values.take(indices), starts)
        return totals

    return sum_by_group


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for a positive definite matrix, using its ``diagonal`` as the preconditioner.

    The tolerance tightens as ``rhs`` shrinks, since a Newton step only needs to be precise near the optimum.
    """
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    error = residual @ direction
    tolerance = min(1e-2, np.sqrt(error)) * error
    for _ in range(10 * len(rhs)):
        if error <= tolerance:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, prev_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / prev_error * direction
    return solution


def calibrate(scores: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit Platt scaling on held-out ``labels`` to map score columns to calibrated log odds."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    return fit_logistic(scores, targets, ridge=1e-2)
