"""Gradient-boosted trees for binary classification, with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shelfrank.llm.learning import prior_logit, sigmoid


@dataclass(frozen=True)
class BoostingParams:
    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_leaf_rows: int = 5
    min_gain: float = 1.0
    bins: int = 64


@dataclass(frozen=True)
class Forest:
    """Tree ensemble stored in one set of arrays. A row goes left if its value is at most the threshold.

    A leaf is its own left and right child, so traversal takes the same number of steps for every row.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Compute each row's logit with a vectorized, level-by-level traversal of all trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return self.bias + self.value[nodes].sum(axis=1)

    def logit_sql(self, features: Sequence[str]) -> str:
        """Build a SQL expression for the logit, given one SQL expression per feature."""

        def node_to_sql(node: int) -> str:
            if self.left[node] == node:
                return f"{self.value[node]:.17e}D"
            condition = (
                f"{features[self.feature[node]]} <= {self.threshold[node]:.17e}D"
            )
            return f"if({condition}, {node_to_sql(self.left[node])}, {node_to_sql(self.right[node])})"

        return " + ".join([f"{self.bias:.17e}D", *map(node_to_sql, self.roots)])


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotone: Sequence[int] | None = None,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit boosted trees on the logistic loss with second-order leaf values and histogram splits.

    ``monotone`` sets a constraint per feature: 1 for non-decreasing, -1 for non-increasing, 0 for none.
    With no training rows, the forest always predicts a logit of 0.
    """
    builder = _TreeBuilder(
        features,
        np.zeros(features.shape[1]) if monotone is None else np.array(monotone),
        params,
    )
    bias = prior_logit(labels)
    logits, roots = np.full(len(labels), bias), []
    for _ in range(params.trees):
        p = sigmoid(logits)
        roots.append(len(builder.nodes))
        logits += builder.grow_tree(p - labels, p * (1 - p))
    return Forest(
        bias, params.depth, np.array(roots), *map(np.array, zip(*builder.nodes))
    )


class _TreeBuilder:
    """Builds trees on binned features, appending ``feature, threshold, left, right, value`` to ``nodes``."""

    def __init__(
        self, features: np.ndarray, monotone: np.ndarray, params: BoostingParams
    ):
        self.nodes: list[tuple[int, float, int, int, float]] = []
        self._monotone, self._params = monotone, params
        self._edges = [_bin_edges(column, params.bins) for column in features.T]
        self._bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(self._edges, features.T)]
        )

    def grow_tree(self, gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Add a tree and return its contribution to each row's logit."""
        logit_updates = np.zeros(len(gradients))

        def build_subtree(rows: np.ndarray, depth: int, low: float, high: float) -> int:
            node = len(self.nodes)
            value = float(
                self._leaf(gradients[rows].sum(), hessians[rows].sum(), low, high)[0]
            )
            logit_updates[rows] = value * self._params.learning_rate
            self.nodes.append((0, 0.0, node, node, value * self._params.learning_rate))
            split = (
                self._best_split(rows, gradients[rows], hessians[rows], low, high)
                if depth
                else None
            )
            if split:
                feature, split_bin, midpoint = split
                # For a constrained feature, bound both subtrees at the midpoint to preserve monotonicity.
                sign = self._monotone[feature]
                bounds = (
                    [(low, midpoint), (midpoint, high)][:: int(sign)]
                    if sign
                    else [(low, high)] * 2
                )
                left_mask = self._bins[rows, feature] <= split_bin
                left = build_subtree(rows[left_mask], depth - 1, *bounds[0])
                right = build_subtree(rows[~left_mask], depth - 1, *bounds[1])
                self.nodes[node] = (
                    feature,
                    self._edges[feature][split_bin],
                    left,
                    right,
                    0.0,
                )
            return node

        build_subtree(np.arange(len(gradients)), self._params.depth, -np.inf, np.inf)
        return logit_updates

    def _leaf(
        self, gradient, hessian, low: float, high: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within the bounds and its gain (twice the loss reduction)."""
        regularized_hessian = hessian + self._params.ridge
        value = np.clip(-gradient / regularized_hessian, low, high)
        return value, -value * (2 * gradient + regularized_hessian * value)

    def _best_split(
        self,
        rows: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        low: float,
        high: float,
    ) -> tuple[int, int, float] | None:
        """Return the best valid split's feature, bin and leaf value midpoint, or None if its gain is too low."""
        shape = (self._bins.shape[1], self._params.bins)
        flat_bins = (self._bins[rows] + np.arange(shape[0]) * shape[1]).ravel()
        left_gradient, left_hessian, left_count = (
            np.bincount(flat_bins, np.repeat(weights, shape[0]), shape[0] * shape[1])
            .reshape(shape)
            .cumsum(axis=1)
            for weights in (gradients, hessians, np.ones(len(rows)))
        )
        left, left_gain = self._leaf(left_gradient, left_hessian, low, high)
        right, right_gain = self._leaf(
            gradients.sum() - left_gradient, hessians.sum() - left_hessian, low, high
        )
        gains = (
            left_gain
            + right_gain
            - self._leaf(gradients.sum(), hessians.sum(), low, high)[1]
        )
        gains[
            np.minimum(left_count, len(rows) - left_count) < self._params.min_leaf_rows
        ] = 0
        gains[self._monotone[:, None] * (right - left) < 0] = 0
        best = np.unravel_index(np.argmax(gains), shape)
        if gains[best] <= self._params.min_gain:
            return None
        # Edges separated by empty bins give the same split; pick the middle one for the widest margin.
        tied_bins = np.flatnonzero(left_count[best[0]] == left_count[best])
        return (
            int(best[0]),
            int(tied_bins[len(tied_bins) // 2]),
            float(left[best] + right[best]) / 2,
        )


def _bin_edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Return fewer than ``bins`` edges between adjacent values, placed at quantiles and in the widest gaps."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) < bins:
        return midpoints
    widest_gaps = np.argsort(np.diff(values))[-(bins // 8) :]
    quantiles = np.quantile(
        column, np.linspace(0, 1, bins - len(widest_gaps) + 1)[1:-1]
    )
    return midpoints[
        np.union1d(
            widest_gaps,
            np.minimum(np.searchsorted(midpoints, quantiles), len(midpoints) - 1),
        )
    ]
