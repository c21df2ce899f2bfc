"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from crosstally.llm.logistic import sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. ``shrinkage`` is the L2 penalty on leaves; ``bins`` is the histogram bin count per feature."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    shrinkage: float = 1.0
    min_leaf_rows: int = 2
    bins: int = 128


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with all nodes stored in parallel arrays.

    A row moves from a node to its ``left`` child, or to ``left + 1`` if its ``feature`` exceeds the
    ``threshold``. A leaf is its own left child and has an infinite threshold, so rows that reach it stay there.
    """

    base: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        monotone_constraints: np.ndarray,
        settings: BoostingParams = BoostingParams(),
    ) -> Forest:
        """Fit the ensemble by Newton boosting on the logistic loss, using histogram-based splits.

        A monotonic constraint of 1 makes the score non-decreasing in that feature, and -1 makes it non-increasing.
        """
        base_log_odds = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        builder = _TreeBuilder(rows, monotone_constraints, settings)
        log_odds = np.full(len(labels), base_log_odds)
        roots = []
        for _ in range(settings.trees):
            probabilities = sigmoid(log_odds)
            roots.append(len(builder.nodes))
            log_odds += builder.add_tree(
                labels - probabilities, probabilities * (1 - probabilities)
            )
        return cls(
            base_log_odds,
            settings.depth,
            np.array(roots),
            *map(np.array, zip(*builder.nodes)),
        )

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return positive-class probabilities. Traversal is vectorized over rows and trees, one level at a time."""
        nodes = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(rows, self.feature[nodes], 1) > self.threshold[nodes]
            )
        return sigmoid(self.base + self.value[nodes].sum(1))


class _Node(NamedTuple):
    feature: int
    threshold: float
    left: int
    value: float


class _TreeBuilder:
    """Builds trees from binned features.

    Each node has bounds on the leaf values in its subtree. A split on a constrained feature divides that range
    between its children, so that no deeper split can violate the monotonic constraint.
    """

    def __init__(
        self,
        rows: np.ndarray,
        monotone_constraints: np.ndarray,
        settings: BoostingParams,
    ) -> None:
        self.rows = rows
        self.trends = monotone_constraints
        self.settings = settings
        self.nodes: list[_Node | None] = []
        ranks = np.column_stack(
            [np.searchsorted(np.sort(values), values) for values in rows.T]
        )
        self.binned = ranks * settings.bins // max(len(rows), 1)

    def add_tree(self, residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Append a tree's nodes and return its contribution to each row's log odds."""
        updates = np.zeros(len(residuals))
        stack = [(len(self.nodes), np.arange(len(residuals)), 0, (-np.inf, np.inf))]
        self.nodes.append(None)
        while stack:
            node_id, row_ids, depth, bounds = stack.pop()
            node_stats = residuals[row_ids], hessians[row_ids]
            split = (
                self._best_split(row_ids, *node_stats, bounds)
                if depth < self.settings.depth
                else None
            )
            if split is None:
                value = (
                    self.settings.learning_rate
                    * self._leaf(node_stats[0].sum(), node_stats[1].sum(), bounds)[0]
                )
                self.nodes[node_id], updates[row_ids] = (
                    _Node(0, np.inf, node_id, value),
                    value,
                )
                continue
            feature, split_bin, midpoint = split
            is_right = self.binned[row_ids, feature] > split_bin
            values = self.rows[row_ids, feature]
            left = len(self.nodes)
            self.nodes[node_id] = _Node(
                feature,
                (values[~is_right].max() + values[is_right].min()) / 2,
                left,
                0.0,
            )
            self.nodes += [None, None]
            lower = (bounds[0], midpoint)
            upper = (midpoint, bounds[1])
            child_bounds = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}[
                self.trends[feature]
            ]
            stack += [
                (left, row_ids[~is_right], depth + 1, child_bounds[0]),
                (left + 1, row_ids[is_right], depth + 1, child_bounds[1]),
            ]
        return updates

    def _leaf(
        self, residual_sum: np.ndarray, hessian_sum: np.ndarray, bounds: tuple
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within ``bounds`` and the resulting loss reduction."""
        hessian_sum = hessian_sum + self.settings.shrinkage
        value = np.clip(residual_sum / hessian_sum, *bounds)
        return value, value * residual_sum - value**2 * hessian_sum / 2

    def _best_split(
        self,
        row_ids: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        bounds: tuple,
    ) -> tuple[int, int, float] | None:
        """Return the best split's feature, last left bin and midpoint of the child values, or None if there is no gain."""
        n_features = len(self.trends)
        n_bins = self.settings.bins
        bin_indices = (self.binned[row_ids] + np.arange(n_features) * n_bins).ravel()
        weights = (
            np.repeat(residuals, n_features),
            np.repeat(hessians, n_features),
            None,
        )
        left = (
            np.stack(
                [np.bincount(bin_indices, w, n_features * n_bins) for w in weights]
            )
            .reshape(3, -1, n_bins)
            .cumsum(2)
        )
        right = left[:, :, -1:] - left
        (left_value, left_gain), (right_value, right_gain) = (
            self._leaf(*side[:2], bounds) for side in (left, right)
        )
        gain = (
            left_gain
            + right_gain
            - self._leaf(residuals.sum(), hessians.sum(), bounds)[1]
        )
        gain[np.minimum(left[2], right[2]) < max(self.settings.min_leaf_rows, 1)] = 0
        gain[(right_value - left_value) * self.trends[:, None] < 0] = 0
        best_index = np.unravel_index(gain.argmax(), gain.shape)
        return (
            (*best_index, (left_value[best_index] + right_value[best_index]) / 2)
            if gain[best_index] > 1e-6
            else None
        )
