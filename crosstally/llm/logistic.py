"""Sparse logistic regression with non-negative feature weights."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from crosstally.llm.ragged import lengths_to_row_indices

# Convergence threshold for each weight's gradient, which is summed over examples rather than averaged.
_TOLERANCE = 0.02


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class SparseRows:
    """A non-negative sparse matrix in coordinate (COO) format."""

    height: int
    width: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_lists(
        cls, columns: pa.ListArray, values: pa.ListArray, width: int
    ) -> SparseRows:
        rows = lengths_to_row_indices(columns.value_lengths().to_numpy())
        return cls(
            len(columns),
            width,
            rows,
            columns.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    @property
    def row_lengths(self) -> np.ndarray:
        return np.bincount(self.rows, minlength=self.height)

    def only(self, column_mask: np.ndarray) -> SparseRows:
        """Return a matrix of the same shape that keeps only the entries in the selected columns."""
        mask = column_mask[self.columns]
        return SparseRows(
            self.height,
            self.width,
            self.rows[mask],
            self.columns[mask],
            self.values[mask],
        )

    def with_column(self, values: np.ndarray) -> SparseRows:
        entries = (np.arange(self.height), np.full(self.height, self.width), values)
        return SparseRows(
            self.height,
            self.width + 1,
            *map(np.append, (self.rows, self.columns, self.values), entries),
        )

    def row_sums(self, column_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * column_weights[self.columns], self.height
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.width
        )


@dataclass(frozen=True)
class LogisticModel:
    """A logistic model with non-negative weights, so padding a text with benign words cannot offset other features."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        labels: np.ndarray,
        train_mask: np.ndarray,
        l1_penalty: float,
    ) -> LogisticModel:
        """Minimise the log loss on the ``train_mask`` rows plus ``l1_penalty`` times the sum of the weights.

        Runs coordinate descent with Newton steps until convergence. Each pass updates only the weights that violate
        the optimality conditions, largest violation first. A synthetic negative example keeps the intercept
        defined when the training set is empty or has no negatives.
        """
        features = replace(features, height=features.height + 1).with_column(
            np.ones(features.height + 1)
        )
        labels = np.append(labels, False)
        train_mask = np.append(train_mask, True)
        entries = np.flatnonzero(train_mask[features.rows])
        entries = entries[np.argsort(features.columns[entries], kind="stable")]
        entries_by_column = np.split(
            entries,
            np.searchsorted(features.columns[entries], np.arange(1, features.width)),
        )
        is_intercept = np.arange(features.width) == features.width - 1
        penalties = np.where(is_intercept, 0, l1_penalty)
        lower_bounds = np.where(is_intercept, -np.inf, 0)
        weights = np.zeros(features.width)
        log_odds = np.zeros(features.height)
        while True:
            gradient = (
                features.column_sums(train_mask * (sigmoid(log_odds) - labels))
                + penalties
            )
            violations = np.where(weights > lower_bounds, np.abs(gradient), -gradient)
            if violations.max() <= _TOLERANCE:
                return cls(weights[:-1], float(weights[-1]))
            for column in np.argsort(violations, kind="stable")[::-1][
                : np.count_nonzero(violations > _TOLERANCE)
            ]:
                rows = features.rows[entries_by_column[column]]
                values = features.values[entries_by_column[column]]
                probs = sigmoid(log_odds[rows])
                slope = values @ (probs - labels[rows]) + penalties[column]
                curvature = values**2 @ (probs - probs**2)
                # Limit the change in any row's log odds to 1 to avoid overshooting.
                step = -slope / max(
                    curvature, abs(slope) * values.max(), np.finfo(float).tiny
                )
                step = max(step, lower_bounds[column] - weights[column])
                weights[column] += step
                log_odds[rows] += step * values

    def predict(self, features: SparseRows) -> np.ndarray:
        return sigmoid(self.intercept + features.row_sums(self.weights))
