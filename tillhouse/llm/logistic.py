"""Logistic regression on a bounded sample with a few dense numeric features and sparse binary features."""

from __future__ import annotations

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges

# A feature is a candidate only if it is at least this many times as frequent in positive rows as in negative rows.
MIN_LIFT = 6.0
# The L1 penalty, in rows: roughly the support a feature needs to get a nonzero weight.
L1_PENALTY = 0.3
L2_PENALTY = 0.1
NUM_ITERATIONS = 400

Counts = TypeVar("Counts", np.ndarray, Column)


@dataclass(frozen=True)
class FeatureBatch:
    """Each row's distinct sparse `features`, flattened and indexed by `offsets`, and the dense matrix `numbers`."""

    features: np.ndarray
    offsets: np.ndarray
    numbers: np.ndarray

    def take(self, rows: np.ndarray) -> FeatureBatch:
        """Return the rows at the given indices."""
        counts = np.diff(self.offsets)[rows]
        return FeatureBatch(
            self.features[concat_ranges(self.offsets[:-1][rows], counts)],
            lengths_to_offsets(counts),
            self.numbers[rows],
        )

    def entries_among(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and the index into `features` for each occurrence of the given features."""
        feature_indices = pc.index_in(self.features, pa.array(features))
        entries = (
            pc.indices_nonzero(feature_indices.is_valid()).to_numpy().view(np.int64)
        )
        return np.searchsorted(
            self.offsets, entries, "right"
        ) - 1, feature_indices.drop_null().to_numpy().astype(np.int64)

    def with_number(self, values: np.ndarray) -> FeatureBatch:
        """Return a new batch with `values` appended as a dense feature."""
        return FeatureBatch(
            self.features, self.offsets, np.column_stack((self.numbers, values))
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class LinearModel:
    """Weights for the selected sparse `features` and the dense features, plus an intercept."""

    features: np.ndarray
    feature_weights: np.ndarray
    number_weights: np.ndarray
    intercept: float

    def predict(self, inputs: FeatureBatch) -> np.ndarray:
        """Return the positive-class probability for each row."""
        rows, columns = inputs.entries_among(self.features)
        sparse_scores = np.bincount(
            rows, self.feature_weights[columns], len(inputs.numbers)
        )
        return _sigmoid(
            sparse_scores + inputs.numbers @ self.number_weights + self.intercept
        )


def is_candidate_feature(
    positive_counts: Counts,
    negative_counts: Counts,
    num_positives: int,
    num_negatives: int,
) -> Counts:
    """Return whether each feature occurs in multiple positive rows and has a smoothed lift of at least `MIN_LIFT`."""
    return (positive_counts > 1) & (
        positive_counts / (num_positives + 1)
        >= MIN_LIFT * (negative_counts + 1) / (num_negatives + 1)
    )


def _select_features(inputs: FeatureBatch, labels: np.ndarray) -> np.ndarray:
    features, feature_indices = np.unique(inputs.features, return_inverse=True)
    is_positive = np.repeat(labels, np.diff(inputs.offsets))
    counts = (
        np.bincount(feature_indices[mask], minlength=len(features))
        for mask in (is_positive, ~is_positive)
    )
    return features[is_candidate_feature(*counts, labels.sum(), (~labels).sum())]


def fit(inputs: FeatureBatch, labels: np.ndarray) -> LinearModel:
    """Minimise the regularised log loss with accelerated projected gradient descent.

    Sparse feature weights are constrained to be non-negative, so benign text cannot cancel out a positive signal and
    the model stays sparse.
    """
    features = _select_features(inputs, labels)
    if not labels.any():
        return LinearModel(
            features, np.zeros(0), np.zeros(inputs.numbers.shape[1]), -np.inf
        )
    rows, columns = inputs.entries_among(features)
    num_rows, num_sparse = len(labels), len(features)

    means = inputs.numbers.mean(axis=0)
    dense = np.column_stack((inputs.numbers - means, np.ones(num_rows)))
    # Derive a safe step size for each weight from an upper bound on its curvature.
    row_norms = np.bincount(rows, minlength=num_rows) + np.abs(dense).sum(axis=1)
    step_sizes = 1 / (
        np.append(
            np.bincount(columns, row_norms[rows], num_sparse), row_norms @ np.abs(dense)
        )
        / 4
        + L2_PENALTY
    )
    weights = lookahead = np.zeros(len(step_sizes))
    for step in range(NUM_ITERATIONS):
        errors = (
            _sigmoid(
                np.bincount(rows, lookahead[columns], num_rows)
                + dense @ lookahead[num_sparse:]
            )
            - labels
        )
        gradient = np.append(
            np.bincount(columns, errors[rows], num_sparse) + L1_PENALTY,
            errors @ dense + L2_PENALTY * lookahead[num_sparse:],
        )
        updated = lookahead - step_sizes * gradient
        updated[:num_sparse] = np.maximum(updated[:num_sparse], 0)
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)

    nonzero = np.flatnonzero(weights[:num_sparse])
    dense_weights = weights[num_sparse:-1]
    return LinearModel(
        features[nonzero],
        weights[nonzero],
        dense_weights,
        float(weights[-1] - means @ dense_weights),
    )
