"""Logistic regression with FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013)."""

import math
from dataclasses import dataclass

import numpy as np

_MAX_EVIDENCE_DROPOUT = 0.7


@dataclass(frozen=True)
class SparseRows:
    """Training examples in a CSR-like layout, where each feature is either absent or has a single fixed value.

    Attributes:
        bounds: The start offset of each example in `features`, followed by the end offset of the last.
        features: The indices of the features that are present.
        values: The value of each feature, by feature index.
    """

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class FtrlConfig:
    """Hyperparameters of the FTRL optimizer.

    Attributes:
        alpha: Scales the per-coordinate learning rate, `alpha / (beta + sqrt(sum of squared gradients))`.
        beta: The smoothing term of the learning rate. See `alpha`.
        l1: The L1 regularization strength. A weight stays exactly 0 until its accumulated gradient exceeds this.
        l2: The L2 regularization strength.
        dropout: The probability of dropping a feature from an example in an update. This makes co-occurring features
            each learn a weight that is sufficient on its own.
        batch_size: The number of examples per update.
        updates: The minimum number of updates, rounded up to whole epochs.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.05
    dropout: float = 0.25
    batch_size: int = 16
    updates: int = 8000

    def fit(
        self, rows: SparseRows, labels: np.ndarray, sample_weights: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Fit to 0/1 `labels`, weighted by `sample_weights`, and return the feature weights and the bias."""
        # The bias is the weight of an extra feature that is present in every example.
        values = np.append(rows.values, 1.0)
        # As in the paper, `z` accumulates the adjusted gradients and `n` the squared gradients.
        z, n = np.zeros((2, len(values)))
        rng = np.random.default_rng(0)
        batches = [
            self._batch(rows, start) for start in range(0, len(labels), self.batch_size)
        ]
        for batch_slice, feature_ids, row_idx, col_idx in batches * math.ceil(
            self.updates / len(batches)
        ):
            weights = self._weights(z[feature_ids], n[feature_ids])
            inputs = values[feature_ids][col_idx]
            is_bias = col_idx == len(feature_ids) - 1
            inputs[
                self._hidden(row_idx, np.abs(weights[col_idx] * inputs) * ~is_bias, rng)
                & ~is_bias
            ] = 0
            margins = np.bincount(row_idx, weights[col_idx] * inputs)
            errors = (sigmoid(margins) - labels[batch_slice]) * sample_weights[
                batch_slice
            ]
            gradient = np.bincount(col_idx, errors[row_idx] * inputs)
            new_n = n[feature_ids] + gradient**2
            z[feature_ids] += (
                gradient
                - weights * (np.sqrt(new_n) - np.sqrt(n[feature_ids])) / self.alpha
            )
            n[feature_ids] = new_n
        weights = self._weights(z, n)
        return weights[:-1], float(weights[-1])

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def _hidden(
        self, row_idx: np.ndarray, evidence: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Return the dropout mask, exempting examples that would lose too much evidence, to avoid fitting noise."""
        mask = rng.random(len(row_idx)) < self.dropout
        within_limit = np.bincount(
            row_idx, evidence * mask
        ) <= _MAX_EVIDENCE_DROPOUT * np.bincount(row_idx, evidence)
        return mask & within_limit[row_idx]

    def _batch(
        self, rows: SparseRows, start: int
    ) -> tuple[slice, np.ndarray, np.ndarray, np.ndarray]:
        """Return a mini-batch's slice, its active feature ids, and each entry's batch-local row and column index."""
        offsets = rows.bounds[start : start + self.batch_size + 1]
        row_ids = np.arange(len(offsets) - 1)
        features = np.append(
            rows.features[offsets[0] : offsets[-1]],
            np.full(len(row_ids), len(rows.values)),
        )
        active, col_idx = np.unique(features, return_inverse=True)
        return (
            slice(start, start + len(row_ids)),
            active,
            np.append(row_ids.repeat(np.diff(offsets)), row_ids),
            col_idx,
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
