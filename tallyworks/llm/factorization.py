"""A second-order factorisation machine for binary classification (Rendle, 2010).

Each feature has a weight and a latent vector, and a pairwise interaction is the dot product of two
vectors. Half of ``(sum of v x)^2 - sum of (v x)^2`` is the sum over all pairs, so scoring a row is
linear in its number of features.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyworks.llm import arrays

_BATCH_SIZE = 32
_LEARNING_RATE = 0.2
_VECTOR_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.02
_MIN_UPDATES = 150


class SparseRows(NamedTuple):
    """A CSR matrix of ``feature`` indices, ``value`` data and row ``offsets``. No row is empty."""

    feature: np.ndarray
    value: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Select the rows at the given indices."""
        counts = self.offsets[indices + 1] - self.offsets[indices]
        entries = arrays.concat_ranges(self.offsets[indices], counts)
        return SparseRows(
            self.feature[entries], self.value[entries], arrays.counts_to_offsets(counts)
        )


@dataclass
class FactorizationMachine:
    """A model with a global ``bias`` and per-feature linear ``weights`` and latent ``vectors``."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return the log odds of class 1 for each row."""
        return self._forward(rows)[0]

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of class 1 for each row."""
        return arrays.sigmoid(self.margins(rows))

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each entry's contribution to the log loss gradient for its weight and vector."""
        margins, scaled, sums = self._forward(rows)
        row_idx = arrays.group_indices(np.diff(rows.offsets))
        weight_grads = (arrays.sigmoid(margins) - labels).astype(np.float32)[
            row_idx
        ] * rows.value
        return weight_grads, weight_grads[:, None] * (sums[row_idx] - scaled)

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = rows.offsets[:-1]
        scaled = self.vectors.take(rows.feature, axis=0) * rows.value[:, None]
        sums = np.add.reduceat(scaled, starts)
        entry_terms = (
            self.weights[rows.feature] * rows.value
            - np.einsum("ij,ij->i", scaled, scaled) / 2
        )
        margins = (
            np.add.reduceat(entry_terms.astype(np.float64), starts)
            + (sums**2).sum(axis=1) / 2
        )
        return self.bias + margins, scaled, sums


def fit(
    rows: SparseRows,
    labels: np.ndarray,
    num_features: int,
    *,
    rank: int,
    epochs: int,
    seed: int
) -> FactorizationMachine:
    """Minimise the log loss with AdaGrad. With no training rows, the model always predicts 0.5.

    Small datasets get more than ``epochs`` passes so that there are enough updates to converge.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.02, (num_features, rank)).astype(np.float32)
    vectors[np.bincount(rows.feature, minlength=num_features) == 0] = 0
    prior_log_odds = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    model = FactorizationMachine(
        float(prior_log_odds), np.zeros(num_features, np.float32), vectors
    )
    param_groups = [
        (model.weights, np.full_like(model.weights, 0.1), _LEARNING_RATE),
        (model.vectors, np.full_like(model.vectors, 0.1), _VECTOR_LEARNING_RATE),
    ]
    num_batches = -(-len(labels) // _BATCH_SIZE)
    for _ in range(max(epochs, _MIN_UPDATES // num_batches) if num_batches else 0):
        for batch_indices in np.array_split(rng.permutation(len(labels)), num_batches):
            batch = rows.take(batch_indices)
            order = np.argsort(batch.feature)
            starts = arrays.find_run_starts(batch.feature[order])
            feature_ids = batch.feature[order[starts]]
            gradients = model.gradients(batch, labels[batch_indices])
            for (params, sum_sq_grads, lr), entry_grads in zip(
                param_groups, gradients, strict=True
            ):
                gradient = (
                    np.add.reduceat(entry_grads[order], starts)
                    + _WEIGHT_DECAY * params[feature_ids]
                )
                sum_sq_grads[feature_ids] += gradient**2
                params[feature_ids] -= (
                    lr * gradient / np.sqrt(sum_sq_grads[feature_ids])
                )
    return model
