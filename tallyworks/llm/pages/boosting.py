"""Histogram-based gradient-boosted trees for binary classification, grown level-wise."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyworks.llm.arrays import sigmoid

_NUM_BINS = 32
_LEARNING_RATE = 0.3
_L2_REGULARIZATION = 10.0
_ROW_SAMPLE_FRACTION = 0.1
_MIN_ROW_SAMPLE_FRACTION = 0.02
_FEATURE_SAMPLE_FRACTION = 0.6


class Tree(NamedTuple):
    """A complete binary tree: split features and thresholds per level, plus leaf values."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample (column) in ``features``."""
        num_samples = features.shape[1]
        sample_indices = np.arange(num_samples)
        node = np.zeros(num_samples, np.intp)
        for feature, threshold in self.levels:
            node += node + (
                features.take((feature * num_samples)[node] + sample_indices)
                > threshold[node]
            )
        return self.leaves[node]


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose predictions sum to the log odds of the positive class."""

    trees: tuple[Tree, ...]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds for each sample (column) in ``features``."""
        return sum(tree.predict(features) for tree in self.trees)


def fit(
    features: np.ndarray, labels: np.ndarray, *, trees: int, depth: int, seed: int = 0
) -> BoostedTrees:
    """Minimise log loss with Newton boosting, subsampling rows and features for each tree.

    Samples are drawn in proportion to their error and weighted by inverse probability, so later
    trees focus on the rare, hard ones.
    """
    rng = np.random.default_rng(seed)
    quantiles = np.arange(_NUM_BINS) / (_NUM_BINS - 1)
    bin_edges = np.quantile(features, quantiles, axis=1, method="lower").T
    bins = np.array(list(map(np.searchsorted, bin_edges, features)), np.uint8)
    fitted_trees, log_odds = [], np.zeros(len(labels))
    for _ in range(trees):
        probs = sigmoid(log_odds)
        error = np.abs(labels - probs)
        sampling_probs = np.clip(
            _ROW_SAMPLE_FRACTION * error / max(error.mean(), 1e-12),
            _MIN_ROW_SAMPLE_FRACTION,
            1,
        )
        sample_indices = np.flatnonzero(rng.random(len(labels)) < sampling_probs)
        feature_indices = rng.choice(
            len(bins), int(len(bins) * _FEATURE_SAMPLE_FRACTION) + 1, replace=False
        )
        residual, hessian = (
            np.array([labels - probs, probs * (1 - probs)]) / sampling_probs
        )[:, sample_indices]
        splits, leaves = _grow_tree(
            bins.take(sample_indices, axis=1)[feature_indices], residual, hessian, depth
        )
        levels = [
            (feature_indices[feature], bin_edges[feature_indices[feature], split_bin])
            for feature, split_bin in splits
        ]
        fitted_trees.append(Tree(levels, _LEARNING_RATE * leaves))
        log_odds += fitted_trees[-1].predict(features)
    return BoostedTrees(tuple(fitted_trees))


def _grow_tree(
    bins: np.ndarray, residual: np.ndarray, hessian: np.ndarray, depth: int
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Return the best splits (feature, last left bin) per level and the Newton step per leaf."""
    sample_indices = np.arange(bins.shape[1])
    node, splits = np.zeros_like(sample_indices), []
    for level in range(depth):
        hist_indices, hist_size = node * _NUM_BINS + bins, 2**level * _NUM_BINS
        residual_sum, hessian_sum = (
            np.array([np.bincount(row, values, hist_size) for row in hist_indices])
            .reshape(len(bins), -1, _NUM_BINS)
            .cumsum(axis=2)
            for values in (residual, hessian)
        )
        gain = residual_sum**2 / (hessian_sum + _L2_REGULARIZATION)
        gain += (residual_sum[..., -1:] - residual_sum) ** 2 / (
            hessian_sum[..., -1:] - hessian_sum + _L2_REGULARIZATION
        )
        feature, split_bin = np.divmod(
            gain.swapaxes(0, 1).reshape(2**level, -1).argmax(axis=1), _NUM_BINS
        )
        splits.append((feature, split_bin))
        node = 2 * node + (bins[feature[node], sample_indices] > split_bin[node])
    residual_sum, hessian_sum = (
        np.bincount(node, values, 2**depth) for values in (residual, hessian)
    )
    return splits, residual_sum / (hessian_sum + _L2_REGULARIZATION)
