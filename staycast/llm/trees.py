"""Histogram-based gradient-boosted trees, stored as flat arrays.

All trees are complete and have the same depth, and node ``i`` has children ``2i + 1`` and ``2i + 2``. A batch of rows
can therefore traverse all trees at once, with one comparison per level and no branching.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from staycast.llm.training import sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for ensemble size and regularization."""

    n_trees: int = 80
    depth: int = 4
    n_bins: int = 128
    learning_rate: float = 0.15
    l2_penalty: float = 2.0
    min_leaf_rows: int = 4


class Forest(NamedTuple):
    """Split columns, split thresholds and leaf values for each tree. Rows above a threshold go to the right child."""

    base: float
    columns: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        trees = np.arange(len(self.leaves))
        n_internal = self.columns.shape[1]
        node = np.zeros((len(features), len(trees)), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(features, self.columns[trees, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[trees, node])
        return sigmoid(self.base + self.leaves[trees, node - n_internal].sum(axis=1))


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each halfway between two values. The last edge is infinite."""
    distinct, counts = np.unique(values, return_counts=True)
    cut_indices = np.unique(
        np.searchsorted(np.cumsum(counts), np.arange(1, n_bins) * len(values) / n_bins)
    )
    cut_indices = cut_indices[cut_indices < len(distinct) - 1]
    edges = (distinct[cut_indices] + distinct[cut_indices + 1]) / 2
    return np.append(edges, np.full(n_bins - len(edges), np.inf))


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    grad_stats: np.ndarray,
    params: BoostingParams,
) -> tuple:
    """Return the split column and last left bin for each node in a level. Nodes with no gain send all rows left."""
    shape = (n_nodes, len(bins), params.n_bins)
    flat_indices = np.ravel_multi_index(
        (node, np.arange(len(bins))[:, None], bins), shape
    ).ravel()
    histograms = (
        np.bincount(flat_indices, np.tile(values, len(bins)), np.prod(shape)).reshape(
            shape
        )
        for values in grad_stats
    )
    left = np.stack([histogram.cumsum(axis=2) for histogram in histograms])
    parent = left[..., -1:]

    def leaf_score(stats: np.ndarray) -> np.ndarray:
        gradient, hessian, _ = stats
        return gradient**2 / (hessian + params.l2_penalty)

    gain = leaf_score(left) + leaf_score(parent - left) - leaf_score(parent)
    gain = np.where(
        np.minimum(left, parent - left)[2] >= params.min_leaf_rows, gain, 0
    ).reshape(n_nodes, -1)
    column, split_bin = np.divmod(gain.argmax(axis=1), params.n_bins)
    return column, np.where(gain.max(axis=1) > 1e-9, split_bin, params.n_bins - 1)


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a forest by Newton boosting on the logistic loss. With no training rows, it always predicts 0.5."""
    edges = np.stack([_bin_edges(column, params.n_bins) for column in features.T])
    bins = np.stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, features.T, strict=True)
        ]
    )
    base_logit = float(np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1)))
    n_leaves = 2**params.depth
    row_indices = np.arange(len(features))

    logits = np.full(len(features), base_logit)
    columns = []
    thresholds = []
    leaves = []
    for _ in range(params.n_trees):
        probs = sigmoid(logits)
        grad_stats = np.stack(
            [
                weights * (labels - probs),
                weights * probs * (1 - probs),
                np.ones(len(features)),
            ]
        )
        node = np.zeros(len(features), np.intp)
        for level in range(params.depth):
            column, split_bin = _find_best_splits(
                bins, node, 2**level, grad_stats, params
            )
            columns.append(column)
            thresholds.append(edges[column, split_bin])
            node = 2 * node + (bins[column[node], row_indices] > split_bin[node])
        gradient, hessian = (
            np.bincount(node, values, n_leaves) for values in grad_stats[:2]
        )
        leaves.append(params.learning_rate * gradient / (hessian + params.l2_penalty))
        logits += leaves[-1][node]
    tree_arrays = (
        np.concatenate(parts).reshape(params.n_trees, -1)
        for parts in (columns, thresholds, leaves)
    )
    return Forest(base_logit, *tree_arrays)
