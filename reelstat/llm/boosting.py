"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``smoothing`` is the L2 penalty on leaf values."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    smoothing: float = 1.0


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per row: the children of node i are 2i + 1 and 2i + 2.

    A node that does not split has an infinite threshold, which sends every row left.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    prior: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's probability of label 1, traversing all trees one level at a time."""
        num_trees, num_inner_nodes = self.feature.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(features), num_trees), np.intp)
        for _ in range(num_inner_nodes.bit_length()):
            value = np.take_along_axis(features, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (value > self.threshold[tree, node])
        return _sigmoid(
            self.prior + self.leaf[tree, node - num_inner_nodes].sum(axis=1)
        )


def train_boosted_trees(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> TreeEnsemble:
    """Fit an ensemble by minimizing log loss with Newton steps. With no rows, it predicts 0.5."""
    num_inner_nodes = 2**params.depth - 1
    ensemble = TreeEnsemble(
        feature=np.zeros((params.trees, num_inner_nodes), np.intp),
        threshold=np.full((params.trees, num_inner_nodes), np.inf),
        leaf=np.zeros((params.trees, num_inner_nodes + 1)),
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
    )
    if not len(labels):
        return ensemble

    edges = np.array([_compute_bin_edges(column, params.bins) for column in features.T])
    binned = np.array([np.searchsorted(*pair) for pair in zip(edges, features.T)])
    margin = np.full(len(labels), ensemble.prior)
    rows = np.arange(len(labels))
    for tree in range(params.trees):
        probability = _sigmoid(margin)
        gradient, hessian = probability - labels, probability * (1 - probability)
        node = np.zeros(len(labels), np.intp)
        for num_nodes in (2**level for level in range(params.depth)):
            feature, split_bin = _find_best_splits(
                binned, node, num_nodes, gradient, hessian, params
            )
            ensemble.feature[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
            ensemble.threshold[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                feature, split_bin
            ]
            node = 2 * node + (binned[feature[node], rows] > split_bin[node])
        grad_sum, hess_sum = (
            np.bincount(node, weights, num_inner_nodes + 1)
            for weights in (gradient, hessian)
        )
        ensemble.leaf[tree] = (
            -params.learning_rate * grad_sum / (hess_sum + params.smoothing)
        )
        margin += ensemble.leaf[tree, node]
    return ensemble


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each halfway to the next distinct value."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(
        values, np.arange(1, num_bins + 1) / num_bins, method="lower"
    )
    return (quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]) / 2


def _find_best_splits(
    binned, node, num_nodes, gradient, hessian, params: BoostingParams
):
    """Return the split feature and the last bin of the left child for each node in a level."""
    histogram_indices = node * params.bins + binned

    def cumulative_histogram(weights):
        sums = np.array(
            [
                np.bincount(indices, weights, num_nodes * params.bins)
                for indices in histogram_indices
            ]
        )
        return sums.reshape(-1, num_nodes, params.bins).swapaxes(0, 1).cumsum(axis=2)

    def score(grad_sum, hess_sum):
        return grad_sum**2 / (hess_sum + params.smoothing)

    left_grad = cumulative_histogram(gradient)
    left_hess = cumulative_histogram(hessian)
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    gain = (
        score(left_grad, left_hess)
        + score(total_grad - left_grad, total_hess - left_hess)
        - score(total_grad, total_hess)
    )
    gain = gain.reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), params.bins)
    return feature, np.where(gain.max(axis=1) > 1e-9, split_bin, params.bins - 1)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
