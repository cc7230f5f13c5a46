"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. Each tree uses a seeded ``feature_share`` sample of the features."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """Complete trees in heap order, one per row: node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its ``feature`` exceeds ``threshold``, which is infinite for no split.
    """

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, vectorized over samples and trees at each level."""
        tree_ids = np.arange(len(self.feature))
        num_internal_nodes = self.feature.shape[1]
        node = np.zeros((len(features), len(tree_ids)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(features, self.feature[tree_ids, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[tree_ids, node])
        return _sigmoid(
            self.prior + self.leaf[tree_ids, node - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit a forest by Newton boosting on log loss. With no training data, it predicts 0.5."""
    bin_edges = np.array(
        [_compute_bin_edges(column, params.bins) for column in features.T]
    )
    binned = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, features.T)]
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margin = np.full(len(features), prior)
    rng = np.random.default_rng(params.seed)
    trees = []
    for _ in range(params.trees):
        feature_ids = rng.permutation(len(bin_edges))[
            : max(1, round(len(bin_edges) * params.feature_share))
        ]
        probs = _sigmoid(margin)
        gradient, hessian = probs - labels, probs * (1 - probs)
        split_features, split_bins, leaf_ids = _grow_tree(
            binned[:, feature_ids], gradient, hessian, params
        )
        grad_sum, hess_sum = (
            np.bincount(leaf_ids, weights, 1 << params.depth)
            for weights in (gradient, hessian)
        )
        leaf_values = -params.learning_rate * grad_sum / (hess_sum + params.l2)
        margin += leaf_values[leaf_ids]
        trees.append(
            (
                feature_ids[split_features],
                bin_edges[feature_ids[split_features], split_bins],
                leaf_values,
            )
        )
    return Forest(prior, *map(np.array, zip(*trees)))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges: half at quantiles, half in the widest gaps. The last is infinite."""
    distinct = np.unique(values)
    edges = np.full(num_bins, np.inf)
    if len(distinct) > 1:
        levels = np.linspace(0, 1, num_bins // 2, endpoint=False)
        quantiles = np.quantile(values, levels, method="lower")
        widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 2 - 1]
        lower_idx = np.union1d(
            np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2),
            widest_gaps,
        )
        edges[: len(lower_idx)] = (distinct[lower_idx] + distinct[lower_idx + 1]) / 2
    return edges


def _grow_tree(
    binned: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each internal node's split feature and last left-hand bin, and each sample's leaf."""
    num_samples, num_features = binned.shape
    flat_bins = binned + np.arange(num_features) * params.bins
    node = np.zeros(num_samples, np.intp)
    split_features, split_bins = [], []
    for level in range(params.depth):
        shape = (1 << level, num_features, params.bins)
        histogram_idx = (flat_bins + node[:, None] * num_features * params.bins).ravel()
        grad_sum, hess_sum = (
            np.bincount(histogram_idx, weights.repeat(num_features), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for weights in (gradient, hessian)
        )
        left_score = grad_sum**2 / (hess_sum + params.l2)
        right_score = (grad_sum[..., -1:] - grad_sum) ** 2 / (
            hess_sum[..., -1:] - hess_sum + params.l2
        )
        gain = (left_score + right_score - left_score[..., -1:]).reshape(
            len(left_score), -1
        )
        split_feature, split_bin = np.divmod(gain.argmax(axis=1), params.bins)
        split_bin[gain.max(axis=1) <= 0] = params.bins - 1
        node = 2 * node + (
            binned[np.arange(num_samples), split_feature[node]] > split_bin[node]
        )
        split_features.append(split_feature)
        split_bins.append(split_bin)
    return np.concatenate(split_features), np.concatenate(split_bins), node
