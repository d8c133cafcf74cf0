"""Histogram gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

_BINS = 64
_L2_REGULARIZATION = 1.0
_MIN_LEAF_ROWS = 2


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row: node n has children 2n + 1 and 2n + 2, and leaves come last.

    A sample goes right if its feature exceeds the threshold, which is infinite where a node does not split.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability, traversing all trees together level by level."""
        tree_ids = np.arange(len(self.features))
        num_splits = self.features.shape[1]
        nodes = np.zeros((len(rows), len(tree_ids)), np.intp)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(rows, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return _sigmoid(
            self.prior + self.leaves[tree_ids, nodes - num_splits].sum(axis=1)
        )


def _find_best_splits(
    binned: np.ndarray, nodes: np.ndarray, num_nodes: int, gradients, hessians
) -> tuple[np.ndarray, ...]:
    """Return the best feature and last left-side bin for each node in a level; the final bin means no useful split."""
    num_features = binned.shape[1]
    bin_ids = (
        (nodes[:, None] * num_features + np.arange(num_features)) * _BINS + binned
    ).ravel()

    def cumulative_histogram(weights: np.ndarray | None) -> np.ndarray:
        weights = None if weights is None else np.repeat(weights, num_features)
        return (
            np.bincount(bin_ids, weights, num_nodes * num_features * _BINS)
            .reshape(num_nodes, num_features, _BINS)
            .cumsum(axis=2)
        )

    grad_sum = cumulative_histogram(gradients)
    hess_sum = cumulative_histogram(hessians)
    counts = cumulative_histogram(None)
    left_score = grad_sum**2 / (hess_sum + _L2_REGULARIZATION)
    right_score = (grad_sum[..., -1:] - grad_sum) ** 2 / (
        hess_sum[..., -1:] - hess_sum + _L2_REGULARIZATION
    )
    is_valid_split = np.minimum(counts, counts[..., -1:] - counts) >= _MIN_LEAF_ROWS
    gains = np.where(
        is_valid_split, left_score + right_score - left_score[..., -1:], 0
    ).reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), _BINS)
    return feature, np.where(gains.max(axis=1) > 1e-9, split_bin, _BINS - 1)


def fit(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit trees by Newton boosting of the log loss on quantile-binned features. An empty training set predicts 0.5."""
    trees = trees if len(rows) else 0
    num_splits = 2**depth - 1
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    shape = trees, num_splits
    model = BoostedTrees(
        prior,
        np.zeros(shape, np.intp),
        np.zeros(shape),
        np.zeros((trees, num_splits + 1)),
    )
    if not trees:
        return model
    bin_edges = np.quantile(rows, np.arange(1, _BINS + 1) / _BINS, axis=0).T
    bin_edges[:, -1] = np.inf
    binned = np.stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, rows.T, strict=True)
        ],
        axis=1,
    )

    margins = np.full(len(rows), prior)
    for tree in range(trees):
        predictions = _sigmoid(margins)
        gradients, hessians = predictions - labels, predictions * (1 - predictions)
        nodes = np.zeros(len(rows), np.intp)
        for num_nodes in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                binned, nodes, num_nodes, gradients, hessians
            )
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            model.features[tree, level], model.thresholds[tree, level] = (
                feature,
                bin_edges[feature, split_bin],
            )
            nodes = 2 * nodes + (
                binned[np.arange(len(rows)), feature[nodes]] > split_bin[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, values, num_splits + 1)
            for values in (gradients, hessians)
        )
        model.leaves[tree] = -learning_rate * grad_sum / (hess_sum + _L2_REGULARIZATION)
        margins += model.leaves[tree, nodes]
    return model
