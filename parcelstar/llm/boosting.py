"""Gradient-boosted trees for binary classification, with histogram splits and Newton steps."""

from dataclasses import dataclass

import numpy as np

from parcelstar.llm.arrays import sigmoid

_BINS = 32


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters.

    ``ridge`` is the L2 penalty added to each leaf's Hessian sum. It shrinks leaves with few rows.
    """

    trees: int = 60
    depth: int = 6
    learning_rate: float = 0.3
    ridge: float = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees stored in heap order.

    Node n routes a row to 2n + 1 if its feature value exceeds the split threshold, otherwise to 2n.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        n_trees, n_leaves = self.leaves.shape
        trees = np.arange(n_trees)
        nodes = np.ones((len(rows), n_trees), int)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + (values > self.cuts[trees, nodes])
        return self.leaves[trees, nodes - n_leaves].sum(axis=1)

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> "BoostedTrees":
        """Minimise the logistic loss, growing each tree level by level."""
        edges = np.array([_bin_edges(column) for column in rows.T])
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, rows.T, strict=True)]
        )
        n_leaves = 1 << config.depth
        shape = (config.trees, n_leaves)
        model = cls(np.zeros(shape, int), np.zeros(shape), np.zeros(shape))
        margins = np.zeros(len(rows))
        for features, thresholds, leaves in zip(
            model.features, model.cuts, model.leaves, strict=True
        ):
            probs = sigmoid(margins)
            gradients = probs - labels
            hessians = probs * (1 - probs)
            nodes = np.zeros(len(rows), int)
            for n_nodes in 1 << np.arange(config.depth):
                feature, split_bin = _best_splits(
                    bins, nodes, n_nodes, gradients, hessians, config.ridge
                )
                features[n_nodes : 2 * n_nodes], thresholds[n_nodes : 2 * n_nodes] = (
                    feature,
                    edges[feature, split_bin],
                )
                nodes = 2 * nodes + (
                    bins[feature[nodes], np.arange(len(rows))] > split_bin[nodes]
                )
            grad_sum = np.bincount(nodes, gradients, n_leaves)
            hess_sum = np.bincount(nodes, hessians, n_leaves)
            leaves[:] = -config.learning_rate * grad_sum / (hess_sum + config.ridge)
            margins += leaves[nodes]
        return model


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return edges evenly spaced over the distinct values. The last is inf, meaning no split."""
    distinct = np.unique(column)
    return np.append(
        distinct[np.linspace(0, len(distinct) - 1, _BINS - 1).astype(int)], np.inf
    )


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    ridge: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and bin with the highest split gain for each node in a tree level."""
    offsets = nodes * _BINS
    histograms = [
        [
            np.bincount(indices, weights, n_nodes * _BINS)
            for weights in (gradients, hessians)
        ]
        for indices in (offsets + column for column in bins)
    ]
    grad_sum, hess_sum = (
        np.reshape(histograms, (-1, 2, n_nodes, _BINS)).cumsum(3).transpose(1, 2, 0, 3)
    )
    gains = grad_sum**2 / (hess_sum + ridge)
    gains += (grad_sum[..., -1:] - grad_sum) ** 2 / (
        hess_sum[..., -1:] - hess_sum + ridge
    )
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), _BINS)
