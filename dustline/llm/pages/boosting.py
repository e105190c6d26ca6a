"""Histogram-based gradient-boosted trees for binary classification, grown level-wise.

Based on Friedman, "Greedy Function Approximation" (2001), with Newton steps on the logistic loss.
"""

import numpy as np

from dustline.llm.trees import Tree

BINS = 32
LEARNING_RATE = 0.3
L2_REGULARISATION = 1.0
ROWS_PER_TREE = 4096


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, n_trees: int, depth: int, seed: int = 0
) -> list[Tree]:
    """Fit trees whose predictions sum to the log odds of the positive class.

    Each tree is fit on an importance sample that favours rows with large residuals, reweighted to keep sums unbiased.
    """
    rng, features = np.random.default_rng(seed), np.ascontiguousarray(features)
    quantile_indices = np.linspace(0, len(features) - 1, BINS - 1).astype(np.int64)
    edges = np.array([np.sort(column)[quantile_indices] for column in features.T])
    binned = np.column_stack(
        [np.searchsorted(*pair).astype(np.uint8) for pair in zip(edges, features.T)]
    )
    logits, trees = np.zeros(len(features)), []
    for _ in range(n_trees):
        probability = 0.5 + 0.5 * np.tanh(logits / 2)
        residual = labels - probability
        hessian = probability * (1 - probability)
        importance = np.abs(residual) + 1e-6
        sample_prob = np.minimum(1, ROWS_PER_TREE * importance / importance.sum())
        sample = np.flatnonzero(rng.random(len(features)) < sample_prob)
        trees.append(
            _grow_tree(
                binned[sample],
                edges,
                (residual / sample_prob)[sample],
                (hessian / sample_prob)[sample],
                depth,
            )
        )
        logits += trees[-1].predict(features)
    return trees


def _grow_tree(
    binned: np.ndarray,
    edges: np.ndarray,
    residual: np.ndarray,
    hessian: np.ndarray,
    depth: int,
) -> Tree:
    n_rows, n_features = binned.shape
    tree, node_ids = Tree.unsplit(depth), np.zeros(n_rows, np.int64)
    feature_bins = binned + BINS * np.arange(n_features)
    histogram_weights = [
        np.repeat(values, n_features) for values in (residual, hessian)
    ]
    for level in range(depth):
        n_nodes = 2**level
        index = (feature_bins + (node_ids * BINS * n_features)[:, None]).ravel()
        resid_sum, hess_sum = (
            np.bincount(index, weights, n_nodes * n_features * BINS)
            .reshape(n_nodes, n_features, BINS)
            .cumsum(axis=2)
            for weights in histogram_weights
        )
        right_resid_sum = resid_sum[..., -1:] - resid_sum
        right_hess_sum = hess_sum[..., -1:] - hess_sum
        score = resid_sum**2 / (
            hess_sum + L2_REGULARISATION
        ) + right_resid_sum**2 / (right_hess_sum + L2_REGULARISATION)
        gain = (score - score[..., -1:]).reshape(n_nodes, -1)
        feature, split_bin = np.divmod(
            np.where(gain.max(axis=1) > 1e-6, gain.argmax(axis=1), BINS - 1), BINS
        )
        splits = np.flatnonzero(split_bin < BINS - 1)
        tree.feature[n_nodes + splits] = feature[splits]
        tree.threshold[n_nodes + splits] = edges[feature[splits], split_bin[splits]]
        node_ids = 2 * node_ids + (
            binned[np.arange(n_rows), feature[node_ids]] > split_bin[node_ids]
        )
    resid_sum, hess_sum = (
        np.bincount(node_ids, values, 2**depth) for values in (residual, hessian)
    )
    tree.leaf_value[:] = LEARNING_RATE * resid_sum / (hess_sum + L2_REGULARISATION)
    return tree
