"""Isolation forest anomaly detection: outliers take fewer random splits to isolate than normal rows.

Based on Liu, Ting and Zhou, "Isolation Forest" (2008).
"""

from dataclasses import dataclass

import numpy as np

from dustline.llm.trees import Tree, predict_ensemble


@dataclass(frozen=True)
class IsolationForest:
    trees: list[Tree]
    tree_rows: int

    @classmethod
    def fit(
        cls, rows: np.ndarray, n_trees: int, tree_rows: int, seed: int = 0
    ) -> "IsolationForest":
        """Fit each tree on an independent random subsample of at most ``tree_rows`` rows."""
        rng = np.random.default_rng(seed)
        sample_size = min(tree_rows, len(rows))
        return cls(
            [
                _grow_tree(rows[rng.permutation(len(rows))[:sample_size]], rng)
                for _ in range(n_trees)
            ],
            sample_size,
        )

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores: near 1 for outliers (short paths), and about 0.5 or less for normal rows."""
        mean_path_length = predict_ensemble(self.trees, rows) / len(self.trees)
        return (
            2 ** (-mean_path_length / expected_path_length(self.tree_rows))
            if self.tree_rows > 1
            else np.full(len(rows), 0.5)
        )


def expected_path_length(n_rows: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``n_rows`` rows."""
    return 2 * float((1 / np.arange(2, n_rows + 1)).sum())


def _grow_tree(rows: np.ndarray, rng: np.random.Generator) -> Tree:
    height = max(len(rows) - 1, 0).bit_length()
    tree = Tree.unsplit(height)
    stack = [(1, 0, rows)]
    while stack:
        node, depth, node_rows = stack.pop()
        splittable_features = np.flatnonzero((node_rows != node_rows[:1]).any(axis=0))
        if depth == height or not len(splittable_features):
            tree.leaf_value[(node << height - depth) - 2**height] = (
                depth + expected_path_length(len(node_rows))
            )
            continue
        tree.feature[node] = splittable_features[rng.integers(len(splittable_features))]
        values = node_rows[:, tree.feature[node]]
        tree.threshold[node] = rng.uniform(values.min(), values.max())
        above_threshold = values > tree.threshold[node]
        stack += [
            (2 * node, depth + 1, node_rows[~above_threshold]),
            (2 * node + 1, depth + 1, node_rows[above_threshold]),
        ]
    return tree
