"""Binary tree ensembles stored as arrays for vectorized prediction."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Tree:
    """A complete binary tree rooted at node 1. From node ``n``, a sample goes to ``2n + 1`` if its value of
    ``feature[n]`` exceeds ``threshold[n]``, and to ``2n`` otherwise. Unsplit nodes have an infinite threshold.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    @classmethod
    def unsplit(cls, depth: int) -> "Tree":
        return cls(
            np.zeros(2**depth, np.int64), np.full(2**depth, np.inf), np.zeros(2**depth)
        )

    def predict(self, samples: np.ndarray) -> np.ndarray:
        values = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        nodes = np.ones(len(samples), np.int64)
        for _ in range(len(self.feature).bit_length() - 1):
            nodes += nodes + (
                values[row_offsets + self.feature[nodes]] > self.threshold[nodes]
            )
        return self.leaf_value[nodes - len(self.feature)]


def predict_ensemble(trees: list[Tree], samples: np.ndarray) -> np.ndarray:
    samples = np.ascontiguousarray(samples)
    return sum((tree.predict(samples) for tree in trees), np.zeros(len(samples)))
