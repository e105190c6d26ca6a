"""A second-order factorisation machine over sparse rows, with a logistic loss.

Based on Rendle, "Factorization Machines" (2010). The interaction weight of two features is the dot product of their
latent factors. For each factor, the sum over all pairs equals ``0.5 * (sum(v * x) ** 2 - sum((v * x) ** 2))``, so
the cost per row is linear rather than quadratic in its number of features.
"""

from dataclasses import dataclass

import numpy as np

from dustline.llm.ragged import Ragged

FEATURE_DTYPE = np.dtype([("index", "<i4"), ("value", "<f4")])

TRAINING_STEPS = 400
BATCH_SIZE = 64
LEARNING_RATE = 0.2
MOMENTUM = 0.9
WEIGHT_DECAY = 1e-4
INIT_SCALE = 0.01


@dataclass(frozen=True)
class FactorisationMachine:
    """A binary classifier over ``Ragged`` rows of ``FEATURE_DTYPE``.

    Feature indices must be unique within a row. The bias is learned from a constant feature.
    """

    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Ragged,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        seed: int = 0,
    ) -> "FactorisationMachine":
        """Train with mini-batch stochastic gradient descent and momentum for at least two epochs."""
        rng = np.random.default_rng(seed)
        factors = rng.normal(0, INIT_SCALE, (n_features, rank)).astype(np.float32)
        model = cls(np.zeros(n_features, np.float32), factors)
        velocities = np.zeros_like(model.weights), np.zeros_like(model.factors)
        n_steps = max(TRAINING_STEPS, 2 * len(features) // BATCH_SIZE + 1)
        for step, batch_indices in enumerate(
            np.resize(rng.permutation(len(features)), (n_steps, BATCH_SIZE))
        ):
            gradients = model.gradients(
                features.take(batch_indices), labels[batch_indices]
            )
            for parameters, velocity, gradient in zip(
                (model.weights, model.factors), velocities, gradients
            ):
                velocity *= MOMENTUM
                velocity += (
                    gradient / max(1.0, float(np.sqrt(np.square(gradient).sum())))
                    + WEIGHT_DECAY * parameters
                )
                parameters -= LEARNING_RATE * (1 - step / n_steps) * velocity
        return model

    def probabilities(self, features: Ragged) -> np.ndarray:
        return _sigmoid(self._forward(features)[0].astype(np.float64))

    def gradients(
        self, features: Ragged, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the mean loss with respect to the weights and the factors."""
        logits, factor_terms, factor_sums = self._forward(features)
        row_indices = features.rows()
        feature_indices = features.values["index"].astype(np.int64)
        weight_grads = ((_sigmoid(logits) - labels) / len(features))[
            row_indices
        ] * features.values["value"]
        factor_grads = np.ascontiguousarray(
            (weight_grads[:, None] * (factor_sums[row_indices] - factor_terms)).T
        )
        summed_grads = [
            np.bincount(feature_indices, grads, len(self.weights)).astype(np.float32)
            for grads in (weight_grads, *factor_grads)
        ]
        return summed_grads[0], np.column_stack(summed_grads[1:])

    def _forward(self, features: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        feature_indices = features.values["index"]
        values = features.values["value"]
        factor_terms = self.factors.take(feature_indices, axis=0) * values[:, None]
        factor_sums = features.sums(factor_terms)
        per_feature_terms = self.weights[feature_indices] * values - 0.5 * np.einsum(
            "ij,ij->i", factor_terms, factor_terms
        )
        return (
            features.sums(per_feature_terms) + 0.5 * np.square(factor_sums).sum(axis=1),
            factor_terms,
            factor_sums,
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
