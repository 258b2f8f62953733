"""A second-order factorization machine (Rendle, 2010) for sparse rows.

Each term has a linear weight and a short vector of latent factors, and each pair of terms in a text contributes the dot
product of their vectors. An insult and the mention of a group can therefore score higher together than separately,
which a linear model cannot express.
"""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.words import sizes_to_bounds, positions_in_runs, segment_sums


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch Adam on the logistic loss.

    ``shrinkage`` is the L1 penalty on weights and ``decay`` is the L2 penalty on factors. ``dropout`` is the fraction
    of terms dropped at each step. Toxic texts tend to contain several insults, so without dropout the most frequent
    would explain the label and rare ones would stay too weak to flag a text on their own.
    """

    rank: int = 4
    steps: int = 600
    batch_rows: int = 256
    learning_rate: float = 0.05
    shrinkage: float = 1e-5
    decay: float = 1e-3
    dropout: float = 0.2


@dataclass
class FactorizationMachine:
    """Binary classifier over CSR-style rows: concatenated feature ``indices`` with row offsets in ``bounds``.

    Each feature has one fixed value, shared by all rows that contain it.
    """

    values: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def predict(self, indices: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return self._forward(indices, bounds)[0]

    def _forward(
        self, indices: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the probabilities and per-row factor sums.

        Pairwise interactions are computed in linear time from the square of the sum minus the sum of squares.
        """
        scaled_factors = self.factors * self.values
        factor_sums = [
            segment_sums(factor[indices], bounds) for factor in scaled_factors
        ]
        unary_terms = self.weights * self.values - (scaled_factors**2).sum(axis=0) / 2
        logits = (
            self.bias
            + segment_sums(unary_terms[indices], bounds)
            + sum(total**2 for total in factor_sums) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums

    def gradients(
        self, indices: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to the bias, weights and factors."""
        probabilities, factor_sums = self._forward(indices, bounds)
        errors = (probabilities - labels) / len(labels)

        def sum_by_feature(per_row: np.ndarray) -> np.ndarray:
            return (
                np.bincount(
                    indices, np.repeat(per_row, np.diff(bounds)), len(self.values)
                )
                * self.values
            )

        weight_grads = sum_by_feature(errors)
        squared_sum_grads = np.reshape(
            [sum_by_feature(errors * total) for total in factor_sums],
            self.factors.shape,
        )
        return [
            errors.sum(keepdims=True),
            weight_grads,
            squared_sum_grads - self.factors * self.values * weight_grads,
        ]


def fit(
    indices: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    values: np.ndarray,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Train deterministically on labelled rows. With no rows, the model predicts 0.25 for every input."""
    rng = np.random.default_rng(0)
    prior_log_odds = np.log([(labels.sum() + 0.5) / (len(labels) - labels.sum() + 1.5)])
    factors = rng.normal(0, 0.01, (config.rank, len(values)))
    model = FactorizationMachine(values, prior_log_odds, np.zeros(len(values)), factors)
    parameters = [model.bias, model.weights, model.factors]
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    sizes = np.diff(bounds)

    for step in range(1, config.steps + 1 if len(labels) else 0):
        rows = rng.integers(len(labels), size=config.batch_rows)
        features = indices[
            np.repeat(bounds[rows], sizes[rows]) + positions_in_runs(sizes[rows])
        ].astype(np.intp)
        keep_mask = rng.random(len(features)) >= config.dropout
        gradients = model.gradients(
            features[keep_mask],
            sizes_to_bounds(keep_mask)[sizes_to_bounds(sizes[rows])],
            labels[rows],
        )
        gradients[1] += config.shrinkage * np.sign(model.weights)
        gradients[2] += config.decay * model.factors
        lr = 2 * config.learning_rate * (1 - step / (config.steps + 1))
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
            )
    return model
