"""L2-regularised logistic regression for training classifiers on samples of bounded size."""

from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-6


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class Logistic:
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        targets: np.ndarray,
        penalty: float,
        prior: float = 0.0,
    ) -> "Logistic":
        """Fit the model with damped Newton steps until convergence. Targets must be in [0, 1].

        The penalty shrinks each weight towards ``prior`` and the intercept towards zero. Empty input yields those values.
        """
        design_matrix = np.column_stack([features, np.ones(len(features))])
        prior_mean = np.append(np.full(features.shape[1], prior), 0.0)

        def compute_loss(theta: np.ndarray) -> float:
            logits = design_matrix @ theta
            return (np.logaddexp(0, logits) - targets * logits).sum() + penalty / 2 * (
                (theta - prior_mean) ** 2
            ).sum()

        theta = prior_mean
        while True:
            probs = sigmoid(design_matrix @ theta)
            gradient = design_matrix.T @ (probs - targets) + penalty * (
                theta - prior_mean
            )
            sqrt_weights = np.sqrt(probs * (1 - probs))[:, None]
            blocks = (
                x * w
                for x, w in zip(
                    np.array_split(design_matrix, 16), np.array_split(sqrt_weights, 16)
                )
            )
            step = np.linalg.solve(
                sum(block.T @ block for block in blocks) + penalty * np.eye(len(theta)),
                gradient,
            )
            current_loss = compute_loss(theta)
            while compute_loss(theta - step) > current_loss:
                step /= 2
            theta = theta - step
            if not gradient @ step > _TOLERANCE:
                return cls(theta[:-1], float(theta[-1]))

    @classmethod
    def calibrate(cls, log_odds: np.ndarray, labels: np.ndarray) -> "Logistic":
        """Fit Platt scaling to one or more columns of log odds. With no labels, the model averages the columns."""
        n_positive = labels.sum()
        targets = np.where(
            labels == 1,
            (n_positive + 1) / (n_positive + 2),
            1 / (len(labels) - n_positive + 2),
        )
        return cls.fit(log_odds, targets, penalty=1.0, prior=1 / log_odds.shape[1])

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept
