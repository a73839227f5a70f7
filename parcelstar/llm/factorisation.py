"""A second-order factorisation machine for binary classification (Rendle, 2010)."""

from dataclasses import dataclass

import numpy as np

from parcelstar.llm.arrays import lengths_to_bounds, row_sums, sigmoid


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix of ``features`` (unique per row) and ``values``; ``bounds`` are row offsets."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(self.bounds[row], self.bounds[row + 1])
        return self.features[entries], self.values[entries]

    def extended(self, features: np.ndarray, values: np.ndarray) -> "SparseRows":
        """Return a copy with ``features`` and ``values`` (same shape) appended row by row."""
        positions = np.repeat(self.bounds[1:], features.shape[1])
        return SparseRows(
            np.insert(self.features, positions, features.ravel()),
            np.insert(self.values, positions, values.ravel()),
            lengths_to_bounds(np.diff(self.bounds) + features.shape[1]),
        )

    @classmethod
    def stacked(cls, parts: list["SparseRows"]) -> "SparseRows":
        return cls(
            np.concatenate([part.features for part in parts]),
            np.concatenate([part.values for part in parts]),
            lengths_to_bounds(np.concatenate([np.diff(part.bounds) for part in parts])),
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for stochastic gradient descent with one row per step."""

    rank: int = 8
    steps: int = 30_000
    learning_rate: float = 0.1
    weight_decay: float = 1e-3
    factor_decay: float = 1e-2
    seed: int = 0


@dataclass
class FactorisationMachine:
    """Models each pairwise interaction weight as the inner product of the features' ``factors``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Compute logits in linear time, using (sum^2 - sum of squares) / 2 for pairwise terms."""
        logits = self.bias + row_sums(
            self.weights[rows.features] * rows.values, rows.bounds
        )
        for factor in self.factors.take(rows.features, axis=0).T:
            terms = factor * rows.values
            logits += (
                row_sums(terms, rows.bounds) ** 2 - row_sums(terms**2, rows.bounds)
            ) / 2
        return logits

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        config: TrainingConfig = TrainingConfig(),
    ) -> "FactorisationMachine":
        """Fit the model by minimising the logistic loss.

        Feature indices must be below ``n_features``. With no training rows, all logits are 0.
        """
        rng = np.random.default_rng(config.seed)
        model = cls(
            0.0, np.zeros(n_features), np.zeros((n_features, config.rank), np.float32)
        )
        if not len(rows):
            return model
        seen_features = np.unique(rows.features)
        model.factors[seen_features] = rng.normal(
            0, 0.05, (len(seen_features), config.rank)
        )
        order = rng.permutation(np.resize(rng.permutation(len(rows)), config.steps))
        for step, row in enumerate(order):
            lr = config.learning_rate * (1 - step / config.steps)
            model._descend(*rows[row], labels[row], lr, config)
        return model

    def _descend(
        self,
        features: np.ndarray,
        values: np.ndarray,
        label: int,
        lr: float,
        config: TrainingConfig,
    ) -> None:
        weights = self.weights[features]
        factors = self.factors.take(features, axis=0)
        terms = factors * values[:, None]
        sums = values @ factors
        logit = self.bias + weights @ values + (sums @ sums - np.vdot(terms, terms)) / 2
        error = sigmoid(logit) - label
        factor_gradients = (error * values)[:, None] * (sums - terms)
        self.bias -= lr * error
        self.weights[features] = weights - lr * (
            error * values + config.weight_decay * weights
        )
        self.factors[features] = factors - lr * (
            factor_gradients + config.factor_decay * factors
        )
