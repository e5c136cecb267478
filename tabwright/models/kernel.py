"""Support vector machines with an RBF kernel, trained in a few passes over the data.

An exact kernel SVM compares every pair of rows. Here the decision function is restricted to kernels centred
on a fixed number of landmark rows (the Nystroem method) and the loss is squared. Newton's method then only
needs sums over the rows that violate the margin, which Spark aggregates for all folds at once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tabwright.models.blocks import Blocks, Part, FitProblem, run_descent
from tabwright.models.predictors import KernelMachine
from tabwright.models.training_set import TrainingSet


@dataclass(frozen=True)
class KernelEstimator:
    """One-vs-rest classification with squared hinge loss, or regression with squared ``epsilon``-insensitive loss.

    The kernel coefficient gamma is 1 / (number of features x variance of all feature values). Training stops when the
    relative change in the objective is below ``tolerance``, and warns if it has not converged after ``max_passes``.
    """

    cost: float = 1.0
    epsilon: float = 0.1
    n_landmarks: int = 256
    tolerance: float = 1e-4
    max_passes: int = 50

    def fit(
        self, training_set: TrainingSet, fit_ids: Sequence[int]
    ) -> list[KernelMachine]:
        return self.fit_each(training_set.blocks, training_set.problems(fit_ids))

    def fit_each(
        self, blocks: Blocks, problems: list[FitProblem]
    ) -> list[KernelMachine]:
        stats = blocks.total(dict.fromkeys(problems), self._landmarks_and_moments)
        initial_models = {
            problem: self._untrained(problem, stats[problem]) for problem in problems
        }
        return run_descent(
            blocks,
            initial_models,
            self._violations,
            self._newton_step,
            self.tolerance,
            self.max_passes,
        )

    def _landmarks_and_moments(self, _: None, part: Part) -> np.ndarray:
        """Compute a block's feature moments. The first block also supplies the landmarks, as its rows are in random order."""
        values = part.features.ravel()
        landmarks = np.zeros((self.n_landmarks, part.features.shape[1]))
        sample = part.features[: self.n_landmarks * part.is_first]
        landmarks[: len(sample)] = sample
        return np.concatenate(
            [
                [len(sample), len(values), values.sum(), values @ values],
                landmarks.ravel(),
            ]
        )

    def _untrained(self, problem: FitProblem, sums: np.ndarray) -> KernelMachine:
        n_sampled, n_values, total, sum_squares = sums[:4]
        landmarks = np.unique(
            sums[4:].reshape(self.n_landmarks, -1)[: max(int(n_sampled), 1)], axis=0
        )
        variance = sum_squares / n_values - (total / n_values) ** 2 if n_values else 0
        gamma = 1 / (len(problem.view) * (variance if variance > 0 else 1))
        weights = np.zeros((len(landmarks) + 1, problem.n_classes or 1))
        return KernelMachine(landmarks, gamma, weights, problem.n_classes > 0)

    def _violations(self, model: KernelMachine, part: Part) -> np.ndarray:
        """For each output, compute the Gram matrix of the basis and target over the rows that violate the margin."""
        n_weights, n_outputs = model.weights.shape
        basis = model.basis(part.features)
        labels = part.labels[:, None]
        scores = basis @ model.weights
        if model.gives_log_odds:
            targets = np.where(labels == np.arange(n_outputs), 1.0, -1.0)
            violates_margin = targets * scores < 1
        else:
            targets = labels + self.epsilon * np.sign(scores - labels)
            violates_margin = np.abs(scores - labels) > self.epsilon
        grams = np.empty((n_outputs, n_weights + 1, n_weights + 1))
        for output in range(n_outputs):
            active_rows = np.column_stack(
                [
                    basis[violates_margin[:, output]],
                    targets[violates_margin[:, output], output],
                ]
            )
            grams[output] = active_rows.T @ active_rows
        return grams

    def _newton_step(self, model: KernelMachine, flat_sums: np.ndarray) -> np.ndarray:
        """Return the current objective followed by the optimal weights for the rows that now violate the margin."""
        n_weights, n_outputs = model.weights.shape
        grams = flat_sums.reshape(n_outputs, n_weights + 1, n_weights + 1)
        penalty = 1e-6 * np.eye(n_weights)
        penalty[:-1, :-1] += model.basis(model.landmarks)[:, :-1] / (2 * self.cost)
        augmented_weights = np.vstack([model.weights, -np.ones(n_outputs)]).T
        objective = sum(
            w @ gram @ w + w[:-1] @ penalty @ w[:-1]
            for w, gram in zip(augmented_weights, grams)
        )
        weights = np.linalg.solve(grams[:, :-1, :-1] + penalty, grams[:, :-1, -1:])[
            :, :, 0
        ].T
        return np.append(objective, weights)
