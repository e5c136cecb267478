"""Logistic and penalized linear regression, using Spark ML for one table and block aggregations for many datasets."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import count, stddev_pop

from tabwright.models.blocks import Blocks, Part, FitProblem, run_descent
from tabwright.models.predictors import Linear, softmax
from tabwright.models.training_set import TrainingSet
from tabwright.session import run_concurrently

MAX_ITERATIONS = 1000

# Finite substitute for the infinite log-odds of a class that always or never occurs.
MAX_CONFIDENCE = 1e9


@dataclass(frozen=True)
class LogisticEstimator:
    """Minimizes the summed log loss plus half the squared L2 norm of the weights; multinomial for over two classes."""

    tolerance: float = 1e-4

    def fit(self, training_set: TrainingSet, fit_ids: Sequence[int]) -> list[Linear]:
        return run_concurrently(
            training_set.spark,
            [partial(self._fit_part, training_set, fit_id) for fit_id in fit_ids],
        )

    def _fit_part(self, training_set: TrainingSet, fit_id: int) -> Linear:
        train_df = training_set.ml_part(fit_id)
        n_classes = len(training_set.classes)
        model = LogisticRegression(
            regParam=1 / train_df.count(),
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=self.tolerance,
        ).fit(train_df)
        weights = model.coefficientMatrix.toArray()
        bias = model.interceptVector.toArray()
        # A binomial model omits the first class, and any model omits trailing classes absent from its training data.
        pad_before = int(len(bias) == 1)
        weights = np.pad(weights, ((pad_before, n_classes), (0, 0)))[:n_classes]
        bias = np.pad(
            bias, (pad_before, n_classes), constant_values=(0, -MAX_CONFIDENCE)
        )[:n_classes]
        return Linear(weights.T, bias.clip(-MAX_CONFIDENCE, MAX_CONFIDENCE), True)

    def fit_each(self, blocks: Blocks, problems: list[FitProblem]) -> list[Linear]:
        """Fit using per-class Newton steps with momentum. During optimization, the bias is stored as the last weight."""
        initial_models = {
            p: Linear(np.zeros((len(p.view) + 1, p.n_classes)), np.zeros(1), True)
            for p in problems
        }
        models = run_descent(
            blocks,
            initial_models,
            _logistic_loss_terms,
            _logistic_newton_step,
            self.tolerance,
            MAX_ITERATIONS,
            momentum=0.6,
        )
        return [Linear(model.weights[:-1], model.weights[-1], True) for model in models]


@dataclass(frozen=True)
class PenalizedLinearEstimator:
    """Minimizes SSE/(2n) + l1*sum(|w|) + l2*sum(w^2)/2, with an unpenalized intercept.

    ``summed_l2`` adds an L2 penalty relative to the sum of squared errors (SSE) rather than the mean, as in ridge.
    """

    l1: float = 0.0
    l2: float = 0.0
    summed_l2: float = 0.0

    def fit(self, training_set: TrainingSet, fit_ids: Sequence[int]) -> list[Linear]:
        return run_concurrently(
            training_set.spark,
            [partial(self._fit_part, training_set, fit_id) for fit_id in fit_ids],
        )

    def _fit_part(self, training_set: TrainingSet, fit_id: int) -> Linear:
        train_df = training_set.ml_part(fit_id)
        n_rows, label_stddev = train_df.agg(count("*"), stddev_pop("label")).first()
        # Spark ML divides the L2 penalty by the label's standard deviation, so multiply to cancel that out.
        reg_param = self.l1 + (self.l2 + self.summed_l2 / n_rows) * (
            label_stddev or 1.0
        )
        model = LinearRegression(
            regParam=reg_param,
            elasticNetParam=self.l1 / reg_param,
            standardization=False,
            solver="normal",
            maxIter=MAX_ITERATIONS,
            tol=1e-15,
        ).fit(train_df)
        return Linear(
            model.coefficients.toArray()[:, None], np.array([model.intercept]), False
        )

    def fit_each(self, blocks: Blocks, problems: list[FitProblem]) -> list[Linear]:
        solutions = blocks.total(
            {problem: len(problem.view) for problem in problems},
            _gram_matrix,
            self._solve,
        )
        return [
            Linear(solutions[problem][:-1, None], solutions[problem][-1:], False)
            for problem in problems
        ]

    def _solve(self, n_features: int, sums: np.ndarray) -> np.ndarray:
        """Solve for the weights and bias by coordinate descent on the covariance matrix."""
        n_rows = max(sums[-1], 1)
        moments = sums.reshape(n_features + 2, -1) / n_rows
        means = moments[-1, :-1]
        covariances = moments[:-1, :-1] - np.outer(means, means)
        hessian = covariances[:-1, :-1] + (self.l2 + self.summed_l2 / n_rows) * np.eye(
            n_features
        )
        label_cov = covariances[-1, :-1]
        weights = np.linalg.lstsq(hessian, label_cov)[0]
        for _ in range(MAX_ITERATIONS if self.l1 else 0):
            previous_weights = weights.copy()
            for j in np.flatnonzero(hessian.diagonal() > 1e-12):
                residual_cov = (
                    label_cov[j] - hessian[j] @ weights + hessian[j, j] * weights[j]
                )
                weights[j] = (
                    np.sign(residual_cov)
                    * max(abs(residual_cov) - self.l1, 0)
                    / hessian[j, j]
                )
            if np.allclose(previous_weights, weights, rtol=1e-7, atol=1e-10):
                break
        return np.append(weights, means[-1] - means[:-1] @ weights)


def _gram_matrix(n_features: int, part: Part) -> np.ndarray:
    values = np.column_stack([part.features, part.labels, np.ones(len(part.labels))])
    return values.T @ values


def _logistic_loss_terms(model: Linear, part: Part) -> np.ndarray:
    """Return the loss, its gradient and the per-class diagonal blocks of its Hessian as one flat array."""
    design = np.column_stack([part.features, np.ones(len(part.labels))])
    probabilities = softmax(design @ model.weights)
    one_hot = part.labels[:, None] == np.arange(probabilities.shape[1])
    hessians = [design.T @ (design * (p * (1 - p))[:, None]) for p in probabilities.T]
    loss = -np.log(np.maximum(probabilities[one_hot], 1e-300)).sum()
    return np.concatenate(
        [[loss], (design.T @ (probabilities - one_hot)).ravel(), np.ravel(hessians)]
    )


def _logistic_newton_step(model: Linear, sums: np.ndarray) -> np.ndarray:
    weights = model.weights
    n_weights = len(model.weights)
    penalized_weights = weights * (np.arange(n_weights) < n_weights - 1)[:, None]
    gradients = sums[1 : 1 + weights.size].reshape(weights.shape) + penalized_weights
    # The full Hessian is bounded by twice its block diagonal, so updating all classes at once cannot overshoot.
    hessians = 2 * sums[1 + weights.size :].reshape(-1, n_weights, n_weights) + np.eye(
        n_weights
    )
    steps = np.linalg.solve(hessians, gradients.T[:, :, None])[:, :, 0].T
    return np.append(sums[0] + (penalized_weights**2).sum() / 2, weights - steps)
