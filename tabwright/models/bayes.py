"""Gaussian naive Bayes, fitted for all folds in a single aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.stat import Summarizer
from pyspark.sql.functions import col, lit

from tabwright.functions.columns import union_all
from tabwright.models.blocks import Blocks, Part, FitProblem
from tabwright.models.predictors import GaussianBayes
from tabwright.models.training_set import TrainingSet

# Fraction of the largest feature variance that is added to every variance.
VARIANCE_SMOOTHING = 1e-9


@dataclass(frozen=True)
class BayesRecipe:
    def fit(self, training: TrainingSet, fits: Sequence[int]) -> list[GaussianBayes]:
        train_df = union_all(
            training.ml_part(fit).withColumn("place", lit(fit_index))
            for fit_index, fit in enumerate(fits)
        )
        summary = Summarizer.metrics("count", "mean", "variance").summary(
            col("features")
        )
        counts = np.zeros((len(fits), len(training.classes)))
        means, variances = np.zeros((2, *counts.shape, len(training.names)))
        for fit_index, label, (count, mean, variance) in (
            train_df.groupBy("place", "label").agg(summary).collect()
        ):
            index = fit_index, int(label)
            counts[index], means[index], variances[index] = (
                count,
                mean.toArray(),
                variance.toArray() * (count - 1) / count,
            )
        models = [
            _build_from_moments(*moments) for moments in zip(counts, means, variances)
        ]
        if any(model is None for model in models):
            raise ValueError("No feature varies, so the classes cannot be told apart.")
        return models

    def fit_each(
        self, blocks: Blocks, problems: list[FitProblem]
    ) -> list[GaussianBayes | None]:
        class_sums = blocks.total(
            {problem: problem.n_classes for problem in problems}, _compute_class_sums
        )
        models = []
        for problem in problems:
            counts, sums, sums_of_squares = class_sums[problem].reshape(
                3, problem.n_classes, -1
            )
            means = sums / np.maximum(counts, 1)
            models.append(
                _build_from_moments(
                    counts[:, 0],
                    means,
                    np.maximum(sums_of_squares / np.maximum(counts, 1) - means**2, 0),
                )
            )
        return models


def _compute_class_sums(n_classes: int, part: Part) -> np.ndarray:
    one_hot_labels = np.eye(n_classes)[part.labels.astype(int)].T
    return np.array([one_hot_labels @ part.features**power for power in range(3)])


def _build_from_moments(
    counts: np.ndarray, means: np.ndarray, variances: np.ndarray
) -> GaussianBayes | None:
    priors = counts / max(counts.sum(), 1)
    largest_variance = (priors @ (variances + (means - priors @ means) ** 2)).max()
    return (
        GaussianBayes(priors, means, variances + VARIANCE_SMOOTHING * largest_variance)
        if largest_variance
        else None
    )
