"""Estimator for decision trees, forests and gradient-boosted trees."""

from collections.abc import Sequence
from dataclasses import dataclass

from tabwright.models.blocks import Blocks, FitProblem
from tabwright.models.predictors import Trees
from tabwright.models.training_set import TrainingSet
from tabwright.models.trees.boosting import boost
from tabwright.models.trees.forest import grow_forests
from tabwright.models.trees.paged import PagedForest
from tabwright.models.trees.settings import TreeParams


@dataclass(frozen=True)
class TreeEstimator(TreeParams):
    def fit(
        self, training_set: TrainingSet, fit_ids: Sequence[int]
    ) -> list[Trees | PagedForest]:
        return self.fit_each(training_set.blocks, training_set.problems(fit_ids))

    def fit_each(
        self, blocks: Blocks, problems: list[FitProblem]
    ) -> list[Trees | PagedForest]:
        return (boost if self.step else grow_forests)(self, blocks, problems)
