"""Registry of candidate models and their default hyperparameters."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from typing import Protocol

from tabwright.models.bayes import BayesRecipe
from tabwright.models.blocks import Blocks, FitProblem
from tabwright.models.kernel import KernelEstimator
from tabwright.models.linear import LogisticEstimator, PenalizedLinearEstimator
from tabwright.models.nearest import KnnModel, KnnEstimator
from tabwright.models.predictors import Predictor
from tabwright.models.training_set import TrainingSet
from tabwright.models.trees.paged import PagedForest
from tabwright.models.trees.recipe import TreeEstimator
from tabwright.tasks import CLASSIFICATION, REGRESSION

# These models store their fitted state in a DataFrame and predict via a join.
DistributedModel = KnnModel | PagedForest
Model = Predictor | DistributedModel


class Recipe(Protocol):
    """Interface for training one type of model. Register new implementations in ``RECIPES``."""

    def fit(self, training_set: TrainingSet, fit_ids: Sequence[int]) -> Sequence[Model]:
        """Train on a table of any size, once per entry in ``fit_ids`` (a held-out fold or ``FULL_FIT_ID``)."""

    def fit_each(
        self, blocks: Blocks, problems: list[FitProblem]
    ) -> Sequence[Model | None]:
        """Train on many datasets in shared passes, returning None where that is not possible. KNN needs no training."""


RECIPES: dict[str, Recipe] = {
    "logistic": LogisticEstimator(),
    "gaussian_bayes": BayesRecipe(),
    "ridge": PenalizedLinearEstimator(summed_l2=1.0),
    "lasso": PenalizedLinearEstimator(l1=1.0),
    "elastic_net": PenalizedLinearEstimator(l1=0.5, l2=0.5),
    "knn": KnnEstimator(k=5),
    "kernel_svm": KernelEstimator(),
    "decision_tree": TreeEstimator(n_trees=1, depth=30),
    "random_forest": TreeEstimator(n_trees=100, depth=10, bootstrap=True),
    "extra_trees": TreeEstimator(n_trees=100, depth=10, random_cuts=True),
    "gradient_boosting": TreeEstimator(n_trees=100, depth=6, step=0.1),
}

_SHARED_MODELS = (
    "knn",
    "kernel_svm",
    "decision_tree",
    "random_forest",
    "extra_trees",
    "gradient_boosting",
)
MODELS_BY_TASK = {
    CLASSIFICATION: ("logistic", "gaussian_bayes", *_SHARED_MODELS),
    REGRESSION: ("ridge", "lasso", "elastic_net", *_SHARED_MODELS),
}

# Cold-start recommendations and their confidence scores, used until something has been learned about a dataset.
DEFAULT_RECOMMENDATIONS = {
    CLASSIFICATION: {
        "random_forest": 0.40,
        "gradient_boosting": 0.35,
        "logistic": 0.25,
    },
    REGRESSION: {"random_forest": 0.40, "gradient_boosting": 0.35, "ridge": 0.25},
}

# Tried in this order when every recommended model has failed.
FALLBACK_MODELS = {
    CLASSIFICATION: ("random_forest", "decision_tree", "gaussian_bayes", "logistic"),
    REGRESSION: ("random_forest", "decision_tree", "ridge", "lasso"),
}


def get_recipes(names: Iterable[str]) -> dict[str, Recipe]:
    return {name: RECIPES[name] for name in names}


def get_candidate_recipes(task: str) -> dict[str, Recipe]:
    """Return a task's recipes for model selection, with shallow boosted trees and forests as deep as the decision tree."""
    max_depth = RECIPES["decision_tree"].depth
    depths = {
        "gradient_boosting": 3,
        "random_forest": max_depth,
        "extra_trees": max_depth,
    }
    return get_recipes(MODELS_BY_TASK[task]) | {
        name: replace(RECIPES[name], depth=depth) for name, depth in depths.items()
    }


def prepare_for_inference(model: Model) -> Model:
    """Return the model in the form that is fastest for repeated scoring."""
    return model.fetched() if isinstance(model, PagedForest) else model
