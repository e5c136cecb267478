"""Gradient boosting for squared error and log loss. Each pass grows one level for all folds, classes and datasets."""

from collections import defaultdict
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tabwright.functions.vectors import iter_row_slices
from tabwright.models.blocks import Blocks, Part, Passes, FitProblem
from tabwright.models.predictors import Trees, softmax
from tabwright.models.trees.binning import (
    LABEL_QUANTIZATION_STEPS,
    LabelScale,
    binned,
    compute_label_scales,
)
from tabwright.models.trees.nodes import Nodes, SplitRule
from tabwright.models.trees.settings import N_BINS, SEED, TreeParams

# Each pass re-evaluates the trees added since the scores were last checkpointed.
STAGES_PER_CHECKPOINT = 8

# Levels with at most this many sums use histogram subtraction: only the lower-weight sibling is aggregated,
# and the other's histogram is derived from the parent's.
MAX_KEPT_SUMS = 1 << 21

# Prevents confidently classified rows from causing very large Newton steps.
MIN_HESSIAN = 0.02


@dataclass
class _BoostingStage:
    """State of a boosting stage, which grows one tree for regression or binary classification, else one per class."""

    rule: SplitRule
    n_classes: int
    scale: LabelScale
    step: float
    recent: Trees | None = None
    nodes: Nodes | None = None
    chosen: np.ndarray | None = None
    measured: np.ndarray | None = None

    @property
    def n_scores(self) -> int:
        return self.n_classes if self.n_classes > 2 else 1

    def begin(self) -> None:
        self.nodes, self.chosen = Nodes.roots(
            self.n_scores, self.rule, SEED
        ), np.arange(self.n_scores)

    def end(self) -> None:
        trees = self.nodes.as_trees(self.n_scores, self._moves())
        self.recent = replace(
            Trees.sum_of([self.recent, trees]) if self.recent else trees,
            n_scores=self.n_scores,
        )

    def scores(self, part: Part) -> np.ndarray:
        scores = (
            np.zeros((len(part.labels), self.n_scores))
            if part.carried is None
            else part.carried
        )
        return scores + self.recent.predict(part.features) if self.recent else scores

    def histogram(self, part: Part) -> np.ndarray:
        """Compute histograms for the ``measured`` nodes. Rows outside those nodes are filtered out before scoring."""
        seeds = self.nodes.seed[self.measured]
        positions = self.nodes.places_of_rows(
            self.measured, part.features, np.arange(self.n_scores)
        )
        active_rows = np.flatnonzero((positions >= 0).any(axis=0))
        part, positions = (
            part.of_rows(active_rows),
            positions.take(active_rows, axis=1).T.ravel(),
        )
        (hessians, residuals), entries = self._gradients(part), np.flatnonzero(
            positions >= 0
        )
        sums = np.zeros((len(seeds), self.rule.n_slots, N_BINS, self.rule.n_sums))
        for chunk in iter_row_slices(
            len(entries), self.rule.n_features, max_cells=max(1 << 21, 8 * sums.size)
        ):
            indices = entries[chunk]
            columns = part.features.take(indices // self.n_scores, axis=0).T
            sums += self.rule.histogram(
                seeds,
                columns,
                *(arr.take(indices)[None] for arr in (positions, hessians, residuals))
            )
        return sums

    def lighter_siblings(self) -> np.ndarray:
        left, right = self.chosen[::2], self.chosen[1::2]
        return np.where(
            self.nodes.sums[left, 0] <= self.nodes.sums[right, 0], left, right
        )

    def advance(self, sums: np.ndarray, parent_sums: np.ndarray | None) -> np.ndarray:
        """Split the ``chosen`` nodes using the ``measured`` histograms and return the histograms of those that split."""
        sums = sums.reshape(len(self.measured), -1)
        chosen = self.chosen
        if parent_sums is not None:
            level_sums = np.empty((len(chosen), sums.shape[1]))
            measured_idx = self.measured - chosen[0]
            level_sums[measured_idx], level_sums[measured_idx ^ 1] = (
                sums,
                parent_sums - sums,
            )
            sums = level_sums
        self.chosen = self.nodes.split(chosen, self.best_splits(sums))
        return sums[self.nodes.left[chosen] != chosen]

    def best_splits(self, histogram: np.ndarray) -> np.ndarray:
        return self.rule.splits_of_histogram(self.nodes.seed[self.chosen], histogram)

    def as_trees(self, is_first: bool) -> Trees:
        values = self.scale.centre * is_first + self.scale.unit * self._moves()
        if self.n_classes == 2:
            values = np.pad(values, ((0, 0), (1, 0)))
        return self.nodes.as_trees(self.n_scores, values)

    def _moves(self) -> np.ndarray:
        return (
            self.step * self.nodes.sums[:, 1:] / np.maximum(self.nodes.sums[:, :1], 1)
        )

    def _gradients(self, part: Part) -> tuple[np.ndarray, np.ndarray]:
        """Return the Hessian and negative gradient of the loss for each row and score, quantized to integers."""
        scores = self.scores(part)
        if not self.n_classes:
            return np.ones_like(scores), np.rint(
                self.scale.in_units(part.labels)[:, None] - scores
            )
        probs = softmax(scores) if self.n_scores > 1 else (1 + np.tanh(scores / 2)) / 2
        one_hot = part.labels[:, None] == (
            np.arange(self.n_scores) if self.n_scores > 1 else 1
        )
        hessians = np.maximum(probs * (1 - probs), MIN_HESSIAN)
        return np.rint(hessians * LABEL_QUANTIZATION_STEPS), np.rint(
            (one_hot - probs) * LABEL_QUANTIZATION_STEPS
        )


def boost(
    settings: TreeParams, blocks: Blocks, problems: list[FitProblem]
) -> list[Trees]:
    """Fit gradient-boosted trees for each problem.

    Scores start at the mean label or at zero log-odds. Each tree takes a Newton step scaled by the learning rate
    ``settings.step``.
    """
    binned_data = binned(blocks)
    binned_models = binned_data.blocks.solved(
        _init_stages(settings, blocks, problems), partial(_fit_stages, settings)
    )
    return [
        binned_models.pop(problem).on_features(binned_data.edges_of(problem))
        for problem in problems
    ]


def boost_single_block(
    settings: TreeParams, blocks: Blocks, problems: list[FitProblem]
) -> DataFrame:
    """Like ``boost``, for problems whose binned rows fit in one block. Return a model DataFrame keyed by ``number``."""
    binned_data = binned(blocks)
    stages = _init_stages(settings, blocks, problems)

    def fit_problem(
        passes: Passes, states: dict[FitProblem, tuple[_BoostingStage, np.ndarray]]
    ) -> list[Trees]:
        [(problem, (stage, edges))] = states.items()
        return [
            trees.on_features(edges)
            for trees in _fit_stages(settings, passes, {problem: replace(stage)})
        ]

    return binned_data.blocks.solved_alone(
        {
            problem: (stages[problem], binned_data.edges_of(problem))
            for problem in problems
        },
        fit_problem,
    )


def _init_stages(
    settings: TreeParams, blocks: Blocks, problems: list[FitProblem]
) -> dict[FitProblem, _BoostingStage]:
    return {
        problem: _BoostingStage(
            SplitRule(len(problem.view), len(problem.view)),
            problem.n_classes,
            scale,
            settings.step,
        )
        for problem, scale in compute_label_scales(blocks, problems).items()
    }


def _grow_level(
    passes: Passes,
    stages: dict[FitProblem, _BoostingStage],
    parent_sums: dict[FitProblem, np.ndarray],
) -> dict[FitProblem, np.ndarray]:
    """Split every stage's ``chosen`` nodes in one pass. Return their histograms for the next level if small enough."""

    def count_sums() -> int:
        return sum(
            len(s.measured) * s.rule.n_slots * N_BINS * s.rule.n_sums
            for s in stages.values()
        )

    for stage in stages.values():
        stage.measured = stage.chosen
    if count_sums() > MAX_KEPT_SUMS:
        for problem, splits in passes.total(
            stages, _BoostingStage.histogram, _BoostingStage.best_splits, count_sums()
        ).items():
            stages[problem].chosen = stages[problem].nodes.split(
                stages[problem].chosen, splits
            )
        return {}
    for problem in stages.keys() & parent_sums.keys():
        stages[problem].measured = stages[problem].lighter_siblings()
    histograms = passes.total(
        stages, _BoostingStage.histogram, lambda _, sums: sums, count_sums()
    )
    return {
        problem: stages[problem].advance(sums, parent_sums.get(problem))
        for problem, sums in histograms.items()
    }


def _fit_stages(
    settings: TreeParams, passes: Passes, stages: dict[FitProblem, _BoostingStage]
) -> list[Trees]:
    fitted_trees = defaultdict(list)
    for iteration in range(settings.n_trees):
        if iteration and iteration % STAGES_PER_CHECKPOINT == 0:
            passes = passes.carrying(stages, _BoostingStage.scores)
            for stage in stages.values():
                stage.recent = None
        for stage in stages.values():
            stage.begin()
        parent_sums = {}
        for _ in range(settings.depth):
            active_stages = {
                problem: stage for problem, stage in stages.items() if len(stage.chosen)
            }
            parent_sums = _grow_level(passes, active_stages, parent_sums)
        for problem, stage in stages.items():
            stage.end()
            fitted_trees[problem].append(stage.as_trees(is_first=iteration == 0))
    return [
        replace(
            Trees.sum_of(fitted_trees[problem]),
            gives_log_odds=problem.n_classes > 0,
            n_scores=stage.n_scores,
        )
        for problem, stage in stages.items()
    ]
