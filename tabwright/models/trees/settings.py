"""Hyperparameters for tree models."""

import math
from dataclasses import dataclass

SEED = 42
N_BINS = 32


@dataclass(frozen=True)
class TreeParams:
    """Tree ensemble hyperparameters. Trees are boosted if the learning rate ``step`` is set, and averaged otherwise."""

    n_trees: int
    depth: int
    bootstrap: bool = False
    random_cuts: bool = False
    step: float | None = None

    def n_candidates(self, n_features: int, n_classes: int) -> int:
        """Return the number of features considered per split: sqrt for classification forests, otherwise all."""
        is_forest = self.n_trees > 1 and self.step is None
        return math.isqrt(n_features) if is_forest and n_classes else n_features
