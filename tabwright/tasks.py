"""Prediction task types and target definitions."""

from collections.abc import Sequence
from dataclasses import dataclass

CLASSIFICATION = "classification"
REGRESSION = "regression"
TASKS = (CLASSIFICATION, REGRESSION)


@dataclass(frozen=True)
class Target:
    """A target column and its task. ``classes`` may list all class labels in code point order, if known in advance."""

    column: str
    task: str
    classes: Sequence[str] = ()
