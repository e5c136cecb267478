"""Tests for which data stays on the executors during block-based training."""

import numpy as np
import pytest

from tabwright.models import blocks
from tabwright.models.training_set import FULL_FIT_ID
from tests.support import make_training_set


def test_large_aggregates_are_finalized_before_collecting_to_driver(spark, monkeypatch):
    training_set = make_training_set(spark, np.ones((5000, 1)), np.ones(5000))
    df_class = type(training_set.blocks.table)
    collected_tables = []
    original_to_arrow = df_class.toArrow
    monkeypatch.setattr(
        df_class,
        "toArrow",
        lambda df: collected_tables.append(original_to_arrow(df))
        or collected_tables[-1],
    )
    states = dict.fromkeys(training_set.problems([FULL_FIT_ID]))
    totals = training_set.blocks.total(
        states,
        lambda _, part: np.full(100_000, len(part.labels)),
        lambda _, sums: sums[:1],
    )
    assert list(totals.values()) == [5000]
    assert sum(table.nbytes for table in collected_tables) < 100
