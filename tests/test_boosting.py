"""Tests for histogram subtraction in boosting: a node's histogram is its parent's minus its sibling's."""

import numpy as np
import pytest

from tabwright.models.blocks import LonePart, Part, FitProblem
from tabwright.models.trees import boosting
from tabwright.models.trees.binning import LabelScale
from tabwright.models.trees.nodes import SplitRule
from tabwright.models.trees.settings import TreeParams


@pytest.mark.parametrize("n_classes", [0, 2, 3])
def test_histogram_subtraction_yields_same_model_and_scans_fewer_rows(
    monkeypatch, n_classes
):
    rng = np.random.default_rng(0)
    bins = rng.integers(32, size=(2000, 4)).astype(np.uint8)
    y = bins @ [1.0, 2, 0, 1] + rng.integers(20, size=2000)
    part = Part(
        bins,
        y // 30 % n_classes if n_classes else y,
        np.arange(2000, dtype=np.uint64),
        True,
        None,
    )
    scan_sizes = []
    original_histogram = SplitRule.histogram
    monkeypatch.setattr(
        SplitRule,
        "histogram",
        lambda *args: scan_sizes.append(args[3].size) or original_histogram(*args),
    )

    def fit_and_predict():
        scan_sizes.clear()
        stages = {
            FitProblem(0, 0, (), n_classes): boosting._BoostingStage(
                SplitRule(4, 4), n_classes, LabelScale(), 0.3
            )
        }
        [model] = boosting._fit_stages(
            TreeParams(n_trees=10, depth=5, step=0.3), LonePart(part), stages
        )
        return model.predict(bins), sum(scan_sizes)

    subtraction_predictions, n_scanned = fit_and_predict()
    monkeypatch.setattr(boosting, "MAX_KEPT_SUMS", 0)
    baseline_predictions, n_scanned_baseline = fit_and_predict()
    assert np.array_equal(subtraction_predictions, baseline_predictions)
    assert n_scanned < 0.6 * n_scanned_baseline

    monkeypatch.setattr(boosting, "MAX_KEPT_SUMS", 2000)
    assert np.array_equal(fit_and_predict()[0], baseline_predictions)
