"""Tests for the shuffle volume and compute cost of forest training and scoring."""

import math
from pathlib import Path

import numpy as np
import pytest

from tabwright.functions.vectors import to_matrix
from tabwright.limits import BROADCAST_BYTES, TREE_PAGE_CELLS
from tabwright.models.blocks import Part
from tabwright.models.folds import FOLD_COL
from tabwright.models.outputs import with_predictions_by_fit
from tabwright.models.predictors import Trees
from tabwright.models.training_set import FULL_FIT_ID
from tabwright.models.trees import forest, paged
from tabwright.models.trees.binning import LabelScale
from tabwright.models.trees.nodes import Nodes, SplitRule, uniform
from tabwright.models.trees.recipe import TreeEstimator
from tabwright.operators import array_sums
from tests.support import make_training_set

X = np.random.default_rng(0).normal(size=(2500, 64))
CLASSES = np.digitize(X[:, 0] + X[:, 1] * X[:, 2], [-1, 1])


def test_trees_in_a_bundle_share_one_copy_of_training_rows(
    spark, configure, monkeypatch
):
    configure(TREE_PAGE_CELLS, 50_000)
    training = make_training_set(spark, X, CLASSES, 3)
    n_bytes = []
    original_group_by = forest.by_costly_groups

    def record_shuffle_bytes(packed_df, *args, **kwargs):
        n_bytes.append(packed_df.selectExpr("sum(length(arrays))").first()[0])
        return original_group_by(packed_df, *args, **kwargs)

    def fit_and_predict(n_pages: int) -> np.ndarray:
        monkeypatch.setattr(forest, "pages_per_bundle", lambda *args: n_pages)
        return (
            TreeEstimator(n_trees=20, depth=8, bootstrap=True)
            .fit(training, [FULL_FIT_ID])[0]
            .fetched()
            .predict(X)
        )

    monkeypatch.setattr(forest, "by_costly_groups", record_shuffle_bytes)
    assert np.array_equal(
        fit_and_predict(1), fit_and_predict(paged.pages_per_bundle(spark, 1_000_000))
    )
    assert n_bytes[1] < n_bytes[0] / 4


def test_small_forests_score_folds_without_a_shuffle(spark, configure):
    training = make_training_set(spark, X[:, :5], CLASSES, 3)
    fit_ids = [0, 1, 2]
    models = {
        "forest": dict(
            zip(
                fit_ids,
                TreeEstimator(n_trees=6, depth=8, bootstrap=True).fit(
                    training, fit_ids
                ),
            )
        )
    }
    input_df = training.rows.withColumnRenamed(FOLD_COL, "fit")
    broadcast_df = with_predictions_by_fit(input_df, models)
    configure(BROADCAST_BYTES, 0)
    joined_df = with_predictions_by_fit(input_df, models)
    assert b"Shuffled" not in broadcast_df.rdd.toDebugString()
    actual, expected = (
        to_matrix(df.toArrow().sort_by("row_no")["forest"])
        for df in (broadcast_df, joined_df)
    )
    assert np.abs(actual - expected).max() < 2e-13


def test_forest_training_leaves_no_shuffle_files(spark):
    training = make_training_set(spark, X, CLASSES, 3)
    assert training.blocks.counts == [2]
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir.getPath()).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    [model] = TreeEstimator(n_trees=3, depth=8).fit(training, [FULL_FIT_ID])
    assert list_shuffle_files() <= files_before
    assert model.fetched().predict(X).sum(axis=1) == pytest.approx(1)


@pytest.mark.parametrize("value", [0, 7, 256, 70_000, 2.0**32, -1, 0.5, np.nan, np.inf])
def test_sparse_partial_sums_are_serialized_compactly_and_losslessly(value):
    sums = np.zeros(10_001)
    sums[::50], sums[-1] = 3, value
    [serialized] = array_sums._sum_partition(lambda _: [(4, sums)], None, [None])
    [(key, deserialized)] = array_sums._read_partials(serialized)
    assert key == 4 and np.array_equal(deserialized, sums, equal_nan=True)
    assert serialized.nbytes < sums.nbytes / 20


def test_large_row_block_is_routed_through_trees_in_batches(monkeypatch):
    bins = np.random.default_rng(1).integers(32, size=(40_000, 2)).astype(np.uint8)
    part = Part(
        bins, bins[:, 0] * 1.0, np.arange(len(bins), dtype=np.uint64), True, None
    )
    estimator = TreeEstimator(n_trees=20, depth=3, bootstrap=True)
    rule = SplitRule(2, 2)
    roots = np.arange(20)
    state = forest._GrowthState(
        estimator, rule, LabelScale(), None, Nodes.roots(20, rule, 0), roots[:0], roots
    )
    batch_sizes, original_reached = [], Trees.reached
    monkeypatch.setattr(
        Trees,
        "reached",
        lambda *args: batch_sizes.append(len(args[2])) or original_reached(*args),
    )
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])
    for tree, sums in enumerate(state.histogram(part)):
        weights = np.searchsorted(poisson_cdf, uniform(part.draws, tree))
        assert np.array_equal(
            sums[1].T,
            [np.bincount(bins[:, 1], w) for w in (weights, weights * part.labels)],
        )
    assert batch_sizes == [16, 4]


@pytest.mark.parametrize("n_classes, n_slots", [(0, 9), (3, 3)])
def test_random_splits_from_left_right_sums_match_full_histograms(
    monkeypatch, n_classes, n_slots
):
    rng = np.random.default_rng(2)
    rule = SplitRule(9, n_slots, n_classes, random_cuts=True)
    bins = rng.integers(32, size=(900, 9)).astype(np.uint8)
    rows = np.arange(900)
    seeds = Nodes.roots(60, rule, 0).seed
    node_indices = rows % 60
    weights = rng.integers(1, 4, size=900) * 1.0
    labels = rng.integers(3, size=900) * 1.0
    histogram = rule.histogram(
        seeds,
        np.ascontiguousarray(bins.T),
        node_indices[None],
        weights[None],
        labels[None],
    )
    expected = rule.splits_of_histogram(seeds, histogram)
    monkeypatch.setattr(
        SplitRule, "cells", lambda *args: pytest.fail("A histogram was taken.")
    )
    actual = rule.splits_of_entries(seeds, bins, rows, node_indices, weights, labels)
    has_gain = expected[:, 3] > 0
    assert (
        has_gain.any()
        and np.array_equal(actual[has_gain], expected[has_gain])
        and not actual[~has_gain, 3].any()
    )


def test_large_forest_scoring_shuffles_each_row_once_per_bundle(
    spark, configure, monkeypatch
):
    configure(TREE_PAGE_CELLS, 50_000)
    training = make_training_set(spark, X, CLASSES, 3)
    fit_ids = [0, 1, 2]
    by_fit = dict(
        zip(
            fit_ids,
            TreeEstimator(n_trees=12, depth=30, random_cuts=True).fit(
                training, fit_ids
            ),
        )
    )
    expected = np.stack([model.fetched().predict(X) for model in by_fit.values()])[
        np.arange(len(X)) % 3, np.arange(len(X))
    ]
    configure(BROADCAST_BYTES, 0)
    n_shuffled = spark.sparkContext.accumulator(0)
    original_bundle_sums = paged._bundle_sums
    monkeypatch.setattr(paged, "pages_per_bundle", lambda *args: 8)
    monkeypatch.setattr(
        paged,
        "_bundle_sums",
        lambda *args: n_shuffled.add(len(args[1])) or original_bundle_sums(*args),
    )
    scored = with_predictions_by_fit(
        training.rows.withColumnRenamed(FOLD_COL, "fit"), {"forest": by_fit}
    ).toArrow()
    assert to_matrix(scored.sort_by("row_no")["forest"]) == pytest.approx(expected)
    assert len(X) <= n_shuffled.value <= 12 * len(X) / 2


def test_rows_are_routed_to_correct_subtrees_in_a_page_with_many_roots(spark):
    training = make_training_set(spark, X[:600, :5], CLASSES[:600], 3)
    [model] = TreeEstimator(n_trees=100, depth=3, bootstrap=True).fit(
        training, [FULL_FIT_ID]
    )
    assert 128 <= model.crown.exits[:, 1].max() < 256
    scored = paged.paged_outputs(
        training.rows.selectExpr("*", "0 as fit"), {0: model}
    ).toArrow()
    assert to_matrix(scored.sort_by("row_no")["output"]) == pytest.approx(
        model.fetched().predict(X[:600, :5])
    )
