"""Tests that tree training is independent of data size and partitioning and has no node count limit."""

import numpy as np
import pytest

from tabwright.functions.vectors import to_matrix
from tabwright.limits import BROADCAST_BYTES, TREE_PAGE_CELLS
from tabwright.models import blocks, predictors
from tabwright.models.outputs import with_predictions
from tabwright.models.training_set import FULL_FIT_ID
from tabwright.models.trees import boosting
from tabwright.models.trees.binning import binned
from tabwright.models.trees.recipe import TreeEstimator
from tests.support import fit_model, make_training_set

X = np.random.default_rng(0).normal(size=(3000, 5))
Y = 3 * X[:, 0] + X[:, 1] * X[:, 2] + np.random.default_rng(1).normal(size=3000)


def test_stump_selects_split_with_lowest_squared_error(spark):
    rng = np.random.default_rng(1)
    x = rng.permuted(np.tile(np.arange(200.0)[:, None] % 20, 3), axis=0)
    y = rng.normal(size=200)
    left_masks = (
        x[:, feature] <= threshold for feature in range(3) for threshold in range(19)
    )
    min_sse = min(
        y[left].var() * left.sum() + y[~left].var() * (~left).sum()
        for left in left_masks
    )
    stump = fit_model(spark, TreeEstimator(n_trees=1, depth=1), x, y)
    assert ((stump.predict(x)[:, 0] - y) ** 2).sum() == pytest.approx(min_sse)


def test_deep_tree_on_large_dataset_grows_single_row_leaves(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(70_000, 6))
    y = x @ rng.normal(size=6)
    tree = fit_model(spark, TreeEstimator(n_trees=1, depth=30), x, y)
    assert np.isclose(tree.predict(x)[:, 0], y, atol=1e-4).mean() > 0.999


@pytest.mark.parametrize("n_classes", [0, 3])
def test_paged_and_histogram_splitting_produce_same_forest(spark, configure, n_classes):
    y = np.digitize(Y, [-1, 1]) if n_classes else Y
    estimator = TreeEstimator(n_trees=5, depth=7, bootstrap=True, random_cuts=True)
    paged_model = fit_model(spark, estimator, X, y, n_classes)
    configure(TREE_PAGE_CELLS, 2000)
    histogram_model = fit_model(spark, estimator, X, y, n_classes, partitions=1)
    assert np.array_equal(paged_model.predict(X), histogram_model.predict(X))


@pytest.mark.parametrize("n_classes", [0, 3])
def test_shallow_trees_on_large_dataset_skip_page_shuffle(
    spark, monkeypatch, n_classes
):
    x = np.random.default_rng(4).normal(size=(9000, 5))
    y = x[:, 0] + x[:, 1] * x[:, 2]
    training_set = make_training_set(
        spark, x, np.digitize(y, [-1, 1]) if n_classes else y, n_classes
    )
    estimator = TreeEstimator(n_trees=4, depth=3, bootstrap=True)
    [unpaged] = estimator.fit(training_set, [FULL_FIT_ID])
    assert unpaged.pages.isEmpty()

    monkeypatch.setattr("tabwright.models.trees.forest.MAX_UNPAGED_NODES", 0)
    [paged] = estimator.fit(training_set, [FULL_FIT_ID])
    assert not paged.pages.isEmpty()
    assert np.array_equal(unpaged.fetched().predict(x), paged.fetched().predict(x))
    scored = (
        with_predictions(training_set.part(FULL_FIT_ID), {"forest": unpaged})
        .toArrow()
        .sort_by("row_no")
    )
    assert to_matrix(scored["forest"]) == pytest.approx(paged.fetched().predict(x))


def test_level_wise_and_per_row_traversal_reach_same_leaves(spark):
    trees = fit_model(
        spark, TreeEstimator(n_trees=7, depth=9, random_cuts=True), X[:500], Y[:500]
    )
    assert np.array_equal(
        trees.reached(X, trees.roots),
        trees.leaves(X, np.arange(len(X)), trees.roots[:, None]),
    )


@pytest.mark.parametrize("depth", [1, 6, 8, 10])
def test_upper_level_traversal_uses_one_bit_per_row(monkeypatch, depth):
    rng = np.random.default_rng(depth)
    nodes = np.arange((2 << depth) - 1)
    x = X[:203]
    children = np.where(
        nodes[:, None] < len(nodes) // 2, 2 * nodes[:, None] + [1, 2], nodes[:, None]
    )
    splits = rng.integers(5, size=len(nodes)), rng.normal(size=len(nodes))
    trees = predictors.Trees(
        np.arange(3), *splits, children, rng.normal(size=(len(nodes), 2)), depth, False
    )
    n_bytes, original = [], predictors._places_below
    monkeypatch.setattr(
        predictors,
        "_places_below",
        lambda *args: n_bytes.append(args[0][0].nbytes) or original(*args),
    )
    expected = trees.value[
        trees.leaves(x, np.arange(len(x)), trees.roots[:, None])
    ].sum(axis=0)
    assert np.array_equal(trees.predict(x), expected)
    assert n_bytes == [26]


def test_extra_trees_are_all_distinct(spark):
    forest = fit_model(
        spark, TreeEstimator(n_trees=100, depth=4, random_cuts=True), X[:500], Y[:500]
    )
    tree_predictions = forest.value[
        forest.leaves(X, np.arange(len(X)), forest.roots[:, None]), 0
    ]
    assert len(np.unique(tree_predictions, axis=0)) == 100


def test_boosting_starts_from_mean_and_scales_each_tree_by_learning_rate(spark):
    x = np.array([[0.0], [1.0]] * 5)
    y = np.array([10.0, 20.0] * 5)
    model = fit_model(spark, TreeEstimator(n_trees=10, depth=1, step=0.1), x, y)
    assert model.predict(x[:2])[:, 0] == pytest.approx(
        [10 + 5 * 0.9**10, 20 - 5 * 0.9**10]
    )


def test_folds_and_classes_share_aggregation_passes(spark, monkeypatch):
    passes, sum_by_key = [], blocks.sum_by_key
    monkeypatch.setattr(
        blocks, "sum_by_key", lambda *args: passes.append(1) or sum_by_key(*args)
    )
    training_set = make_training_set(spark, X, np.digitize(Y, [-1, 0, 1]), 4)
    TreeEstimator(n_trees=2, depth=2, step=0.1).fit(
        training_set, [0, 1, 2, FULL_FIT_ID]
    )
    assert len(passes) == 1 + 2 * 2


@pytest.mark.parametrize("n_classes", [0, 3])
def test_single_block_boosting_skips_per_level_passes_and_matches_multi_block_model(
    spark, monkeypatch, n_classes
):
    x = np.random.default_rng(3).integers(2, size=(1200, 5)).astype(float)
    y = x @ [3, 1, 0, 2, 0] + x[:, 1] * x[:, 2] + np.rint(Y[:1200] / 4)
    y = np.digitize(y, [2, 5]) if n_classes else y
    estimator = TreeEstimator(
        n_trees=boosting.STAGES_PER_CHECKPOINT + 1, depth=2, step=0.3
    )
    passes, sum_by_key = [], blocks.sum_by_key
    monkeypatch.setattr(
        blocks, "sum_by_key", lambda *args: passes.append(1) or sum_by_key(*args)
    )
    single_block_model = fit_model(spark, estimator, x, y, n_classes)
    assert len(passes) <= 2

    monkeypatch.setattr(blocks, "BLOCK_ROWS", 400)
    multi_block_model = fit_model(spark, estimator, x, y, n_classes)
    assert len(passes) > estimator.n_trees * estimator.depth
    assert np.array_equal(single_block_model.predict(x), multi_block_model.predict(x))


def test_boosting_on_twelve_partitions_runs_one_job_per_level_without_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 125)
    monkeypatch.setattr(blocks, "BLOCKS_PER_TASK", 2)
    training_set = make_training_set(spark, X, Y > 0, 2)
    sc = spark.sparkContext
    assert binned(training_set.blocks).blocks.table.rdd.getNumPartitions() >= 12
    sc.setLocalProperty("spark.jobGroup.id", "boosting")
    try:
        TreeEstimator(n_trees=2, depth=2, step=0.1).fit(training_set, [FULL_FIT_ID])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("boosting")) == 2 * 2
