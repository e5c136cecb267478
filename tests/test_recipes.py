"""Tests for each model training path on small synthetic problems with known solutions."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import Vectors

from tabwright.functions.columns import union_all
from tabwright.models import blocks
from tabwright.models.catalog import RECIPES, prepare_for_inference, get_recipes
from tabwright.models.folds import FOLD_COL, LABEL_COL
from tabwright.models.training_set import FULL_FIT_ID, TrainingSet
from tabwright.models.trees.recipe import TreeEstimator
from tabwright.models.trial import cross_validate, train
from tests.support import r_squared, make_upload_df

X = np.random.default_rng(0).normal(size=(900, 4)) * [1, 1, 1, 0]
SIGNAL = 30 * X[:, 0] + 15 * X[:, 1]
LABELS = {0: SIGNAL, 2: (SIGNAL > 0) * 1.0, 3: np.digitize(SIGNAL, [-15, 15]) * 1.0}
KNOWN, NEW = np.s_[:600], np.s_[600:]

SMALL_TREE_MODELS = {
    "tree": TreeEstimator(n_trees=1, depth=6),
    "forest": TreeEstimator(n_trees=10, depth=6, bootstrap=True),
    "extra": TreeEstimator(n_trees=10, depth=6, random_cuts=True),
    "boosted": TreeEstimator(n_trees=6, depth=3, step=0.4),
}


class BrokenRecipe:
    def fit(self, training, fit_ids):
        raise ValueError("out of order")


def make_training_set(spark, n_classes, labels=None):
    labels = LABELS[n_classes] if labels is None else labels
    rows = [
        (i % 3, labels[i], features) for i, features in enumerate(X[KNOWN].tolist())
    ]
    df = make_upload_df(
        spark, f"{FOLD_COL} int, {LABEL_COL} double, features array<double>", rows
    )
    return TrainingSet.of(
        df, ["a", "b", "noise", "flat"], ["x", "y", "z"][:n_classes], 3
    )


def score_on_holdout(model, n_classes):
    predictions = model.predict(X[NEW])
    if not n_classes:
        return r_squared(SIGNAL[NEW], predictions[:, 0])
    assert predictions.min() >= 0 and predictions.sum(axis=1) == pytest.approx(1)
    return np.mean(predictions.argmax(axis=1) == LABELS[n_classes][NEW])


def fit_from_aggregates(recipe, training):
    return prepare_for_inference(
        recipe.fit_each(training.blocks, training.problems([FULL_FIT_ID]))[0]
    )


@pytest.mark.parametrize(
    ("n_classes", "names"),
    [
        (0, ["ridge", "lasso", "elastic_net"]),
        (2, ["logistic", "gaussian_bayes"]),
        (3, ["logistic"]),
    ],
)
def test_models_fitted_from_aggregates_generalize(spark, monkeypatch, n_classes, names):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 400)
    training = make_training_set(spark, n_classes)
    for name in [*names, "kernel_svm", "decision_tree", "random_forest", "extra_trees"]:
        assert (
            score_on_holdout(fit_from_aggregates(RECIPES[name], training), n_classes)
            > 0.82
        ), name


def test_default_gradient_boosting_generalizes_on_multiple_datasets_at_once(spark):
    dfs = [
        make_training_set(spark, n).rows.selectExpr("*", f"{i} as dataset")
        for i, n in enumerate(LABELS)
    ]
    problems = [
        blocks.FitProblem(i, FULL_FIT_ID, (0, 1, 2, 3), n_classes)
        for i, n_classes in enumerate(LABELS)
    ]
    models = RECIPES["gradient_boosting"].fit_each(
        blocks.Blocks.of(union_all(dfs), [600] * 3, [4] * 3), problems
    )
    assert all(
        score_on_holdout(model, n_classes) > 0.82
        for model, n_classes in zip(models, LABELS)
    )


def test_kernel_svm_derives_gamma_from_all_rows_and_warns_if_not_converged(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 100)
    with pytest.warns(blocks.NotConvergedWarning):
        svm = fit_from_aggregates(
            replace(RECIPES["kernel_svm"], max_passes=2), make_training_set(spark, 2)
        )
    assert svm.gamma == pytest.approx(1 / (4 * X[KNOWN].var()))


def test_naive_bayes_matches_spark_ml_when_independence_assumption_fails(spark):
    spark_model = NaiveBayes(modelType="gaussian").fit(
        make_training_set(spark, 3).ml_part(FULL_FIT_ID)
    )
    actual = fit_from_aggregates(
        RECIPES["gaussian_bayes"], make_training_set(spark, 3)
    ).predict(X[NEW])
    assert actual == pytest.approx(
        np.array([spark_model.predictProbability(Vectors.dense(row)) for row in X[NEW]])
    )


@pytest.mark.parametrize(
    ("n_classes", "names"),
    [
        (0, ["ridge", "lasso", "elastic_net"]),
        (2, ["gaussian_bayes"]),
        (3, ["logistic"]),
    ],
)
def test_models_fitted_from_aggregates_match_spark_ml(spark, n_classes, names):
    recipes = {
        name: replace(recipe, tolerance=1e-9) if name == "logistic" else recipe
        for name, recipe in get_recipes(names).items()
    }
    for name, model in train(make_training_set(spark, n_classes), recipes).items():
        aggregate_model = fit_from_aggregates(
            recipes[name], make_training_set(spark, n_classes)
        )
        assert model.predict(X[NEW]) == pytest.approx(
            aggregate_model.predict(X[NEW]), abs=2e-3
        )


@pytest.mark.parametrize("n_classes", [0, 2, 3])
def test_small_tree_models_generalize(spark, n_classes):
    for name, model in train(
        make_training_set(spark, n_classes), SMALL_TREE_MODELS
    ).items():
        assert score_on_holdout(model, n_classes) > 0.8, name


@pytest.mark.parametrize("classes", [[], ["x", "y"]])
def test_forest_trained_on_one_row_predicts_its_label(spark, classes):
    df = make_upload_df(
        spark,
        f"{FOLD_COL} int, {LABEL_COL} double, features array<double>",
        [(0, 1.0, [2.0])],
    )
    forest = (
        SMALL_TREE_MODELS["forest"]
        .fit(TrainingSet.of(df, ["a"], classes, 0), [1, 2])[0]
        .fetched()
    )
    assert forest.predict(np.zeros((1, 1)))[0, -1] == pytest.approx(1)


def test_cross_validation_does_not_leak_held_out_labels(spark):
    def predict_first_fold(labels):
        recipes = get_recipes(["ridge", "knn", "kernel_svm"]) | SMALL_TREE_MODELS
        cv_result = cross_validate(make_training_set(spark, 0, labels), recipes)
        return (
            cv_result.held_out()
            .where("fold = 0")
            .toPandas()
            .sort_values(["model_name", "row_no"])
            .predicted.to_numpy()
        )

    baseline = predict_first_fold(SIGNAL)
    corrupted = predict_first_fold(np.where(np.arange(900) % 3 == 0, -999, SIGNAL))
    assert len(baseline) == 7 * 200 and baseline == pytest.approx(corrupted, abs=1e-4)


def test_failing_model_scores_zero_without_affecting_others(spark):
    cv_result = cross_validate(
        make_training_set(spark, 2),
        {"broken": BrokenRecipe()} | get_recipes(["gaussian_bayes"]),
    )
    assert cv_result.failures == {"broken": "out of order"}
    last_row = cv_result.leaderboard().where("rank_no = 2").first()
    assert (last_row.model_name, last_row.cv_score, last_row.cv_std) == (
        "broken",
        0,
        None,
    )
