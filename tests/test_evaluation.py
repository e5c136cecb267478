"""Tests for evaluation reports on small prediction logs, checked against hand-computed values."""

import pytest

from tabwright.evaluation import scores
from tabwright.tasks import CLASSIFICATION, REGRESSION
from tests.support import by_key, make_upload_df


@pytest.fixture(scope="module")
def class_log(spark):
    """Classification predictions where 'rare' is never predicted and 'ghost' is never the true label."""
    pairs = [
        ("cat", "cat"),
        ("cat", "cat"),
        ("cat", "dog"),
        ("dog", "dog"),
        ("dog", "ghost"),
        ("rare", "cat"),
    ]
    rows = [("m", i % 2, *pair) for i, pair in enumerate(pairs)]
    return make_upload_df(
        spark, "model_name string, fold int, actual string, predicted string", rows
    )


@pytest.fixture(scope="module")
def value_log(spark):
    rows = [
        ("m", 0, 0.0, 1.0),
        ("m", 0, 4.0, 3.0),
        ("m", 1, 10.0, 10.0),
        ("m", 1, 20.0, 15.0),
    ]
    return make_upload_df(
        spark, "model_name string, fold int, actual double, predicted double", rows
    )


def test_cv_scores_are_averaged_across_folds(class_log, value_log):
    accuracy = scores.compute_cv_scores(class_log, CLASSIFICATION).first()
    assert (accuracy.cv_score, accuracy.cv_std) == pytest.approx((1 / 2, 1 / 6))
    r_squared = scores.compute_cv_scores(value_log, REGRESSION).first()
    assert (r_squared.cv_score, r_squared.cv_std) == pytest.approx(
        ((0.75 + 0.5) / 2, 0.125)
    )


def test_regressor_ranking_reports_ensemble_gain(value_log):
    opposite_errors_df = value_log.selectExpr(
        "row_no", "'a' as model_name", "fold", "actual", "2 * actual - predicted"
    )
    ranked = by_key(
        scores.rank_regressors(value_log.union(opposite_errors_df)), "model_name"
    )
    assert (ranked["a"].rank_no, ranked["m"].rank_no) == (1, 2)
    assert (ranked["m"].ensemble_score, ranked["m"].ensemble_gain) == pytest.approx(
        (1, 0.375)
    )


def test_perfect_refit_score_is_flagged_as_overfitting(class_log):
    result = scores.detect_overfitting(
        class_log.selectExpr("*", "actual as refit_predicted"), CLASSIFICATION
    ).first()
    assert (result.gap, result.too_high, result.is_suspicious) == (0.5, False, True)
