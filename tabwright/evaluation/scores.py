"""Evaluation metrics for logged predictions.

A prediction log has one row per ``model_name`` and ``row_no`` with the ``actual`` and ``predicted`` values. Some
reports also read ``fold`` and ``refit_predicted``, the prediction of the model refit on all rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, row_number

from tabwright.functions.columns import ROW_NO
from tabwright.functions.sql import is_finite, aliased_columns
from tabwright.tasks import CLASSIFICATION, REGRESSION

# Scores above these thresholds usually indicate target leakage.
SUSPICIOUS_SCORE_THRESHOLDS = {CLASSIFICATION: 0.98, REGRESSION: 0.99}
MAX_TRAIN_GAP = 0.05
MAX_SCORE_RANGE = 0.15


def deduplicate_log(log_df: DataFrame, *columns: str) -> DataFrame:
    """Select the log's keys and the given columns, dropping duplicates caused by at-least-once delivery."""
    return log_df.select("model_name", ROW_NO, *columns).distinct()


def get_valid_predictions(log_df: DataFrame, task: str, *columns: str) -> DataFrame:
    """Return the deduplicated log rows that have valid actual and predicted values."""
    return deduplicate_log(
        log_df.where(_is_scorable(task, "predicted")), "actual", "predicted", *columns
    )


def score(task: str, predicted_col: str = "predicted") -> str:
    """Build the SQL aggregate for accuracy or R-squared (0 if the actual value is constant).

    Missing values are ignored, and the result is null if there are no rows to score.
    """
    if task == CLASSIFICATION:
        return f"avg(double(actual = {predicted_col}))"
    actual_expr = f"if({_is_scorable(task, predicted_col)}, actual, null)"
    unexplained_ratio = f"try_divide(avg(pow({actual_expr} - {predicted_col}, 2)), var_pop({actual_expr}))"
    return f"if(min({actual_expr}) = max({actual_expr}), 0, 1 - {unexplained_ratio})"


def compute_cv_scores(log_df: DataFrame, task: str) -> DataFrame:
    """Compute the mean (``cv_score``) and population standard deviation (``cv_std``) of each model's fold scores."""
    fold_scores_df = log_df.groupBy("model_name", "fold").agg(
        *aliased_columns(score=score(task))
    )
    return fold_scores_df.groupBy("model_name").agg(
        *aliased_columns(
            n_folds="int(count(score))",
            cv_score="avg(score)",
            cv_std="stddev_pop(score)",
        )
    )


def with_rank(scores_df: DataFrame) -> DataFrame:
    """Add ``rank_no`` by descending ``cv_score``, breaking ties by name. Expects one row per model."""
    rank_window = Window.orderBy(F.round("cv_score", 9).desc(), "model_name")
    return scores_df.withColumn("rank_no", row_number().over(rank_window))


def rank_regressors(log_df: DataFrame) -> DataFrame:
    """Rank the models in a log of valid predictions, and compare each with the mean ensemble of all models."""
    ensemble_df = log_df.groupBy(ROW_NO, "fold", "actual").agg(
        avg("predicted").alias("predicted")
    )
    # Score the ensemble together with the individual models; it is identified by a null model_name.
    scores_df = compute_cv_scores(
        log_df.unionByName(ensemble_df, allowMissingColumns=True), REGRESSION
    )
    comparison_df = scores_df.selectExpr(
        "*", "max(if(model_name is null, cv_score, null)) over () as ensemble_score"
    )
    return with_rank(comparison_df.where("model_name is not null")).selectExpr(
        "* except (ensemble_score)",
        "ensemble_score",
        "ensemble_score - cv_score as ensemble_gain",
    )


def detect_overfitting(log_df: DataFrame, task: str) -> DataFrame:
    """Flag implausibly high scores, large train-validation gaps, and a wide score range across models."""
    train_scores_df = log_df.groupBy("model_name").agg(
        *aliased_columns(train_score=score(task, "refit_predicted"))
    )
    scores_df = (
        compute_cv_scores(log_df, task)
        .where("cv_score is not null")
        .join(train_scores_df, "model_name")
    )
    return scores_df.selectExpr(
        f"'{task}' as task_type",
        "model_name",
        "cv_score",
        "train_score",
        "train_score - cv_score as gap",
        f"cv_score > {SUSPICIOUS_SCORE_THRESHOLDS[task]} as too_high",
        f"too_high or coalesce(gap > {MAX_TRAIN_GAP}, false) as is_suspicious",
        "max(cv_score) over () - min(cv_score) over () as score_range",
        "stddev_pop(cv_score) over () as score_std",
    ).withColumn("models_disagree", col("score_range") > MAX_SCORE_RANGE)


def _is_scorable(task: str, predicted_col: str) -> str:
    if task == CLASSIFICATION:
        return f"actual is not null and {predicted_col} is not null"
    return f"{is_finite('actual')} and {is_finite(predicted_col)}"
