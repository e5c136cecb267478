"""Cross-validate multiple models on the same folds and build reports from their predictions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tabwright.evaluation import scores
from tabwright.evaluation.classification import class_errors
from tabwright.functions.columns import ROW_NO
from tabwright.functions.sql import array, aliased_columns, quoted
from tabwright.models.catalog import Model, Recipe, prepare_for_inference
from tabwright.models.folds import FOLD_COL, LABEL_COL
from tabwright.models.outputs import (
    ENSEMBLE,
    label_to_class_name,
    predicted_label,
    mean_prediction_expr,
    with_predictions_by_fit,
)
from tabwright.models.training_set import FULL_FIT_ID, TrainingSet
from tabwright.operators.partitions import ensure_parallelism
from tabwright.session import attempt, run_concurrently
from tabwright.sources.storage import materialize_and_release_shuffles, create_small_df

ENSEMBLE_SIZE = 3


@dataclass(frozen=True)
class CrossValidationResult:
    """Fitted models keyed by name and fit id, error messages for failed models, and per-row predictions.

    Predictions are materialized once and reused for scores, ensembles and all error reports.
    """

    training: TrainingSet
    models: Mapping[str, Mapping[int, Model]]
    failures: Mapping[str, str]
    outputs: DataFrame

    def held_out(self, ensemble: Sequence[str] = ()) -> DataFrame:
        """Return out-of-fold predictions, including the mean prediction of the ``ensemble`` models."""
        return self._log(f"fit != {FULL_FIT_ID}", ensemble)

    def refitted(self, ensemble: Sequence[str] = ()) -> DataFrame:
        """Return predictions from the models refitted on the full training set."""
        return self._log(f"fit = {FULL_FIT_ID}", ensemble)

    def final_models(self, names: Sequence[str]) -> dict[str, Model]:
        return {
            name: prepare_for_inference(self.models[name][FULL_FIT_ID])
            for name in names
        }

    def failure_report(self) -> DataFrame:
        return create_small_df(
            self.training.spark,
            self.failures.items(),
            "model_name string, error string",
        )

    def leaderboard(self) -> DataFrame:
        """Return each model's cross-validation score and rank. Failed models score 0."""
        score_rows = scores.compute_cv_scores(
            self.held_out(), self.training.task
        ).collect()
        results = {
            row.model_name: (row.cv_score, row.cv_std)
            for row in score_rows
            if row.cv_score is not None
        }
        rows = [
            (name, self.training.n_rows, *results.get(name, (0.0, None)))
            for name in self.models | self.failures
        ]
        schema = "model_name string, n_rows bigint, cv_score double, cv_std double"
        ranked_df = scores.with_rank(create_small_df(self.training.spark, rows, schema))
        return ranked_df.withColumn("in_ensemble", col("rank_no") <= ENSEMBLE_SIZE)

    def ensemble_metrics(self, members: Sequence[str]) -> DataFrame:
        """Return metrics for the members' mean prediction on the 'held_out' and 'training' splits."""
        held_out_df, refitted_df = (
            df.where(col("model_name") == ENSEMBLE).withColumn("model_name", lit(split))
            for split, df in (
                ("held_out", self.held_out(members)),
                ("training", self.refitted(members)),
            )
        )
        predictions_df = held_out_df.unionByName(refitted_df)
        if self.training.classes:
            metrics = (
                "accuracy",
                "weighted_precision",
                "accuracy as weighted_recall",
                "weighted_f1",
            )
            return (
                class_errors(predictions_df)
                .where("is_worst")
                .selectExpr("model_name as measured_on", *metrics)
            )
        mse = "avg(pow(actual - predicted, 2))"
        r2 = scores.score(self.training.task)
        return predictions_df.groupBy(col("model_name").alias("measured_on")).agg(
            *aliased_columns(
                mse=mse, rmse=f"sqrt({mse})", mae="avg(abs(actual - predicted))", r2=r2
            )
        )

    def _log(self, condition: str, ensemble: Sequence[str]) -> DataFrame:
        output_exprs = {name: quoted(name) for name in self.models} | (
            {ENSEMBLE: mean_prediction_expr(ensemble)} if ensemble else {}
        )
        structs = array(
            f"struct('{name}' as model_name, {expr} as output)"
            for name, expr in output_exprs.items()
        )
        unpivoted_df = self.outputs.where(condition).selectExpr(
            ROW_NO,
            FOLD_COL,
            LABEL_COL,
            f"inline(cast({structs} as array<struct<model_name string, output array<double>>>))",
        )
        classes = self.training.classes
        return unpivoted_df.select(
            ROW_NO,
            "model_name",
            (
                label_to_class_name(LABEL_COL, classes) if classes else col(LABEL_COL)
            ).alias("actual"),
            col(FOLD_COL).alias("fold"),
            "output",
            predicted_label("output", classes).alias("predicted"),
        )


def train(
    training_set: TrainingSet, estimators: Mapping[str, Recipe]
) -> dict[str, Model]:
    """Fit all estimators concurrently on the full training set."""
    if not training_set.n_rows:
        raise ValueError("There are no labelled rows to train on.")
    fitted = run_concurrently(
        training_set.spark,
        [
            partial(estimator.fit, training_set, [FULL_FIT_ID])
            for estimator in estimators.values()
        ],
    )
    return {
        name: prepare_for_inference(models[0])
        for name, models in zip(estimators, fitted)
    }


def cross_validate(
    training_set: TrainingSet, estimators: Mapping[str, Recipe], *, refit: bool = False
) -> CrossValidationResult:
    """Compute out-of-fold predictions and, if ``refit`` is set, predictions from a fit on the full training set.

    A model that fails to fit is recorded in ``failures`` and does not affect the others.
    """
    refit_ids = [FULL_FIT_ID] if refit else []
    fit_ids = [*range(training_set.n_folds), *refit_ids]
    results = [(None, "There are no labelled rows to train on.")] * len(estimators)
    if training_set.n_rows:
        fit_tasks = [
            partial(attempt, partial(estimator.fit, training_set, fit_ids))
            for estimator in estimators.values()
        ]
        results = run_concurrently(training_set.spark, fit_tasks)
    models = {
        name: dict(zip(fit_ids, fitted))
        for name, (fitted, error) in zip(estimators, results)
        if not error
    }
    failures = {name: error for name, (_, error) in zip(estimators, results) if error}

    when_clauses = " ".join(
        f"when {fit_id} then {training_set.vector(fit_id)}" for fit_id in fit_ids
    )
    scoring_df = (
        ensure_parallelism(training_set.rows, training_set.n_rows)
        .selectExpr("*", f"explode({array([FOLD_COL, *map(str, refit_ids)])}) as fit")
        .withColumn("features", F.expr(f"case fit {when_clauses} end"))
    )
    return CrossValidationResult(
        training_set,
        models,
        failures,
        materialize_and_release_shuffles(with_predictions_by_fit(scoring_df, models)),
    )
