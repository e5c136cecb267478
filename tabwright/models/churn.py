"""Logistic regression churn model, used for both reporting and scoring the request stream."""

from pyspark.sql import DataFrame

from tabwright.features.scaling import fit_standard
from tabwright.models.ensemble import Ensemble
from tabwright.models.linear import LogisticEstimator
from tabwright.models.scoring import ScoringModel
from tabwright.models.training_set import TrainingSet
from tabwright.models.trial import train
from tabwright.session import run_concurrently
from tabwright.sources.tables import CHURN, MEMBER_NUMERIC_COLUMNS

# The coefficients are published, so use a tighter tolerance than prediction alone would need.
_RECIPES = {"logistic": LogisticEstimator(tolerance=1e-10)}


def fit_churn_model(members_df: DataFrame) -> tuple[ScoringModel | None, int]:
    """Fit the churn model on labelled members. Return the model (None if a class is missing) and the row count."""
    scaler, label_counts = run_concurrently(
        members_df.sparkSession,
        [
            lambda: fit_standard(members_df, MEMBER_NUMERIC_COLUMNS),
            members_df.groupBy(CHURN.column).count().collect,
        ],
    )
    n_rows = sum(count for _, count in label_counts)
    if len(label_counts) < len(CHURN.classes):
        return None, n_rows
    training_set = TrainingSet.from_table(
        members_df, CHURN, MEMBER_NUMERIC_COLUMNS, scaler.vector()
    )
    return (
        ScoringModel.of_scaled(
            scaler, Ensemble(train(training_set, _RECIPES), CHURN.classes)
        ),
        n_rows,
    )
