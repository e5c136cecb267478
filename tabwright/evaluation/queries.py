"""Jobs that evaluate logged predictions from external models."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.evaluation import scores
from tabwright.sources.storage import materialize
from tabwright.sources.tables import ORDER_STATUSES, read_table
from tabwright.tasks import CLASSIFICATION, REGRESSION

LOG_TABLE_BY_TASK = {
    CLASSIFICATION: "class_predictions",
    REGRESSION: "value_predictions",
}
SEGMENT_COLUMNS = (
    "total_sales",
    "quantity",
    "unit_price",
    "discount",
    "shipping_cost",
    "delivery_days",
)
CONTEXT_COLUMNS = ("order_id", "customer_id", "ordered_at", "ship_region", "channel")


def model_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank regressors by cross-validated R-squared, and measure the gain from an averaging ensemble."""
    return scores.rank_regressors(
        _read_valid_predictions(spark, sf_dir, REGRESSION, "fold")
    )


def overfitting_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag models with suspiciously high scores or a large gap between training and held-out scores."""
    classifier_report, regressor_report = (
        scores.detect_overfitting(
            materialize(
                scores.deduplicate_log(
                    read_table(spark, sf_dir, log_table),
                    "fold",
                    "actual",
                    "predicted",
                    "refit_predicted",
                )
            ),
            task,
        )
        for task, log_table in LOG_TABLE_BY_TASK.items()
    )
    return classifier_report.unionByName(regressor_report)


def _read_valid_predictions(
    spark: SparkSession, sf_dir: str, task: str, *columns: str
) -> DataFrame:
    return scores.get_valid_predictions(
        read_table(spark, sf_dir, LOG_TABLE_BY_TASK[task]), task, *columns
    )
