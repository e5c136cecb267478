"""Streaming jobs for the service's tables.

Each job processes all available data and returns its output table. When rerun with the same ``output_dir``,
it resumes from its checkpoint and reuses the model or fitted values saved by the first run.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from tabwright.functions.columns import numeric_columns
from tabwright.models.churn import fit_churn_model
from tabwright.profiling.summary import list_columns
from tabwright.sources.storage import resolve_output_dir, create_small_df
from tabwright.sources.tables import (
    PURCHASE_ID_COLUMNS,
    read_labelled_subscribers,
    read_table,
)
from tabwright.streaming import aggregates, sinks
from tabwright.streaming.row_cleaner import RowCleaner
from tabwright.streaming.sources import read_stream

CLEANED_NUMERIC_COLUMNS = ("age", "income", "monthly_fee")
CLEANED_CATEGORICAL_COLUMNS = ("gender", "plan_tier")


def stream_column_profile(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update missing counts and summary statistics for each column of ``purchases``."""
    sink_dir = resolve_output_dir(spark, output_dir, "stream-profile")
    purchases_df = read_stream(spark, sf_dir, "purchases")
    profile_df = aggregates.running_profile(
        purchases_df, numeric_columns(purchases_df, without=PURCHASE_ID_COLUMNS)
    )
    build_report = partial(aggregates.profile_report, list_columns(purchases_df))
    sinks.run_available_now(sinks.overwrite_writer(profile_df, sink_dir, build_report))
    return sinks.read_sink(spark, sink_dir, build_report(profile_df).schema)


def stream_daily_chart(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update sales per day and category, including late-arriving orders."""
    sink_dir = resolve_output_dir(spark, output_dir, "stream-chart")
    totals_df = aggregates.daily_totals(
        read_stream(spark, sf_dir, "purchases"), "ordered_at", "category", "total_sales"
    )
    totals_df = totals_df.withColumnsRenamed({"day": "order_day", "mean": "mean_sales"})
    sinks.run_available_now(
        sinks.upsert_writer(totals_df, sink_dir, ["order_day", "category"], "order_day")
    )
    return sinks.read_sink(spark, sink_dir, totals_df.schema)


def stream_model_errors(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each classifier's error rate per day and class from the prediction log."""
    sink_dir = resolve_output_dir(spark, output_dir, "stream-errors")
    errors_df = aggregates.daily_class_errors(
        read_stream(spark, sf_dir, "class_predictions")
    )
    sinks.run_available_now(
        sinks.upsert_writer(
            errors_df, sink_dir, ["model_name", "scored_day", "actual"], "scored_day"
        )
    )
    return sinks.read_sink(spark, sink_dir, errors_df.schema)


def _read_deduplicated_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream requests deduplicated by ID. Duplicates can arrive arbitrarily late, so state never expires."""
    return read_stream(spark, sf_dir, "scoring_requests").dropDuplicates(["request_id"])
