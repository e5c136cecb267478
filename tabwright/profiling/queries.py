"""Profiling jobs for the uploaded tables."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.columns import columns_of_kind, numeric_columns
from tabwright.operators.correlation import correlations
from tabwright.operators.quantiles import MOMENT_AGGS, SUMMARY_AGGS
from tabwright.profiling import summary
from tabwright.profiling.profile import Profile
from tabwright.sources.storage import resolve_output_dir, write_table
from tabwright.sources.tables import (
    ASSAY_READING_COLUMNS,
    PURCHASE_ID_COLUMNS,
    union_upload_reports,
    read_table,
)
from tabwright.tasks import CLASSIFICATION, Target


def profile_report(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an exact column profile of purchases and a list of the columns with the most missing values."""
    purchases = read_table(spark, sf_dir, "purchases")
    quartiles = summary.compute_column_quartiles(
        purchases, numeric_columns(purchases, without=PURCHASE_ID_COLUMNS), MOMENT_AGGS
    )
    report_dir = resolve_output_dir(spark, output_dir, "profile")
    report = write_table(
        summary.build_exact_profile(summary.value_summary(purchases), quartiles),
        report_dir,
        "columns",
    )
    write_table(summary.most_incomplete(report), report_dir, "most_incomplete")
    return report


def approx_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile purchases in a single scan, with approximate distinct counts and quartiles."""
    purchases = read_table(spark, sf_dir, "purchases")
    return summary.build_approximate_profile(
        purchases, numeric_columns(purchases, without=PURCHASE_ID_COLUMNS)
    )


def semantic_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the semantic type (numeric, categorical, binary, datetime, text or id) of every uploaded column."""
    column_stats = union_upload_reports(spark, sf_dir, summary.value_summary)
    return column_stats.select(
        "table_name", "column_name", "semantic_type", "n_unique", "unique_ratio"
    )


def sample_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first distinct values of each string and integer column of purchases."""
    purchases = read_table(spark, sf_dir, "purchases")
    return summary.first_distinct_values(
        purchases, columns_of_kind(purchases, "string", "integer")
    )


def top_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five most frequent values of each categorical column of purchases."""
    purchases = read_table(spark, sf_dir, "purchases")
    return summary.most_frequent_values(
        purchases, columns_of_kind(purchases, "string", without=["remark"])
    )


def correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the correlation of every pair of assay readings over pairwise-complete rows."""
    return correlations(
        read_table(spark, sf_dir, "assays"), ASSAY_READING_COLUMNS
    ).drop("a", "b")
