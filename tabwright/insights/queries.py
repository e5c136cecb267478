"""Business analysis jobs for the service's uploaded datasets."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.charts.batch import Charts
from tabwright.charts.series import aggregate_charts
from tabwright.charts.specs import Chart
from tabwright.functions.columns import columns_of_kind
from tabwright.insights import facts
from tabwright.operators.cells import with_column_name
from tabwright.operators.quantiles import SUMMARY_AGGS
from tabwright.profiling.profile import Profile
from tabwright.profiling.summary import compute_column_boxplot_stats
from tabwright.sources.storage import resolve_output_dir, write_table
from tabwright.sources.tables import union_upload_reports, read_table

SALES_GROUPINGS = (
    "customer_id",
    "ship_region",
    "channel",
    "category",
    "payment_type",
    "product",
    "order_status",
)


def composition_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the top group by sales, its lead and the sales concentration for each grouping column of purchases."""
    charts = [
        Chart(spec_id, x_text=name, y_number="total_sales", aggregation="sum")
        for spec_id, name in enumerate(SALES_GROUPINGS)
    ]
    facts_df = facts.compute_group_facts(
        aggregate_charts(Charts.of(read_table(spark, sf_dir, "purchases"), charts))
    )
    named_df = with_column_name(
        facts_df.selectExpr("*", "int(spec_id) as column_no"),
        SALES_GROUPINGS,
        "group_column",
    )
    return named_df.drop("spec_id", "column_no", "top_value", "bottom_value")


def distribution_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the range, skew and outliers of each measure in purchases, and flag the most variable one."""
    purchases_df = read_table(spark, sf_dir, "purchases")
    measure_cols = columns_of_kind(purchases_df, "double")
    return facts.compute_distribution_facts(
        compute_column_boxplot_stats(purchases_df, measure_cols, SUMMARY_AGGS),
        measure_cols,
        purchases_df.count(),
    )


def statistical_highlights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the top-scoring columns, correlations, and uniform or dominant categories in purchases."""
    return facts.compute_highlights(
        _profile_purchases(spark, sf_dir).prefetch("summary", "correlations")
    )


def insight_data_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assess whether each uploaded dataset can support business insights, and flag likely synthetic data."""

    def assess_table(df: DataFrame) -> DataFrame:
        return facts.assess_data_quality(
            Profile(df).prefetch("summary", "strongest_pair")
        )

    return union_upload_reports(spark, sf_dir, assess_table)


def _profile_purchases(spark: SparkSession, sf_dir: str) -> Profile:
    return Profile(read_table(spark, sf_dir, "purchases"))
