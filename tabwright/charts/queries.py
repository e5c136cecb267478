"""Jobs that compute chart data from the service's uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tabwright.charts import series, specs
from tabwright.charts.batch import Charts
from tabwright.functions.sql import aliased_columns, number
from tabwright.operators.cells import unpivot_finite_values
from tabwright.operators.histograms import AUTO_BIN_COUNT, densify_counts, histogram
from tabwright.sources.storage import materialize, resolve_output_dir, write_tables
from tabwright.sources.tables import ASSAY_READING_COLUMNS, read_table


def chart_request_run(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all saved aggregate charts on purchases, and write the sorted series and any spec validation errors."""
    purchases = read_table(spark, sf_dir, "purchases")
    validated = materialize(
        specs.validate_specs(
            purchases, read_table(spark, sf_dir, "chart_specs"), specs.as_series
        )
    )
    tables = {
        "series": series.series(
            Charts(purchases, validated.where("problem is null").select("chart.*"))
        ),
        "problems": validated.select("spec_id", "problem").dropna(),
    }
    return write_tables(spark, resolve_output_dir(spark, output_dir, "charts"), tables)[
        "series"
    ]


def share_of_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's total sales, share of overall sales and rank."""
    by_product = (
        read_table(spark, sf_dir, "purchases")
        .where("product is not null")
        .groupBy("product")
    )
    totals = by_product.agg(
        *aliased_columns(total=f"coalesce(sum({number('total_sales')}), 0)", chart="0")
    )
    return series.with_shares(totals, ["chart"], "product", "total").drop("chart")


def trend_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return mean sales per channel and day, with each channel's change from its first day to its last."""
    daily_means = series.compute_daily_means(
        read_table(spark, sf_dir, "purchases"), "ordered_at", "channel", "total_sales"
    )
    daily_means = materialize(
        daily_means.withColumnsRenamed({"day": "order_day", "mean": "mean_sales"})
    )
    changes = series.compute_series_changes(
        daily_means, ["channel"], "order_day", "mean_sales"
    )
    return daily_means.join(
        changes.select("channel", "change_pct", "direction", "is_significant"),
        "channel",
    )


def histogram_by_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a histogram of delivery times per channel, using shared bins and an automatic bin count."""
    delivery_days = unpivot_finite_values(
        read_table(spark, sf_dir, "purchases"), ["delivery_days"], keep=["channel"]
    )
    return histogram(
        delivery_days, ["column_no"], AUTO_BIN_COUNT, split_by=["channel"]
    ).drop("column_no")


def contingency_heatmap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a dense contingency table of purchase counts by product and shipping region."""
    pairs = (
        read_table(spark, sf_dir, "purchases").select("product", "ship_region").dropna()
    )
    return densify_counts(
        pairs.groupBy(*pairs.columns).agg(count("*").alias("n_rows")),
        [],
        "product",
        "ship_region",
    )
