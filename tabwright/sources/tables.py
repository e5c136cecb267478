"""Readers for the service's Parquet tables, and the column sets used by its recurring jobs."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabwright.functions.columns import union_all
from tabwright.functions.sql import is_finite
from tabwright.session import run_concurrently
from tabwright.tasks import CLASSIFICATION, REGRESSION, Target

UPLOADS = ("purchases", "subscribers", "dwellings", "assays")

CHURN = Target("churned", CLASSIFICATION, ("no", "yes"))
RENT = Target("rent", REGRESSION)
OUTCOME = Target("outcome", CLASSIFICATION)

PURCHASE_ID_COLUMNS = ("order_id", "customer_id")
ORDER_STATUSES = ("cancelled", "delivered", "returned")
MEMBER_NUMERIC_COLUMNS = (
    "age",
    "tenure_months",
    "income",
    "monthly_fee",
    "usage_hours",
    "score",
    "support_calls",
)
MEMBER_CATEGORICAL_COLUMNS = ("gender", "plan_tier", "city", "autopay")
DWELLING_NUMERIC_COLUMNS = (
    "rooms",
    "floor_area",
    "floor_area_sqft",
    "living_area",
    "building_age",
    "km_to_center",
    "energy_use",
    "service_charge",
)
DWELLING_CATEGORICAL_COLUMNS = ("district", "heating", "furnished")
ASSAY_READING_COLUMNS = tuple(f"m{i:02d}" for i in range(1, 65))


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{table_name}.parquet")


def read_labelled_subscribers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the subscribers that have a valid churn label."""
    return read_table(spark, input_dir, "subscribers").where(
        col("churned").isin(*CHURN.classes)
    )


def read_priced_dwellings(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "dwellings").where(is_finite("rent"))


def read_labelled_assays(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "assays").where("outcome is not null")


def union_upload_reports(
    spark: SparkSession,
    input_dir: str,
    report_fn: Callable[[DataFrame], DataFrame],
    table_names: Sequence[str] = UPLOADS,
) -> DataFrame:
    """Build a report for each uploaded table and union the results, adding a ``table_name`` column."""

    def build_table_report(table_name: str) -> DataFrame:
        return report_fn(read_table(spark, input_dir, table_name)).select(
            lit(table_name).alias("table_name"), "*"
        )

    return union_all(
        run_concurrently(
            spark,
            [partial(build_table_report, table_name) for table_name in table_names],
        )
    )
