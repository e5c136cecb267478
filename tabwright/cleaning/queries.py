"""Data cleaning jobs for the service's uploads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tabwright.cleaning.coercion import coerce_columns
from tabwright.functions.columns import (
    ROW_NO,
    columns_of_kind,
    non_finite_as_null,
    numeric_columns,
    union_all,
)
from tabwright.functions.sql import aliased_columns
from tabwright.operators.ordering import forward_backward_fill
from tabwright.profiling.profile import Profile
from tabwright.profiling.summary import compute_column_moments
from tabwright.session import run_concurrently
from tabwright.sources.storage import resolve_output_dir, write_table, write_tables
from tabwright.sources.tables import (
    MEMBER_NUMERIC_COLUMNS,
    PURCHASE_ID_COLUMNS,
    union_upload_reports,
    read_table,
)


def fill_datetime_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forward- and backward-fill missing order timestamps in file order, recording each value's source."""
    order_times = read_table(spark, sf_dir, "purchases").select(ROW_NO, "ordered_at")
    return forward_backward_fill(
        order_times, ["ordered_at"], "_source"
    ).withColumnRenamed("ordered_at_source", "filled_from")


def coerce_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse parcel weights and ship dates from strings, flagging values that fail to parse."""
    coerced = coerce_columns(
        read_table(spark, sf_dir, "purchases"),
        numbers=["parcel_weight"],
        dates=["ship_date"],
    )
    return coerced.selectExpr(
        ROW_NO,
        "parcel_weight",
        "ship_date",
        "parcel_weight_failed as weight_failed",
        "ship_date_failed as date_failed",
    )
