"""Ingestion jobs for the service's tables."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.columns import column_kinds
from tabwright.functions.sql import aliased_columns
from tabwright.operators.cells import IS_NOT_NULL, value_counts
from tabwright.sources.csv_lines import parse_files, sample_records
from tabwright.sources.storage import (
    resolve_output_dir,
    create_small_df,
    write_table,
    write_tables,
)
from tabwright.sources.tables import read_table

SAMPLE_RECORDS_PER_DATASET = 1000


def csv_batch_ingest(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all downloaded files, write their records and the rejections, and return the inferred schemas."""
    parsed = parse_files(read_table(spark, sf_dir, "dataset_lines"))
    tables = {
        "records": parsed.records,
        "rejected": parsed.rejected,
        "columns": parsed.columns,
    }
    return write_tables(
        spark, resolve_output_dir(spark, output_dir, "csv-ingest"), tables
    )["columns"]


def sample_per_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Uniformly sample up to 1,000 records from each downloaded file, for quick exploration and plots."""
    return sample_records(
        read_table(spark, sf_dir, "dataset_lines"), SAMPLE_RECORDS_PER_DATASET
    )
