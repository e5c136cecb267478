"""Model selection jobs for the uploaded tables and the benchmark datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabwright.functions.columns import ROW_NO
from tabwright.functions.sql import typed_literal
from tabwright.selection.catalog import select_datasets
from tabwright.selection.collection import collect_benchmarks
from tabwright.sources.storage import resolve_output_dir
from tabwright.sources.tables import (
    ASSAY_READING_COLUMNS,
    CHURN,
    OUTCOME,
    RENT,
    read_table,
)

TARGET_BY_UPLOAD = {"subscribers": CHURN, "dwellings": RENT}


def meta_dataset_collect(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute meta-features and candidate model scores for every downloaded dataset, and write the records."""
    catalog = read_table(spark, sf_dir, "dataset_catalog")
    lines = read_table(spark, sf_dir, "dataset_lines")
    outcomes = collect_benchmarks(
        catalog, lines, resolve_output_dir(spark, output_dir, "trials")
    )
    return outcomes.drop("dataset_name", "model_scores")


def catalog_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select up to 150 catalog datasets per task: curated ones first, then the most downloaded eligible ones."""
    return select_datasets(read_table(spark, sf_dir, "dataset_catalog"))


def _key_by_table_name(meta_features_df: DataFrame) -> DataFrame:
    table_name = typed_literal(list(TARGET_BY_UPLOAD), "array<string>")[
        col("dataset_id").cast("int")
    ]
    return meta_features_df.select(table_name.alias("table_name"), "idx", "meta_value")
