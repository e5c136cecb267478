"""Feature engineering jobs for the service's uploaded datasets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, posexplode
from tabwright.features.encoding import (
    TargetEncoder,
    fit_levels,
    one_hot_encode,
    with_canonical_text,
)
from tabwright.features.quick_prep import prepare_table
from tabwright.features.scaling import fit_adaptive
from tabwright.functions.columns import ROW_NO, columns_of_kind
from tabwright.operators.cells import with_column_name
from tabwright.session import run_concurrently
from tabwright.sources import tables
from tabwright.sources.storage import (
    resolve_output_dir,
    write_json,
    write_table,
    write_tables,
)


def quick_prep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and standardize every usable column of the dwellings table, returning one row per cell."""
    return prepare_table(tables.read_table(spark, sf_dir, "dwellings"), "rent")


def encode_low_cardinality(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the categorical subscriber columns with up to ten distinct values, and save their levels."""
    columns = [*tables.MEMBER_CATEGORICAL_COLUMNS, "churned"]
    subscribers_df = with_canonical_text(
        tables.read_table(spark, sf_dir, "subscribers"), columns
    )
    levels = {
        name: column_levels
        for name, column_levels in fit_levels(subscribers_df, columns).items()
        if column_levels
    }
    write_json(spark, resolve_output_dir(spark, output_dir, "levels"), "levels", levels)
    features = {
        feature: value
        for name in levels
        for feature, value in one_hot_encode(name, levels[name]).items()
    }
    feature_array = array(*features.values()).cast("array<int>")
    cells_df = subscribers_df.select(
        ROW_NO, posexplode(feature_array).alias("column_no", "feature_value")
    )
    return with_column_name(cells_df, list(features), "feature").select(
        ROW_NO, "feature", "feature_value"
    )


def target_encoding(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Target-encode each purchase's product and customer using smoothed mean sales, and save both mappings."""
    purchases_df = tables.read_table(spark, sf_dir, "purchases")
    output_path = resolve_output_dir(spark, output_dir, "target-encoding")

    def fit_and_save(name: str) -> TargetEncoder:
        encoder = TargetEncoder.fit(purchases_df, name, "total_sales")
        encoder.save(f"{output_path}/{name}")
        return encoder

    product_encoder, customer_encoder = run_concurrently(
        spark, [partial(fit_and_save, name) for name in ("product", "customer_id")]
    )
    encoded_df = customer_encoder.attach(
        product_encoder.attach(purchases_df, "product_codes"), "customer_codes"
    )
    return encoded_df.selectExpr(
        ROW_NO,
        "product_codes[0] as product_encoded",
        "customer_codes[0] as customer_encoded",
    )


def adaptive_scaling(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply standard or robust scaling to the dwellings measures based on skewness, and save the fitted parameters."""
    dwellings_df = tables.read_table(spark, sf_dir, "dwellings")
    measure_cols = columns_of_kind(dwellings_df, "double", without=["rent"])
    scaler = fit_adaptive(dwellings_df, measure_cols)
    write_table(
        scaler.report(spark), resolve_output_dir(spark, output_dir, "scaling"), "scales"
    )
    return scaler.apply(dwellings_df).select(
        ROW_NO, lit(scaler.method).alias("method"), *measure_cols
    )
