"""Baseline preprocessing that converts raw tables to numeric features for model trials.

Data is processed in long format (one row per cell) keyed by ``dataset_id``, so one job can prepare a single table
or thousands with different schemas. Column values are never collected to the driver, even for identifier columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit

from tabwright.functions.columns import ROW_NO, data_columns
from tabwright.functions.sql import aliased_columns, number
from tabwright.operators.cells import cells, with_column_name
from tabwright.operators.lookup import Lookup
from tabwright.operators.ordering import with_group_position
from tabwright.operators.quantiles import MEDIAN, SUMMARY_AGGS, compute_quantiles
from tabwright.session import run_concurrently

MIN_ROWS = 50

_COLUMN_KEYS = ["dataset_id", "column_no"]


def prepare_cells(cells_df: DataFrame) -> DataFrame:
    """Impute, ordinal-encode and standardize cells with ``dataset_id``, ``column_no``, ``number`` and ``text``.

    Missing values are imputed with the median for numeric columns and the mode for text columns. Text is encoded
    as its position among the column's sorted values. ``value`` holds the result and ``scaled`` its z-score.
    ``is_sparse`` flags columns that are at least half null, ``n_rows`` is the dataset's row count and
    ``n_texts`` is the column's distinct text count. All-null columns are dropped.
    """
    spark = cells_df.sparkSession
    text_counts_df = (
        cells_df.where("text is not null")
        .groupBy(*_COLUMN_KEYS, "text")
        .agg(count("*").alias("_count"))
    )
    numeric_df = cells_df.selectExpr(*_COLUMN_KEYS, "number as value")
    moment_aggs = {"mean": SUMMARY_AGGS["mean"], "std_pop": SUMMARY_AGGS["std_pop"]}
    code_lookup, numeric_stats_df = run_concurrently(
        spark,
        [
            lambda: Lookup.of(
                with_group_position(text_counts_df, _COLUMN_KEYS, ["text"]).drop(
                    "group_size"
                ),
                [*_COLUMN_KEYS, "text"],
                "_count",
            ),
            lambda: compute_quantiles(
                numeric_df, _COLUMN_KEYS, MEDIAN, also=moment_aggs
            ).withColumnRenamed("median", "fill"),
        ],
    )
    mean_code_expr = "sum(double(_count) * position) / sum(_count)"
    text_stats_df = code_lookup.table.groupBy(*_COLUMN_KEYS).agg(
        *aliased_columns(
            fill="double(min(struct(-_count, position)).position)",
            n_values="sum(_count)",
            n_texts="count(*)",
            mean=mean_code_expr,
            std_pop=f"sqrt(greatest(0, sum(double(_count) * position * position) / sum(_count) - pow({mean_code_expr}, 2)))",
        )
    )
    row_counts_df = cells_df.groupBy(*_COLUMN_KEYS).agg(count("*").alias("n_rows"))
    # An imputed column is a mixture of the observed values and a constant, so its moments need no extra pass.
    missing_ratio = "(1 - n_values / n_rows)"
    column_stats_df = (
        numeric_stats_df.withColumn("n_texts", lit(0))
        .unionByName(text_stats_df)
        .join(row_counts_df, _COLUMN_KEYS)
        .selectExpr(
            *_COLUMN_KEYS,
            "n_rows",
            "n_texts",
            "2 * n_values <= n_rows as is_sparse",
            "fill as _fill",
            f"mean + {missing_ratio} * (fill - mean) as _centre",
            f"sqrt((1 - {missing_ratio}) * (std_pop * std_pop + {missing_ratio} * pow(fill - mean, 2))) as _divisor",
        )
    )
    encoded_df = code_lookup.attach(cells_df.where("text is not null")).withColumn(
        "number", col("position").cast("double")
    )
    return (
        Lookup.of(column_stats_df, _COLUMN_KEYS, weight="n_rows")
        .attach(
            cells_df.where("text is null").unionByName(
                encoded_df.select(*cells_df.columns)
            )
        )
        .withColumn("value", coalesce("number", "_fill"))
        .withColumn(
            "scaled", expr("coalesce(try_divide(value - _centre, _divisor), 0)")
        )
        .drop("number", "text", "_fill", "_centre", "_divisor")
    )


def prepare_table(df: DataFrame, target_col: str) -> DataFrame:
    """Return one row per input row and usable feature, imputing the numeric target with its median.

    The result is empty if the input has fewer than ``MIN_ROWS`` rows, no usable features or no target values.
    """
    feature_cols = [name for name in data_columns(df) if name != target_col]
    target_df = cells(df, [target_col]).selectExpr("column_no", "number as value")
    median_row = compute_quantiles(target_df, ["column_no"], MEDIAN).first()
    labelled_df = df.withColumn(
        "_target",
        coalesce(expr(number(target_col)), lit(median_row and median_row.median)),
    )
    cells_df = cells(labelled_df, feature_cols, keep=[ROW_NO, "_target"]).selectExpr(
        "0 as dataset_id",
        ROW_NO,
        "_target",
        "column_no",
        "coalesce(number, whole) as number",
        "text",
    )
    valid_df = prepare_cells(cells_df).where(
        f"not is_sparse and n_rows >= {MIN_ROWS} and _target is not null"
    )
    return with_column_name(valid_df, feature_cols, "feature").selectExpr(
        ROW_NO, "feature", "scaled as feature_value", "_target as target"
    )
