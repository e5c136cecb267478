"""Per-column statistics for any table, each computed by one aggregation over its unpivoted cells.

Every DataFrame broadcast here has one row per column, so its size is bounded by the schema.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, when

from tabwright.functions import text
from tabwright.functions.columns import ROW_NO, column_kinds, data_columns
from tabwright.functions.sql import aliased_columns
from tabwright.operators.cells import (
    IS_NOT_NULL,
    VALUE_AS_STRING,
    cells,
    unpivot_finite_values,
    value_counts,
    with_column_name,
)
from tabwright.operators.ordering import top_n_per_group
from tabwright.operators.quantiles import (
    SUMMARY_AGGS,
    Aggregates,
    compute_boxplot_stats,
    compute_moments,
    compute_quantiles,
)
from tabwright.sources.storage import materialize, create_small_df

# Names that mark an integer column as an identifier, besides those ending in 'id' or starting with 'id_'.
ID_COLUMN_NAMES = ("index", "key", "row", "no", "num", "number")

_HAS_ID_NAME = text.matches(
    "lower(column_name)", "(?s:.*id|id_.*)|" + "|".join(ID_COLUMN_NAMES)
)
_SEMANTIC_TYPE = f"""case
    when kind in ('timestamp', 'date') then 'datetime'
    when kind = 'boolean' then 'binary'
    when kind = 'other' then 'other'
    when kind = 'integer' and unique_ratio > 0.9 and {_HAS_ID_NAME} then 'id'
    when kind != 'string' then if(n_unique <= 20 and unique_ratio < 0.05, 'categorical', 'numeric')
    when n_dates > 0.95 * n_present then 'datetime'
    when unique_ratio > 0.95 then 'id'
    when n_words > 5 * n_present then 'text'
    else 'categorical' end"""
_MODE_EXPR = f"min(if({IS_NOT_NULL}, struct(-n_rows, number, whole, text), null))"

DISTINCT_SKETCH_BITS = 14
QUARTILE_SKETCH_ACCURACY = 1000


def list_columns(table: DataFrame) -> DataFrame:
    """Return one row per data column with its zero-based ``column_no``, ``column_name`` and storage ``kind``."""
    rows = [
        (column_no, name, kind)
        for column_no, (name, kind) in enumerate(column_kinds(table).items())
    ]
    return create_small_df(
        table.sparkSession, rows, "column_no int, column_name string, kind string"
    )


def value_summary(table: DataFrame) -> DataFrame:
    """Return one row per column with its missing count, distinct count, mode and ``semantic_type``.

    Cells are pre-aggregated by value, so a hot key shuffles only one row per task and each distinct string is
    parsed once. The mode is in ``top_number`` or ``top_text``, with ties broken by the smallest value.
    """
    column_stats = (
        value_counts(table, data_columns(table))
        .groupBy("column_no")
        .agg(
            *aliased_columns(
                n_rows="sum(n_rows)",
                n_present=f"sum(if({IS_NOT_NULL}, n_rows, 0))",
                n_unique=f"count_if({IS_NOT_NULL})",
                top_count=f"max(if({IS_NOT_NULL}, n_rows, null))",
                bottom_count=f"min(if({IS_NOT_NULL}, n_rows, null))",
                top=_MODE_EXPR,
                n_dates=f"sum(if({text.parse_date(text.trim_whitespace('text'))} is null, 0, n_rows))",
                n_words=f"sum(n_rows * {text.word_count('text')})",
            )
        )
    )
    return (
        list_columns(table)
        .join(broadcast(column_stats), "column_no", "left")
        .fillna(0, ["n_rows", "n_present", "n_unique"])
        .selectExpr(
            "*",
            "n_rows - n_present as missing_count",
            "coalesce(try_divide(100 * (n_rows - n_present), n_rows), 0) as missing_pct",
            "coalesce(try_divide(n_unique, n_present), 0) as unique_ratio",
            "try_divide(100 * (top_count - bottom_count), n_present) as spread_pct",
            "top.number as top_number",
            "top.text as top_text",
        )
        .withColumn("semantic_type", expr(_SEMANTIC_TYPE))
        .drop("top", "n_dates", "n_words")
    )


def compute_column_modes(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's mode as ``number`` or ``text``, breaking ties by the smallest value."""
    modes_df = (
        value_counts(table, columns)
        .groupBy("column_no")
        .agg(*aliased_columns(top=_MODE_EXPR))
    )
    return _key_by_column_name(
        modes_df.select("column_no", "top.number", "top.text"), columns
    )


def compute_column_moments(
    table: DataFrame, columns: Sequence[str], aggs: Aggregates = SUMMARY_AGGS
) -> DataFrame:
    """Compute ``aggs`` for each numeric column that has at least one finite value."""
    return _key_by_column_name(
        compute_moments(unpivot_finite_values(table, columns), ["column_no"], aggs),
        columns,
    )


def compute_column_quartiles(
    table: DataFrame, columns: Sequence[str], extra_aggs: Aggregates | None = None
) -> DataFrame:
    """Compute exact quartiles for each numeric column that has at least one finite value."""
    return _key_by_column_name(
        compute_quantiles(
            unpivot_finite_values(table, columns), ["column_no"], also=extra_aggs
        ),
        columns,
    )


def compute_column_boxplot_stats(
    table: DataFrame, columns: Sequence[str], extra_aggs: Aggregates | None = None
) -> DataFrame:
    """Compute quartiles, fences and outlier counts for each numeric column that has at least one finite value."""
    return _key_by_column_name(
        compute_boxplot_stats(
            unpivot_finite_values(table, columns), ["column_no"], extra_aggs
        ),
        columns,
    )


def build_exact_profile(summary_df: DataFrame, quartiles_df: DataFrame) -> DataFrame:
    """Build the profile report: missing and distinct counts for all columns, plus distribution stats for measures."""
    stat_columns = (
        "mean",
        "std",
        "min_value",
        "q25",
        "median",
        "q75",
        "max_value",
        "skewness",
        "kurtosis",
    )
    counts_df = summary_df.select(
        "column_name", "missing_count", "missing_pct", "n_unique"
    )
    return counts_df.join(
        broadcast(quartiles_df.select("column_name", *stat_columns)),
        "column_name",
        "left",
    )


def build_approximate_profile(table: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Estimate distinct counts for all columns and quartiles for ``measures`` in a single scan.

    Only fixed-size sketches are shuffled. Distinct counts have about 1% error and quartiles 0.1% rank error.
    """
    columns = data_columns(table)
    is_measure = col("column_no").isin([columns.index(name) for name in measures])
    approx_stats = (
        cells(table, columns)
        .where(IS_NOT_NULL)
        .withColumn("value", when(is_measure, col("number")))
        .groupBy("column_no")
        .agg(
            *aliased_columns(
                n_present="count(*)",
                distinct=f"hll_sketch_estimate(hll_sketch_agg(xxhash64(number, whole, text), {DISTINCT_SKETCH_BITS}))",
                min_value="min(value)",
                quartiles=f"percentile_approx(value, array(0.25, 0.5, 0.75), {QUARTILE_SKETCH_ACCURACY})",
                max_value="max(value)",
            )
        )
    )
    return (
        list_columns(table)
        .join(broadcast(approx_stats), "column_no", "left")
        .selectExpr(
            "column_name",
            "coalesce(n_present, 0) as n_present",
            "coalesce(least(`distinct`, n_present), 0) as approx_unique",
            "min_value",
            "quartiles[0] as q25",
            "quartiles[1] as q50",
            "quartiles[2] as q75",
            "max_value",
        )
    )


def most_incomplete(summary_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the columns with the most missing values; ``severity`` is 'high' above 30% and 'medium' above 10%."""
    severity_expr = "case when missing_pct > 30 then 'high' when missing_pct > 10 then 'medium' else 'low' end"
    top_missing = (
        summary_df.where("missing_count > 0")
        .orderBy(desc("missing_pct"), "column_name")
        .limit(limit)
    )
    return top_missing.selectExpr(
        "column_name", "missing_count", "missing_pct", f"{severity_expr} as severity"
    )


def most_frequent_values(
    table: DataFrame, columns: Sequence[str], limit: int = 5
) -> DataFrame:
    """Return each column's most frequent values and their shares, with its cardinality and frequency spread."""
    counts_df = materialize(
        value_counts(table, columns)
        .where(IS_NOT_NULL)
        .selectExpr("column_no", f"{VALUE_AS_STRING} as value_text", "n_rows")
    )
    totals_df = counts_df.groupBy("column_no").agg(
        *aliased_columns(
            n_present="sum(n_rows)",
            cardinality="count(*)",
            spread_pct="100 * (max(n_rows) - min(n_rows)) / sum(n_rows)",
        )
    )
    top_df = top_n_per_group(
        counts_df, ["column_no"], [desc("n_rows"), "value_text"], limit, "place"
    )
    return with_column_name(
        top_df.join(broadcast(totals_df), "column_no"), columns
    ).selectExpr(
        "column_name",
        "place",
        "value_text",
        "n_rows",
        "100 * n_rows / n_present as share_pct",
        "cardinality",
        "spread_pct",
    )


def first_distinct_values(
    table: DataFrame, columns: Sequence[str], show_all_up_to: int = 10, limit: int = 5
) -> DataFrame:
    """Return each column's first ``limit`` distinct values, or all of them if there are at most ``show_all_up_to``."""
    distinct_df = materialize(
        cells(table, columns, keep=[ROW_NO])
        .where(IS_NOT_NULL)
        .groupBy("column_no", expr(VALUE_AS_STRING).alias("value_text"))
        .agg(F.min(ROW_NO).alias("first_row_no"))
    )
    totals_df = distinct_df.groupBy("column_no").agg(count("*").alias("n_unique"))
    earliest_df = top_n_per_group(
        distinct_df,
        ["column_no"],
        ["first_row_no"],
        max(show_all_up_to, limit),
        "place",
    )
    sample_df = earliest_df.join(broadcast(totals_df), "column_no").where(
        f"n_unique <= {show_all_up_to} or place <= {limit}"
    )
    return with_column_name(sample_df, columns).select(
        "column_name", "place", "value_text", "first_row_no", "n_unique"
    )


def _key_by_column_name(column_stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    return with_column_name(column_stats, columns).drop("column_no")
