"""Stateful streaming aggregations.

None of them uses a watermark, because late rows must always be counted. State holds one entry per output
row, except for deduplication, which needs one entry per distinct key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tabwright.functions.columns import ROW_NO, data_columns, non_finite_as_null
from tabwright.functions.sql import array, aliased_columns, number, quoted, utc_day
from tabwright.operators.quantiles import SUMMARY_AGGS

_STAT_COLUMNS = ("mean", "std", "min_value", "max_value")


def running_profile(stream_df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Compute running row and missing counts per ``column_no``, plus summary statistics for ``numeric_cols``."""
    cells_expr = array(
        f"struct({index} as column_no, {quoted(col_name)} is null as is_missing, "
        f"double({quoted(col_name) if col_name in numeric_cols else 'null'}) as value)"
        for index, col_name in enumerate(data_columns(stream_df))
    )
    stat_aggs = {stat: SUMMARY_AGGS[stat] for stat in _STAT_COLUMNS}
    by_column = (
        non_finite_as_null(stream_df)
        .selectExpr(f"inline({cells_expr})")
        .groupBy("column_no")
    )
    return by_column.agg(
        *aliased_columns(
            n_rows="count(*)", missing_count="count_if(is_missing)", **stat_aggs
        )
    )


def profile_report(columns: DataFrame, totals: DataFrame) -> DataFrame:
    """Join a ``running_profile`` snapshot to the column names, returning one row per entry in ``columns``."""
    return (
        columns.join(broadcast(totals), "column_no", "left")
        .fillna(0, ["n_rows", "missing_count"])
        .selectExpr(
            "column_name",
            "n_rows",
            "missing_count",
            "coalesce(try_divide(100 * missing_count, n_rows), 0) as missing_pct",
            *_STAT_COLUMNS,
        )
    )


def daily_totals(
    stream_df: DataFrame, time_col: str, group_col: str, metric_col: str
) -> DataFrame:
    """Compute ``n_rows`` and the ``total`` and ``mean`` of finite metric values per UTC ``day`` and group."""
    grouped = stream_df.dropna(subset=[time_col, group_col]).groupBy(
        *aliased_columns(day=utc_day(quoted(time_col))), quoted(group_col)
    )
    value_expr = number(metric_col)
    return grouped.agg(
        *aliased_columns(
            n_rows="count(*)",
            total=f"coalesce(sum({value_expr}), 0)",
            mean=f"avg({value_expr})",
        )
    )


def daily_class_errors(log_df: DataFrame) -> DataFrame:
    """Compute each model's error rate per UTC day and actual class, deduplicating redelivered predictions."""
    predictions_df = log_df.dropna(subset=["actual", "predicted"]).select(
        ROW_NO,
        "model_name",
        "actual",
        *aliased_columns(
            scored_day=utc_day("scored_at"), is_error="predicted != actual"
        ),
    )
    return (
        predictions_df.dropDuplicates([ROW_NO, "model_name"])
        .groupBy("model_name", "scored_day", "actual")
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                n_errors="count_if(is_error)",
                error_pct="100 * count_if(is_error) / count(*)",
            )
        )
    )
