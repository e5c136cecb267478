"""Unpivot DataFrames to one row per cell, so that a single aggregation can cover any number of columns."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tabwright.functions.columns import column_kinds, union_all
from tabwright.functions.sql import array, typed_literal, finite_or_null, quoted

# SQL per column kind: the cast that produces `cell`, then the (number, whole, text) expressions. Integers and
# timestamps are stored in `whole` because a double cannot represent every 64-bit value exactly.
_CELL_EXPRS_BY_KIND = {
    "double": ("double({})", finite_or_null("cell"), "null", "null"),
    "integer": ("bigint({})", "cell", "cell", "null"),
    "timestamp": ("unix_micros(timestamp({}))", "null", "cell", "null"),
    "date": ("string({})", "null", "null", "cell"),
    "string": ("string({})", "null", "null", "cell"),
    "boolean": ("string({})", "null", "null", "cell"),
    "other": ("if({0} is null, null, to_json(array({0})))", "null", "null", "cell"),
}

IS_NOT_NULL = "(number is not null or whole is not null or text is not null)"
VALUE_AS_STRING = "coalesce(text, string(whole), string(number))"


def cells(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one row per cell, with ``column_no`` (the index in ``columns``), ``number``, ``whole`` and ``text``.

    All three value columns are null for a null or non-finite cell.
    """
    kinds = column_kinds(df)
    indices_by_exprs = defaultdict(list)
    for i, name in enumerate(columns):
        indices_by_exprs[_CELL_EXPRS_BY_KIND[kinds[name]]].append(i)

    def unpivot_group(
        exprs: tuple[str, str, str, str], indices: list[int]
    ) -> DataFrame:
        cast_template, number_expr, whole_expr, text_expr = exprs
        values = array(cast_template.format(quoted(columns[i])) for i in indices)
        return df.selectExpr(*keep, f"posexplode({values}) as (slot, cell)").selectExpr(
            *keep,
            f"int({array(map(str, indices))}[slot]) as column_no",
            f"double({number_expr}) as number",
            f"bigint({whole_expr}) as whole",
            f"string({text_expr}) as text",
        )

    column_groups = indices_by_exprs or {_CELL_EXPRS_BY_KIND["string"]: []}
    return union_all(
        unpivot_group(exprs, indices) for exprs, indices in column_groups.items()
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's distinct values as ``n_rows``. Missing values are grouped into one row per column."""
    return (
        cells(df, columns)
        .groupBy("column_no", "number", "whole", "text")
        .agg(count("*").alias("n_rows"))
    )


def double_array_expr(columns: Sequence[str]) -> str:
    """Return a SQL expression that combines the columns into an ``array<double>``."""
    return (
        f"cast({array(f'double({quoted(name)})' for name in columns)} as array<double>)"
    )


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to (``column_no``, ``value``) rows, dropping null and non-finite values."""
    exploded_df = df.selectExpr(
        *keep, f"posexplode({double_array_expr(columns)}) as (column_no, value)"
    )
    return exploded_df.where(f"{finite_or_null('value')} is not null")


def with_column_name(
    df: DataFrame, columns: Sequence[str], output_col: str = "column_name"
) -> DataFrame:
    """Prepend a column holding the source column name, looked up by ``column_no``."""
    return df.select(
        typed_literal(list(columns), "array<string>")[col("column_no")].alias(
            output_col
        ),
        "*",
    )
