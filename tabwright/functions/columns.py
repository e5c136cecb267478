"""Helpers for classifying, resolving and replacing DataFrame columns."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tabwright.functions.sql import finite_or_null, quoted

# Row number within the uploaded dataset: unique, non-null and excluded from the data columns.
ROW_NO = "row_no"

NUMERIC_KINDS = ("integer", "double")
CATEGORICAL_KINDS = ("string", "boolean")
TIME_KINDS = ("timestamp", "date")

_KIND_BY_TYPE = (
    (IntegralType, "integer"),
    (FractionalType, "double"),
    (StringType, "string"),
    (BooleanType, "boolean"),
    ((TimestampType, TimestampNTZType), "timestamp"),
    (DateType, "date"),
)


def column_kinds(df: DataFrame) -> dict[str, str]:
    """Map each data column to its kind of data type, in schema order. Nested and binary columns map to 'other'."""
    return {
        field.name: next(
            (
                kind
                for types, kind in _KIND_BY_TYPE
                if isinstance(field.dataType, types)
            ),
            "other",
        )
        for field in df.schema
        if field.name != ROW_NO
    }


def data_columns(df: DataFrame) -> list[str]:
    return list(column_kinds(df))


def columns_of_kind(
    df: DataFrame, *kinds: str, without: Iterable[str] = ()
) -> list[str]:
    """Return the data columns of the given kinds, in schema order."""
    return [
        name
        for name, kind in column_kinds(df).items()
        if kind in kinds and name not in without
    ]


def numeric_columns(df: DataFrame, without: Iterable[str] = ()) -> list[str]:
    return columns_of_kind(df, *NUMERIC_KINDS, without=without)


def resolve_column(df: DataFrame, requested_name: str) -> str | None:
    """Resolve a user-supplied name to a data column, preferring an exact match over a case-insensitive one."""
    names = data_columns(df)
    if requested_name in names:
        return requested_name
    return next(
        (name for name in names if name.lower() == requested_name.lower()), None
    )


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return col(quoted(name))


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions, preserving column names and order."""
    return df.selectExpr(
        *(
            f"{expressions.get(name, quoted(name))} as {quoted(name)}"
            for name in df.columns
        )
    )


def non_finite_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null so that missing values have a single representation."""
    return replace_columns(
        df,
        {name: finite_or_null(quoted(name)) for name in columns_of_kind(df, "double")},
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
