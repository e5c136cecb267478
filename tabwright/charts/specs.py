"""Chart specs written by users or LLMs, and their validation against a table schema."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass, fields, replace
from decimal import Decimal
from typing import get_args

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, lower, try_element_at, when
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tabwright.functions.columns import NUMERIC_KINDS, column_kinds, data_columns
from tabwright.functions.sql import typed_literal
from tabwright.functions.text import DECIMAL_PATTERN
from tabwright.sources.storage import create_small_df

# Placeholder strings that mean "no column" when a spec uses them as a column name.
NULL_COLUMN_PLACEHOLDERS = ("null", "None", "none", "")
AGGREGATIONS = ("sum", "mean", "count", "median", "max", "min")
TIME_GRAINS = ("day", "month", "quarter", "year")

ColumnKinds = Mapping[str, str]


@dataclass(frozen=True)
class ChartSpec:
    """A raw chart request. Any field except the id may be missing, misspelled or reference a nonexistent column."""

    spec_id: int
    chart_type: str | None = "bar"
    x_column: str | None = None
    y_column: str | None = None
    color_column: str | None = None
    aggregation: str | None = None
    insight_type: str | None = None
    filter_column: str | None = None
    filter_value: str | None = None
    sort_order: str | None = None
    top_n: int | None = None
    title: str | None = None
    time_grain: str | None = None
    filter_ignores_case: bool | None = None


@dataclass(frozen=True)
class Chart:
    """A validated request: the columns to read as text or numbers, and how to filter and aggregate rows."""

    spec_id: int
    x_text: str | None = None
    color_text: str | None = None
    x_number: str | None = None
    y_number: str | None = None
    filter_text: str | None = None
    filter_number: str | None = None
    wanted_text: str | None = None
    wanted_number: float | None = None
    aggregation: str | None = None
    sort_order: str | None = None
    top_n: int | None = None
    time_grain: str | None = None
    ignores_case: bool | None = None


class SpecError(ValueError):
    """Raised when a spec is not valid for the table."""


def _schema_from_dataclass(dataclass_type: type) -> StructType:
    spark_types = {
        str: StringType(),
        int: LongType(),
        float: DoubleType(),
        bool: BooleanType(),
    }
    return StructType(
        [
            StructField(field.name, spark_types[(*get_args(field.type), field.type)[0]])
            for field in fields(dataclass_type)
        ]
    )


SPEC_SCHEMA = _schema_from_dataclass(ChartSpec)
CHART_SCHEMA = _schema_from_dataclass(Chart)

# A sequence of specs, or a DataFrame with a unique ``spec_id`` and any subset of the other ``ChartSpec`` fields.
Specs = DataFrame | Sequence[ChartSpec]


def to_spec_df(spark: SparkSession, specs: Specs) -> DataFrame:
    """Convert specs to a DataFrame with exactly the ``ChartSpec`` fields."""
    if not isinstance(specs, DataFrame):
        return create_small_df(spark, map(astuple, specs), SPEC_SCHEMA)
    columns = {
        field.name: (
            col(field.name) if field.name in specs.columns else lit(field.default)
        )
        for field in fields(ChartSpec)
    }
    return specs.select(
        *(
            columns[field.name].cast(field.dataType).alias(field.name)
            for field in SPEC_SCHEMA
        )
    )


def with_resolved_columns(specs: DataFrame, df: DataFrame) -> DataFrame:
    """Resolve column names against ``df`` case-insensitively. Unknown names are kept for validation to report."""
    names = data_columns(df)
    name_lookup = typed_literal(
        {name.lower(): name for name in reversed(names)}, "map<string,string>"
    )
    roles = [
        role
        for role in ("x_column", "y_column", "color_column", "filter_column")
        if role in specs.columns
    ]
    corrected = {
        role: when(~col(role).isin(names), try_element_at(name_lookup, lower(role)))
        for role in roles
    }
    return specs.withColumns(
        {role: coalesce(name, role) for role, name in corrected.items()}
    )


def validate_specs(
    df: DataFrame, specs: Specs, build_chart: Callable[[ChartSpec, ColumnKinds], Chart]
) -> DataFrame:
    """Return each ``spec`` with its ``family`` and either the resolved ``chart`` or an error message in ``problem``."""
    kinds = column_kinds(df)
    schema = (
        StructType()
        .add("spec_id", "long")
        .add("spec", SPEC_SCHEMA)
        .add("family", "string")
    )
    schema = schema.add("chart", CHART_SCHEMA).add("problem", "string")
    arrow_schema = to_arrow_schema(schema)

    def validate_spec(spec: ChartSpec) -> dict:
        row = {"spec_id": spec.spec_id, "spec": vars(spec), "family": family(spec)}
        try:
            return row | {"chart": vars(build_chart(spec, kinds))}
        except SpecError as error:
            return row | {"problem": str(error)}

    def validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [validate_spec(ChartSpec(**row)) for row in batch.to_pylist()],
                arrow_schema,
            )

    return to_spec_df(df.sparkSession, specs).mapInArrow(validate_batches, schema)


def family(spec: ChartSpec) -> str:
    """Return the chart family, which selects the job that handles a spec. Unknown chart types are drawn as bars."""
    if spec.chart_type == "heatmap":
        return (
            "grid"
            if normalize_column_name(spec.x_column)
            and normalize_column_name(spec.y_column)
            else "correlation"
        )
    return (
        spec.chart_type
        if spec.chart_type in ("scatter", "histogram", "box")
        else "series"
    )


def as_series(
    spec: ChartSpec,
    kinds: ColumnKinds,
    x_kinds: Iterable[str] = ("string", "integer"),
    default: str | None = None,
) -> Chart:
    """Build a chart that aggregates y by x and color.

    If neither the spec nor ``default`` gives an aggregation, one is inferred for bar and pie charts only.
    """
    x = _column(spec.x_column, "x_column", kinds, x_kinds)
    y = _column(spec.y_column, "y_column", kinds, NUMERIC_KINDS)
    if x == y:
        raise SpecError(f"x_column and y_column are both '{x}'")
    color = _resolve_color_column(spec, kinds)
    if spec.aggregation not in (None, "none"):
        aggregation = spec.aggregation if spec.aggregation in AGGREGATIONS else "mean"
    elif default or spec.chart_type in ("bar", "pie"):
        aggregation = default or (
            "mean" if spec.chart_type == "bar" and color else "sum"
        )
    else:
        raise SpecError(
            f"a chart of type '{spec.chart_type}' without an aggregation is not a series"
        )
    top_n = spec.top_n if (spec.top_n or 0) > 0 else None
    chart = replace(
        _build_filtered_chart(spec, kinds),
        x_text=x,
        color_text=color,
        y_number=y,
        time_grain=_resolve_time_grain(spec),
    )
    return replace(
        chart, aggregation=aggregation, sort_order=spec.sort_order, top_n=top_n
    )


def as_scatter(spec: ChartSpec, kinds: ColumnKinds) -> Chart:
    x = _column(spec.x_column, "x_column", kinds, NUMERIC_KINDS)
    y = _column(spec.y_column, "y_column", kinds, NUMERIC_KINDS)
    return replace(
        _build_filtered_chart(spec, kinds),
        x_number=x,
        y_number=y,
        color_text=_resolve_color_column(spec, kinds),
    )


def as_histogram(spec: ChartSpec, kinds: ColumnKinds) -> Chart:
    """Build a histogram of x, or of y if no x is given."""
    value_col = _column(
        normalize_column_name(spec.x_column) or spec.y_column,
        "the binned column",
        kinds,
        NUMERIC_KINDS,
    )
    return replace(
        _build_filtered_chart(spec, kinds),
        y_number=value_col,
        color_text=_resolve_color_column(spec, kinds),
    )


def as_box(spec: ChartSpec, kinds: ColumnKinds) -> Chart:
    """Build a box plot of y grouped by x, or a single box if only one column is given."""
    if not (
        normalize_column_name(spec.x_column) and normalize_column_name(spec.y_column)
    ):
        return as_histogram(spec, kinds)
    x = _column(spec.x_column, "x_column", kinds, ("string", *NUMERIC_KINDS))
    y = _column(spec.y_column, "y_column", kinds, NUMERIC_KINDS)
    color = _resolve_color_column(spec, kinds)
    return replace(
        _build_filtered_chart(spec, kinds),
        x_text=x,
        y_number=y,
        color_text=color,
        time_grain=_resolve_time_grain(spec),
    )


def as_grid(spec: ChartSpec, kinds: ColumnKinds) -> Chart:
    """Build a heatmap of row counts by x and y, storing y in ``color_text``."""
    x = _column(spec.x_column, "x_column", kinds, ("string", *NUMERIC_KINDS))
    y = _column(spec.y_column, "y_column", kinds, ("string", *NUMERIC_KINDS))
    return replace(_build_filtered_chart(spec, kinds), x_text=x, color_text=y)


def normalize_column_name(name: str | None) -> str | None:
    """Return the column name, or None if it is a null placeholder."""
    return None if name in NULL_COLUMN_PLACEHOLDERS else name


def _column(
    name: str | None, role: str, kinds: ColumnKinds, allowed_kinds: Iterable[str]
) -> str:
    if name not in kinds:
        raise SpecError(
            f"{role} '{name}' does not exist"
            if normalize_column_name(name)
            else f"{role} is not given"
        )
    if kinds[name] not in allowed_kinds:
        raise SpecError(
            f"{role} '{name}' holds {kinds[name]} values, not {' or '.join(allowed_kinds)} ones"
        )
    return name


def _resolve_time_grain(spec: ChartSpec) -> str | None:
    return spec.time_grain if spec.time_grain in TIME_GRAINS else None


def _resolve_color_column(spec: ChartSpec, kinds: ColumnKinds) -> str | None:
    is_usable = (
        kinds.get(spec.color_column) == "string" and spec.color_column != spec.x_column
    )
    return spec.color_column if is_usable else None


def _build_filtered_chart(spec: ChartSpec, kinds: ColumnKinds) -> Chart:
    """Build a chart with only the spec's filter set. Filters with an unknown column or no value are ignored."""
    name = spec.filter_column
    value = spec.filter_value
    kind = kinds.get(spec.filter_column)
    if not value or kind not in ("string", *NUMERIC_KINDS):
        return Chart(spec.spec_id)
    if kind == "string":
        return Chart(
            spec.spec_id,
            filter_text=name,
            wanted_text=value,
            ignores_case=spec.filter_ignores_case or None,
        )
    parsed = Decimal(value) if re.fullmatch(DECIMAL_PATTERN, value.strip()) else None
    if kind == "double":
        return Chart(
            spec.spec_id,
            filter_number=name,
            wanted_number=None if parsed is None else float(parsed),
        )
    # Compare integers as strings, since a double cannot represent every 64-bit id exactly.
    is_integer = (
        parsed is not None
        and parsed.adjusted() < 20
        and parsed == parsed.to_integral_value()
    )
    return Chart(
        spec.spec_id,
        filter_text=name,
        wanted_text=str(int(parsed)) if is_integer else None,
    )
