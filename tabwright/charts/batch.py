"""Batch evaluation of validated charts against a single table.

Charts that differ only in aggregation, sort order or top-N limit share a source, which is computed once. Rows are
joined to sources on their filter column values, so each row matches only the sources whose filter it satisfies. This
fan-out is bounded by the schema, regardless of how many charts and filter values are requested. Only scatter charts
need rows expanded per source; all other charts are computed from ``measures``.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple
from functools import cache, cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from tabwright.charts.specs import CHART_SCHEMA, Chart
from tabwright.functions.columns import ROW_NO, column_kinds, non_finite_as_null
from tabwright.functions.sql import array, typed_literal, aliased_columns, quoted
from tabwright.functions.text import normalize_text, parse_date
from tabwright.operators.cells import double_array_expr
from tabwright.operators.lookup import Lookup
from tabwright.operators.sorted_runs import GroupedMeasure
from tabwright.sources.storage import create_small_df

_SOURCE_FIELDS = [
    name
    for name in CHART_SCHEMA.names
    if name not in ("spec_id", "aggregation", "sort_order", "top_n")
]
_FILTER_COLUMN_SQL = "coalesce(filter_text, filter_number)"
_FILTER_VALUE_SQL = f"""case when {_FILTER_COLUMN_SQL} is null then '' when ignores_case then {normalize_text("wanted_text")}
    else coalesce(wanted_text, string(wanted_number + 0D)) end"""

# Number of hash buckets for filter values, used to prune rows that no chart needs before grouping.
_FILTER_HASH_BUCKETS = 4096

# A measure's grouping keys, and the join keys that map its results to a source.
MEASURE_KEYS = ["filter_key", "x_value", "color_value"]
SOURCE_KEYS = ["measure_no", "filter_key"]


def source_id() -> Column:
    """Hash the ``Chart`` fields that define a source, so that charts with the same source share an id."""
    return xxhash64(to_json(struct(*_SOURCE_FIELDS)))


class GroupedMeasures(NamedTuple):
    """The groupings of ``table`` by filter, x and color, and each source's ``measure_no`` and ``filter_key``."""

    table: DataFrame
    listed: list[GroupedMeasure]
    sources: DataFrame

    def per_source(self, results: DataFrame) -> DataFrame:
        """Re-key results from ``measure_no`` and ``filter_key`` to ``source_id``."""
        return results.join(self.sources, SOURCE_KEYS).drop(*SOURCE_KEYS)


class Charts:
    """A batch of charts on one table. ``listed`` has one row per chart, with missing ``Chart`` fields set to null."""

    def __init__(self, table: DataFrame, charts_df: DataFrame):
        missing_columns = {
            field.name: lit(None).cast(field.dataType)
            for field in CHART_SCHEMA
            if field.name not in charts_df.columns
        }
        self.table = table
        self.listed = charts_df.withColumns(missing_columns).withColumn(
            "source_id", source_id()
        )

    @classmethod
    def of(cls, table: DataFrame, charts: Sequence[Chart]) -> "Charts":
        return cls(
            table,
            create_small_df(table.sparkSession, map(astuple, charts), CHART_SCHEMA),
        )

    def where(self, condition: str | Column) -> "Charts":
        return Charts(self.table, self.listed.where(condition))

    def per_chart(
        self, results: DataFrame, *fields: str, how: str = "inner"
    ) -> DataFrame:
        """Re-key results from ``source_id`` to ``spec_id``, adding the given chart fields."""
        return (
            self.listed.select("spec_id", "source_id", *fields)
            .join(results, "source_id", how)
            .drop("source_id")
        )

    @cached_property
    def needs(self) -> Row:
        """The columns and operations required by any chart in the batch."""
        return self.listed.agg(
            *aliased_columns(
                n_charts="count(*)",
                texts="sort_array(array_union(collect_set(x_text), collect_set(color_text)))",
                numbers="sort_array(array_union(collect_set(x_number), collect_set(y_number)))",
                filters="sort_array(array_union(collect_set(filter_text), collect_set(filter_number)))",
                loose_filters="sort_array(collect_set(if(ignores_case, filter_text, null)))",
                longest_cut="max(top_n)",
                has_median="bool_or(aggregation = 'median')",
            )
        ).first()

    @cached_property
    def rows(self) -> DataFrame:
        """One row per ``source_id`` and input row that matches the source's filter and has non-null grouping keys.

        ``x_value`` and ``color_value`` are the keys as strings, empty if unused; ``x`` and ``value`` are numeric.
        """
        requirements = self.needs
        key_exprs = [
            "''",
            *map(self._filter_key, requirements.filters),
            *(normalize_text(quoted(name)) for name in requirements.loose_filters),
        ]
        projected = non_finite_as_null(
            self.table if requirements.n_charts else self.table.limit(0)
        ).selectExpr(
            ROW_NO,
            f"cast({array(f'string({quoted(name)})' for name in requirements.texts)} as array<string>) as texts",
            f"{double_array_expr(requirements.numbers)} as numbers",
            f"{array(key_exprs)} as filter_keys",
        )
        return (
            self._layouts.attach(
                projected.selectExpr(
                    "*", "posexplode(filter_keys) as (filter_no, filter_key)"
                )
            )
            .selectExpr(ROW_NO, "texts", "numbers", "inline(layouts)")
            .selectExpr(
                "source_id",
                ROW_NO,
                f"if(x_text is null, '', {_truncate_to_grain('texts[x_text]', 'time_grain')}) as x_value",
                "if(color_text is null, '', texts[color_text]) as color_value",
                "numbers[x_number] as x",
                "numbers[y_number] as value",
            )
            .where("x_value is not null and color_value is not null")
        )

    @cached_property
    def measures(self) -> GroupedMeasures:
        """The grouped measures for this batch.

        Sources that differ only in filter value share a measure, so the number of measures is bounded by the schema.
        """
        fields = {
            "filtered": _FILTER_COLUMN_SQL,
            "is_loose": "ignores_case is true",
            "x_text": "x_text",
            "grain": "time_grain",
        }
        shape = struct(*aliased_columns(**fields), "color_text", "y_number").alias(
            "shape"
        )
        requested = self.listed.select(
            "source_id", shape, *aliased_columns(filter_key=_FILTER_VALUE_SQL)
        ).where("filter_key is not null")
        requested = requested.withColumn("shape_id", to_json("shape"))
        buckets_expr = f"collect_set(pmod(hash(filter_key), {_FILTER_HASH_BUCKETS}))"
        shapes = sorted(
            requested.groupBy("shape_id", "shape")
            .agg(*aliased_columns(hashes=buckets_expr))
            .collect()
        )
        buckets_by_filter = defaultdict(set)
        alias_by_expr = {"''": "blank"}
        for row in shapes:
            buckets_by_filter[row.shape.filtered, row.shape.is_loose].update(row.hashes)

        def register_column(expression: str) -> str:
            return alias_by_expr.setdefault(expression, f"column_{len(alias_by_expr)}")

        @cache
        def build_filter_key(name: str, ignore_case: bool) -> str:
            key = (
                normalize_text(quoted(name)) if ignore_case else self._filter_key(name)
            )
            buckets_sql = ", ".join(
                map(str, sorted(buckets_by_filter[name, ignore_case]))
            )
            return f"if(pmod(hash({key}), {_FILTER_HASH_BUCKETS}) in ({buckets_sql}), {key}, null)"

        def build_measure(shape_row: Row) -> GroupedMeasure:
            x, color = (
                "''" if name is None else f"string({quoted(name)})"
                for name in (shape_row.x_text, shape_row.color_text)
            )
            x = (
                _truncate_to_grain(x, f"'{shape_row.grain}'")
                if shape_row.grain and shape_row.x_text is not None
                else x
            )
            key = (
                "''"
                if shape_row.filtered is None
                else build_filter_key(shape_row.filtered, shape_row.is_loose)
            )
            value = "null" if shape_row.y_number is None else quoted(shape_row.y_number)
            return GroupedMeasure(
                tuple(map(register_column, (key, x, color))),
                register_column(f"double({value})"),
            )

        measures = [build_measure(row.shape) for row in shapes]
        indexed_shapes = enumerate(row.shape_id for row in shapes)
        measure_lookup = create_small_df(
            self.table.sparkSession,
            indexed_shapes,
            "measure_no bigint, shape_id string",
        )
        sources = requested.join(broadcast(measure_lookup), "shape_id").select(
            "source_id", "measure_no", "filter_key"
        )
        table = non_finite_as_null(self.table).selectExpr(
            *(f"{expr} as {alias}" for expr, alias in alias_by_expr.items())
        )
        return GroupedMeasures(table, measures, sources.distinct())

    def _filter_key(self, name: str) -> str:
        return f"string({quoted(name)}{' + 0D' if column_kinds(self.table)[name] == 'double' else ''})"

    @property
    def _layouts(self) -> Lookup:
        """A lookup from filter column and value to sources, which reference columns by index into a row's arrays."""

        def column_index(names: list[str], column_name: str | Column) -> Column:
            return (
                array_position(typed_literal(names, "array<string>"), column_name).cast(
                    "int"
                )
                - 1
            )

        requirements = self.needs
        ignore_case = coalesce("ignores_case", lit(False))
        exact_index = coalesce(
            1
            + column_index(
                requirements.filters, coalesce("filter_text", "filter_number")
            ),
            lit(0),
        )
        ignore_case_index = (
            1
            + len(requirements.filters)
            + column_index(requirements.loose_filters, col("filter_text"))
        )
        layout = struct(
            "source_id",
            "time_grain",
            *(
                column_index(requirements.texts, col(role)).alias(role)
                for role in ("x_text", "color_text")
            ),
            *(
                column_index(requirements.numbers, col(role)).alias(role)
                for role in ("x_number", "y_number")
            ),
        )
        filter_no = (
            when(ignore_case, ignore_case_index)
            .otherwise(exact_index)
            .alias("filter_no")
        )
        grouped_by_filter = self.listed.groupBy(
            filter_no, *aliased_columns(filter_key=_FILTER_VALUE_SQL)
        )
        entries = grouped_by_filter.agg(collect_set(layout).alias("layouts")).where(
            "filter_key is not null"
        )
        # Every row matches the no-filter entry, which makes it the hot key.
        return Lookup.of(
            entries, ["filter_no", "filter_key"], weight="if(filter_no = 0, 1, 0)"
        )


def _truncate_to_grain(text_expr: str, grain_expr: str) -> str:
    """Build SQL that parses a date string and returns its period label, or the original text if the grain is null."""
    date_expr = parse_date(text_expr)
    return f"""case when {grain_expr} is null then {text_expr}
        when {grain_expr} = 'month' then left(string({date_expr}), 7) when {grain_expr} = 'year' then left(string({date_expr}), 4)
        when {grain_expr} = 'quarter' then concat(left(string({date_expr}), 4), '-Q', quarter({date_expr})) else string({date_expr}) end"""
