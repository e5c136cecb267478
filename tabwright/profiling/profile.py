"""Cached table statistics, computed once and shared across reports."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tabwright.functions.columns import numeric_columns
from tabwright.operators.correlation import correlations
from tabwright.operators.quantiles import MOMENT_AGGS
from tabwright.profiling.summary import (
    compute_column_boxplot_stats,
    compute_column_moments,
    value_summary,
)
from tabwright.session import run_concurrently
from tabwright.sources.storage import fetched, materialize, create_small_df


class Profile:
    """Lazily computed table statistics, each with one row per column or per pair of numeric columns."""

    def __init__(self, table: DataFrame):
        self.table = table
        self.spark = table.sparkSession

    def prefetch(self, *property_names: str) -> "Profile":
        """Compute the named properties concurrently."""
        run_concurrently(
            self.spark, [partial(getattr, self, name) for name in property_names]
        )
        return self

    @cached_property
    def columns(self) -> dict[str, Row]:
        """The value summary and moments of every data column, keyed by name in schema order."""
        rows = sorted(self._summary_plan.collect(), key=lambda row: row.column_no)
        return {row.column_name: row for row in rows}

    @cached_property
    def summary(self) -> DataFrame:
        """``columns`` as a DataFrame."""
        return create_small_df(
            self.spark, self.columns.values(), self._summary_plan.schema
        )

    @cached_property
    def fences(self) -> DataFrame:
        """Quartiles, outlier fences and outlier counts of the numeric columns."""
        return fetched(
            compute_column_boxplot_stats(self.table, numeric_columns(self.table))
        )

    @property
    def boxes(self) -> DataFrame:
        """Box plot statistics: ``fences`` joined with each column's moments."""
        return self.fences.join(
            self.summary.select("column_name", *MOMENT_AGGS), "column_name"
        )

    @cached_property
    def correlations(self) -> DataFrame:
        return materialize(correlations(self.table, numeric_columns(self.table)))

    @cached_property
    def strongest_pair(self) -> Row | None:
        """The pair of numeric columns with the highest absolute correlation, with ties broken by column order."""
        return (
            self.correlations.where("r is not null")
            .orderBy(F.abs("r").desc(), "a", "b")
            .first()
        )

    @property
    def n_rows(self) -> int:
        return max((column.n_rows for column in self.columns.values()), default=0)

    @property
    def missing_pct(self) -> float:
        """The percentage of all cells that are missing."""
        n_missing = sum(column.missing_count for column in self.columns.values())
        return 100 * n_missing / max(self.n_rows * len(self.columns), 1)

    def of_kind(self, *kinds: str) -> list[Row]:
        return [column for column in self.columns.values() if column.kind in kinds]

    def of_type(self, *semantic_types: str) -> list[Row]:
        return [
            column
            for column in self.columns.values()
            if column.semantic_type in semantic_types
        ]

    @cached_property
    def _summary_plan(self) -> DataFrame:
        moments_df = compute_column_moments(
            self.table, numeric_columns(self.table), MOMENT_AGGS
        )
        return value_summary(self.table).join(
            broadcast(moments_df), "column_name", "left"
        )
