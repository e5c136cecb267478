"""Centring and scaling of numeric columns.

Fitted parameters are inlined as literals in SQL expressions. Spark ML's scalers are unsuitable because they
divide by the sample standard deviation, use approximate quartiles and do not accept nulls.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from tabwright.functions.columns import replace_columns
from tabwright.functions.sql import finite_or_null
from tabwright.operators.cells import double_array_expr
from tabwright.operators.quantiles import MOMENT_AGGS
from tabwright.profiling.summary import compute_column_moments, compute_column_quartiles
from tabwright.sources.storage import create_small_df

ROBUST_SKEWNESS_THRESHOLD = 1


class Scale(NamedTuple):
    """Scaling parameters for one column. A column with no divisor is uninformative and scales to 0."""

    centre: float | None = None
    divisor: float | None = None

    @classmethod
    def standard(cls, moments: Row) -> "Scale":
        return cls(moments.mean, moments.std_pop or None)


def scaled_vector_sql(array_expr: str, scales: Iterable[Scale]) -> str:
    """Build a SQL expression that scales each element of a double array; null and non-finite elements become 0.

    The parameters are passed as data to a single ``zip_with``. One expression per column would generate code
    too large for the JVM to compile.
    """
    scales_json = json.dumps([scale._asdict() for scale in scales])
    scaled_expr = finite_or_null("(value - scale.centre) / scale.divisor")
    return f"""zip_with({array_expr}, from_json('{scales_json}', 'array<struct<centre double, divisor double>>'),
        (value, scale) -> coalesce({scaled_expr}, 0D))"""


@dataclass(frozen=True)
class Scaler:
    method: str
    scales: Mapping[str, Scale]

    def vector(self) -> str:
        """Return a SQL array expression of all scaled columns."""
        return scaled_vector_sql(
            double_array_expr(list(self.scales)), self.scales.values()
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the columns with their scaled values."""
        scaled_exprs = {name: f"_scaled[{i}]" for i, name in enumerate(self.scales)}
        return replace_columns(
            df.selectExpr("*", f"{self.vector()} as _scaled"), scaled_exprs
        ).drop("_scaled")

    def report(self, spark: SparkSession) -> DataFrame:
        rows = [(name, self.method, *scale) for name, scale in self.scales.items()]
        return create_small_df(
            spark, rows, "feature string, method string, centre double, divisor double"
        )


def fit_standard(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler on the mean and population standard deviation of the finite values. Constant columns scale to 0."""
    scales = {
        row.column_name: Scale.standard(row)
        for row in compute_column_moments(df, columns).collect()
    }
    return Scaler("standard", {name: scales.get(name, Scale()) for name in columns})


def fit_adaptive(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a robust scaler (median and IQR) if the mean absolute skewness is high, otherwise a standard scaler.

    A divisor of 0 is replaced with 1. Quartiles are only computed for robust scaling.
    """
    moments = compute_column_moments(df, columns, MOMENT_AGGS).collect()
    abs_skews = [abs(row.skewness) for row in moments if row.skewness is not None]
    if abs_skews and fmean(abs_skews) > ROBUST_SKEWNESS_THRESHOLD:
        quartiles = compute_column_quartiles(df, columns).collect()
        method, scales = "robust", {
            row.column_name: Scale(row.median, row.q75 - row.q25 or 1.0)
            for row in quartiles
        }
    else:
        method, scales = "standard", {
            row.column_name: Scale(row.mean, row.std_pop or 1.0) for row in moments
        }
    return Scaler(method, {name: scales.get(name, Scale()) for name in columns})
