"""Categorical encoding: one-hot encoding for low cardinality, smoothed target encoding for high cardinality."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.columns import column, replace_columns
from tabwright.functions.sql import (
    array,
    double,
    finite_or_null,
    aliased_columns,
    quoted,
)
from tabwright.functions.text import normalize_text
from tabwright.operators.lookup import Lookup
from tabwright.operators.ordering import top_n_per_group
from tabwright.sources.storage import (
    materialize_with_metrics,
    read_json,
    write_json,
    write_table,
)

MAX_LEVELS = 10

# Number of target values at which a category's mean and the prior get equal weight.
EVEN_WEIGHT_COUNT = 20


def with_canonical_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert the columns to trimmed, lowercase strings so that case and whitespace do not split a category."""
    return replace_columns(
        df, {name: normalize_text(f"string({quoted(name)})") for name in columns}
    )


def fit_levels(
    df: DataFrame, columns: Sequence[str], limit: int = MAX_LEVELS
) -> dict[str, list[str] | None]:
    """Return each column's distinct values as strings in code point order, or None if it has more than ``limit``."""
    values_expr = (
        f"cast({array(f'string({quoted(name)})' for name in columns)} as array<string>)"
    )
    distinct_df = (
        df.selectExpr(f"posexplode({values_expr}) as (column_no, level)")
        .dropna()
        .distinct()
    )
    levels = {name: [] for name in columns}
    for row in top_n_per_group(
        distinct_df, ["column_no"], ["level"], limit + 1, "place"
    ).collect():
        levels[columns[row.column_no]].append(row.level)
    return {
        name: sorted(values) if len(values) <= limit else None
        for name, values in levels.items()
    }


def one_hot_encode(name: str, levels: Sequence[str]) -> dict[str, Column]:
    """Return a column's 0/1 indicator features, keyed by feature name.

    Two levels produce a single feature that keeps the column's name and preserves nulls. Otherwise the first
    level is dropped and each remaining level produces a feature that is 0 for null. Unseen values encode as zeros.
    """
    value = column(name).cast("string")
    if len(levels) == 2:
        return {name: (value == levels[1]).cast("int")}
    return {
        f"{name}_{level}": value.eqNullSafe(level).cast("int") for level in levels[1:]
    }


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes a category as its mean target, smoothed towards the global mean for rare categories.

    The mapping stays in a DataFrame because it has one row per category. Null is treated as its own category,
    and unseen categories get the prior. Each entry is an array: the encoding fitted on all rows, followed by
    one out-of-fold encoding per fold, which prevents target leakage during cross-validation.
    """

    column_name: str
    priors: Sequence[float | None]
    mapping: Lookup

    @classmethod
    def fit(
        cls, df: DataFrame, name: str, target: str, fold: str = "null", n_folds: int = 0
    ) -> "TargetEncoder":
        """Fit on the finite values of the SQL expression ``target``; ``fold`` is the expression for each row's fold."""
        target_expr = finite_or_null(f"double({target})")
        split_exprs = [
            target_expr,
            *(
                f"if({fold} != {held_out}, {target_expr}, null)"
                for held_out in range(n_folds)
            ),
        ]
        stats_df, metrics = materialize_with_metrics(
            df.groupBy(column(name).alias("_category")).agg(
                *aliased_columns(
                    _n_rows="count(*)",
                    counts=array(f"count({expr})" for expr in split_exprs),
                    sums=array(f"sum({expr})" for expr in split_exprs),
                )
            ),
            **{
                f"prior_{i}": f"try_divide(sum(sums[{i}]), sum(counts[{i}]))"
                for i in range(len(split_exprs))
            },
        )
        priors = [metrics[f"prior_{i}"] for i in range(len(split_exprs))]

        def encoding_expr(i: int) -> str:
            prior = double(priors[i])
            weight = f"(1 / (1 + exp({EVEN_WEIGHT_COUNT} - counts[{i}])))"
            return f"coalesce({prior} * (1 - {weight}) + try_divide(sums[{i}], counts[{i}]) * {weight}, {prior})"

        mapping_df = stats_df.selectExpr(
            "_category",
            "_n_rows",
            f"{array(map(encoding_expr, range(len(split_exprs))))} as _codes",
        )
        return cls(name, priors, Lookup.of(mapping_df, ["_category"], weight="_n_rows"))

    def attach(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the array of encodings for each row's category as ``output_col``."""
        joined_df = self.mapping.attach(
            df.withColumn("_category", column(self.column_name)), "left"
        )
        encoded_df = joined_df.withColumn(
            output_col, F.expr(f"coalesce(_codes, {array(map(double, self.priors))})")
        )
        return encoded_df.drop("_category", "_n_rows", "_codes")

    def save(self, path: str) -> None:
        write_table(self.mapping.table, path, "mapping")
        write_json(
            self.mapping.table.sparkSession,
            path,
            "prior",
            [self.column_name, self.priors],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TargetEncoder":
        mapping = Lookup.of(
            spark.read.parquet(f"{path}/mapping"), ["_category"], weight="_n_rows"
        )
        return cls(*read_json(spark, path, "prior"), mapping)
