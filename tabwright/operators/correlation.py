"""Pairwise moments and Pearson correlations over the rows where both values are finite.

A DataFrame with k columns has about k^2/2 pairs. Each task computes all of them with a few matrix products per
batch and emits one row per pair, which Spark then merges. Only centred sums are shuffled, which avoids precision
loss for columns whose values are far from zero.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tabwright.functions.sql import clamp, typed_literal, aliased_columns
from tabwright.functions.vectors import group_indices_by_key, to_matrix
from tabwright.operators.cells import double_array_expr

# A task flushes its partial aggregates once it has buffered more than this many pairs.
MAX_PENDING_PAIRS = 1_000_000

PEARSON_R = f"""if(squares_a > 0 and squares_b > 0,
    {clamp("try_divide(products, sqrt(squares_a) * sqrt(squares_b))", -1, 1)}, null)"""


class _PairSums(NamedTuple):
    """Pairwise moments as square matrices. Entry [a, b] describes column a over rows where a and b are both finite."""

    counts: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "_PairSums":
        is_finite = np.isfinite(matrix)
        mask = is_finite.astype(np.float64)
        shift = np.where(
            is_finite.any(axis=0),
            matrix[is_finite.argmax(axis=0), np.arange(matrix.shape[1])],
            0,
        )
        shifted = np.where(is_finite, matrix - shift, 0)
        counts = mask.T @ mask
        sums = shifted.T @ mask
        raw_squares = (shifted**2).T @ mask
        offsets = sums / np.maximum(counts, 1)
        result = cls(
            counts,
            shift[:, None] + offsets,
            raw_squares - sums * offsets,
            shifted.T @ shifted - sums * offsets.T,
        )
        # Pairs whose values are all far from the column's shift suffer catastrophic cancellation.
        # Recompute them using the pair's first row as the shift.
        for a, b in zip(*np.nonzero(result.squares < 1e-6 * raw_squares)):
            pair = matrix[is_finite[:, a] & is_finite[:, b]][:, [a, b]]
            offset = (pair - pair[0]).mean(axis=0)
            centred = pair - pair[0] - offset
            result.means[[a, b], [b, a]] = pair[0] + offset
            result.squares[[a, b], [b, a]] = (centred**2).sum(axis=0)
            result.products[[a, b], [b, a]] = centred[:, 0] @ centred[:, 1]
        return result

    def merge(self, other: "_PairSums") -> "_PairSums":
        counts = self.counts + other.counts
        weight = other.counts / np.maximum(counts, 1)
        delta = other.means - self.means
        return _PairSums(
            counts,
            np.where(self.counts > 0, self.means + delta * weight, other.means),
            self.squares + other.squares + delta**2 * self.counts * weight,
            self.products + other.products + delta * delta.T * self.counts * weight,
        )

    def to_batch(self, group: int) -> pa.RecordBatch:
        a, b = np.triu_indices(len(self.counts))
        return pa.record_batch(
            {
                "group": np.full(len(a), group, dtype=np.int64),
                "a": a.astype(np.int32),
                "b": b.astype(np.int32),
                "n": self.counts[a, b].astype(np.int64),
                "part_a": self.means[a, b],
                "part_b": self.means[b, a],
                "within_a": self.squares[a, b],
                "within_b": self.squares[b, a],
                "within_ab": self.products[a, b],
            }
        )


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: dict[int, _PairSums] = {}
    for batch in batches:
        for group, indices in group_indices_by_key(batch["group"]):
            sums = _PairSums.of(to_matrix(batch["vector"].take(indices)))
            pending[group] = pending[group].merge(sums) if group in pending else sums
        if sum(sums.counts.size for sums in pending.values()) > MAX_PENDING_PAIRS:
            yield from (sums.to_batch(group) for group, sums in pending.items())
            pending = {}
    yield from (sums.to_batch(group) for group, sums in pending.items())


def compute_pairwise_moments(
    df: DataFrame, vector_expr: str, group_expr: str = "0"
) -> DataFrame:
    """Compute moments for each index pair ``a <= b`` of an array expression, grouped by the integer ``group_expr``.

    Returns ``n_pairs``, ``mean_a``, ``mean_b``, the centred sums ``squares_a``, ``squares_b`` and
    ``products``, and the correlation ``r``, which is null if either column is constant over the pair's rows.
    """
    partials_df = df.selectExpr(
        f"bigint({group_expr}) as group", f"{vector_expr} as vector"
    ).mapInArrow(
        _partial_sums,
        "group bigint, a int, b int, n bigint, part_a double, part_b double, "
        "within_a double, within_b double, within_ab double",
    )

    def pooled_mean_expr(mean_col: str) -> str:
        window = "over (partition by group, a, b)"
        min_expr, max_expr = (
            f"{agg_fn}(if(n > 0, {mean_col}, null)) {window}"
            for agg_fn in ("min", "max")
        )
        return f"if({min_expr} = {max_expr}, {min_expr}, try_divide(sum(n * {mean_col}) {window}, sum(n) {window}))"

    return (
        partials_df.select(
            "*",
            *aliased_columns(
                all_a=pooled_mean_expr("part_a"), all_b=pooled_mean_expr("part_b")
            ),
        )
        .groupBy("group", "a", "b")
        .agg(
            *aliased_columns(
                n_pairs="sum(n)",
                mean_a="max(all_a)",
                mean_b="max(all_b)",
                squares_a="sum(within_a + n * (part_a - all_a) * (part_a - all_a))",
                squares_b="sum(within_b + n * (part_b - all_b) * (part_b - all_b))",
                products="sum(within_ab + n * (part_a - all_a) * (part_b - all_b))",
            )
        )
        .withColumn("r", expr(PEARSON_R))
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_pairs`` and ``r`` for each pair of distinct columns. ``a`` < ``b`` are indices into ``columns``."""
    # An all-null row does not affect any pair's statistics, but ensures every pair is emitted for empty input.
    null_row_df = df.sparkSession.sql(
        f"select array_repeat(double(null), {len(columns)}) as vector"
    )
    vectors_df = df.selectExpr(f"{double_array_expr(columns)} as vector").unionByName(
        null_row_df
    )
    names = typed_literal(list(columns), "array<string>")
    return (
        compute_pairwise_moments(vectors_df, "vector")
        .where("a < b")
        .select(
            names[col("a")].alias("column_a"),
            names[col("b")].alias("column_b"),
            "n_pairs",
            "r",
            "a",
            "b",
        )
    )


def to_symmetric_matrix(pairs: pa.Table, value_col: str, size: int) -> np.ndarray:
    """Pivot a column of one group's ``compute_pairwise_moments`` into a symmetric matrix, with NaN where undefined."""
    matrix = np.full((size, size), np.nan)
    a = np.asarray(pairs["a"])
    b = np.asarray(pairs["b"])
    matrix[a, b] = matrix[b, a] = np.asarray(pairs[value_col], dtype=np.float64)
    return matrix
