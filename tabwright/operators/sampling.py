"""Deterministic uniform sampling that depends only on row ids, not on row order or partitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, expr, row_number

from tabwright.operators.lookup import Lookup

SEED = 42


def uniform_hash_expr(id_cols: Sequence[str], seed: int = SEED) -> str:
    """Build an SQL expression that hashes each id to a deterministic uniform number in [0, 1)."""
    return (
        f"(shiftrightunsigned(xxhash64({', '.join(id_cols)}, {seed}), 11) / {1 << 53})"
    )


def sample_rows(
    df: DataFrame,
    id_cols: Sequence[str],
    sample_size: int,
    n_rows: int,
    seed: int = SEED,
) -> DataFrame:
    """Sample ``sample_size`` of the ``n_rows`` rows in ``df``, or all if there are fewer, ordered by hash."""
    candidates_df = df.where(
        f"{uniform_hash_expr(id_cols, seed)} * {n_rows} < {_oversample_size(sample_size)}"
    )
    return candidates_df.orderBy(
        expr(uniform_hash_expr(id_cols, seed)), *id_cols
    ).limit(sample_size)


def sample_per_group(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    sample_size: int,
    group_size_col: str | None = None,
) -> DataFrame:
    """Sample ``sample_size`` rows from each group, keeping all rows of smaller groups.

    ``group_size_col`` names an existing column with the size of each row's group. If it is omitted, the
    groups are counted first.
    """
    if group_size_col is None:
        size_lookup = Lookup.of(
            df.groupBy(*keys).agg(count("*").alias("_size")), keys, weight="_size"
        )
        return sample_per_group(
            size_lookup.attach(df), keys, id_col, sample_size, "_size"
        ).drop("_size")
    hash_expr = uniform_hash_expr([*keys, id_col])
    candidates_df = df.where(
        f"{hash_expr} * {group_size_col} < {_oversample_size(sample_size)}"
    )
    rank = row_number().over(Window.partitionBy(*keys).orderBy(expr(hash_expr), id_col))
    return (
        candidates_df.withColumn("_turn", rank)
        .where(f"_turn <= {sample_size}")
        .drop("_turn")
    )


def _oversample_size(sample_size: int) -> int:
    """Return the expected number of candidate rows to keep in the pre-shuffle filter.

    The margin is over ten standard deviations, so the probability of getting fewer than ``sample_size`` is under 1e-20.
    """
    return sample_size + 10 * math.isqrt(sample_size) + 110
