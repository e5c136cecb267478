"""Order-dependent operations that avoid sending a whole table or group to a single task.

A window function sorts each window partition in a single task. These operators range-partition the data
instead, process each partition (``_slice``) independently, and use per-partition summary rows to carry state
across partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number

from tabwright.functions.columns import ROW_NO, replace_columns
from tabwright.functions.sql import aliased_columns, quoted
from tabwright.operators.lookup import Lookup
from tabwright.sources.storage import materialize

SortOrder = Sequence[str | Column]

# Spark's default for the largest per-group limit that it pushes below a shuffle.
MAX_PUSHDOWN_LIMIT = 1000


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark also applies a small limit before the shuffle, so skewed groups are truncated on the map side.
    """
    if limit > MAX_PUSHDOWN_LIMIT:
        ranked_df = with_group_position(df, keys, order_by).where(f"position < {limit}")
        return ranked_df.selectExpr(
            *map(quoted, df.columns), f"int(position + 1) as {rank_col}"
        )
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(f"{rank_col} <= {limit}")


def with_group_position(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add each row's 0-based ``position`` within its group, and the ``group_size``."""
    partitioned_df = _range_partition(df, [*keys, *order_by])
    with_offsets_df = _compute_partition_offsets(partitioned_df, keys, "1").attach(
        partitioned_df
    )
    position_expr = "_before + _sequence - _first_sequence as position"
    return with_offsets_df.selectExpr(
        *map(quoted, df.columns), position_expr, "_group_total as group_size"
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, value_col: str
) -> DataFrame:
    """Add the ``running_total`` of ``value_col`` within each group, including the current row."""
    partitioned_df = _range_partition(df, [*keys, *order_by])
    local_total = F.sum(value_col).over(
        Window.partitionBy("_slice", *keys).orderBy("_sequence")
    )
    with_offsets_df = _compute_partition_offsets(
        partitioned_df, keys, value_col
    ).attach(partitioned_df)
    return with_offsets_df.select(
        *map(quoted, df.columns), (col("_before") + local_total).alias("running_total")
    )


def forward_backward_fill(
    df: DataFrame, columns: Sequence[str], source_suffix: str | None = None
) -> DataFrame:
    """Forward-fill nulls in file order, then backward-fill any leading nulls.

    With ``source_suffix``, each filled column gets a companion column recording where its value came from:
    'own', 'earlier', 'later' or 'none'.
    """
    if not columns:
        return df
    boundary_aggs = {}
    carry_exprs = {}
    fill_exprs = {}
    source_exprs = []
    for i, name in enumerate(columns):
        quoted_col = quoted(name)
        non_null_row_no = f"if({quoted_col} is not null, {ROW_NO}, null)"
        boundary_aggs[f"_first_{i}"] = f"min_by({quoted_col}, {non_null_row_no})"
        boundary_aggs[f"_last_{i}"] = f"max_by({quoted_col}, {non_null_row_no})"
        carry_exprs[f"_carried_{i}"] = (
            f"last(_last_{i}, true) over (order by _slice rows between unbounded preceding and 1 preceding)"
        )
        carry_exprs[f"_earliest_{i}"] = (
            f"first(_first_{i}, true) over "
            "(order by _slice rows between unbounded preceding and unbounded following)"
        )
        ffill_expr = f"coalesce(last({quoted_col}, true) over (partition by _slice order by {ROW_NO}), _carried_{i})"
        fill_exprs[name] = f"coalesce({ffill_expr}, _earliest_{i})"
        if source_suffix:
            source_exprs.append(
                f"case when {quoted_col} is not null then 'own' when {ffill_expr} is not null then 'earlier' "
                f"when _earliest_{i} is not null then 'later' else 'none' end as {quoted(name + source_suffix)}"
            )
    partitioned_df = _range_partition(df, [ROW_NO]).drop("_sequence")
    # One row per partition, so its size is bounded by the number of shuffle partitions.
    carry_df = (
        partitioned_df.groupBy("_slice")
        .agg(*aliased_columns(**boundary_aggs))
        .select("_slice", *aliased_columns(**carry_exprs))
    )
    joined_df = partitioned_df.join(broadcast(carry_df), "_slice").selectExpr(
        "*", *source_exprs
    )
    return replace_columns(joined_df, fill_exprs).drop("_slice", *carry_exprs)


def _range_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition and sort the rows, numbering them consecutively within each partition.

    Range bounds come from a sample, so the result is checkpointed: every reader, and every retry after
    a lost executor, must see the same partition boundaries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() as _slice",
            "monotonically_increasing_id() as _sequence",
        )
    )


def _compute_partition_offsets(
    partitioned_df: DataFrame, keys: Sequence[str], value_expr: str
) -> Lookup:
    """Compute each group's total over the preceding partitions. The windows see at most one row per group and partition."""
    subtotals_df = partitioned_df.groupBy("_slice", *keys).agg(
        *aliased_columns(
            _amount=f"sum({value_expr})",
            _rows="count(*)",
            _first_sequence="min(_sequence)",
        )
    )
    group_window = Window.partitionBy(*keys)
    offsets_df = subtotals_df.withColumns(
        {
            "_before": F.sum("_amount").over(group_window.orderBy("_slice"))
            - col("_amount"),
            "_group_total": F.sum("_amount").over(group_window),
        }
    )
    return Lookup.of(offsets_df, ["_slice", *keys], weight="_rows")
