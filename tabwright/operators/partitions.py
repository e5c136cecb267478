"""Repartitioning helpers for compute-intensive stages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData

from tabwright.functions.columns import ROW_NO

MIN_ROWS_PER_TASK = 4000


def ensure_parallelism(
    rows: DataFrame, n_rows: int, min_rows_per_task: int = MIN_ROWS_PER_TASK
) -> DataFrame:
    """Repartition a materialized table by ``row_no`` to use idle cores, unless it already has enough partitions.

    Spark sizes partitions by bytes, which leaves most cores idle when the data is small but expensive to process.
    """
    n_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism, n_rows // min_rows_per_task
    )
    return (
        rows.repartition(n_partitions, ROW_NO)
        if n_partitions > 1 and n_partitions > rows.rdd.getNumPartitions()
        else rows
    )


def by_costly_groups(
    rows: DataFrame, keys: Sequence[str], tasks_per_partition: int = 1
) -> GroupedData:
    """Group rows with an explicit partition count, so that AQE does not coalesce small but expensive partitions."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(shuffle_partitions * tasks_per_partition, *keys).groupBy(
        *keys
    )
