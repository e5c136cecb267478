"""Distributed summation of fixed-size NumPy arrays over a DataFrame."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Number of partitions merged by each reduce task, and the maximum number collected to the driver at the end.
TREE_REDUCE_FAN_IN = 32
MAX_COLLECTED_PARTIALS = 8

# Partial sums of known size are collected directly if their total element count is within this limit.
MAX_COLLECTED_SUMS = 1 << 22

_PARTIAL_SUM_SCHEMA = "key int, total binary"

PartialSumFn = Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]]
FinalizeFn = Callable[[int, np.ndarray], np.ndarray]


def sum_by_key(
    rows: DataFrame,
    measure: PartialSumFn,
    finish: FinalizeFn | None = None,
    n_sums: int | None = None,
    is_stored: bool = False,
) -> dict[int, np.ndarray]:
    """Flatten the arrays that ``measure`` returns for each batch and sum them by key using a tree reduction.

    ``finish`` reduces each key's total on an executor, so only its smaller result is collected. ``n_sums`` is an
    optional upper bound on the element count across all keys; small results are collected directly, without a shuffle.
    Set ``is_stored`` if ``rows`` is checkpointed: all shuffles then belong to this call and are cleaned up at the end.
    """
    partials_df = rows.mapInArrow(
        partial(_sum_partition, measure, None), _PARTIAL_SUM_SCHEMA
    )
    n_partitions = rows.rdd.getNumPartitions()
    if n_sums is not None and n_sums * n_partitions <= MAX_COLLECTED_SUMS:
        return _sum_by_key(_read_partials, finish, partials_df.toArrow().to_batches())
    while n_partitions > MAX_COLLECTED_PARTIALS * (TREE_REDUCE_FAN_IN if finish else 1):
        n_partitions = math.ceil(n_partitions / TREE_REDUCE_FAN_IN)
        partials_df = _reduce_on_executors(
            partials_df,
            n_partitions,
            f"int(spark_partition_id() div {TREE_REDUCE_FAN_IN})",
            None,
        )
    if finish and n_partitions:
        partials_df = _reduce_on_executors(
            partials_df, n_partitions, f"pmod(key, {n_partitions})", finish
        )
    totals = _sum_by_key(_read_partials, None, partials_df.toArrow().to_batches())
    if is_stored:
        partials_df.rdd.cleanShuffleDependencies(blocking=True)
    return totals


def _reduce_on_executors(
    partials_df: DataFrame,
    n_partitions: int,
    partition_expr: str,
    finish: FinalizeFn | None,
) -> DataFrame:
    shuffled_df = partials_df.withColumn(
        "parent", expr(partition_expr)
    ).repartitionById(n_partitions, "parent")
    return shuffled_df.mapInArrow(
        partial(_sum_partition, _read_partials, finish), _PARTIAL_SUM_SCHEMA
    )


def _sum_by_key(
    measure: PartialSumFn, finish: FinalizeFn | None, batches: Iterable[pa.RecordBatch]
) -> dict[int, np.ndarray]:
    totals = defaultdict(float)
    for batch in batches:
        for key, values in measure(batch):
            totals[key] += values.ravel()
    return {
        key: finish(key, total).ravel().astype(float) if finish else total
        for key, total in totals.items()
    }


def _sum_partition(
    measure: PartialSumFn, finish: FinalizeFn | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for key, total in _sum_by_key(measure, finish, batches).items():
        yield pa.record_batch(
            {"key": pa.array([key], pa.int32()), "total": [_serialize_sums(total)]}
        )


def _read_partials(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    return zip(
        batch["key"].to_pylist(), map(_deserialize_sums, batch["total"].to_pylist())
    )


def _serialize_sums(sums: np.ndarray) -> bytes:
    """Losslessly encode the sums as a bitmap plus the nonzero values, downcast to unsigned integers if possible."""
    is_nonzero = sums != 0
    values = sums.compress(is_nonzero)
    if len(values) and 0 < values.min() and values.max() < 1 << 32:
        downcast = values.astype(np.min_scalar_type(int(values.max())))
        values = downcast if np.array_equal(downcast, values) else values
    return (
        len(sums).to_bytes(8)
        + values.dtype.char.encode()
        + np.packbits(is_nonzero).tobytes()
        + values.tobytes()
    )


def _deserialize_sums(stored: bytes) -> np.ndarray:
    size = int.from_bytes(stored[:8])
    bitmap = np.frombuffer(stored, np.uint8, math.ceil(size / 8), offset=9)
    values = np.frombuffer(stored[9 + len(bitmap) :], chr(stored[8]))
    sums = np.zeros(size)
    sums[np.flatnonzero(np.unpackbits(bitmap).view(bool))] = values
    return sums
