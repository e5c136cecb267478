"""Aggregate numeric columns over many grouping sets at once, without replicating each row per grouping set.

Each task reads its rows in bounded chunks and sorts each numeric column once per chunk. A *run* is the sorted
values of one group in one chunk, and a *pack* is a short array of consecutive values from a run. Spark then
merges the run summaries, or the packs, across all tasks.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabwright.functions.vectors import to_ragged_list_array

CHUNK_ROWS = 1 << 18
CHUNK_CELLS = 1 << 22
CHUNK_BYTES = 32 << 20
PACK_VALUES = 128

_SUMMARY_SCHEMA = "n bigint, total double, low double, high double, lower_median double, upper_median double"
_DISTRIBUTION_SCHEMA = f"{_SUMMARY_SCHEMA}, lower_q25 double, upper_q25 double, lower_q75 double, upper_q75 double, squares double"
_PACK_SCHEMA = "low double, high double, pack array<double>"

# Maps (concatenated run values, run lengths, run totals) to (run index of each output row, output columns).
RunStatsFn = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, dict]]


class GroupedMeasure(NamedTuple):
    """A double column grouped by string key columns. Rows with a null key are excluded."""

    keys: tuple[str, ...]
    number: str


def count_run_rows(
    table: DataFrame, measures: Sequence[GroupedMeasure], keys: Sequence[str]
) -> DataFrame:
    """Return each run's ``measure_no``, ``keys`` and ``n_rows``, including rows whose value is null."""
    with_ones_df = table.selectExpr("*", "1D as _one")
    count_measures = [measure._replace(number="_one") for measure in measures]
    return _aggregate_runs(
        with_ones_df,
        count_measures,
        keys,
        lambda _, n, __: (np.arange(len(n)), {"n_rows": n}),
        "n_rows bigint",
    )


def summarize_runs(
    table: DataFrame, measures: Sequence[GroupedMeasure], keys: Sequence[str]
) -> DataFrame:
    """Return each run's ``measure_no`` and ``keys``, with its non-null count, sum, min, max and lower and upper medians."""
    return _aggregate_runs(table, measures, keys, _compute_summaries, _SUMMARY_SCHEMA)


def summarize_run_distributions(
    table: DataFrame, measures: Sequence[GroupedMeasure], keys: Sequence[str]
) -> DataFrame:
    """Extend ``summarize_runs`` with bounds on Q1 and Q3, and the sum of squared deviations from the run's mean (``squares``)."""
    return _aggregate_runs(
        table, measures, keys, _compute_distributions, _DISTRIBUTION_SCHEMA
    )


def pack_runs(
    table: DataFrame, measures: Sequence[GroupedMeasure | None], keys: Sequence[str]
) -> DataFrame:
    """Split each run into ascending ``pack`` arrays bounded by ``low`` and ``high``.

    A None measure is skipped but still takes up its ``measure_no``.
    """
    return _aggregate_runs(table, measures, keys, _build_packs, _PACK_SCHEMA)


def packs_for(
    table: DataFrame,
    measures: Sequence[GroupedMeasure],
    keys: Sequence[str],
    groups: DataFrame,
) -> DataFrame:
    """Apply ``pack_runs`` to only the measures whose ``measure_no`` appears in ``groups``."""
    measure_nos = {
        row.measure_no for row in groups.select("measure_no").distinct().collect()
    }
    return pack_runs(
        table,
        [
            measure if measure_no in measure_nos else None
            for measure_no, measure in enumerate(measures)
        ],
        keys,
    )


def _aggregate_runs(
    table: DataFrame,
    measures: Sequence[GroupedMeasure | None],
    keys: Sequence[str],
    stats_fn: RunStatsFn,
    stats_schema: str,
) -> DataFrame:
    grouping_sets = defaultdict(dict)
    for measure_no, measure in enumerate(measures):
        if measure:
            grouping_sets[measure.keys][measure_no] = measure.number
    key_cols = sorted({name for group_cols in grouping_sets for name in group_cols})
    value_cols = sorted(
        {
            name
            for measure_cols in grouping_sets.values()
            for name in measure_cols.values()
        }
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            encoded_keys = {
                name: chunk[name].combine_chunks().dictionary_encode()
                for name in key_cols
            }
            sorted_columns = {
                name: _sort_non_null(chunk[name].to_numpy()) for name in value_cols
            }
            zero_filled = {
                name: chunk[name].fill_null(0).to_numpy() for name in value_cols
            }
            for group_cols, measure_cols in grouping_sets.items():
                group_ids, representative_rows = _factorize_groups(
                    [encoded_keys[name] for name in group_cols]
                )
                group_keys = {
                    key: encoded_keys[name]
                    .take(representative_rows)
                    .dictionary_decode()
                    for key, name in zip(keys, group_cols)
                }
                for measure_no, value_col in measure_cols.items():
                    row_indices, values = sorted_columns[value_col]
                    value_group_ids = group_ids.take(row_indices)
                    lengths = np.bincount(
                        value_group_ids, minlength=len(representative_rows)
                    )[: len(representative_rows)]
                    run_values = values.take(
                        value_group_ids.argsort(kind="stable")[: lengths.sum()]
                    )
                    # Sum in row order so that floating-point rounding matches Spark's built-in sum.
                    totals = np.bincount(group_ids, zero_filled[value_col])[
                        : len(representative_rows)
                    ]
                    run_indices, stats = stats_fn(run_values, lengths, totals)
                    output_keys = {
                        key: column.take(run_indices)
                        for key, column in group_keys.items()
                    }
                    yield pa.record_batch(
                        {
                            "measure_no": np.full(len(run_indices), measure_no),
                            **output_keys,
                            **stats,
                        }
                    )

    schema = ", ".join(
        ["measure_no bigint", *(f"{key} string" for key in keys), stats_schema]
    )
    return (
        table.select(*key_cols, *value_cols) if grouping_sets else table.limit(0)
    ).mapInArrow(aggregate_partition, schema)


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a task's rows in bounded chunks.

    A small remainder stays in the last chunk, since its summary would not be very informative on its own.
    """
    buffer, fill_ratio = [], 0.0
    for batch in filter(len, batches):
        buffer.append(batch)
        fill_ratio += max(
            len(batch) / CHUNK_ROWS,
            len(batch) * batch.num_columns / CHUNK_CELLS,
            batch.nbytes / CHUNK_BYTES,
        )
        if fill_ratio >= 1.5:
            n_retained = len(buffer) // 3
            yield pa.Table.from_batches(buffer[: len(buffer) - n_retained])
            buffer, fill_ratio = buffer[
                len(buffer) - n_retained :
            ], fill_ratio * n_retained / len(buffer)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _sort_non_null(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and values of the non-null entries, in ascending order of value."""
    row_indices = np.flatnonzero(~np.isnan(values))
    row_indices = row_indices[values[row_indices].argsort()]
    return row_indices, values[row_indices]


def _factorize_groups(
    columns: Sequence[pa.DictionaryArray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's group id and one representative row index per group.

    Rows with a null key get a sentinel id, one past the last group's.
    """
    valid_rows = np.flatnonzero(
        np.all([np.asarray(column.is_valid()) for column in columns], axis=0)
    )
    codes = np.zeros(len(valid_rows), np.int64)
    for column in columns:
        if len(column.dictionary) > 1:
            combined = (
                codes * len(column.dictionary)
                + np.asarray(column.indices.fill_null(0))[valid_rows]
            )
            codes = np.asarray(pa.array(combined).dictionary_encode().indices, np.int64)
    representative_rows = np.empty(codes.max(initial=-1) + 1, np.intp)
    group_ids = np.full(
        len(columns[0]),
        len(representative_rows),
        np.min_scalar_type(len(representative_rows)),
    )
    group_ids[valid_rows], representative_rows[codes] = codes, valid_rows
    return group_ids, representative_rows


def _compute_summaries(
    values: np.ndarray, lengths: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, dict]:
    offsets = {
        "low": 0,
        "high": lengths - 1,
        "lower_median": (lengths - 1) // 2,
        "upper_median": lengths // 2,
    }
    stats = {"n": lengths, "total": pa.array(totals, pa.float64(), mask=lengths == 0)}
    return np.arange(len(lengths)), stats | _values_at(values, lengths, offsets)


def _compute_distributions(
    values: np.ndarray, lengths: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, dict]:
    (run_indices, stats), last_offset = (
        _compute_summaries(values, lengths, totals),
        lengths - 1,
    )
    offsets = {"lower_q25": last_offset // 4, "upper_q25": (last_offset + 3) // 4}
    offsets |= {
        "lower_q75": 3 * last_offset // 4,
        "upper_q75": (3 * last_offset + 3) // 4,
    }
    deviations = values - (totals / np.maximum(lengths, 1)).repeat(lengths)
    sum_squares = np.zeros(len(lengths))
    sum_squares[lengths > 0] = np.add.reduceat(
        deviations * deviations, (np.cumsum(lengths) - lengths)[lengths > 0]
    )
    return run_indices, stats | _values_at(values, lengths, offsets) | {
        "squares": sum_squares
    }


def _values_at(
    values: np.ndarray, lengths: np.ndarray, offsets: dict
) -> dict[str, pa.Array]:
    run_starts = np.cumsum(lengths) - lengths
    return {
        name: pa.array(values).take(pa.array(run_starts + offset, mask=lengths == 0))
        for name, offset in offsets.items()
    }


def _build_packs(
    values: np.ndarray, lengths: np.ndarray, _: np.ndarray
) -> tuple[np.ndarray, dict]:
    n_packs = -(-lengths // PACK_VALUES)
    run_indices = np.arange(len(lengths)).repeat(n_packs)
    pack_no = np.arange(len(run_indices)) - (np.cumsum(n_packs) - n_packs)[run_indices]
    sizes = np.minimum(lengths[run_indices] - pack_no * PACK_VALUES, PACK_VALUES)
    ends = np.cumsum(sizes)
    return run_indices, {
        "low": values[ends - sizes],
        "high": values[ends - 1],
        "pack": to_ragged_list_array(sizes, pa.array(values)),
    }
