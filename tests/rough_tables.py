"""Build dirty copies of the stored tables with skewed keys, extra nulls, very large IDs and shuffled rows."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

# Table name -> (non-nullable columns, whether the first of them is a unique key).
TABLE_KEYS = {
    "purchases": (["row_no"], True),
    "subscribers": (["row_no"], True),
    "dwellings": (["row_no"], True),
    "assays": (["row_no"], True),
    "scoring_requests": (["request_id", "requested_at"], False),
    "class_predictions": (["row_no", "model_name", "fold", "scored_at"], False),
    "value_predictions": (["row_no", "model_name", "fold", "scored_at"], False),
    "assistant_replies": (["reply_id", "kind", "replied_at", "upload_name"], False),
    "chart_specs": (["spec_id"], True),
    "dataset_catalog": (["dataset_id", "dataset_name", "revision"], True),
    "dataset_lines": (["dataset_id", "line_no", "line_text"], False),
    "meta_records": (
        "record_no collected_at dataset_id dataset_name n_cols n_rows task_type".split(),
        True,
    ),
}

# Large enough that adjacent integers round to the same value when cast to double.
LARGE_INT = 1 << 60


def write_dirty_tables(source: str, destination: Path) -> str:
    rng = np.random.default_rng(1)
    for name, (non_null_cols, is_unique) in TABLE_KEYS.items():
        table = pq.read_table(f"{source}/{name}.parquet")
        table = table.take(
            np.flatnonzero(~table.select(non_null_cols).to_pandas().duplicated())
        )
        for column in (
            column for column in table.column_names if column not in non_null_cols
        ):
            table = _replace_column(table, column, _inject_nulls(table[column], rng))
        if is_unique and non_null_cols == ["row_no"]:
            # Introduce skew by replacing about a third of an upload's rows with copies of one record.
            skewed_table = table.take(
                np.where(rng.random(len(table)) < 1 / 3, 5, np.arange(len(table)))
            )
            table = _replace_column(skewed_table, "row_no", table["row_no"])
        if not is_unique:
            table = pa.concat_tables(
                [table, table.take(np.full(len(table) // 2, 5)), table.slice(0, 50)]
            )
        if "row_no" in non_null_cols:
            table = _replace_column(
                table, "row_no", pc.add(pc.multiply(table["row_no"], 3), LARGE_INT)
            )
        table_dir = destination / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for part, row_indices in enumerate(
            np.array_split(rng.permutation(len(table)), 3)
        ):
            pq.write_table(table.take(row_indices), table_dir / f"part-{part}.parquet")
    return str(destination)


def _replace_column(table: pa.Table, name: str, values: pa.ChunkedArray) -> pa.Table:
    return table.set_column(table.column_names.index(name), name, values)


def _inject_nulls(values: pa.ChunkedArray, rng: np.random.Generator) -> pa.ChunkedArray:
    draws = rng.random(len(values))
    if pa.types.is_floating(values.type):
        values = pc.if_else(
            draws > 0.994, rng.choice([np.nan, np.inf, -np.inf], len(values)), values
        )
    return values.take(pa.array(np.arange(len(values)), mask=draws < 0.02))
