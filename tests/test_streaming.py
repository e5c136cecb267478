"""Tests that streaming queries match batch results given out-of-order micro-batches and a restart between them."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tabwright.models.queries import logistic_fit
from tabwright.streaming import queries
from tabwright.streaming.sources import SCHEMAS
from tests.support import assert_same_rows, run_sql

SQL_STREAM_QUERIES = [
    queries.stream_column_profile,
    queries.stream_daily_chart,
    queries.stream_model_errors,
]


def write_micro_batch(source_dir: str, input_dir: Path, batch_id: int) -> None:
    """Write one of two random halves of each streamed table. Batch 1 also duplicates some log rows from batch 0."""
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        halves = np.array_split(np.random.default_rng(0).permutation(len(table)), 2)
        duplicates = halves[0][: 20 if batch_id and name != "purchases" else 0]
        (input_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        row_indices = np.concatenate([halves[batch_id], duplicates])
        pq.write_table(
            table.take(row_indices),
            input_dir / f"{name}.parquet" / f"{batch_id}.parquet",
        )
    pq.write_table(
        pq.read_table(f"{source_dir}/subscribers.parquet"),
        input_dir / "subscribers.parquet",
    )


def test_recovers_from_crash_during_publish_without_data_loss(
    spark, tiny_dir, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    write_micro_batch(tiny_dir, input_dir, 0)
    queries.stream_daily_chart(spark, str(input_dir), output_dir)
    write_micro_batch(tiny_dir, input_dir, 1)
    original_write = DataFrameWriter.parquet

    def crash_after_deleting_partitions(writer, path):
        if not path.endswith("/table"):
            return original_write(writer, path)
        for file in Path(path).glob("month=2024-0*/*.parquet"):
            file.unlink()
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(DataFrameWriter, "parquet", crash_after_deleting_partitions)
        queries.stream_daily_chart(spark, str(input_dir), output_dir)
    recovered_df = queries.stream_daily_chart(spark, str(input_dir), output_dir)
    assert_same_rows(recovered_df.toArrow(), run_sql(tiny_dir, "stream_daily_chart"))
