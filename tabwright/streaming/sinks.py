"""Streaming sinks that update a Parquet table without losing or duplicating rows across restarts.

Each sink writes to ``sink_dir/table`` and stores the stream's offsets and state in ``sink_dir/checkpoint``.
Writers are returned unstarted: ``run_available_now`` processes the available data and stops, while a
long-running job sets its own trigger and calls ``start``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_format
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from tabwright.sources.storage import (
    exists,
    resolve_hadoop_path,
    is_write_complete,
    claim_output_path,
    create_small_df,
    write_table,
)

MONTH_COLUMN = "month"


def append_writer(stream_df: DataFrame, sink_dir: str) -> DataStreamWriter:
    """Append each row exactly once. Spark's file sink commits every batch atomically."""
    return (
        _checkpointed_writer(stream_df, sink_dir)
        .format("parquet")
        .option("path", f"{sink_dir}/table")
    )


def overwrite_writer(
    totals_df: DataFrame, sink_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataStreamWriter:
    """Overwrite a small table with the stream's complete-mode output. Replaying a batch is idempotent."""

    def overwrite_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_table(transform(batch_df), sink_dir, "table")

    return (
        _checkpointed_writer(totals_df, sink_dir)
        .outputMode("complete")
        .foreachBatch(overwrite_batch)
    )


def upsert_writer(
    totals_df: DataFrame, sink_dir: str, key_cols: Sequence[str], date_col: str
) -> DataStreamWriter:
    """Upsert updated aggregates into a table partitioned by month, rewriting only the affected partitions.

    Merged partitions are staged before they are published. If publishing is interrupted, the replayed batch
    publishes the existing staged copy, so unchanged rows in those partitions cannot be lost.
    """
    table_path, staging_dir = (
        claim_output_path(totals_df.sparkSession, sink_dir, name)
        for name in ("table", "staged")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        staged_path = f"{staging_dir}/{batch_id}"
        updates_df = batch_df.withColumn(
            MONTH_COLUMN, date_format(date_col, "yyyy-MM")
        ).persist()
        # Consuming the whole batch also commits the stream's state, so this must run on replays too.
        affected_months = [
            row[MONTH_COLUMN]
            for row in updates_df.select(MONTH_COLUMN).distinct().collect()
        ]
        is_replay = is_write_complete(spark, staged_path)
        if not is_replay:
            existing_df = read_sink(spark, sink_dir, updates_df.schema).where(
                col(MONTH_COLUMN).isin(affected_months)
            )
            merged_df = existing_df.join(
                updates_df, list(key_cols), "left_anti"
            ).unionByName(updates_df)
            merged_df.hint("rebalance", MONTH_COLUMN).write.mode("overwrite").parquet(
                staged_path
            )
        table_writer = (
            spark.read.schema(updates_df.schema)
            .parquet(staged_path)
            .write.partitionBy(MONTH_COLUMN)
            .mode("overwrite")
        )
        table_writer.option("partitionOverwriteMode", "dynamic").parquet(table_path)
        updates_df.unpersist()
        if not is_replay:
            fs, staged_hadoop_path = resolve_hadoop_path(spark, staged_path)
            fs.delete(staged_hadoop_path, True)

    return (
        _checkpointed_writer(totals_df, sink_dir)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def read_sink(spark: SparkSession, sink_dir: str, schema: StructType) -> DataFrame:
    """Read a sink's table, or return an empty DataFrame if nothing has been written yet."""
    if not exists(spark, f"{sink_dir}/table"):
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).parquet(f"{sink_dir}/table").select(schema.names)


def _checkpointed_writer(stream_df: DataFrame, sink_dir: str) -> DataStreamWriter:
    return stream_df.writeStream.option("checkpointLocation", f"{sink_dir}/checkpoint")
