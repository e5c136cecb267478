"""Shared storage helpers for checkpoints, output directories, reports and small JSON documents."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tabwright.functions.sql import aliased_columns
from tabwright.session import run_concurrently

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
OWNERSHIP_MARKER_DIR = "_written_by_tabwright"

# Spark's default timestamp format for text files drops the microseconds.
EXACT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="tabwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for this job under the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_dir(spark)}/tabwright/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(table: DataFrame) -> DataFrame:
    """Compute a DataFrame once into a reliable checkpoint, which survives executor loss."""
    get_shared_dir(table.sparkSession)
    return table.checkpoint()


def materialize_and_release_shuffles(table: DataFrame) -> DataFrame:
    """Materialize a DataFrame that is derived only from checkpoints, then clean up its shuffle files.

    Spark would otherwise keep those files until the driver runs garbage collection.
    """
    checkpointed_df = materialize(table)
    table.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def materialize_with_metrics(
    table: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with aggregate metrics observed during the write."""
    observation = Observation()
    checkpointed_df = materialize(
        table.observe(observation, *aliased_columns(**metric_exprs))
    )
    return checkpointed_df, observation.get


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a single-partition DataFrame from driver-side results, such as one row per column or model."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def fetched(report_df: DataFrame) -> DataFrame:
    """Collect a small report (one row per column or model) to the driver and rebuild it with ``create_small_df``."""
    return create_small_df(
        report_df.sparkSession, report_df.collect(), report_df.schema
    )


def claim_output_path(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return an output path that reruns may overwrite. Raise if another program already wrote to it.

    The ownership marker is created before the first write, so an interrupted run can be retried.
    """
    path = f"{output_dir}/{name}"
    fs, marker_path = resolve_hadoop_path(
        spark, f"{output_dir}/{OWNERSHIP_MARKER_DIR}/{name}"
    )
    if not fs.exists(marker_path):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} exists and was not written by tabwright. Choose another output folder."
            )
        fs.mkdirs(marker_path)
    return path


def write_table(table: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``output_dir/name`` as Parquet, overwriting any previous version, and read it back."""
    path = claim_output_path(table.sparkSession, output_dir, name)
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_tables(
    spark: SparkSession,
    output_dir: str,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Write several tables concurrently and read them back.

    If building a table triggers Spark jobs, pass it as a callable so that those also run concurrently.
    """

    def build_and_write(name: str) -> DataFrame:
        table = tables[name]
        return write_table(
            table if isinstance(table, DataFrame) else table(), output_dir, name
        )

    return dict(
        zip(
            tables,
            run_concurrently(
                spark, [partial(build_and_write, name) for name in tables]
            ),
        )
    )


def write_json(
    spark: SparkSession, output_dir: str, name: str, document: object
) -> None:
    """Write fitted values or settings as a single line of JSON under ``output_dir/name``."""
    json_df = create_small_df(spark, [(json.dumps(document),)], "value string")
    json_df.write.mode("overwrite").text(claim_output_path(spark, output_dir, name))


def read_json(spark: SparkSession, input_dir: str, name: str) -> object:
    return json.loads(spark.read.text(f"{input_dir}/{name}").first().value)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to the path completed, based on its ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")
