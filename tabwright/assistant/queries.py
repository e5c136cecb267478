"""Jobs that process logged LLM requests and responses."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tabwright.charts import series
from tabwright.charts.batch import Charts
from tabwright.charts.specs import validate_specs, with_resolved_columns
from tabwright.functions.columns import data_columns, union_all
from tabwright.operators.partitions import ensure_parallelism
from tabwright.profiling.profile import Profile
from tabwright.session import run_concurrently
from tabwright.sources.storage import materialize, resolve_output_dir, write_table
from tabwright.sources.tables import UPLOADS, read_table


def _serve_per_upload(
    spark: SparkSession,
    sf_dir: str,
    requests: DataFrame,
    handler: Callable[[str, DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Run ``handler`` concurrently on each upload and its requests, and union the results."""

    def process_upload(name: str) -> DataFrame:
        # Every row feeds hundreds of aggregates, so even a small upload is worth repartitioning across all cores.
        upload = read_table(spark, sf_dir, name)
        repartitioned = ensure_parallelism(upload, upload.count())
        upload_requests = requests.where(col("upload_name") == name)
        return handler(
            name,
            upload if repartitioned is upload else materialize(repartitioned),
            upload_requests,
        )

    return union_all(
        run_concurrently(spark, [partial(process_upload, name) for name in UPLOADS])
    )
