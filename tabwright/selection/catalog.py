"""Select the catalog datasets used to benchmark models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabwright.operators.ordering import top_n_per_group
from tabwright.tasks import REGRESSION, TASKS

DATASETS_PER_TASK = 150

_IS_ELIGIBLE = f"""n_instances between 100 and 100000 and n_features between 3 and 500
    and (task_type = '{REGRESSION}' or n_classes between 2 and 50)"""


def select_datasets(catalog: DataFrame, limit: int = DATASETS_PER_TASK) -> DataFrame:
    """Select up to ``limit`` datasets per task: curated ones first, then the most downloaded eligible ones."""
    candidates = (
        catalog.selectExpr("*", f"explode(array{TASKS}) as task_type")
        .withColumn("origin", expr("if(curated_for = task_type, 'curated', 'popular')"))
        .where(f"origin = 'curated' or {_IS_ELIGIBLE}")
    )
    order_by = [
        "origin",
        expr("if(origin = 'popular', n_downloads, null)").desc_nulls_last(),
        "dataset_id",
    ]
    selected_df = top_n_per_group(candidates, ["task_type"], order_by, limit, "place")
    return selected_df.select(
        "task_type", "place", "dataset_id", "dataset_name", "origin", "n_downloads"
    )
