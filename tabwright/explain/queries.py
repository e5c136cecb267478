"""Model explainability jobs for the service's uploaded datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tabwright.features.scaling import fit_standard
from tabwright.functions.columns import ROW_NO
from tabwright.functions.sql import clamp, double
from tabwright.models.catalog import get_recipes
from tabwright.models.folds import LABEL_COL
from tabwright.models.predictors import Predictor
from tabwright.models.training_set import TrainingSet, zero_filled_array_expr
from tabwright.models.trial import train
from tabwright.operators.cells import with_column_name
from tabwright.operators.partitions import ensure_parallelism
from tabwright.sources import tables
from tabwright.sources.storage import (
    materialize_with_metrics,
    resolve_output_dir,
    create_small_df,
)
from tabwright.sources.tables import (
    ASSAY_READING_COLUMNS,
    CHURN,
    DWELLING_NUMERIC_COLUMNS,
    MEMBER_NUMERIC_COLUMNS,
    OUTCOME,
    RENT,
)


def _fit(training_set: TrainingSet, model_name: str) -> Predictor:
    return train(training_set, get_recipes([model_name]))[model_name]
