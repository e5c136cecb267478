"""Score DataFrames with fitted models and decode their predictions."""

import pickle
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, lit
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tabwright.functions.columns import ROW_NO
from tabwright.functions.sql import clamp, typed_literal, quoted
from tabwright.functions.vectors import group_indices_by_key, to_list_array, to_matrix
from tabwright.models.catalog import DistributedModel, Model
from tabwright.models.nearest import KnnModel, neighbour_outputs
from tabwright.models.predictors import Predictor, from_records
from tabwright.models.training_set import FULL_FIT_ID
from tabwright.models.trees.paged import (
    PagedForest,
    collect_small_forests,
    paged_outputs,
)
from tabwright.operators.partitions import by_costly_groups

ENSEMBLE = "ensemble"


def with_predictions(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Replace ``features`` with one array column of predictions per model, named after the model.

    KNN models also require a unique ``row_no``. Without them, ``df`` may be a streaming DataFrame.
    """
    models_by_fit = {name: {FULL_FIT_ID: model} for name, model in models.items()}
    return with_predictions_by_fit(
        df.withColumn("fit", lit(FULL_FIT_ID)), models_by_fit
    ).drop("fit")


def with_predictions_by_fit(
    df: DataFrame, models: Mapping[str, Mapping[int, Model]]
) -> DataFrame:
    """Like ``with_predictions``, for models fitted several times. Each row's ``fit`` column selects which to use."""
    paged_names = [
        name
        for name, by_fit in models.items()
        if any(isinstance(m, PagedForest) for m in by_fit.values())
    ]
    models = {
        name: collect_small_forests(by_fit) if name in paged_names else by_fit
        for name, by_fit in models.items()
    }
    distributed_names = [
        name
        for name, by_fit in models.items()
        if any(isinstance(m, DistributedModel) for m in by_fit.values())
    ]
    in_memory_models = {
        name: by_fit for name, by_fit in models.items() if name not in distributed_names
    }
    scored_df = df.drop("features")
    if in_memory_models:
        prediction_fields = [
            StructField(name, ArrayType(DoubleType())) for name in in_memory_models
        ]
        scored_df = df.mapInArrow(
            partial(_predict_batches, in_memory_models),
            StructType([*scored_df.schema, *prediction_fields]),
        )
    for name in distributed_names:
        is_knn = any(isinstance(m, KnnModel) for m in models[name].values())
        predictions_df = (neighbour_outputs if is_knn else paged_outputs)(
            df, models[name]
        )
        scored_df = scored_df.join(
            predictions_df.withColumnRenamed("output", name), [ROW_NO, "fit"], "left"
        )
    return scored_df


def with_stored_model_predictions(df: DataFrame, models: DataFrame) -> DataFrame:
    """Replace ``features`` with ``output``, predicted by the pickled ``model`` in ``models`` for each row's ``fit``.

    Each fit's rows are cogrouped with their model in one task, so this suits many fits with a bounded row count each.
    """

    def predict_group(group: pa.Table, model_table: pa.Table) -> pa.Table:
        model = from_records(pickle.loads(model_table["model"][0].as_buffer()))
        predictions = to_list_array(model.predict(to_matrix(group["features"])))
        return group.drop_columns("features").append_column("output", predictions)

    schema = StructType(
        [*df.drop("features").schema, StructField("output", ArrayType(DoubleType()))]
    )
    return (
        by_costly_groups(df, ["fit"])
        .cogroup(by_costly_groups(models, ["fit"]))
        .applyInArrow(predict_group, schema)
    )


def mean_prediction_expr(model_names: Sequence[str]) -> str:
    """Return SQL for the element-wise mean of several models' output columns (a soft vote or average prediction)."""
    sum_expr = " + ".join(f"{quoted(name)}[place]" for name in model_names)
    return f"transform({quoted(model_names[0])}, (value, place) -> ({sum_expr}) / {len(model_names)})"


def class_probability_expr(output_expr: str, class_index: int) -> str:
    """Return SQL for one class's probability, clamped to [0, 1] to absorb rounding errors from summing trees."""
    return clamp(f"{output_expr}[{class_index}]", "0D", "1D")


def predicted_label(output_expr: str, classes: Sequence[str]) -> Column:
    """Return the most probable class (lowest index on ties), or the predicted value if there are no classes."""
    if not classes:
        return expr(f"{output_expr}[0]")
    return label_to_class_name(
        f"array_position({output_expr}, array_max({output_expr})) - 1", classes
    )


def label_to_class_name(label_expr: str, classes: Sequence[str]) -> Column:
    return get(typed_literal(classes, "array<string>"), expr(f"int({label_expr})"))


def _predict_batches(
    models: Mapping[str, Mapping[int, Predictor]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fit_id, row_indices in group_indices_by_key(batch["fit"]):
            group = batch.take(row_indices)
            features = to_matrix(group["features"])
            scored_batch = group.drop_columns("features")
            for name, by_fit in models.items():
                scored_batch = scored_batch.append_column(
                    name, to_list_array(by_fit[fit_id].predict(features))
                )
            yield scored_batch
