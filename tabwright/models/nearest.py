"""K-nearest-neighbour models. The training rows stay in a DataFrame, and prediction is a nearest-neighbour join."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabwright.functions.columns import ROW_NO, union_all
from tabwright.functions.sql import array, aliased_columns
from tabwright.models.training_set import TrainingSet
from tabwright.operators.neighbours import find_nearest_neighbours


@dataclass(frozen=True)
class KnnModel:
    """``donors`` holds the training rows (``row_no``, ``label``, ``features``); ``n_classes`` is 0 for regression."""

    donors: DataFrame
    k: int
    n_classes: int


@dataclass(frozen=True)
class KnnEstimator:
    k: int

    def fit(self, training_set: TrainingSet, fit_ids: Sequence[int]) -> list[KnnModel]:
        return [
            KnnModel(training_set.part(fit_id), self.k, len(training_set.classes))
            for fit_id in fit_ids
        ]


def neighbour_outputs(rows: DataFrame, by_fit: Mapping[int, KnnModel]) -> DataFrame:
    """Return the vote shares or mean label as ``output`` per ``row_no`` and ``fit``, using one search for all fits."""
    first_model = next(iter(by_fit.values()))
    train_df = union_all(
        model.donors.selectExpr("*", f"{fit_id} as fit")
        for fit_id, model in by_fit.items()
    )
    return predict_from_neighbours(rows, train_df, first_model.k, first_model.n_classes)


def predict_from_neighbours(
    rows: DataFrame, train_df: DataFrame, k: int, n_classes: int
) -> DataFrame:
    """Predict ``output`` for each ``row_no`` from the nearest training rows with the same ``fit``."""
    query_df = _to_points(rows, "fit")
    reference_df = _to_points(train_df, "fit")
    matches_df = find_nearest_neighbours(
        query_df, reference_df, k, approximate=True, per_space=True
    )
    return matches_df.groupBy(
        *aliased_columns(**{ROW_NO: "id", "fit": "int(space)"})
    ).agg(*aliased_columns(output=_prediction_expr(n_classes)))


def leave_one_out(
    rows: DataFrame, k: int, n_classes: int, approximate: bool
) -> DataFrame:
    """Summarize each row's nearest labelled neighbours, excluding the row itself.

    Returns their row numbers as ``neighbours`` (nearest first), their ``mean_distance`` and ``max_distance``,
    and their vote shares or mean label as ``output``.
    """
    points_df = _to_points(rows, "0")
    matches_df = find_nearest_neighbours(
        points_df,
        points_df.where("label is not null"),
        k,
        skip_self=True,
        approximate=approximate,
    )
    all_rows_df = matches_df.unionByName(
        points_df.select("id"), allowMissingColumns=True
    )
    return all_rows_df.groupBy(*aliased_columns(**{ROW_NO: "id"})).agg(
        *aliased_columns(
            neighbours="sort_array(collect_list(if(place is null, null, struct(place, donor_id)))).donor_id",
            mean_distance="avg(distance)",
            max_distance="max(distance)",
            output=_prediction_expr(n_classes),
        )
    )


def _to_points(rows: DataFrame, space_expr: str) -> DataFrame:
    return rows.selectExpr(
        "*", f"string({space_expr}) as space", f"{ROW_NO} as id", "features as vector"
    )


def _prediction_expr(n_classes: int) -> str:
    return (
        array(f"avg(double(label = {label}))" for label in range(n_classes))
        if n_classes
        else "array(avg(label))"
    )
