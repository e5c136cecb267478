"""Helpers for building small tables and comparing results."""

import inspect
import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.vectors import to_list_array
from tabwright.models.catalog import Model, Recipe
from tabwright.models.folds import FOLD_COL, LABEL_COL
from tabwright.models.training_set import TrainingSet
from tabwright.models.trial import train
from tabwright.plain_sql import load_sql
from tabwright.sources.storage import create_small_df

NAN, INF = float("nan"), float("inf")


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Rows spread over several partitions, so that nothing can rely on their order."""
    return create_small_df(spark, rows, schema).repartition(partitions)


def make_upload_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Rows with a ``row_no`` from 1 in front."""
    return make_df(
        spark,
        f"row_no bigint, {schema}",
        [(number, *row) for number, row in enumerate(rows, start=1)],
    )


def make_training_set(
    spark: SparkSession, x: np.ndarray, y: np.ndarray, n_classes=0, partitions=3
) -> TrainingSet:
    places = np.arange(len(y))
    rows = pa.table(
        {
            "row_no": places,
            FOLD_COL: (places % 3).astype(np.int32),
            LABEL_COL: y * 1.0,
            "features": to_list_array(x),
        }
    )
    names, classes = (
        [str(place) for place in range(count)] for count in (x.shape[1], n_classes)
    )
    return TrainingSet.of(
        spark.createDataFrame(rows).repartition(partitions), names, classes, 3
    )


def fit_model(
    spark: SparkSession,
    recipe: Recipe,
    x: np.ndarray,
    y: np.ndarray,
    n_classes=0,
    partitions=3,
) -> Model:
    return train(
        make_training_set(spark, x, y, n_classes, partitions), {"model": recipe}
    )["model"]


def by_key(table: DataFrame, key: str) -> dict:
    return {row[key]: row for row in table.collect()}


def read_pandas(folder: str, name: str) -> pd.DataFrame:
    """A stored table in pandas, with infinities as missing."""
    frame = pd.read_parquet(f"{folder}/{name}.parquet")
    return frame.assign(**frame.select_dtypes("float").replace([INF, -INF], NAN))


def standardize(
    frame: pd.DataFrame, fitted_on: pd.DataFrame | None = None
) -> np.ndarray:
    fitted_on = frame if fitted_on is None else fitted_on
    deviation = fitted_on.std(ddof=0).where(fitted_on.nunique() > 1)
    return ((frame - fitted_on.mean()) / deviation).fillna(0).to_numpy()


class JobResults:
    """The results of several jobs on one folder, computed side by side. A job's error is raised on access."""

    def __init__(
        self, spark: SparkSession, folder: str, jobs: Iterable[Callable], output: Path
    ):
        def compute(job: Callable) -> pa.Table:
            writes = "output_dir" in inspect.signature(job).parameters
            return job(
                spark, folder, *([str(output / job.__name__)] if writes else [])
            ).toArrow()

        self.output = output
        with ThreadPoolExecutor(6) as pool:
            self._futures = {job: pool.submit(compute, job) for job in jobs}

    def table(self, job: Callable) -> pa.Table:
        return self._futures[job].result()

    def __getitem__(self, job: Callable) -> pd.DataFrame:
        return self.table(job).to_pandas()

    def written(self, job: Callable, name: str) -> pd.DataFrame:
        self.table(job)
        return pd.read_parquet(self.output / job.__name__ / name)


def r_squared(actual: np.ndarray, predicted: np.ndarray) -> float:
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)


def run_sql(folder: str, name: str) -> pa.Table:
    """The result of a job's plain SQL on the Parquet tables of a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"create view {path.stem} as select * from '{files}'")
        return pa.table(connection.sql(load_sql(name)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """The same columns and rows in any order, with floats equal up to rounding error."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    # Exact columns sort first, so that rounding error cannot reorder rows.
    names = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for found, wanted in zip(
        _sorted_rows(actual, names), _sorted_rows(expected, names)
    ):
        assert all(map(_is_same, found, wanted)), (dict(zip(names, found)), wanted)


def _sorted_rows(table: pa.Table, names: Sequence[str]) -> list[tuple]:
    columns = [table[name].to_pylist() for name in names]
    return sorted(
        zip(*columns), key=lambda row: [(value is None, value) for value in row]
    )


def _is_same(found: object, wanted: object) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-9)
    return found == wanted
