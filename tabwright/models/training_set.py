"""The labelled feature vectors used to fit all models in a trial."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.columns import ROW_NO
from tabwright.functions.sql import array, finite_or_null
from tabwright.functions.vectors import to_matrix
from tabwright.models.blocks import Blocks, OnceCache, FitProblem
from tabwright.models.folds import FOLD_COL, LABEL_COL, with_label, with_shuffled_folds
from tabwright.operators.cells import double_array_expr
from tabwright.operators.sampling import sample_rows
from tabwright.sources.storage import materialize_with_metrics
from tabwright.tasks import CLASSIFICATION, REGRESSION, Target

# A fit is identified by its held-out fold. This ID denotes the fit on all rows.
FULL_FIT_ID = -1

SAMPLE_ROWS = 10_000


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed rows with ``row_no``, ``FOLD_COL``, ``LABEL_COL`` and a ``features`` array of finite values.

    ``classes`` is empty for regression. Features in ``per_fold`` are derived from the labels, so the array holds
    an extra version of each one per held-out fold, appended after the named features.
    """

    rows: DataFrame
    names: Sequence[str]
    classes: Sequence[str]
    n_rows: int
    n_folds: int
    per_fold: Sequence[str] = ()
    derived: OnceCache = field(default_factory=OnceCache, init=False, compare=False)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        feature_names: Sequence[str],
        classes: Sequence[str],
        n_folds: int,
        per_fold: Sequence[str] = (),
    ) -> "TrainingSet":
        materialized_df, metrics = materialize_with_metrics(
            df.select(ROW_NO, FOLD_COL, LABEL_COL, "features"), n="count(*)"
        )
        return cls(
            materialized_df,
            list(feature_names),
            list(classes),
            metrics["n"],
            n_folds,
            list(per_fold),
        )

    @classmethod
    def from_table(
        cls,
        df: DataFrame,
        target: Target,
        feature_names: Sequence[str],
        features_expr: str,
        n_folds: int = 0,
    ) -> "TrainingSet":
        """Build a training set from the labelled rows, with shuffled folds and the SQL array ``features_expr``."""
        labelled_df, classes = with_label(
            df, target.column, target.task, target.classes
        )
        features_df = labelled_df.selectExpr(
            ROW_NO, LABEL_COL, f"{features_expr} as features"
        )
        return cls.of(
            with_shuffled_folds(features_df, [LABEL_COL] if classes else [], n_folds),
            feature_names,
            classes,
            n_folds,
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def task(self) -> str:
        return CLASSIFICATION if self.classes else REGRESSION

    @cached_property
    def sample(self) -> np.ndarray:
        """A bounded uniform sample of the feature arrays, used as background data for model explanations."""
        return to_matrix(
            sample_rows(self.rows, [ROW_NO], SAMPLE_ROWS, self.n_rows).toArrow()[
                "features"
            ]
        )

    @property
    def blocks(self) -> Blocks:
        """The rows packed into blocks, cached and shared by all models that are fitted from aggregated sums."""
        df = self.rows.selectExpr("*", "0 as dataset")
        width = len(self.names) + len(self.per_fold) * self.n_folds
        return self.derived.get("blocks", lambda: Blocks.of(df, [self.n_rows], [width]))

    def problems(self, fit_ids: Sequence[int]) -> list[FitProblem]:
        return [
            FitProblem(0, fit_id, tuple(self.view(fit_id)), len(self.classes))
            for fit_id in fit_ids
        ]

    def view(self, fit_id: int) -> list[int]:
        """Return the indices into ``features`` that a fit can use without target leakage."""
        indices = list(range(len(self.names)))
        if fit_id != FULL_FIT_ID:
            for i, name in enumerate(self.per_fold):
                indices[self.names.index(name)] = (
                    len(self.names) + i * self.n_folds + fit_id
                )
        return indices

    def vector(self, fit_id: int) -> str:
        """Return a SQL array expression for the features selected by ``view``."""
        return (
            array(f"features[{index}]" for index in self.view(fit_id))
            if self.per_fold
            else "features"
        )

    def part(self, fit_id: int) -> DataFrame:
        """Return the training rows and features for a fit, excluding its held-out fold."""
        train_df = self.rows.where(f"{FOLD_COL} != {fit_id}")
        return train_df.selectExpr(
            ROW_NO, f"{LABEL_COL} as label", f"{self.vector(fit_id)} as features"
        )

    def ml_part(self, fit_id: int) -> DataFrame:
        """Return ``part`` with the schema that Spark ML estimators expect."""
        return self.part(fit_id).select(
            "label", array_to_vector("features").alias("features")
        )


def zero_filled_array_expr(columns: Sequence[str]) -> str:
    """Return a SQL array expression of the unscaled columns, with null and non-finite values replaced by 0."""
    return f"transform({double_array_expr(columns)}, value -> coalesce({finite_or_null('value')}, 0D))"
