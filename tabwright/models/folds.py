"""Label encoding and cross-validation fold assignment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, expr, lit

from tabwright.features.encoding import fit_levels
from tabwright.functions.columns import ROW_NO, column
from tabwright.functions.sql import typed_literal, number, quoted
from tabwright.operators.ordering import with_group_position
from tabwright.operators.sampling import uniform_hash_expr
from tabwright.tasks import REGRESSION

LABEL_COL = "_label"
FOLD_COL = "_fold"

N_FOLDS = 5
MAX_CLASSES = 256
SHUFFLE_SEED = 7


def find_classes(df: DataFrame, target_col: str) -> list[str]:
    """Return the distinct target values as strings, sorted by code point."""
    classes = fit_levels(df, [target_col], MAX_CLASSES)[target_col]
    if classes is None:
        raise ValueError(
            f"'{target_col}' has more than {MAX_CLASSES} classes, too many to classify."
        )
    return classes


def class_index(target_col: str, classes: Sequence[str]) -> Column:
    return (
        array_position(
            typed_literal(classes, "array<string>"), column(target_col).cast("string")
        )
        - 1
    ).cast("double")


def with_label(
    df: DataFrame, target_col: str, task: str, classes: Sequence[str] = ()
) -> tuple[DataFrame, list[str]]:
    """Drop rows without a target and add a numeric ``LABEL_COL``. Also return the classes, inferred if not given."""
    if task == REGRESSION:
        return (
            df.withColumn(LABEL_COL, expr(number(target_col))).dropna(subset=LABEL_COL),
            [],
        )
    classes = list(classes) or find_classes(df, target_col)
    return (
        df.where(column(target_col).isNotNull()).withColumn(
            LABEL_COL, class_index(target_col, classes)
        ),
        classes,
    )


def with_ordered_folds(
    df: DataFrame, strata_cols: Sequence[str], n_folds: int = N_FOLDS
) -> DataFrame:
    """Split each stratum, in file order, into contiguous folds whose sizes differ by at most one."""
    return _assign_folds(
        df, strata_cols, ROW_NO, f"{n_folds} * position div group_size"
    )


def with_shuffled_folds(
    df: DataFrame, strata_cols: Sequence[str], n_folds: int = N_FOLDS
) -> DataFrame:
    """Split each stratum, in a deterministic random order, into folds whose sizes differ by at most one."""
    if n_folds < 2:
        return df.withColumn(FOLD_COL, lit(0))
    return _assign_folds(
        df,
        strata_cols,
        uniform_hash_expr([ROW_NO], SHUFFLE_SEED),
        f"position % {n_folds}",
    )


def _assign_folds(
    df: DataFrame, strata_cols: Sequence[str], order_expr: str, fold_expr: str
) -> DataFrame:
    record_expr = f"struct({', '.join(map(quoted, df.columns))}) as record"
    keys = [f"stratum_{index}" for index in range(len(strata_cols))]
    key_exprs = [f"{quoted(name)} as {key}" for name, key in zip(strata_cols, keys)]
    keyed_df = df.selectExpr(*key_exprs, f"{order_expr} as turn", record_expr)
    return with_group_position(keyed_df, keys, ["turn", f"record.{ROW_NO}"]).selectExpr(
        "record.*", f"int({fold_expr}) as {FOLD_COL}"
    )
