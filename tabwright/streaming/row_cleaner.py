"""Cleaning rules that are fitted once on training data and then applied to streaming rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from tabwright.cleaning.cleaner import CleaningRules
from tabwright.cleaning.imputation import MISSING_CATEGORY
from tabwright.cleaning.spellings import standard_per_form
from tabwright.functions.columns import column
from tabwright.functions.sql import quoted
from tabwright.functions.text import normalize_text
from tabwright.operators.lookup import Lookup
from tabwright.operators.quantiles import with_iqr_bounds
from tabwright.profiling.summary import compute_column_quartiles
from tabwright.session import run_concurrently
from tabwright.sources.storage import write_table

_SPELLING_COLUMNS = ("_column", "_form", "_standard", "_n_rows")


@dataclass(frozen=True)
class RowCleaner:
    """Cleans rows using the medians, IQR bounds and canonical spellings of the training data.

    Numeric columns are median-imputed and clipped; categorical columns are mapped to canonical spellings.
    The spellings stay in a lookup table that is joined to the stream, because their cardinality is unbounded.
    """

    rules: CleaningRules
    spellings: Lookup

    @staticmethod
    def fit_and_save(
        train_df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        flagged_cols: Sequence[str],
        model_dir: str,
    ) -> None:
        spark = train_df.sparkSession
        column_stats, _ = run_concurrently(
            spark,
            [
                lambda: with_iqr_bounds(
                    compute_column_quartiles(train_df, numeric_cols)
                ).collect(),
                lambda: write_table(
                    standard_per_form(train_df, categorical_cols),
                    model_dir,
                    "spellings",
                ),
            ],
        )
        fill_values = {
            row.column_name: row.median for row in column_stats
        } | dict.fromkeys(categorical_cols, MISSING_CATEGORY)
        bounds = {
            row.column_name: (row.lower_bound, row.upper_bound) for row in column_stats
        }
        CleaningRules(flagged_cols, fill_values, bounds).save(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "RowCleaner":
        spellings_df = spark.read.parquet(f"{model_dir}/spellings").toDF(
            *_SPELLING_COLUMNS
        )
        return cls(
            CleaningRules.load(spark, model_dir),
            Lookup.of(spellings_df, ["_column", "_form"], weight="_n_rows"),
        )

    def apply(self, df: DataFrame) -> DataFrame:
        for col_name in (
            name
            for name, fill_value in self.rules.fills.items()
            if isinstance(fill_value, str)
        ):
            keyed_df = df.withColumns(
                {
                    "_column": lit(col_name),
                    "_form": expr(normalize_text(quoted(col_name))),
                }
            )
            joined_df = self.spellings.attach(keyed_df, "left")
            df = joined_df.withColumn(
                col_name, coalesce("_standard", column(col_name))
            ).drop(*_SPELLING_COLUMNS)
        return self.rules.apply(df)
