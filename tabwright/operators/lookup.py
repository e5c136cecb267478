"""Skew-aware joins to a lookup table with unique keys: broadcast when it is small, salted otherwise."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from tabwright.functions.sql import quoted
from tabwright.limits import BROADCAST_BYTES
from tabwright.sources.storage import materialize_with_metrics

MAX_HOT_KEYS = 4096
MAX_SALTS = 4096


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with unique join keys and size statistics.

    ``weight`` is an SQL expression for the number of rows that an entry represents. It identifies the
    hot keys when the table is too large to broadcast.
    """

    table: DataFrame
    keys: tuple[str, ...]
    weight: str
    n_bytes: int
    widest_entry: int
    max_weight: int
    total_weight: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], weight: str = "1") -> "Lookup":
        entry_bytes = (
            "octet_length(to_json(struct(" + ", ".join(map(quoted, df.columns)) + ")))"
        )
        table, metrics = materialize_with_metrics(
            df,
            n_bytes=f"sum({entry_bytes})",
            widest_entry=f"max({entry_bytes})",
            max_weight=f"max({weight})",
            total_weight=f"sum({weight})",
        )
        return cls(
            table,
            tuple(keys),
            weight,
            **{name: value or 0 for name, value in metrics.items()},
        )

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table. The join is null-safe, so null keys match each other."""
        broadcast_threshold = BROADCAST_BYTES.of(df.sparkSession)
        if self.n_bytes <= broadcast_threshold:
            return _join_on_keys(df, broadcast(self.table), self.keys, how)

        # Salt the hottest keys in proportion to their share of all rows.
        salt_count_expr = f"greatest(1, int({MAX_SALTS} * ({self.weight} / {max(self.total_weight, 1)}))) as _salts"
        hot_keys_df = (
            self.table.selectExpr(*map(quoted, self.keys), salt_count_expr)
            .where("_salts > 1")
            .orderBy(desc("_salts"), *map(quoted, self.keys))
            .limit(max(1, min(MAX_HOT_KEYS, broadcast_threshold // self.widest_entry)))
        )

        def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
            joined_df = _join_on_keys(
                side_df, broadcast(hot_keys_df), self.keys, "left"
            ).fillna({"_salts": 1})
            return joined_df.withColumn("_salt", expr(salt_expr)).drop("_salts")

        return _join_on_keys(
            add_salt(df, "spark_partition_id() % _salts"),
            add_salt(self.table, "explode(sequence(0, _salts - 1))"),
            (*self.keys, "_salt"),
            how,
        ).drop("_salt")


def _join_on_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    condition = " and ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(aliases), expr(condition), how
    ).drop(*aliases.values())
