"""Upsample and downsample documents so that each source reaches its target share of a training mix."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tabwright.functions.columns import column
from tabwright.functions.sql import typed_literal, quoted
from tabwright.llm.columns import text_or_empty, join_lookup_columns, word_count
from tabwright.operators.lookup import Lookup
from tabwright.operators.ordering import with_group_position
from tabwright.operators.sampling import SEED, uniform_hash_expr
from tabwright.sources.storage import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightsFn = Callable[[DataFrame], DataFrame]


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> WeightsFn:
    """Assign weights by source name. Unlisted and null sources get ``default``."""
    return lambda sources_df: sources_df.withColumn(
        "weight",
        coalesce(
            typed_literal(dict(weights), "map<string, double>")[col("source")],
            lit(default),
        ),
    )


def round_robin_weights(cycle: Sequence[float]) -> WeightsFn:
    """Assign weights round-robin to the sources, sorted in code point order with nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        weight_index = (col("position") % len(cycle)).cast("int")
        ordered_df = with_group_position(sources_df, [], [asc_nulls_last("source")])
        return ordered_df.select(
            *sources_df.columns,
            typed_literal(list(cycle), "array<double>")[weight_index].alias("weight"),
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weights: WeightsFn,
    volume: float = 1.0,
    max_rate: float = 4.0,
    seed: int = SEED,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
) -> DataFrame:
    """Add the per-source ``source_size``, ``target`` and ``rate``, and each document's number of ``copies``.

    A budget of ``volume`` times the total size is allocated to sources by weight. Each source is capped at
    ``max_rate`` times its own size; the excess is redistributed, or dropped if every source is capped. A document
    gets floor(rate) copies, plus one more with probability equal to the fractional part of the rate. Sampling
    hashes the document id, so it is deterministic across runs.

    Null sizes count as 0, and null sources form their own group. A source of size 0 has rate 0. Rows with the same
    id (including null) are all counted and share one random draw. Existing columns with the output names are
    overwritten, and empty input returns no rows.
    """
    source = column(source_col).cast("string")
    size = coalesce(F.sum(column(size_col)), lit(0)).cast("long")
    sources_df = docs.groupBy(source.alias("source")).agg(
        size.alias("source_size"), count("*").alias("n_docs")
    )
    sources_df = materialize(weights(materialize(sources_df)))

    target = least(
        col("source_size") * float(max_rate),
        col("weight") * _solve_fill_level(sources_df, volume, max_rate),
    )
    rate = least(
        coalesce(try_divide(target, "source_size"), lit(0.0)), lit(float(max_rate))
    )
    rate_lookup = Lookup.of(
        sources_df.withColumns({"target": target, "rate": rate}),
        ["source"],
        weight="n_docs",
    )
    joined_df = join_lookup_columns(
        docs, rate_lookup, {"source": source}, ["source_size", "target", "rate"]
    )
    return joined_df.withColumn(
        "copies",
        expr(
            f"int(rate) + int({uniform_hash_expr([quoted(id_col)], seed)} < rate % 1)"
        ),
    )


def mix_sources(
    docs: DataFrame,
    weights: WeightsFn,
    volume: float = 1.0,
    max_rate: float = 4.0,
    seed: int = SEED,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    size_col: str | None = None,
) -> DataFrame:
    """Replicate each row, unchanged, according to ``plan_mix``. Sizes are word counts unless ``size_col`` is set."""
    size = column(size_col) if size_col else word_count(text_or_empty(text_col))
    packed_df = docs.select(struct("*"), column(id_col), column(source_col), size)
    plan_df = plan_mix(
        packed_df.toDF("row", "doc_id", "source", "size"),
        weights,
        volume,
        max_rate,
        seed,
    )
    return plan_df.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def _solve_fill_level(sources_df: DataFrame, volume: float, max_rate: float) -> float:
    """Find the size per unit of weight by water-filling, redistributing excess until no more sources hit their cap."""
    capacity = col("source_size") * float(max_rate)
    level = 0.0
    while True:
        is_capped = col("weight") * level >= capacity
        total_size, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_level = (
            (volume * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level
