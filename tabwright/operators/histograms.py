"""Histograms and cross-tabulated counts, with empty bins and cells filled with zeros."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tabwright.functions.sql import clamp, aliased_columns
from tabwright.operators.lookup import Lookup
from tabwright.sources.storage import materialize_with_metrics

NARROW_RANGE_THRESHOLD = 5
MAX_NARROW_BINS = 15


def _bin_count_expr(value_range: str, n_distinct: str, n_values: str) -> str:
    """Build the SQL expression for the bin count: few for a narrow range, up to 35 for many values over a wide one."""
    return f"""case when {value_range} <= {NARROW_RANGE_THRESHOLD} then {clamp(f"{n_distinct} div 2", 8, MAX_NARROW_BINS)}
        when {value_range} <= 20 then 20 else {clamp(f"floor(sqrt({n_values}))", 15, 35)} end"""


AUTO_BIN_COUNT = _bin_count_expr(
    "max(value) - min(value)", "count(distinct value)", "count(value)"
)

LABELS_PER_BAND = 1000


def histogram(
    df: DataFrame, keys: Sequence[str], bins: int | str, split_by: Sequence[str] = ()
) -> DataFrame:
    """Count each group's finite ``value``s in equal-width bins from its minimum to its maximum.

    ``bins`` is a number or an aggregate expression such as ``AUTO_BIN_COUNT``; a constant group has one bin.
    Subgroups defined by ``split_by`` share their group's bins. Rows with a null in a ``split_by`` column
    affect the bins but are not counted.
    """
    bin_specs_df = df.groupBy(*keys).agg(
        *aliased_columns(
            _low="min(value)",
            _high="max(value)",
            _n_values="count(value)",
            n_bins=f"int(if(min(value) = max(value), 1, {bins}))",
            overall_mean="avg(value)",
        )
    )
    filtered_df = df.dropna(subset=list(split_by)) if split_by else df
    return _count_by_bin(
        Lookup.of(bin_specs_df, keys, weight="_n_values").attach(filtered_df),
        [*keys, *split_by],
        "1",
    )


def histogram_from_packs(
    packs_df: DataFrame,
    stats_df: DataFrame,
    keys: Sequence[str],
    split_by: Sequence[str],
) -> DataFrame:
    """Compute ``histogram`` with ``AUTO_BIN_COUNT`` from sorted packs of values.

    A pack that falls within a single bin is counted without being exploded.
    ``stats_df`` has each group's ``n_values``, ``min_value``, ``max_value`` and ``mean``.
    """
    ranges_df = stats_df.select(
        *keys,
        *aliased_columns(
            _low="min_value",
            _high="max_value",
            _n_values="n_values",
            overall_mean="mean",
        ),
    )
    narrow_lookup = Lookup.of(
        ranges_df.where(f"_high - _low <= {NARROW_RANGE_THRESHOLD}"),
        keys,
        weight="_n_values",
    )
    # Cap the distinct values per pack, since any more would not increase the bin count.
    distinct_expr = f"explode(if(low = high, array(low), slice(array_distinct(pack), 1, {2 * MAX_NARROW_BINS}))) as value"
    cardinality_df = (
        narrow_lookup.attach(packs_df)
        .selectExpr(*keys, distinct_expr)
        .groupBy(*keys)
        .agg(*aliased_columns(_n_levels="count(distinct value)"))
    )
    n_bins_expr = f"int(if(_low = _high, 1, {_bin_count_expr('_high - _low', '_n_levels', '_n_values')})) as n_bins"
    bin_lookup = Lookup.of(
        ranges_df.join(cardinality_df, list(keys), "left").selectExpr(
            *ranges_df.columns, n_bins_expr
        ),
        keys,
        weight="_n_values",
    )
    weighted_df = bin_lookup.attach(packs_df).selectExpr(
        "*",
        f"if({_bin_index_expr('low')} = {_bin_index_expr('high')}, size(pack), 1) as _weight",
    )
    values_df = weighted_df.selectExpr(
        "*", "explode(if(_weight > 1, array(low), pack)) as value"
    )
    return _count_by_bin(values_df, [*keys, *split_by], "_weight")


def _bin_index_expr(value: str) -> str:
    return f"int(if(_low = _high, 0, least(n_bins - 1, floor(n_bins * ({value} - _low) / (_high - _low) + 1e-9))))"


def _count_by_bin(df: DataFrame, parts: Sequence[str], weight: str) -> DataFrame:
    group_cols = [*parts, "_low", "_high", "n_bins", "overall_mean"]
    return (
        df.groupBy(*group_cols, *aliased_columns(bin_no=_bin_index_expr("value")))
        .agg(*aliased_columns(count=f"sum({weight})"))
        .groupBy(*group_cols)
        .agg(
            *aliased_columns(
                _counts="map_from_entries(collect_list(struct(bin_no, count)))"
            )
        )
        .selectExpr("*", "explode(sequence(0, n_bins - 1)) as bin_no")
        .selectExpr(
            *parts,
            "bin_no",
            "n_bins",
            "_low + (_high - _low) * bin_no / n_bins as low_edge",
            "if(bin_no = n_bins - 1, _high, _low + (_high - _low) * (bin_no + 1) / n_bins) as high_edge",
            "coalesce(try_element_at(_counts, bin_no), 0) as n_rows",
            "overall_mean",
        )
    )


def densify_counts(
    counts: DataFrame, keys: Sequence[str], row_label: str, column_label: str
) -> DataFrame:
    """Fill in sparse ``n_rows`` counts with a zero for every missing pair of labels in a group.

    This operates on the distinct labels, never on the source rows. Column labels are hashed into buckets
    (``_band``) of bounded size, and each row label is joined to every bucket of its group.
    """
    counts, metrics = materialize_with_metrics(
        counts, n_across=f"approx_count_distinct({column_label})"
    )
    n_buckets = max(1, math.ceil(metrics["n_across"] / LABELS_PER_BAND))
    bucketed_df = counts.withColumn(
        "_band", expr(f"int(pmod(xxhash64({column_label}), {n_buckets}))")
    )
    buckets_df = bucketed_df.groupBy(*keys, "_band").agg(
        *aliased_columns(_labels=f"collect_set({column_label})", _pairs="count(*)")
    )
    row_labels_df = (
        counts.select(*keys, row_label)
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {n_buckets - 1})) as _band")
    )
    zeros_df = (
        Lookup.of(buckets_df, [*keys, "_band"], weight="_pairs")
        .attach(row_labels_df)
        .selectExpr(
            *keys, row_label, f"explode(_labels) as {column_label}", "0L as n_rows"
        )
    )
    return (
        zeros_df.unionByName(counts)
        .groupBy(*keys, row_label, column_label)
        .agg(F.sum("n_rows").alias("n_rows"))
    )
