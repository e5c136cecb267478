"""Per-group moments, exact quantiles and IQR outlier bounds of a ``value`` column.

Spark's built-in exact percentile holds every distinct value of a group in one task. Here, a first pass
brackets each quantile with a mergeable sketch, and a second pass counts rows, tracking individual values only
inside the brackets. That leaves about one percent of a group to sort per quantile. If this is still too large
for one task, the sort is range-partitioned.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tabwright.functions.sql import array, double, count_leading_true, aliased_columns
from tabwright.limits import WINDOW_ROWS
from tabwright.operators.lookup import Lookup
from tabwright.operators.ordering import with_running_total

MEDIAN = {"median": Fraction(1, 2)}
QUARTILES = {"q25": Fraction(1, 4), "median": Fraction(1, 2), "q75": Fraction(3, 4)}
DECILES = {f"p{10 * k}": Fraction(k, 10) for k in range(1, 10)}

# A KLL sketch of this size has a rank error of about 0.05%; the margin is over ten times that.
SKETCH_SIZE = 2048
BRACKET_MARGIN = 0.006

IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9
IS_OUTLIER = f"(value < lower_bound - {FENCE_TOLERANCE} or value > upper_bound + {FENCE_TOLERANCE})"

_N_VALUES = "double(count(value))"
_IS_CONSTANT = "min(value) = max(value)"
_STD_POP = f"if({_IS_CONSTANT}, 0, stddev_pop(value))"

MIN_MAX_AGGS = {"min_value": "min(value)", "max_value": "max(value)"}
SUMMARY_AGGS = MIN_MAX_AGGS | {
    "total": "coalesce(sum(value), 0)",
    "mean": f"if({_IS_CONSTANT}, min(value), try_divide(sum(value), {_N_VALUES}))",
    "std": f"{_STD_POP} * sqrt(try_divide({_N_VALUES}, {_N_VALUES} - 1))",
    "std_pop": _STD_POP,
}
# Skewness and excess kurtosis are the bias-corrected sample estimates.
MOMENT_AGGS = SUMMARY_AGGS | {
    "skewness": f"""case when {_N_VALUES} < 3 then null when {_IS_CONSTANT} then 0
        else skewness(value) * sqrt({_N_VALUES} * ({_N_VALUES} - 1)) / ({_N_VALUES} - 2) end""",
    "kurtosis": f"""case when {_N_VALUES} < 4 then null when {_IS_CONSTANT} then 0
        else (({_N_VALUES} + 1) * kurtosis(value) + 6) * ({_N_VALUES} - 1) / (({_N_VALUES} - 2) * ({_N_VALUES} - 3)) end""",
}

Aggregates = Mapping[str, str]


def compute_moments(
    df: DataFrame, keys: Sequence[str], aggs: Aggregates = MOMENT_AGGS
) -> DataFrame:
    """Compute ``n_values`` and the given aggregates for each group in a single pass."""
    return df.groupBy(*keys).agg(*aliased_columns(n_values="count(value)", **aggs))


def compute_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Fraction] = QUARTILES,
    *,
    interpolate: bool = True,
    also: Aggregates | None = None,
) -> DataFrame:
    """Compute ``n_values`` and exact ``quantiles`` for each group that has a non-null value.

    Quantiles are linearly interpolated, or use the nearest rank, ceil(p * n), if ``interpolate`` is false.
    ``also`` specifies additional aggregates to compute in the first pass.
    """
    non_null_df = df.where("value is not null")
    edge_probabilities = array(
        double(min(max(p + sign * BRACKET_MARGIN, 0), 1))
        for p in quantiles.values()
        for sign in (-1, 1)
    )
    sketch_expr = f"kll_sketch_get_quantile_double(kll_sketch_agg_double(value, {SKETCH_SIZE}), {edge_probabilities})"
    aggs = {
        "_edges": f"if(count(value) > {SKETCH_SIZE}, {sketch_expr}, null)",
        **(also or {}),
    }
    first_pass_df = compute_moments(non_null_df, keys, aggs)
    group_lookup = Lookup.of(first_pass_df, keys, weight="n_values")

    # The edges split the values into zones. Odd zones are the brackets, inclusive of both edges.
    zone_expr = count_leading_true(
        [
            f"value {'>' if i % 2 else '>='} _edges[{i}]"
            for i in range(2 * len(quantiles))
        ]
    )
    counts_df = (
        group_lookup.attach(non_null_df.select(*keys, "value"))
        .withColumn("_zone", expr(f"if(_edges is null, 1, {zone_expr})"))
        .groupBy(
            *keys,
            "n_values",
            "_zone",
            *aliased_columns(value="if(_zone & 1 = 1, value, 0)"),
        )
        .agg(count("*").alias("_count"))
    )
    fits_single_task = group_lookup.max_weight * 3 * BRACKET_MARGIN * len(
        quantiles
    ) <= WINDOW_ROWS.of(df.sparkSession)
    build_expr = _interpolated_quantile_expr if interpolate else _nearest_rank_expr
    quantiles_df = _select_quantiles(
        counts_df,
        keys,
        {name: build_expr(p) for name, p in quantiles.items()},
        fits_single_task,
    )
    return (
        group_lookup.attach(quantiles_df.drop("n_values")).drop("_edges")
        if also
        else quantiles_df
    )


def quantiles_from_packs(
    summaries_df: DataFrame,
    get_packs: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute each group's exact ``quantiles`` from the packs of its sorted runs.

    ``summaries_df`` has each group's ``n_values`` and, for a quantile such as ``median``, the minimum ``lower_median``
    and maximum ``upper_median`` over its runs. The quantile lies between these bounds, so values outside them are only
    counted, usually a whole pack at a time. Values inside stay packed, unless their group is too large for one task.
    ``get_packs`` takes a DataFrame of groups and returns the packs for at least those groups.
    """
    bound_cols = [f"{side}_{name}" for name in quantiles for side in ("lower", "upper")]
    group_lookup = Lookup.of(
        summaries_df.where("n_values > 0").select(*keys, "n_values", *bound_cols),
        keys,
        weight="n_values",
    )
    max_rows = WINDOW_ROWS.of(summaries_df.sparkSession)
    bracket_exprs = {}
    for name in quantiles:
        lower, upper = f"lower_{name}", f"upper_{name}"
        bracket_exprs[
            f"below_{name}"
        ] = f"""case when high < {lower} then size(pack) when low >= {lower} then 0
            else size(filter(pack, it -> it < {lower})) end"""
        bracket_exprs[
            f"near_{name}"
        ] = f"""case when high < {lower} or low > {upper} or {lower} = {upper} then null
            when low >= {lower} and high <= {upper} then pack
            else filter(pack, it -> it >= {lower} and it <= {upper}) end"""

    def bracket_packs(size_operator: str) -> DataFrame:
        filtered_lookup = replace(
            group_lookup,
            table=group_lookup.table.where(f"n_values {size_operator} {max_rows}"),
        )
        return filtered_lookup.attach(get_packs(filtered_lookup.table)).select(
            *keys, "n_values", *aliased_columns(**bracket_exprs)
        )

    quantiles_df = _select_quantiles_in_tasks(bracket_packs("<="), keys, quantiles)
    if group_lookup.max_weight > max_rows:
        quantiles_df = quantiles_df.unionByName(
            _select_quantiles_by_range(bracket_packs(">"), keys, quantiles)
        )
    result_exprs = {
        name: f"if(lower_{name} = upper_{name}, lower_{name} + 0D, {name})"
        for name in quantiles
    }
    return group_lookup.attach(quantiles_df).select(
        *keys, *aliased_columns(**result_exprs)
    )


def with_iqr_bounds(quartiles_df: DataFrame) -> DataFrame:
    """Add the ``lower_bound`` and ``upper_bound`` beyond which a value is an outlier."""
    scaled_iqr = f"{IQR_MULTIPLIER} * (q75 - q25)"
    return quartiles_df.selectExpr(
        "*", f"q25 - {scaled_iqr} as lower_bound", f"q75 + {scaled_iqr} as upper_bound"
    )


def compute_boxplot_stats(
    df: DataFrame, keys: Sequence[str], also: Aggregates | None = SUMMARY_AGGS
) -> DataFrame:
    """Compute the quartiles, IQR bounds and ``n_outliers`` for each group that has a non-null value."""
    bounds_lookup = Lookup.of(
        with_iqr_bounds(compute_quantiles(df, keys, also=also)), keys, weight="n_values"
    )
    grouped = bounds_lookup.attach(df.select(*keys, "value")).groupBy(*keys)
    return bounds_lookup.attach(
        grouped.agg(*aliased_columns(n_outliers=f"count_if({IS_OUTLIER})"))
    )


def _select_quantiles_in_tasks(
    brackets_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Fraction]
) -> DataFrame:
    merged_df = brackets_df.groupBy(*keys, "n_values").agg(
        *aliased_columns(
            **{f"below_{name}": f"sum(below_{name})" for name in quantiles}
        ),
        *aliased_columns(
            **{
                f"near_{name}": f"sort_array(flatten(collect_list(near_{name})))"
                for name in quantiles
            }
        ),
    )

    def value_at(name: str, place: str) -> str:
        return f"get(near_{name}, int({place} - 1 - below_{name}))"

    quantile_exprs = {
        name: _interpolated_quantile_expr(p, partial(value_at, name))
        for name, p in quantiles.items()
    }
    return merged_df.select(*keys, *aliased_columns(**quantile_exprs))


def _select_quantiles_by_range(
    brackets_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Fraction]
) -> DataFrame:
    bracket_structs = array(
        f"struct('{name}' as _name, below_{name} as _below, near_{name} as _near)"
        for name in quantiles
    )
    # Values below a bracket are counted under a null placeholder, which sorts first.
    counts_df = (
        brackets_df.selectExpr(*keys, "n_values", f"inline({bracket_structs})")
        .selectExpr(
            "*",
            "explode(array_prepend(coalesce(_near, array()), double(null))) as value",
        )
        .groupBy(*keys, "n_values", "_name", "value")
        .agg(*aliased_columns(_count="sum(if(value is null, _below, 1))"))
    )
    cumulative_df = with_running_total(counts_df, [*keys, "_name"], ["value"], "_count")

    def value_at(name: str, place: str) -> str:
        contains_rank = f"{place} between running_total - _count + 1 and running_total"
        return f"max(if(_name = '{name}' and {contains_rank}, value, null))"

    quantile_exprs = {
        name: _interpolated_quantile_expr(p, partial(value_at, name))
        for name, p in quantiles.items()
    }
    return (
        cumulative_df.groupBy(*keys, "n_values")
        .agg(*aliased_columns(**quantile_exprs))
        .drop("n_values")
    )


def _select_quantiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    quantile_exprs: Aggregates,
    fits_single_task: bool,
) -> DataFrame:
    order_by = ["_zone", "value"]
    if fits_single_task:
        cumulative_df = counts_df.withColumn(
            "running_total",
            F.sum("_count").over(Window.partitionBy(*keys).orderBy(order_by)),
        )
    else:
        cumulative_df = with_running_total(counts_df, keys, order_by, "_count")
    return cumulative_df.groupBy(*keys, "n_values").agg(
        *aliased_columns(**quantile_exprs)
    )


def _value_at_rank_expr(place: str) -> str:
    """Build the SQL expression for the value at the 1-based rank ``place``.

    A rank outside the brackets fails the job rather than producing a wrong result.
    """
    value_expr = f"max(if(_zone & 1 = 1 and {place} between running_total - _count + 1 and running_total, value, null))"
    return f"coalesce({value_expr}, raise_error('A quantile lies outside its sketched bracket.'))"


def _nearest_rank_expr(p: Fraction) -> str:
    return _value_at_rank_expr(
        f"(n_values * {p.numerator} + {p.denominator - 1}) div {p.denominator}"
    )


def _interpolated_quantile_expr(
    p: Fraction, value_at: Callable[[str], str] = _value_at_rank_expr
) -> str:
    index_numerator = f"(n_values - 1) * {p.numerator}"
    lower = value_at(f"{index_numerator} div {p.denominator} + 1")
    upper = value_at(
        f"({index_numerator} + {p.denominator - 1}) div {p.denominator} + 1"
    )
    return f"{lower} + ({upper} - {lower}) * ({index_numerator} % {p.denominator} / {p.denominator})"
