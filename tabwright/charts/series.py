"""Aggregations for bar, pie, treemap, funnel, line and area charts. All charts share a single table scan."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tabwright.charts.batch import MEASURE_KEYS, SOURCE_KEYS, Charts
from tabwright.charts.specs import AGGREGATIONS
from tabwright.functions.sql import is_finite, aliased_columns, quoted, utc_day
from tabwright.functions.text import parse_date, parse_number
from tabwright.operators.lookup import Lookup
from tabwright.operators.ordering import with_group_position, top_n_per_group
from tabwright.operators.quantiles import MEDIAN, quantiles_from_packs
from tabwright.operators.sorted_runs import packs_for, summarize_runs
from tabwright.sources.storage import materialize

SIGNIFICANT_CHANGE_PCT = 20

_AGGREGATE_EXPRESSIONS = {
    "sum": "coalesce(sum(total), 0)",
    "mean": "try_divide(sum(total), sum(n))",
    "count": "sum(n)",
    "max": "max(high)",
    "min": "min(low)",
    "lower_median": "min(lower_median)",
    "upper_median": "max(upper_median)",
}
_POINT_KEYS = ["measure_no", *MEASURE_KEYS]


def aggregate_charts(charts: Charts, *fields: str) -> DataFrame:
    """Compute each chart's ``y_value`` per ``x_value`` and ``color_value``.

    For a group with no values, sum and count are 0 and all other aggregates are null.
    """
    table, measures, sources = charts.measures
    groups = (
        summarize_runs(table, measures, MEASURE_KEYS)
        .groupBy(*_POINT_KEYS)
        .agg(*aliased_columns(**_AGGREGATE_EXPRESSIONS))
    )
    if charts.needs.has_median:
        groups = materialize(groups)
        median_sources = sources.join(
            charts.listed.where("aggregation = 'median'").select("source_id"),
            "source_id",
            "semi",
        )
        get_packs = partial(packs_for, table, measures, MEASURE_KEYS)
        summaries = groups.join(median_sources, SOURCE_KEYS, "semi").withColumnRenamed(
            "count", "n_values"
        )
        groups = groups.join(
            quantiles_from_packs(summaries, get_packs, _POINT_KEYS, MEDIAN),
            _POINT_KEYS,
            "left",
        )
    groups = groups.join(sources, SOURCE_KEYS)
    when_clauses = " ".join(
        f"when '{name}' then {name}" for name in AGGREGATIONS if name in groups.columns
    )
    return charts.per_chart(groups, "aggregation", *fields).selectExpr(
        "spec_id",
        "x_value",
        "color_value",
        f"case aggregation {when_clauses} end as y_value",
        *fields,
    )


def series(charts: Charts) -> DataFrame:
    """Run ``aggregate_charts``, apply each chart's ``top_n`` limit, and sort by chart and then its ``sort_order``."""
    results = materialize(aggregate_charts(charts, "sort_order", "top_n"))
    signed_y = expr("if(sort_order = 'ascending', y_value, -y_value)")
    if max_top_n := charts.needs.longest_cut:
        candidates = results.where("top_n is not null and y_value is not null")
        ranked = top_n_per_group(
            candidates,
            ["spec_id"],
            [signed_y, "x_value", "color_value"],
            max_top_n,
            "place",
        )
        results = results.where("top_n is null").unionByName(
            ranked.where("place <= top_n").drop("place")
        )
    y_sort_key = when(
        col("sort_order").isin("ascending", "descending"), signed_y
    ).asc_nulls_last()
    ordered = results.orderBy(
        "spec_id",
        y_sort_key,
        expr("try_cast(x_value as double)"),
        "x_value",
        "color_value",
    )
    return ordered.drop("sort_order", "top_n")


def compute_funnel_steps(points: DataFrame) -> DataFrame:
    """Sum each funnel's points across colors, and add each step's percentage of the previous and first steps.

    Steps are ordered by ``sort_order``, falling back to label. A percentage is null if its denominator is not positive.
    """
    steps = points.where("y_value is not null").groupBy(
        "spec_id", "sort_order", "x_value"
    )
    sort_expr = "round(case sort_order when 'ascending' then y_value when 'descending' then -y_value end, 6)"
    ranked = with_group_position(
        steps.agg(*aliased_columns(y_value="sum(y_value)")),
        ["spec_id"],
        [expr(sort_expr), "x_value"],
    )
    previous_steps = ranked.selectExpr(
        "spec_id", "position + 1 as position", "y_value as previous"
    )
    first_steps = ranked.where("position = 0").selectExpr(
        "spec_id", "y_value as first", "group_size as n_steps"
    )
    joined = Lookup.of(first_steps, ["spec_id"], "n_steps").attach(
        ranked.join(previous_steps, ["spec_id", "position"], "left")
    )
    return joined.selectExpr(
        "spec_id",
        "int(position + 1) as step_no",
        "x_value",
        "y_value",
        *(
            f"if({baseline} > 0, try_divide(100 * y_value, {baseline}), null) as pct_of_{baseline}"
            for baseline in ("previous", "first")
        ),
    )


def with_shares(
    totals: DataFrame, keys: Sequence[str], label_col: str, total_col: str
) -> DataFrame:
    """Add ``share_pct``, ``rank_no`` and ``is_leader`` per group. Shares are null unless the group total is positive."""
    ranked = with_group_position(
        totals, keys, [F.round(total_col, 2).desc(), label_col]
    )
    group_totals = ranked.groupBy(*keys).agg(
        *aliased_columns(_whole=f"sum({total_col})", _n_parts="count(*)")
    )
    return (
        Lookup.of(group_totals, keys, weight="_n_parts")
        .attach(ranked)
        .selectExpr(
            *totals.columns,
            f"if(_whole > 0, try_divide(100 * {total_col}, _whole), null) as share_pct",
            "int(position + 1) as rank_no",
            "position = 0 as is_leader",
        )
    )


def compute_daily_means(
    df: DataFrame, time_col: str, group_col: str, metric_col: str
) -> DataFrame:
    """Compute ``n_rows`` and ``mean`` over a metric's finite values per group and UTC ``day``."""
    valid_rows = df.dropna(subset=[time_col, group_col]).where(
        is_finite(quoted(metric_col))
    )
    grouped = valid_rows.groupBy(
        quoted(group_col), *aliased_columns(day=utc_day(quoted(time_col)))
    )
    return grouped.agg(
        *aliased_columns(n_rows="count(*)", mean=f"avg({quoted(metric_col)})")
    )


def compute_series_changes(
    points: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    """Compute each series' percent change from its first to its last point; null for single-point series."""
    endpoints = (
        points.where(f"{y} is not null")
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                n_points="count(*)",
                first_y=f"min_by({y}, {x})",
                last_y=f"max_by({y}, {x})",
            )
        )
    )
    return endpoints.selectExpr(
        "*",
        "if(n_points > 1, 100 * (last_y - first_y) / (abs(first_y) + 1e-9), null) as change_pct",
        "case when change_pct > 0 then 'increased' when change_pct <= 0 then 'decreased' end as direction",
        f"abs(change_pct) > {SIGNIFICANT_CHANGE_PCT} as is_significant",
    )


def compute_line_chart_changes(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply ``compute_series_changes`` to aggregated charts.

    On a numeric or date axis, labels that cannot be parsed are not used as endpoints.
    """
    position_expr = (
        f"coalesce({parse_number('x_value')}, unix_date({parse_date('x_value')}))"
    )
    with_positions = results.selectExpr(
        "*", f"{position_expr} as place", "place is null as is_unreadable"
    )
    candidates = compute_series_changes(
        with_positions, [*keys, "is_unreadable"], "struct(place, x_value)", "y_value"
    )
    return top_n_per_group(candidates, keys, ["is_unreadable"], 1, "choice").drop(
        "is_unreadable", "choice"
    )
