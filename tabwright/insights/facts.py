"""Statistics used to generate titles, narratives and data quality assessments for a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from tabwright.functions.columns import union_all
from tabwright.functions.sql import double, aliased_columns
from tabwright.insights.scores import RELATIVE_SPREAD, with_scores
from tabwright.operators.ordering import top_n_per_group
from tabwright.profiling.profile import Profile
from tabwright.sources.storage import materialize

MIN_MEANINGFUL_CORRELATION = 0.15
SKEW_THRESHOLD = 0.3
HIGHLIGHTS_PER_KIND = 5
UNRELIABLE_MISSING_PCT = 20
MIN_RELIABLE_ROWS = 50

_TOP_PCT_SQL = "100 * top_count / n_present"


def compute_group_facts(chart_results_df: DataFrame) -> DataFrame:
    """Compute the top and bottom groups, their ratio, and the concentration of the total for each aggregated chart.

    Groups are ordered by descending value rounded to two decimals, with ties broken by label.
    """
    groups_df = materialize(chart_results_df.where("y_value is not null"))
    sort_key = "struct(-round(y_value, 2), x_value, y_value)"
    stats_df = groups_df.groupBy("spec_id").agg(
        *aliased_columns(
            n_groups="count(*)",
            total="sum(y_value)",
            top=f"min({sort_key})",
            bottom=f"max({sort_key})",
        )
    )
    top_three_df = top_n_per_group(
        groups_df, ["spec_id"], [F.round("y_value", 2).desc(), "x_value"], 3, "place"
    )
    return stats_df.join(
        top_three_df.groupBy("spec_id").agg(F.sum("y_value").alias("top_three")),
        "spec_id",
    ).selectExpr(
        "spec_id",
        "n_groups",
        "total",
        "top.x_value as top_group",
        "bottom.x_value as bottom_group",
        "if(total > 0, try_divide(100 * top.y_value, total), 0) as top_pct",
        "if(total > 0, try_divide(100 * top_three, total), 0) as top_three_pct",
        "if(n_groups > 1 and bottom.y_value > 0, try_divide(top.y_value, bottom.y_value), null) as lead_ratio",
        """case when top_pct > 40 then 'concentrated' when n_groups > 3 and top_pct < 20 then 'even'
            else 'mixed' end as verdict""",
        "top_three_pct > 80 as top_heavy",
        "top.y_value as top_value",
        "bottom.y_value as bottom_value",
    )


def compute_distribution_facts(
    boxplot_stats_df: DataFrame, columns: Sequence[str], n_rows: int
) -> DataFrame:
    """Report the range, skew and outliers of columns with at least two values, and flag the most variable one."""
    column_no = array_position(
        lit(list(columns)).cast("array<string>"), col("column_name")
    )
    stats_df = boxplot_stats_df.withColumn("column_no", column_no).where(
        "column_no > 0 and n_values >= 2"
    )
    return stats_df.selectExpr(
        "column_name",
        "min_value",
        "max_value",
        "mean",
        "median",
        "std",
        "(mean - median) / (std + 1e-9) as lean",
        f"""case when lean > {SKEW_THRESHOLD} then 'right_skewed' when lean < -{SKEW_THRESHOLD} then 'left_skewed'
            else 'symmetric' end as shape""",
        "n_outliers",
        f"100 * n_outliers / {max(n_rows, 1)} as outlier_pct",
        f"row_number() over (order by {RELATIVE_SPREAD} desc, column_no) = 1 as is_widest",
    )


def compute_highlights(profile: Profile) -> DataFrame:
    """List the top-scoring columns, strongest correlations, and string columns with uniform or dominant values."""

    def rank_highlights(
        kind: str,
        df: DataFrame,
        order_by: str,
        name_col: str,
        detail_expr: str,
        measure_expr: str,
    ) -> DataFrame:
        return df.selectExpr(
            f"'{kind}' as kind",
            f"row_number() over (order by {order_by}) as place",
            f"{name_col} as column_name",
            f"string({detail_expr}) as detail",
            f"{measure_expr} as measure",
        )

    scored_df = with_scores(profile.summary)
    correlated_df = profile.correlations.where(f"abs(r) > {MIN_MEANINGFUL_CORRELATION}")
    string_stats_df = profile.summary.where("kind = 'string' and n_unique > 1")
    uniform_df = string_stats_df.where("spread_pct < 5")
    dominant_df = string_stats_df.where(f"spread_pct >= 5 and {_TOP_PCT_SQL} > 40")
    ranked_dfs = [
        rank_highlights(
            "important_column",
            scored_df,
            "score desc, column_no",
            "column_name",
            "null",
            "score",
        ),
        rank_highlights(
            "correlation",
            correlated_df,
            "abs(r) desc, a, b",
            "column_a",
            "column_b",
            "r",
        ),
    ]
    return union_all(
        [
            *(
                ranked_df.where(f"place <= {HIGHLIGHTS_PER_KIND}")
                for ranked_df in ranked_dfs
            ),
            rank_highlights(
                "uniform", uniform_df, "column_no", "column_name", "null", "spread_pct"
            ),
            rank_highlights(
                "dominant",
                dominant_df,
                "column_no",
                "column_name",
                "top_text",
                _TOP_PCT_SQL,
            ),
        ]
    )


def assess_data_quality(profile: Profile) -> DataFrame:
    """Return one row of data quality metrics that indicate whether the table can support business insights.

    The data is flagged as likely synthetic if most categorical columns are uniformly distributed.
    """
    strongest_pair = profile.strongest_pair
    counts_df = profile.summary.agg(
        *aliased_columns(
            n_categorical="int(count_if(kind in ('string', 'boolean')))",
            n_uniform="int(count_if(kind in ('string', 'boolean') and n_unique > 1 and spread_pct < 3))",
        )
    )
    return counts_df.selectExpr(
        "*",
        "2 * n_uniform > n_categorical as is_likely_synthetic",
        f"abs({double(strongest_pair and strongest_pair.r)}) as max_abs_r",
        f"coalesce(max_abs_r < {MIN_MEANINGFUL_CORRELATION}, false) as no_correlations",
        f"{double(profile.missing_pct)} as missing_pct",
        f"""100 - if(is_likely_synthetic, 20, 0) - if(missing_pct > {UNRELIABLE_MISSING_PCT}, 15, 0)
            - if({profile.n_rows} < {MIN_RELIABLE_ROWS}, 10, 0) as quality_score""",
    )


def get_data_quality_warnings(profile: Profile) -> DataFrame:
    """Return a human-readable warning for each issue found by ``assess_data_quality``."""
    warnings_expr = f"""stack(4,
        is_likely_synthetic, format_string(
            '%d of %d category columns are almost perfectly even, as in generated data. Rankings will say little.',
            n_uniform, n_categorical),
        no_correlations, format_string(
            'No two numbers move together (the highest |r| is %.3f), so scatter charts will show noise.', max_abs_r),
        missing_pct > {UNRELIABLE_MISSING_PCT}, format_string(
            '%.0f%% of all cells are empty, which may distort the findings.', missing_pct),
        {profile.n_rows} < {MIN_RELIABLE_ROWS}, 'With under {MIN_RELIABLE_ROWS} rows, any pattern may be chance.'
    ) as (applies, warning)"""
    return (
        assess_data_quality(profile)
        .selectExpr(warnings_expr)
        .where("applies")
        .drop("applies")
    )
