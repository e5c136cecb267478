"""Tests for computing and summarizing each chart type on a small sales dataset."""

from datetime import UTC, datetime

import pytest

from tabwright.charts import series
from tabwright.charts.batch import Charts
from tabwright.charts.specs import Chart, ChartSpec, as_series, validate_specs
from tabwright.sources.storage import write_table
from tests.support import NAN, by_key, make_upload_df

LARGE_INT = 2**60


def at(day, hour=23):
    return datetime(2024, 1, day, hour, tzinfo=UTC)


@pytest.fixture(scope="module")
def shop(spark):
    rows = [
        ("north", True, at(1), LARGE_INT, 10.0, 1.0),
        ("north", False, at(1, 1), LARGE_INT + 1, 30.0, 3.0),
        ("south", True, at(2), LARGE_INT + 1, 20.0, 2.0),
        ("south", None, at(3), LARGE_INT + 2, 140.0, 14.0),
        ("west", False, at(3), LARGE_INT + 2, NAN, 5.0),
        (None, False, None, None, None, None),
    ]
    schema = "region string, gift boolean, at timestamp, account bigint, sales double, cost double"
    return make_upload_df(spark, schema, rows)


SPECS = [
    ChartSpec(1, "pie", "region", "sales"),
    ChartSpec(2, "line", "at", "sales", aggregation="mean"),
    ChartSpec(3, "scatter", "cost", "sales"),
    ChartSpec(4, "histogram", "null", "sales"),
    ChartSpec(5, "box", "region", "sales"),
    ChartSpec(6, "heatmap", "region", "gift"),
    ChartSpec(7, "heatmap"),
    ChartSpec(
        8,
        "radar",
        "region",
        "sales",
        aggregation="median",
        sort_order="ascending",
        top_n=1,
    ),
    ChartSpec(9, "bar", "Region", "sales"),
    ChartSpec(
        10, "bar", "region", "sales", filter_column="region", filter_value="NORTH"
    ),
    ChartSpec(11, "funnel", "region", "sales", "gift", "sum", sort_order="descending"),
    ChartSpec(
        12,
        "line",
        "at",
        "cost",
        None,
        "sum",
        None,
        "region",
        " NORTH",
        time_grain="quarter",
        filter_ignores_case=True,
    ),
]


def collect_spec_rows(df, spec_id, *columns):
    return sorted(
        map(tuple, df.where(f"spec_id = {spec_id}").select(*columns).collect())
    )


def test_intermediate_row_count_does_not_grow_with_charts_or_filter_values(shop):
    def count_intermediate_rows(n_charts):
        top_n_charts = [
            Chart(n, "region", y_number="sales", aggregation="sum", top_n=n)
            for n in range(n_charts)
        ]
        filtered_charts = [
            Chart(~n, "region", filter_number="cost", wanted_number=n)
            for n in range(n_charts)
        ]
        return Charts.of(shop, top_n_charts + filtered_charts).rows.count()

    assert count_intermediate_rows(20) == count_intermediate_rows(2000) == 2 * 5


def test_numeric_filters_compare_exactly_and_series_are_sorted(shop):
    filters = [
        ("account", f"{LARGE_INT + 1}.0"),
        ("cost", "3"),
        ("cost", "three"),
        ("nowhere", "x"),
    ]
    specs = [
        ChartSpec(
            n,
            "bar",
            "region",
            "sales",
            filter_column=column,
            filter_value=value,
            sort_order="descending",
        )
        for n, (column, value) in enumerate(filters)
    ]
    charts = Charts(shop, validate_specs(shop, specs, as_series).select("chart.*"))
    points = [(row.spec_id, row.y_value) for row in series.series(charts).collect()]
    assert points == [(0, 30), (0, 20), (1, 30), (3, 160), (3, 40), (3, 0)]
