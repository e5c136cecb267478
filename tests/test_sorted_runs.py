"""Tests for chart aggregates computed from sorted runs."""

from dataclasses import replace
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tabwright.charts import series
from tabwright.charts.batch import Charts
from tabwright.charts.specs import Chart
from tabwright.limits import WINDOW_ROWS
from tabwright.operators.histograms import histogram
from tabwright.sources.storage import materialize


@pytest.mark.parametrize("is_sorted", [False, True])
def test_series_are_exact_without_exploding_rows_per_chart(
    spark, configure, monkeypatch, is_sorted
):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {"row_no": range(6000), "amount": rng.normal(size=6000).round(2)}
    )
    pdf = pdf.assign(
        shop=rng.choice(["a", "b", "", None], 6000),
        channel=rng.choice(["web", "mail", None], 6000),
    )
    pdf.loc[(pdf.shop == "b") | (pdf.row_no % 7 == 0), "amount"] = np.nan
    configure(WINDOW_ROWS, 1000)
    df = spark.createDataFrame(pdf.replace({np.nan: None}).to_dict("records"))
    df = df.repartitionByRange(3, "amount") if is_sorted else df.repartition(3)
    cases = list(
        product(["sum", "mean", "count", "min", "max", "median"], [None, "web"])
    )
    charts = [
        Chart(
            spec_id,
            x_text="shop",
            y_number="amount",
            aggregation=agg,
            filter_text=channel and "channel",
            wanted_text=channel,
        )
        for spec_id, (agg, channel) in enumerate(cases)
    ]
    monkeypatch.setattr(
        Charts, "rows", property(lambda _: pytest.fail("Rows were paired with charts."))
    )
    actual = {
        (row.spec_id, row.x_value): row.y_value
        for row in series.aggregate_charts(Charts.of(df, charts)).collect()
    }
    expected = {
        (spec_id, shop): None if np.isnan(value) else value
        for spec_id, (agg, channel) in enumerate(cases)
        for shop, value in (pdf[pdf.channel == channel] if channel else pdf)
        .groupby("shop")
        .amount.agg(agg)
        .items()
    }
    assert actual == pytest.approx(expected)


def make_readings_df(spark, is_sorted):
    """Return pandas and Spark DataFrames of large-offset values in skewed groups, one constant and one mostly tied."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {"row_no": range(6000), "amount": 1e7 + rng.standard_t(3, size=6000).round(2)}
    )
    shops = rng.choice(
        ["a", "b", "tied", "flat", "rare", None],
        6000,
        p=[0.5, 0.1, 0.25, 0.1, 0.001, 0.049],
    )
    channels = rng.choice(["web", "mail", None], 6000)
    stars = rng.integers(23, size=6000) / 5
    pdf = pdf.assign(shop=shops, channel=channels, stars=stars)
    pdf.loc[
        (pdf.shop == "flat") | (pdf.shop == "tied") & (pdf.row_no % 3 > 0), "amount"
    ] = 1e7
    pdf.loc[pdf.row_no % 7 == 0, "amount"] = np.nan
    df = spark.createDataFrame(pdf.replace({np.nan: None}).to_dict("records"))
    return pdf, materialize(
        df.repartitionByRange(3, "amount") if is_sorted else df.repartition(3)
    )
