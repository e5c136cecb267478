"""Tests for the distributed operators against brute-force references, below and above their size thresholds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tabwright import limits
from tabwright.operators import histograms
from tabwright.operators.array_sums import TREE_REDUCE_FAN_IN, sum_by_key
from tabwright.operators.correlation import correlations
from tabwright.operators.lookup import Lookup
from tabwright.operators.ordering import (
    MAX_PUSHDOWN_LIMIT,
    forward_backward_fill,
    with_group_position,
    top_n_per_group,
)
from tabwright.operators.quantiles import (
    DECILES,
    MOMENT_AGGS,
    compute_moments,
    compute_quantiles,
)
from tabwright.operators.sampling import sample_per_group
from tests.support import INF, NAN, by_key, make_df, make_upload_df


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(0)
    return {
        "hot": rng.lognormal(size=30_011),
        "ties": rng.integers(0, 3, size=5000).astype(float),
        "narrow": 1e15 + rng.permutation(3000),
        "thirty": np.arange(30.0),
        "single": np.array([4.0]),
    }


@pytest.fixture(scope="module")
def values(spark, groups):
    return make_df(
        spark,
        "key string, value double",
        [(key, x) for key, xs in groups.items() for x in xs],
        7,
    )


@pytest.mark.parametrize("window_rows", [limits.WINDOW_ROWS.default, 10])
def test_quartiles_are_exact(values, groups, configure, many_slices, window_rows):
    configure(limits.WINDOW_ROWS, window_rows)
    actual = by_key(compute_quantiles(values, ["key"]), "key")
    for key, xs in groups.items():
        expected = np.quantile(xs, [0.25, 0.5, 0.75])
        assert [actual[key].q25, actual[key].median, actual[key].q75] == pytest.approx(
            expected, rel=0, abs=1e-12
        )


def test_deciles_without_interpolation_use_nearest_rank(values, groups):
    actual = by_key(
        compute_quantiles(values, ["key"], DECILES, interpolate=False), "key"
    )
    for key, xs in groups.items():
        assert [actual[key][name] for name in DECILES] == [
            np.sort(xs)[-(-k * len(xs) // 10) - 1] for k in range(1, 10)
        ]


def test_moments_are_null_for_small_samples_and_zero_for_constants(spark):
    samples = {
        "one": [1.0],
        "two": [1.0, 2.0],
        "three": [1.0, 2.0, 9.0],
        "same": [0.1] * 7,
        "five": [1.0, 2, 3, 4, 50],
    }
    df = make_df(
        spark,
        "key string, value double",
        [(key, x) for key, xs in samples.items() for x in xs],
    )
    actual = by_key(compute_moments(df, ["key"], MOMENT_AGGS), "key")
    assert (actual["one"].std, actual["two"].skewness, actual["three"].kurtosis) == (
        None,
        None,
        None,
    )
    assert (
        actual["same"].mean,
        actual["same"].std,
        actual["same"].skewness,
        actual["same"].kurtosis,
    ) == (0.1, 0, 0, 0)
    reference = pd.Series(samples["five"])
    assert (actual["five"].skewness, actual["five"].kurtosis) == pytest.approx(
        (reference.skew(), reference.kurt())
    )


def test_group_positions_are_consecutive_across_partitions(values, groups, many_slices):
    ranked = with_group_position(values, ["key"], [desc("value")]).toPandas()
    for key, xs in groups.items():
        group = ranked[ranked.key == key].sort_values("position")
        assert group.position.tolist() == list(range(len(xs)))
        assert group.value.tolist() == sorted(xs, reverse=True)
        assert set(group.group_size) == {len(xs)}


@pytest.mark.parametrize("limit", [3, MAX_PUSHDOWN_LIMIT + 1])
def test_top_n_per_group(values, groups, limit):
    top = (
        top_n_per_group(values, ["key"], ["value"], limit, "place")
        .toPandas()
        .sort_values("place")
    )
    for key, xs in groups.items():
        assert top[top.key == key].value.tolist() == sorted(xs)[:limit]


def test_forward_backward_fill_crosses_all_null_partitions(spark, many_slices):
    non_null_values = {400: 1.0, 405: 2.0, 900: 3.0}
    df = make_upload_df(
        spark,
        "x double, nothing double",
        [(non_null_values.get(i), None) for i in range(1000)],
    )
    filled = (
        forward_backward_fill(df, ["x", "nothing"], "_from")
        .toPandas()
        .sort_values("row_no")
    )
    assert filled.x.tolist() == [1.0] * 405 + [2.0] * 495 + [3.0] * 100
    assert filled.x_from.value_counts().to_dict() == {
        "later": 400,
        "own": 3,
        "earlier": 597,
    }
    assert set(filled.nothing_from) == {"none"}


@pytest.mark.parametrize("budget", [limits.BROADCAST_BYTES.default, 200])
def test_lookup_joins_hot_null_and_unmatched_keys_without_duplicating_rows(
    spark, configure, budget
):
    configure(limits.BROADCAST_BYTES, budget)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    keys = (
        ["hot"] * 400 + [None] * 300 + [f"rare {n}" for n in range(300)] + ["unknown"]
    )
    df = make_upload_df(spark, "key string", [(key,) for key in keys])
    lookup = Lookup.of(
        df.where("key is distinct from 'unknown'").groupBy("key").count(),
        ["key"],
        weight="count",
    )
    counts = [
        row["count"] for row in lookup.attach(df, "left").orderBy("row_no").collect()
    ]
    assert counts == [400] * 400 + [300] * 300 + [1] * 300 + [None]


def test_large_lookup_spreads_a_hot_key_across_partitions(
    spark, configure, many_slices
):
    configure(limits.BROADCAST_BYTES, 200)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(0, 3000, 1, 12).selectExpr("if(id % 3 = 0, 0, id) as key")
    joined_df = Lookup.of(df.groupBy("key").count(), ["key"], weight="count").attach(df)
    tasks = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert tasks[tasks.key == 0].task.nunique() > 3


def test_histogram_includes_empty_bins_and_uses_one_bin_for_constants(spark):
    df = make_df(
        spark,
        "key string, value double",
        [("wide", 0), ("wide", 0.3), ("wide", 1), *[("flat", 2)] * 2],
    )
    bins = histograms.histogram(df, ["key"], 10).toPandas().sort_values("bin_no")
    assert bins[bins.key == "wide"].n_rows.tolist() == [1, 0, 0, 1, 0, 0, 0, 0, 0, 1]
    assert bins[bins.key == "flat"][
        ["low_edge", "high_edge", "n_rows"]
    ].values.tolist() == [[2, 2, 2]]


def test_densify_counts_returns_full_grid_across_bands(spark, monkeypatch):
    monkeypatch.setattr(histograms, "LABELS_PER_BAND", 4)
    counts_df = make_df(
        spark,
        "down int, across int, n_rows bigint",
        [(n % 3, n, n + 1) for n in range(20)],
    )
    grid = histograms.densify_counts(counts_df, [], "down", "across").collect()
    assert sorted(map(tuple, grid)) == [
        (d, a, a + 1 if a % 3 == d else 0) for d in range(3) for a in range(20)
    ]


def test_group_samples_are_uniform_and_independent_of_partitioning(spark):
    df = spark.range(20_050).selectExpr("id", "id < 50 as is_small")
    first, second = (
        sample_per_group(df.repartition(n), ["is_small"], "id", 1000).toPandas()
        for n in (1, 5)
    )
    assert sorted(first.id) == sorted(second.id)
    assert first.groupby("is_small").id.nunique().to_dict() == {True: 50, False: 1000}
    assert 0.44 < (first[~first.is_small].id < 10_050).mean() < 0.56


def test_correlations_handle_large_offsets_outliers_and_constants(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=400).round(3)
    pdf = pd.DataFrame(
        {
            "x": x,
            "far": x + rng.normal(size=400).round(3) + 1e9,
            "flat": 0.1,
            "spiky": -x,
        }
    )
    pdf["flat_with_x"] = 0.7
    pdf.loc[:99, ["x", "flat_with_x", "spiky"]] = [NAN, 5.0, 1e18]
    pdf.loc[200, "far"] = INF
    df = make_df(
        spark, ", ".join(f"{name} double" for name in pdf), pdf.values.tolist()
    )
    actual = {
        (row.column_a, row.column_b): row
        for row in correlations(df, list(pdf)).collect()
    }
    shifted = pdf.replace(INF, NAN).far - 1e9
    assert (actual["x", "far"].n_pairs, actual["x", "far"].r) == (
        299,
        pytest.approx(pdf.x.corr(shifted), abs=1e-7),
    )
    assert actual["x", "spiky"].r == pytest.approx(-1)
    assert (actual["x", "flat"].r, actual["x", "flat_with_x"].r) == (None, None)


def test_correlations_return_column_pairs_for_empty_input(spark):
    pairs = correlations(make_df(spark, "x double, y double", []), ["x", "y"]).collect()
    assert [(pair.n_pairs, pair.r) for pair in pairs] == [(0, None)]


def test_array_sums_are_merged_by_tree_reduce(spark):
    def aggregate_by_parity(batch):
        ids = np.asarray(batch["id"])
        return [
            (
                parity,
                np.array([(ids % 2 == parity).sum(), ids[ids % 2 == parity].sum()]),
            )
            for parity in (0, 1)
        ]

    totals = sum_by_key(
        spark.range(0, 1000, 1, TREE_REDUCE_FAN_IN + 3), aggregate_by_parity
    )
    assert {key: total.tolist() for key, total in totals.items()} == {
        0: [500, 249_500],
        1: [500, 250_000],
    }
