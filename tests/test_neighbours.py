"""Tests for the k-nearest-neighbour join against a brute-force reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tabwright import limits
from tabwright.operators import visits, voronoi
from tabwright.operators.neighbours import find_nearest_neighbours
from tests.support import by_key, make_df

POINT_SCHEMA = "space string, id bigint, vector array<double>, label double"


def brute_force_knn(queries, donors, k, skip_self=False):
    distances = np.linalg.norm(queries[:, None] - donors[None], axis=2)
    if skip_self:
        np.fill_diagonal(distances, np.inf)
    indices = np.argsort(distances.round(9), axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(distances, indices, axis=1)


def make_points_df(spark, vectors, space="only"):
    return make_df(
        spark,
        POINT_SCHEMA,
        [(space, i, vector, 0.0) for i, vector in enumerate(vectors.tolist())],
    )


def matches(neighbours_df, column, k):
    return (
        neighbours_df.toPandas()
        .sort_values(["id", "place"])[column]
        .to_numpy()
        .reshape(-1, k)
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    arrays(
        float,
        st.tuples(st.integers(1, 30), st.just(3)),
        elements=st.sampled_from([0, 0.1, 0.2, 0.3, -7, 1e9]),
    )
)
def test_block_search_breaks_ties_by_index(vectors):
    indices, _ = voronoi.knn_in_block(vectors, vectors, 4)
    assert indices.tolist() == brute_force_knn(vectors, vectors, 4)[0].tolist()


def test_block_search_is_exact_when_a_large_block_is_split_into_cells(monkeypatch):
    monkeypatch.setattr(voronoi, "BLOCK_CELL_ROWS", 30)
    queries, donors = (
        np.random.default_rng(0).standard_cauchy(size=(2, 1500, 3)).round(1)
    )
    assert (
        voronoi.knn_in_block(queries, donors, 5)[0].tolist()
        == brute_force_knn(queries, donors, 5)[0].tolist()
    )


def test_tight_radius_search_is_exact_without_ranking_all_donors(monkeypatch):
    queries, donors = 1e6 + np.random.default_rng(0).normal(size=(2, 700, 4)).round(1)
    indices, distances = brute_force_knn(queries, donors, 3)
    monkeypatch.setattr(
        np, "partition", lambda *_, **__: pytest.fail("All donors were ranked.")
    )
    actual = voronoi.knn_within_radius(
        queries, voronoi.search_radius(distances[:, -1]), donors, 3
    )
    assert (
        np.concatenate([donor for _, donor, _ in actual]).tolist()
        == indices.ravel().tolist()
    )


def test_join_is_exact_with_many_cells_ties_and_skew(spark, configure):
    configure(limits.NEIGHBOUR_CELL_ROWS, 24)
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [rng.normal(size=(1000, 3)).round(1), np.zeros((500, 3)), [[1e6, 0, 0]]]
    )[rng.permutation(1501)]
    df = make_points_df(spark, vectors)
    actual = find_nearest_neighbours(df, df, 5, skip_self=True)
    assert (
        matches(actual, "donor_id", 5).tolist()
        == brute_force_knn(vectors, vectors, 5, skip_self=True)[0].tolist()
    )


def test_approximate_join_is_near_exact_in_high_dimensions(spark, configure):
    configure(limits.NEIGHBOUR_CELL_ROWS, 24)
    vectors = np.random.default_rng(0).normal(size=(1200, 40))
    df = make_points_df(spark, vectors)
    actual = matches(
        find_nearest_neighbours(df, df, 5, skip_self=True, approximate=True),
        "distance",
        5,
    )
    assert actual.shape == (1200, 5)
    assert (
        1
        <= actual.sum() / brute_force_knn(vectors, vectors, 5, skip_self=True)[1].sum()
        + 1e-12
        < 1.05
    )


def test_join_matches_within_each_space_and_skips_spaces_without_donors(spark):
    queries = make_df(
        spark,
        POINT_SCHEMA,
        [("a", 1, [0.0], None), ("b", 2, [0.0, 0.0], None), ("c", 3, [0.0], None)],
    )
    donors = make_df(
        spark,
        POINT_SCHEMA,
        [("a", 10, [5.0], 1.0), ("b", 20, [3.0, 4.0], 2.0), ("d", 30, [0.0], 3.0)],
    )
    actual = (
        find_nearest_neighbours(queries, donors, 3)
        .select("id", "donor_id", "label", "distance")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [(1, 10, 1.0, 5.0), (2, 20, 2.0, 5.0)]


def probed_cell_fraction(n_cells: int, with_margins: bool) -> float:
    """Return the mean fraction of other cells probed per 40-dimensional query, asserting no neighbour is missed."""
    rng = np.random.default_rng(5)
    basis = rng.normal(size=(8, 40))
    queries, donors = (
        rng.normal(size=(n, 8)) @ basis + rng.normal(0, 0.3, (n, 40))
        for n in (300, 100 * n_cells)
    )
    centroids = voronoi.fit_centroids(donors[: n_cells * voronoi.SAMPLE_ROWS_PER_CELL])
    donor_cells = voronoi.assign_cells(donors, centroids)
    margins = np.array(
        [
            voronoi.compute_border_margins(donors[donor_cells == cell], centroids, cell)
            for cell in range(len(centroids))
        ]
    )
    n_probes = 0
    for query, query_cell in zip(queries, voronoi.assign_cells(queries, centroids)):
        distances = np.linalg.norm(donors - query, axis=1)
        radius = np.sort(distances[donor_cells == query_cell])[:5][-1:]
        _, cells = voronoi.find_cells_to_probe(
            query[None],
            radius,
            centroids,
            query_cell,
            margins[:, query_cell] * with_margins,
            False,
        )
        assert set(donor_cells[distances <= radius]) <= {query_cell, *cells}
        n_probes += len(cells)
    return n_probes / len(queries) / (len(centroids) - 1)


def test_margins_prune_cells_and_pruning_improves_with_table_size():
    small, medium, large = (
        probed_cell_fraction(n_cells, with_margins=True) for n_cells in (16, 64, 256)
    )
    assert large < medium < small and large < small / 2
    assert large < 0.7 * probed_cell_fraction(256, with_margins=False)


def test_query_is_shuffled_once_per_region_not_per_cell(spark, configure, monkeypatch):
    configure(limits.NEIGHBOUR_CELL_ROWS, 24)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    n_shuffled = spark.sparkContext.accumulator(0)
    original_match_blocks = visits._match_blocks

    def count_shuffled_queries(k, skip_self, batches):
        batches = list(batches)
        n_shuffled.add(sum(batch["is_donor"].false_count for batch in batches))
        return original_match_blocks(k, skip_self, batches)

    monkeypatch.setattr(visits, "_match_blocks", count_shuffled_queries)
    vectors = np.random.default_rng(0).normal(size=(800, 20))
    df = make_points_df(spark, vectors)
    actual = matches(find_nearest_neighbours(df, df, 5, skip_self=True), "donor_id", 5)
    assert (
        actual.tolist()
        == brute_force_knn(vectors, vectors, 5, skip_self=True)[0].tolist()
    )
    assert 0 < n_shuffled.value <= 2 * len(vectors)


def test_join_is_exact_when_oversized_regions_are_sharded_on_both_sides(
    spark, configure, monkeypatch
):
    configure(limits.NEIGHBOUR_CELL_ROWS, 60)
    monkeypatch.setattr(visits, "REGION_VALUES", 80)
    monkeypatch.setattr(visits, "VISITS_PER_DONOR", 2)
    vectors = np.random.default_rng(1).normal(size=(300, 3)).round(1)
    df = make_points_df(spark, vectors)
    actual = matches(find_nearest_neighbours(df, df, 5, skip_self=True), "donor_id", 5)
    assert (
        actual.tolist()
        == brute_force_knn(vectors, vectors, 5, skip_self=True)[0].tolist()
    )
