import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tabwright.llm import queries
from tabwright.llm.impact_index import MAX_SCORE, NO_THRESHOLD, ImpactIndex
from tabwright.llm.top_k import to_fixed_point, search_top_k
from tests.llm.support import with_conflicting_columns
from tests.support import INF, NAN, assert_same_rows, run_sql, make_df

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    results = []
    for query_id, query in vectors.items():
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 300),
    st.integers(0, 12),
    st.sampled_from([0, 1, 3, 40, 10**4, 10**11]),
)
def test_single_shard_search_matches_brute_force(seed, n_rows, n_dims, max_abs):
    rng = np.random.default_rng(seed)
    vectors, query_vectors = (
        rng.integers(-max_abs, max_abs + 1, (n, n_dims)) for n in (n_rows, 9)
    )
    ids, k = rng.permutation(n_rows) - 5, 7
    index = ImpactIndex.from_bytes(ImpactIndex.build(ids, vectors, 8).to_bytes())
    scores = np.clip(
        query_vectors.astype(object) @ vectors.astype(object).T, NO_THRESHOLD, MAX_SCORE
    )
    thresholds = np.where(np.arange(9) % 2, NO_THRESHOLD, scores[:, 0]).astype(np.int64)
    expected = [
        [query_index, i, -score]
        for query_index, row in enumerate(scores)
        for score, i in sorted(zip(-row, ids))[:k]
        if -score >= thresholds[query_index]
    ]
    assert sorted(index.search(query_vectors, thresholds, k).tolist()) == sorted(
        expected
    )


def test_search_scans_segments_by_descending_impact_and_terminates_early(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (3000, 32)) + 60 * (rng.random((3000, 32)) < 0.1)
    index = ImpactIndex.build(np.arange(3000), vectors, 16)
    levels = []
    original_add_level = ImpactIndex._add_level
    monkeypatch.setattr(
        ImpactIndex,
        "_add_level",
        lambda *args: (levels.append(args[-1]), original_add_level(*args)),
    )
    hits = index.search(vectors[:1], np.array([NO_THRESHOLD]), 10)
    assert hits[:, 2].tolist() == sorted(vectors @ vectors[0], reverse=True)[:10]
    assert (np.diff(np.abs(index.segments[:, 0])) <= 0).all()
    assert levels == sorted(levels, reverse=True) and levels[-1] > 1


def test_multi_shard_search_with_many_duplicate_vectors_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {
        i * 10**15: [4, 4, -4, 4] if i % 3 == 0 else rng.integers(-5, 6, 4).tolist()
        for i in range(240)
    }
    df = make_df(spark, VECTOR_SCHEMA, vectors.items())
    result_df = search_top_k(df, df, 5, shard_rows=20, block_rows=100)
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(vectors, 5)


def test_handles_ragged_duplicate_and_invalid_vectors(spark):
    valid_rows = [(1, [0.5, -0.01]), (2, [1.0]), (3, []), (4, [0.0, 0.0, 2.0])]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [NAN, 1.0]),
        (8, [-INF, 1.0]),
        (None, [1.0, 1.0]),
    ]
    df = make_df(
        spark,
        "vec_id long, vector array<float>",
        [*valid_rows, valid_rows[0], *invalid_rows],
    )
    df = with_conflicting_columns(
        df.withColumn("vector", to_fixed_point(col("vector"), 64))
    )
    expected = brute_force_top_k({1: [32, -1], 2: [64], 3: [], 4: [0, 0, 128]}, 20)
    assert sorted(map(tuple, search_top_k(df, df, 20).collect())) == expected


@pytest.mark.parametrize("n_queries, n_candidates", [(0, 1), (1, 0)])
def test_empty_queries_or_candidates_return_no_rows(spark, n_queries, n_candidates):
    queries_df = make_df(spark, VECTOR_SCHEMA, [(1, [1])] * n_queries)
    candidates_df = make_df(spark, VECTOR_SCHEMA, [(2, [1])] * n_candidates)
    assert search_top_k(queries_df, candidates_df, 3).collect() == []


def test_job_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        queries.top_inner_products(spark, small_dir).toArrow(),
        run_sql(small_dir, "top_inner_products"),
    )
