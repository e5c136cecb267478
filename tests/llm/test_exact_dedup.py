import pytest
from pyspark.sql.functions import length, raise_error, sha2, when

from tabwright.limits import BROADCAST_BYTES
from tabwright.llm import exact_dedup, queries
from tabwright.llm.exact_dedup import drop_exact_duplicates, find_exact_copies
from tests.llm.support import (
    collect_in_id_order,
    generate_text,
    make_text_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql, make_df

LONG_TEXT = generate_text(0, 50_000)
TEXTS = [
    None,
    "",
    "Abc É",
    "aBC É",
    "abc é",
    "xyz é",
    LONG_TEXT + "a",
    LONG_TEXT + "b",
    LONG_TEXT + "A",
    "alone",
    " ",
]


@pytest.mark.parametrize("bitmap_bits, broadcast_bytes", [(1 << 26, 1 << 20), (2, 0)])
def test_duplicate_groups_are_independent_of_bitmap_saturation(
    spark, configure, bitmap_bits, broadcast_bytes
):
    configure(BROADCAST_BYTES, broadcast_bytes)
    result_df = find_exact_copies(
        with_conflicting_columns(make_text_df(spark, TEXTS)), bitmap_bits=bitmap_bits
    )
    rows = sorted(result_df.collect(), key=lambda row: row.doc_id)
    assert [row.keep_id for row in rows] == [1, 1, 3, 3, 4, 5, 8, 7, 8, 9, 10]
    assert [row.group_size for row in rows] == [2, 2, 2, 2, 1, 1, 2, 1, 2, 1, 1]
    assert all(
        row.kept == (row.doc_id == row.keep_id) and row.key == "own" for row in rows
    )


def test_supports_case_sensitive_matching_and_precomputed_lengths(spark):
    docs_df = make_text_df(spark, ["a", "A", "a", "bb"]).withColumn(
        "n_chars", length("text")
    )
    assert collect_in_id_order(
        find_exact_copies(docs_df, ignore_case=False, length_col="n_chars"), "keep_id"
    ) == [2, 1, 2, 3]


def test_only_texts_with_same_length_and_prefix_are_fully_hashed(spark, monkeypatch):
    original_sha2 = sha2

    def guarded_sha2(text_col, num_bits):
        return original_sha2(
            when(text_col.startswith("same"), text_col).otherwise(
                raise_error("hashed needlessly")
            ),
            num_bits,
        )

    monkeypatch.setattr(exact_dedup.F, "sha2", guarded_sha2)
    docs_df = make_text_df(
        spark, ["same 1", "same 2", "same 1", "other1", "of another length"]
    )
    assert collect_in_id_order(
        find_exact_copies(docs_df, prefix_chars=4), "keep_id"
    ) == [2, 1, 2, 3, 4]


def test_drop_duplicates_keeps_one_row_per_group_and_handles_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "other text"),
        (None, "b"),
        (None, "c"),
        (None, "hot"),
    ]
    docs_df = make_df(
        spark, "doc_id long, text string", rows + [(10 + i, "hot") for i in range(300)]
    )
    deduped_df = drop_exact_duplicates(with_conflicting_columns(docs_df))
    assert deduped_df.columns == with_conflicting_columns(docs_df).columns
    actual = sorted((row.text, row.doc_id) for row in deduped_df.collect())
    assert actual == [
        ("a", 1),
        ("b", None),
        ("c", None),
        ("hot", 309),
        ("other text", 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_copies(make_text_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        queries.exact_copy_groups(spark, small_dir).toArrow(),
        run_sql(small_dir, "exact_copy_groups"),
    )
