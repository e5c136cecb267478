from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.support import DOCUMENT_SCHEMA, generate_text, with_conflicting_columns
from tests.support import make_df


def run_pipeline_stages(spark, tmp_path, rows: list[tuple]) -> list[pd.DataFrame]:
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    stage_outputs = [
        pd.read_parquet(tmp_path / "out" / name) for name, _ in corpus_pipeline.STAGES
    ]
    assert all(
        output.columns.tolist() == docs_df.columns for output in stage_outputs[:-1]
    )
    assert result_df.count() == len(stage_outputs[-1])
    return stage_outputs


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (i, generate_text(i, 80, lang), lang, f"s{i % 3}")
        for i, lang in enumerate(["aa", "bb"] * 30)
    ]
    long_text = generate_text(99, 20_000)
    edge_case_rows = [
        (100, None, "aa", "s0"),
        (101, "1 2 3", None, None),
        (102, clean_rows[0][1].upper(), "aa", None),
        clean_rows[1],
    ]
    edge_case_rows += [
        (103, long_text, "aa", "s1"),
        (104, long_text + " er", "aa", "s1"),
    ]
    identified, exact_deduped, near_deduped, mixed, encoded = run_pipeline_stages(
        spark, tmp_path, clean_rows + edge_case_rows
    )
    assert sorted(identified.doc_id) == sorted([*range(60), 1, 102, 103, 104])
    assert sorted(exact_deduped.doc_id) == [*range(1, 60), 102, 103, 104]
    assert sorted(near_deduped.doc_id) == [*range(1, 60), 102, 103]
    assert (
        set(mixed.doc_id) <= set(near_deduped.doc_id)
        and max(Counter(mixed.doc_id).values()) == 2
    )
    assert Counter(encoded.doc_id) == Counter(mixed.doc_id)
    assert (encoded.token_ids.map(len) == encoded.n_tokens).all() and (
        encoded.n_tokens > 0
    ).all()


@pytest.mark.parametrize(
    "rows, n_kept",
    [([], 0), ([(None, "unlabelled words", None, None), (None,) * 4], 1)],
)
def test_handles_empty_and_unlabelled_input(spark, tmp_path, rows, n_kept):
    assert [
        len(output) for output in run_pipeline_stages(spark, tmp_path, rows)[:3]
    ] == [n_kept] * 3
