from collections import Counter
from dataclasses import replace

import pytest
from tokenizers import Tokenizer

from tabwright.llm import token_ledger
from tabwright.llm.token_ledger import TokenLedger, tokenizer_version
from tabwright.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import DOCUMENT_SCHEMA, generate_text, with_conflicting_columns
from tests.support import make_df


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


@pytest.fixture
def tokenizers():
    return [
        resolve_tokenizer_path("byte_bpe_50k.json"),
        resolve_tokenizer_path("word_bpe_49k.json"),
    ]


def reference_counts(rows: list[tuple], tokenizer_paths: list[str]) -> set[tuple]:
    doc_counts, token_counts = Counter(), Counter()
    for path in tokenizer_paths:
        tokenizer = Tokenizer.from_file(path)
        for _, text, lang, source in rows:
            key = (source, lang, tokenizer_version(path))
            doc_counts[key] += 1
            token_counts[key] += len(
                tokenizer.encode(text or "", add_special_tokens=False)
            )
    return {(*key, doc_counts[key], token_counts[key]) for key in doc_counts}


def totals(ledger: TokenLedger) -> set[tuple]:
    return set(map(tuple, ledger.totals().collect()))


@pytest.mark.parametrize("batches_per_snapshot", [2, 32])
def test_incremental_totals_match_full_recount_after_each_batch(
    spark, ledger, tokenizers, batches_per_snapshot
):
    ledger = replace(ledger, batches_per_snapshot=batches_per_snapshot)
    initial_rows = [(i, generate_text(i, 30), "aa", "hot") for i in range(40)]
    initial_rows += [
        initial_rows[0],
        (50, None, None, None),
        (51, "", "bb", "rare"),
        (None, "no id", "aa", "hot"),
    ]
    batches = [
        (initial_rows, []),
        (
            [
                (0, generate_text(0, 20_000), "bb", "hot"),
                (1, "moved", "aa", None),
                (60, "new", "aa", "x"),
            ],
            [2, 2, 51, 99, None],
        ),
        ([(2, "back again", "aa", "hot"), (0, "revised twice", "aa", "hot")], [0, 1]),
        ([], []),
    ]
    assert totals(ledger) == set()
    current_rows = []
    for batch_index, (upserts, deletes) in enumerate(batches):
        changed_ids = {row[0] for row in upserts} | set(deletes)
        current_rows = [
            row for row in current_rows if row[0] is None or row[0] not in changed_ids
        ] + upserts
        deletes_df = make_df(spark, "doc_id long", zip(deletes))
        batch_dfs = (
            with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, upserts)),
            deletes_df,
        )
        assert ledger.commit(f"day/{batch_index}: a_b", tokenizers, *batch_dfs)
        assert totals(ledger) == reference_counts(current_rows, tokenizers)


def test_commit_is_atomic_and_idempotent(spark, ledger, tokenizers, monkeypatch):
    rows = [(1, "one", "aa", "web"), (2, "two words", "aa", "web")]
    docs = make_df(spark, DOCUMENT_SCHEMA, rows)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(token_ledger, "quote", lambda *args, **kwargs: 1 / 0)
        ledger.commit("load #1", tokenizers[:1], docs)
    assert totals(ledger) == set()
    assert ledger.commit("load #1", tokenizers[:1], docs)
    assert ledger.commit("removal", deletes=docs.where("doc_id = 1"))
    assert not TokenLedger(spark, ledger.folder).commit("load #1", tokenizers[:1], docs)
    assert totals(ledger) == reference_counts(rows[1:], tokenizers[:1])

    assert ledger.commit("new tokenizer", tokenizers[1:], docs)
    assert totals(ledger) == reference_counts(rows, tokenizers[1:])


def test_commit_does_not_read_batches_before_latest_snapshot(
    spark, ledger, tokenizers, monkeypatch
):
    rows = [(i, generate_text(i, 10), "aa", "web") for i in range(4)]
    for batch_index, row in enumerate(rows):
        replace(ledger, batches_per_snapshot=3).commit(
            str(batch_index), tokenizers[:1], make_df(spark, DOCUMENT_SCHEMA, [row])
        )

    tables_read = set()
    original_read = TokenLedger._read

    def spy_read(self, commits, table, schema):
        tables_read.update((commit.batch_id, table) for commit in commits)
        return original_read(self, commits, table, schema)

    monkeypatch.setattr(TokenLedger, "_read", spy_read)
    ledger.commit("removal", deletes=make_df(spark, "doc_id long", [(0,), (3,)]))
    assert tables_read == {
        ("2", "snapshot"),
        ("3", "entries"),
        ("3", "totals"),
        ("removal", "entries"),
    }
    assert totals(ledger) == reference_counts(rows[1:3], tokenizers[:1])


def test_upserts_require_a_tokenizer(spark, ledger):
    with pytest.raises(ValueError, match="tokenizer"):
        ledger.commit("load", upserts=make_df(spark, DOCUMENT_SCHEMA, []))
