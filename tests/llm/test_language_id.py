import random

import numpy as np
import pytest

from tabwright.llm import queries
from tabwright.llm.language_id import (
    LanguageModel,
    design_codewords,
    fit_language_model,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    collect_in_id_order,
    generate_text,
    make_text_df,
    with_conflicting_columns,
)
from tests.support import read_pandas, make_df


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 150, lang), lang, None)
        for i, lang in enumerate(["aa"] * 200 + ["bb"] * 20 + ["cc"] * 20)
    ]
    rows += [
        rows[0],
        (500, None, "aa", None),
        (501, "123", "digits", None),
        (502, "abc", None, None),
    ]
    return fit_language_model(
        with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    )


@pytest.mark.parametrize("n_languages, n_errors", [(4, 1), (6, 7), (30, 6)])
def test_decoding_corrects_bit_errors(n_languages, n_errors):
    rng = np.random.default_rng(0)
    codewords = design_codewords(n_languages, rng)
    decoder = LanguageModel(
        [], codewords, np.full(codewords.shape, 1 / codewords.shape[1]), np.zeros(0)
    )
    bit_flips = np.where(np.arange(codewords.shape[1]) < n_errors, -1, 1)
    signs = rng.permuted(np.tile(bit_flips, (n_languages, 1)), axis=1)
    assert decoder.decode(3.0 * codewords * signs).argmax(axis=1).tolist() == list(
        range(n_languages)
    )


def test_decoding_downweights_unreliable_bits():
    codewords = np.array([[1.0, 1], [-1, -1]])
    margins = np.array([[2.0, -5]])
    predictions = [
        LanguageModel([], codewords, np.array([bit_weights] * 2), np.zeros(0))
        .decode(margins)
        .argmax()
        for bit_weights in ([0.5, 0.5], [0.9, 0.1])
    ]
    assert predictions == [1, 0]


def test_identifies_unseen_documents_using_full_text(spark, model):
    texts = [generate_text(-1, 12, lang) for lang in SYLLABLES]
    texts += [
        generate_text(-2, 30, "bb").upper(),
        generate_text(-3, 2000, "aa") + " " + generate_text(-4, 60_000, "cc"),
        None,
        "",
        "12 + 3",
    ]
    result_df = model.identify(with_conflicting_columns(make_text_df(spark, texts)))
    assert model.languages == ["aa", "bb", "cc"]
    assert collect_in_id_order(result_df, "lang_pred") == [
        "aa",
        "bb",
        "cc",
        "bb",
        "cc",
        "und",
        "und",
        "und",
    ]
    assert collect_in_id_order(result_df, "ambiguous") == [False] * 5 + [True] * 3
    assert [round(score) for score in collect_in_id_order(result_df, "score")] == [
        1
    ] * 5 + [0] * 3


def test_prediction_is_independent_of_other_texts_in_batch(model):
    texts = [generate_text(i, 3, lang) for i, lang in enumerate(SYLLABLES)]
    assert model.predict(texts, 0.1)[1].tolist() == [
        model.predict([text], 0.1)[1][0] for text in texts
    ]


def test_rejects_unknown_script(spark, model):
    docs_df = with_conflicting_columns(
        make_text_df(
            spark, [generate_text(-1, 20), "совсем другой язык и письмо", None]
        )
    )
    identified_df = model.keep_identified(docs_df)
    assert identified_df.dtypes == docs_df.dtypes and [
        (row.doc_id, row.score) for row in identified_df.collect()
    ] == [(0, "own")]


def test_many_languages_use_random_codewords(spark):
    def generate_language_text(seed: int, lang_id: int) -> str:
        alphabet = random.Random(lang_id).sample("abcdefghijklmnopqrstuvwxyz", 9)
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(60))

    model = fit_language_model(
        make_df(
            spark,
            DOCUMENT_SCHEMA,
            [
                (i, generate_language_text(i, i % 12), f"l{i % 12}", None)
                for i in range(120)
            ],
        )
    )
    assert model.predict([generate_language_text(1000 + i, i) for i in range(12)], 0.1)[
        0
    ].tolist() == [f"l{i}" for i in range(12)]


@pytest.mark.parametrize(
    "rows, predicted", [([], "und"), ([(1, "some text", "aa", None)], "aa")]
)
def test_handles_zero_or_one_training_language(spark, rows, predicted):
    model = fit_language_model(make_df(spark, DOCUMENT_SCHEMA, rows))
    assert collect_in_id_order(
        model.identify(make_text_df(spark, ["words", None])), "lang_pred"
    ) == [predicted, "und"]
    assert model.identify(make_text_df(spark, [])).collect() == []


def test_job_is_accurate_on_held_out_documents(spark, small_dir):
    results = (
        queries.document_languages(spark, small_dir)
        .toPandas()
        .merge(read_pandas(small_dir, "documents"))
    )
    assert (results.lang_pred == results.lang)[results.held_out].mean() >= 0.98
    assert results.score.between(0, 1).all() and results.ambiguous.mean() < 0.01
