import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tabwright.llm import queries
from tabwright.llm.factorization import FactorizationMachine, fit_factorization_machine
from tabwright.llm.samples import sample_labelled_texts
from tabwright.llm.toxicity import fit_toxicity_model
from tests.llm.support import (
    collect_in_id_order,
    generate_text,
    make_text_df,
    with_conflicting_columns,
)
from tests.support import read_pandas, make_df

LABEL_SCHEMA = "doc_id long, toxic int"

# Fictional placeholders for insults and group names.
INSULTS = ("zorp", "blivik", "gnaxx")
GROUPS = ("martians", "elves", "robots")


def test_log_odds_match_explicit_sum_of_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(size=6), rng.normal(size=(6, 3)))
    interaction_sum = sum(
        model.factors[a] @ model.factors[b] for a, b in combinations([0, 2, 5], 2)
    )
    actual = model.log_odds(np.array([1, 1, 1]), np.array([0, 2, 5]), 2)
    assert actual == pytest.approx(
        [0.3, 0.3 + model.weights[[0, 2, 5]].sum() + interaction_sum]
    )


@pytest.mark.parametrize("n_factors, is_learned", [(4, True), (0, False)])
def test_learning_xor_requires_latent_factors(n_factors, is_learned):
    features = np.random.default_rng(0).random((2000, 10)) < 0.5
    labels = features[:, 0] ^ features[:, 1]
    model = fit_factorization_machine(
        features[:1500], labels[:1500], np.ones(1500), n_factors, 500, 0
    )
    accuracy = (
        (model.log_odds(*np.nonzero(features[1500:]), 500) > 0) == labels[1500:]
    ).mean()
    assert accuracy > 0.99 if is_learned else accuracy < 0.8


@pytest.fixture(scope="module")
def pair_model(spark):
    rng = random.Random(0)
    counts = [(i % 4, i // 4 % 4) for i in range(1600)]
    texts = [
        " ".join(
            [
                *rng.sample(INSULTS, n_insults),
                generate_text(i, 40),
                *rng.sample(GROUPS, n_groups),
            ]
        )
        for i, (n_insults, n_groups) in enumerate(counts)
    ]
    labels = [(i, int(all(term_counts))) for i, term_counts in enumerate(counts)] + [
        (4, None),
        (None, 1),
        (9999, 1),
        (5, 1),
        (8, 7),
    ]
    return fit_toxicity_model(
        with_conflicting_columns(make_text_df(spark, texts)),
        make_df(spark, LABEL_SCHEMA, labels),
    )


def test_predicts_toxic_only_when_insult_and_group_cooccur(spark, pair_model):
    filler = generate_text(-1, 60_000)
    texts = [
        f"ZORP! {filler} Elves.",
        "gnaxx robots",
        f"zorp blivik gnaxx {filler}",
        "martians elves robots",
        None,
        "",
    ]
    scored_df = pair_model.score(with_conflicting_columns(make_text_df(spark, texts)))
    assert collect_in_id_order(scored_df, "predicted") == [1, 1, 0, 0, 0, 0]
    assert all(0 <= score <= 1 for score in collect_in_id_order(scored_df, "score"))
    assert pair_model.score(make_text_df(spark, [])).collect() == []


def test_learns_interaction_of_individually_uninformative_terms(spark):
    # Each of the two words is exactly as common in toxic texts as in clean ones.
    flags = [(i % 2, i // 2 % 2) for i in range(1800)]
    docs = make_text_df(
        spark,
        [
            f"{INSULTS[0] * a} {generate_text(i, 40)} {GROUPS[1] * b}"
            for i, (a, b) in enumerate(flags)
        ],
    )
    labels = [a ^ b for a, b in flags]
    model = fit_toxicity_model(
        docs, make_df(spark, LABEL_SCHEMA, enumerate(labels[:1600]))
    )
    assert collect_in_id_order(model.score(docs), "predicted")[1600:] == labels[1600:]


def test_learns_low_resource_language_insult_from_three_examples(spark):
    texts = [f"{generate_text(i, 10)} {INSULTS[0] * (i % 4 == 0)}" for i in range(400)]
    texts += [f"{generate_text(i, 10, 'bb')} {INSULTS[1] * (i < 3)}" for i in range(30)]
    labels = [(i, int(text.endswith(INSULTS))) for i, text in enumerate(texts)]
    model = fit_toxicity_model(
        make_text_df(spark, texts), make_df(spark, LABEL_SCHEMA, labels)
    )
    unseen_text = generate_text(-1, 10, "bb")
    assert collect_in_id_order(
        model.score(make_text_df(spark, [f"{unseen_text} {INSULTS[1]}", unseen_text])),
        "predicted",
    ) == [1, 0]


@pytest.mark.parametrize(
    "labels, predicted", [([], 0), ([(0, 0), (1, 0)], 0), ([(0, 1), (1, 1)], 1)]
)
def test_empty_or_single_class_labels_yield_constant_score(spark, labels, predicted):
    docs = make_text_df(spark, ["a b", None, "a b"])
    scored_rows = (
        fit_toxicity_model(docs, make_df(spark, LABEL_SCHEMA, labels))
        .score(docs)
        .collect()
    )
    assert len({row.score for row in scored_rows}) == 1 and {
        row.predicted for row in scored_rows
    } == {predicted}


def test_sampling_respects_size_limits_and_keeps_minority_class(spark):
    texts = make_text_df(spark, [f"text {i:05d}" for i in range(3000)])
    labels = texts.select("doc_id", (col("doc_id") < 5).alias("label"))
    class_counts = dict(
        sample_labelled_texts(texts, labels, 100).groupBy("label").count().collect()
    )
    assert class_counts == {True: 5, False: pytest.approx(50, abs=20)}
    assert (
        sample_labelled_texts(
            texts, texts.selectExpr("doc_id", "doc_id as label"), 100
        ).count()
        <= 100
    )
    assert dict(
        sample_labelled_texts(texts, labels, 100, 400)
        .groupBy("label")
        .count()
        .collect()
    ) == {True: 5, False: 21}


def test_job_detects_held_out_toxic_documents(spark):
    # Use sf0.1 because the smaller datasets have only two or three toxic examples for some languages.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = queries.toxicity_scores(spark, data_dir).toPandas()
    held_out = scored[scored.held_out].merge(read_pandas(data_dir, "labels"))
    assert len(scored) == len(read_pandas(data_dir, "documents"))
    assert held_out[held_out.toxic == 1].predicted.mean() >= 0.85
    assert held_out[held_out.toxic == 0].predicted.mean() <= 0.01
