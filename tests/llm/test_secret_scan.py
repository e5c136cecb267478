"""Tests for secret scanning. All credentials in this file are fake."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import col
from tabwright.llm.markov import generate_default_samples, fit_randomness_model
from tests.llm.support import collect_in_id_order, generate_text, make_text_df
from tests.support import make_df

REFERENCE_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)
TEXT_FRAGMENTS = (
    "token",
    "API_KEY",
    "apikey",
    "Secret",
    "ſecret",
    "passwd",
    "=",
    " = ",
    ":",
    '"',
    "'",
    " ",
    "\n",
    "😀",
    "é",
    "AKIA",
    "MADEUP0123",
    "0123abcd",
    "deadbeef",
    "short",
    "/+.",
    "token=",
    "password: ",
)


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_chars in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_chars
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_randomness_model(
        generate_default_samples(
            make_text_df(spark, [None, *(generate_text(i, 300) for i in range(30))])
        )
    )


def test_randomness_model_learns_from_labelled_samples(spark):
    samples = [
        ("abab" * 20, True),
        ("aabb" * 20, False),
        (None, True),
        ("zz", None),
        ("", False),
    ]
    model = fit_randomness_model(
        make_df(spark, "sample string, is_random boolean", samples)
    )
    ratio = model.log_likelihood_ratio(col("text"))
    scored_df = make_text_df(spark, ["ababab", "aabbaa", "", None]).withColumn(
        "ratio", ratio
    )
    alternating, doubled, empty, missing = collect_in_id_order(scored_df, "ratio")
    assert alternating > 0 > doubled and (empty, missing) == (0, None)
