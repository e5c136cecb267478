"""Small synthetic corpora and helpers for the LLM tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "aa": ("th", "ing", "er", "wh", "ou", "ed", "ly", "an"),
    "bb": ("sch", "ung", "ei", "ü", "pf", "keit", "en", "an"),
    "cc": ("ción", "ñ", "os", "que", "rr", "ado", "ja", "an"),
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "_row",
    "key",
    "_key_0",
    "_salt",
    "kept",
    "keep_id",
    "fingerprint",
    "component_id",
    "score",
    "SIZE",
    "copies",
    "rate",
    "count",
    "word",
    "label",
    "text_key",
    "n_tokens",
    "secrets",
    "ambiguous",
    "odd.name",
)


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_text_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("own")))


def collect_in_id_order(df: DataFrame, col_name: str) -> list:
    return [
        row[col_name]
        for row in sorted(
            df.select("doc_id", col_name).collect(), key=lambda row: row.doc_id
        )
    ]
