"""Build a deduplicated, mixed and tokenized training corpus from raw documents.

Each stage takes (spark, docs, sf_dir), processes the full output of the previous stage, and reads nothing else from
``sf_dir``. All stages except the last preserve the input schema. Every stage accepts nulls, duplicate rows, extra
columns and empty input; see the underlying operators for how these are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabwright.llm.exact_dedup import drop_exact_duplicates
from tabwright.llm.language_id import fit_language_model
from tabwright.llm.mixing import mix_sources
from tabwright.llm.queries import DEFAULT_MIX, encode_with_digests
from tabwright.llm.samples import is_held_out
from tabwright.llm.simhash import drop_near_duplicates
from tabwright.sources.storage import resolve_output_dir, write_table
from tabwright.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no identifiable language.

    If the model learns no languages, only documents with no letters are dropped.
    """
    model = fit_language_model(docs.where(~is_held_out(col("doc_id"))))
    return (
        model.keep_identified(docs)
        if model.languages
        else docs.where(col("text").rlike(r"\p{L}"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents at their source's sampling rate. Repeated documents keep their ``doc_id``."""
    return mix_sources(docs, **DEFAULT_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids for each input row, with digests of the ids and of the decoded text."""
    encoded = encode_with_digests(docs)
    return encoded.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "lang",
        "source",
        "token_ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_targets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet under the stage name and read back by the next stage.
    """
    corpus_dir = resolve_output_dir(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), corpus_dir, name)
    return docs
