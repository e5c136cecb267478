"""Predefined corpus queries over the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lower, lpad, sha2

from tabwright.llm.bpe import encode_documents
from tabwright.llm.columns import lower_ascii, text_or_empty, word_count
from tabwright.llm.exact_dedup import find_exact_copies
from tabwright.llm.language_id import fit_language_model
from tabwright.llm.main_text import extract_main_text
from tabwright.llm.markov import generate_default_samples, fit_randomness_model
from tabwright.llm.mixing import plan_mix, round_robin_weights
from tabwright.llm.samples import is_held_out
from tabwright.llm.simhash import find_near_copies
from tabwright.llm.top_k import to_fixed_point, search_top_k
from tabwright.llm.toxicity import fit_toxicity_model
from tabwright.llm.vocabulary import resolve_tokenizer_path
from tabwright.sources.storage import materialize
from tabwright.sources.tables import read_table

DEFAULT_MIX = {
    "weights": round_robin_weights((5, 2, 1)),
    "volume": 1.5,
    "max_rate": 2.0,
}
DEFAULT_TOKENIZER = "word_bpe_49k.json"


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product of each embedding whose id is divisible by 20.

    Vectors are quantized to fixed point with a scale of 64, and self-matches are excluded.
    """
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", to_fixed_point(col("embedding"), scale=64).alias("vector")
    )
    return search_top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def near_copy_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of 3.
    """
    components = find_near_copies(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return components.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words ``taken`` from each document for a mix of 150% of the corpus size.

    No source is upsampled by more than 2x.
    """
    size = word_count(text_or_empty("text")).alias("size")
    doc_sizes = materialize(
        read_table(spark, sf_dir, "documents").select("doc_id", "source", size)
    )
    plan = plan_mix(doc_sizes, **DEFAULT_MIX)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "source",
        "copies",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labeled documents that are not ``held_out``."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = is_held_out(col("doc_id"))
    model = fit_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").where(~held_out)
    )
    return model.score(docs, threshold=0.3).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return encode_with_digests(docs, tokenizer_dir).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode with the default tokenizer, adding digests so runs can be compared without the content."""
    encoded = encode_documents(
        docs,
        resolve_tokenizer_path(DEFAULT_TOKENIZER, tokenizer_dir),
        with_decoded=True,
    )
    joined_ids = concat_ws(" ", col("token_ids").cast("array<string>"))
    return encoded.withColumns(
        {"ids_sha256": sha2(joined_ids, 256), "decoded_sha256": sha2("decoded", 256)}
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and return each document's largest group id and text digest."""
    digest = sha2(lower_ascii(text_or_empty("text")), 256).alias("text_sha256")
    duplicate_groups = find_exact_copies(
        read_table(spark, sf_dir, "documents").select("doc_id", "text", digest)
    )
    return duplicate_groups.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not ``held_out``."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = is_held_out(col("doc_id"))
    predictions = fit_language_model(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )
