"""Toxicity scoring with a factorization machine over hashed terms.

In addition to a weight per term, the model learns an interaction for every pair of terms in a document. It can
therefore flag an insult combined with a mention of a group without flagging either on its own.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tabwright.functions.columns import column
from tabwright.llm.batches import (
    GOLDEN_RATIO_64,
    to_list_array,
    apply_text_udf,
    broadcast_lazy,
    to_word_code_points,
)
from tabwright.llm.columns import text_or_empty
from tabwright.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
    sigmoid,
)
from tabwright.llm.samples import sample_labelled_texts
from tabwright.operators.sampling import SEED
from tabwright.sources.storage import materialize_with_metrics

STEM_LENGTHS = range(4, 9)
HASH_BITS = 20
UNTRAINED_LOG_ODDS = -2.2


class TermTable:
    """Lookup table from hash bucket to term index, used to find a model's terms in texts."""

    def __init__(self, terms: np.ndarray):
        self.places = np.full(1 << HASH_BITS, -1, np.int32)
        self.places[terms] = np.arange(len(terms))

    def entries(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, term index) pairs for the known terms in the texts."""
        row_indices, buckets = _hash_terms(texts)
        term_indices = self.places[buckets]
        return _deduplicate_terms(
            row_indices[term_indices >= 0], term_indices[term_indices >= 0]
        )


@dataclass(frozen=True)
class ToxicityModel:
    terms: np.ndarray
    machine: FactorizationMachine

    def score(
        self, docs: DataFrame, threshold: float = 0.3, text_col: str = "text"
    ) -> DataFrame:
        """Add ``score``, the probability that the full text is toxic, and ``predicted``, 1 if ``score >= threshold``.

        Null and empty texts score the same as a text with no known terms. Rows are scored independently, so
        duplicates get the same score. Existing columns with the output names are overwritten, and empty input
        returns no rows.
        """
        get_term_table = broadcast_lazy(docs.sparkSession, TermTable, terms=self.terms)
        model = self.machine

        def score_batch(texts: list[str]) -> list[np.ndarray]:
            return [
                sigmoid(model.log_odds(*get_term_table().entries(texts), len(texts)))
            ]

        score = apply_text_udf(text_or_empty(text_col), "score double", score_batch)[
            "score"
        ]
        return docs.withColumns(
            {"score": score, "predicted": (score >= threshold).cast("int")}
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_training_docs: int = 24_000,
    n_factors: int = 8,
    steps: int = 1000,
    seed: int = SEED,
) -> ToxicityModel:
    """Train on at most ``max_training_docs`` documents labeled 0 or 1, with half of the limit for each class.

    Terms are a text's lowercased words and their stems, hashed into a fixed number of buckets. The model trains on
    all terms, and lasso regularization selects those with a linear or pairwise effect. Other labels, including null,
    are ignored, and duplicate texts count once. With no labeled data, every text gets the same low score.
    """
    texts = docs.select(
        column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    labels = labels.select(
        column(id_col).alias("doc_id"), column(label_col).try_cast("int").alias("label")
    )
    sample, sample_counts = materialize_with_metrics(
        sample_labelled_texts(
            texts, labels.where("label in (0, 1)"), max_training_docs
        ),
        clean="count_if(label = 0)",
        toxic="count_if(label = 1)",
    )
    if not sample_counts["clean"] + sample_counts["toxic"]:
        untrained_model = FactorizationMachine(
            UNTRAINED_LOG_ODDS, np.zeros(0), np.zeros((0, n_factors))
        )
        return ToxicityModel(np.zeros(0, np.int32), untrained_model)

    terms, features, is_toxic, class_sizes = _to_sparse_training_data(sample)
    # Weight rows by their class's inverse sampling rate, so scores are calibrated to the corpus, not the sample.
    row_weights = class_sizes / np.where(
        is_toxic, sample_counts["toxic"], sample_counts["clean"]
    )
    model = fit_factorization_machine(
        features, is_toxic, row_weights, n_factors, steps, seed
    )
    # Prune terms whose weight and factors are exactly zero, since they do not affect any score.
    is_active = model.has_effect
    return ToxicityModel(
        terms[is_active],
        FactorizationMachine(
            model.bias, model.weights[is_active], model.factors[is_active]
        ),
    )


def _to_sparse_training_data(
    sample: DataFrame,
) -> tuple[np.ndarray, SparseRows, np.ndarray, np.ndarray]:
    """Return the observed hash buckets, a binary document-term matrix, and each row's toxic flag and class size."""

    def extract_distinct_terms(texts: list[str]) -> list:
        row_indices, buckets = _deduplicate_terms(*_hash_terms(texts))
        return [
            to_list_array(
                buckets.astype(np.int32), np.bincount(row_indices, minlength=len(texts))
            )
        ]

    terms = apply_text_udf(col("text"), "terms array<int>", extract_distinct_terms)[
        "terms"
    ].alias("terms")
    table = sample.select(
        "label", "class_size", xxhash64("text").alias("draw"), terms
    ).toArrow()
    table = table.sort_by([("label", "ascending"), ("draw", "ascending")])
    term_lists = table["terms"].combine_chunks()
    encoded_terms = term_lists.flatten().dictionary_encode()
    row_indices = np.arange(len(table), dtype=np.int32).repeat(
        term_lists.value_lengths().to_numpy()
    )
    features = SparseRows(
        row_indices,
        encoded_terms.indices.to_numpy(),
        (len(table), len(encoded_terms.dictionary)),
    )
    return (
        encoded_terms.dictionary.to_numpy(),
        features,
        table["label"].to_numpy() == 1,
        table["class_size"].to_numpy(),
    )


def _deduplicate_terms(
    row_indices: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed_keys = np.sort(row_indices << HASH_BITS | terms)
    return np.divmod(packed_keys[np.diff(packed_keys, prepend=-1) != 0], 1 << HASH_BITS)


def _hash_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each word and each of its stems (fixed-length prefixes)."""
    code_points, text_starts = to_word_code_points(texts, "LMN")
    starts, ends = (
        np.flatnonzero(np.diff(code_points != 0, prepend=False)).reshape(-1, 2).T
    )
    lengths = ends - starts
    offsets = np.cumulative_sum(lengths, include_initial=True)[:-1]
    # A term's hash is the sum of its (position, character) hashes, so it is a difference of two prefix sums.
    positions = (np.arange(lengths.sum()) - offsets.repeat(lengths)).view(np.uint64)
    prefix_sums = np.cumulative_sum(
        _mix_hash(positions << 21 | code_points[code_points != 0]), include_initial=True
    )
    text_indices = np.searchsorted(text_starts, starts, side="right") - 1
    row_indices = [text_indices]
    hashes = [prefix_sums[offsets + lengths] - prefix_sums[offsets]]
    for stem_length in STEM_LENGTHS:
        is_longer = lengths > stem_length
        row_indices.append(text_indices[is_longer])
        hashes.append(
            prefix_sums[offsets[is_longer] + stem_length]
            - prefix_sums[offsets[is_longer]]
        )
    return np.concatenate(row_indices), (
        np.concatenate(hashes) >> (64 - HASH_BITS)
    ).view(np.int64)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = values * GOLDEN_RATIO_64
        values ^= values >> 29
    return values
