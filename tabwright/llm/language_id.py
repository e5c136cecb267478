"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword of +1 and -1 values. Each bit is predicted by a logistic classifier over hashed
character n-grams. Loss-weighted decoding (Escalera, Pujol and Radeva, 2008) then picks the nearest codeword,
weighting each bit by its per-language training accuracy. Several bits can be wrong without changing the prediction.
"""

import math
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tabwright.functions.columns import column
from tabwright.llm.batches import apply_text_udf, broadcast_lazy, to_word_code_points
from tabwright.llm.columns import text_or_empty, with_struct_fields
from tabwright.llm.factorization import sigmoid
from tabwright.llm.samples import sample_labelled_texts
from tabwright.operators.sampling import SEED

UNDETERMINED = "und"

MAX_NGRAM = 4
BUCKET_BITS = 17
SNIPPET_CHARS = 32
BLOCK_CHARS = 1 << 15
BATCH_SNIPPETS = 256
EPOCHS = 2
MIN_STEPS = 60
LEARNING_RATE = 0.15
MAX_EXHAUSTIVE_LANGUAGES = 6


@dataclass(frozen=True)
class LanguageModel:
    """ECOC classifier. ``codewords`` and ``trust`` have shape (languages, bits); ``weights`` (n-gram buckets, bits)."""

    languages: list[str]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def identify(
        self, docs: DataFrame, min_lead: float = 0.1, text_col: str = "text"
    ) -> DataFrame:
        """Add ``lang_pred`` (predicted from the full text), its ``score`` from 0 to 1, and an ``ambiguous`` flag.

        A text is ambiguous if the top two scores differ by less than ``min_lead``; ties are broken by code point
        order. Null texts and texts without letters are labelled 'und' with score 0 and flagged as ambiguous, as
        are all texts if the model has no languages. Duplicate rows get identical results. Existing columns with
        the output names are overwritten, and empty input returns no rows.
        """
        get_model = broadcast_lazy(docs.sparkSession, LanguageModel, **vars(self))
        schema = "lang_pred string, score double, ambiguous boolean"
        prediction = apply_text_udf(
            text_or_empty(text_col),
            schema,
            lambda texts: get_model().predict(texts, min_lead),
        )
        return with_struct_fields(docs, prediction, ["lang_pred", "score", "ambiguous"])

    def keep_identified(
        self, docs: DataFrame, min_lead: float = 0.1, text_col: str = "text"
    ) -> DataFrame:
        """Filter out the rows that ``identify`` flags as ambiguous and return the rest unchanged."""
        packed_df = docs.select(
            struct("*").alias("row"), column(text_col).alias("text")
        )
        return self.identify(packed_df, min_lead).where("not ambiguous").select("row.*")

    def predict(
        self, texts: list[str], min_lead: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        score_gaps = -np.ones(len(texts))
        valid_indices = [
            i for i, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if valid_indices and self.languages:
            probs = self.decode(self._margins([texts[i] for i in valid_indices]))
            sorted_probs = np.sort(np.pad(probs, ((0, 0), (1, 0))), axis=1)
            languages[valid_indices] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[valid_indices], score_gaps[valid_indices] = (
                sorted_probs[:, -1],
                sorted_probs[:, -1] - sorted_probs[:, -2],
            )
        return languages, scores, score_gaps < min_lead

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to language probabilities using a softmax over each codeword's negative weighted loss."""
        positive_weights = self.trust * (self.codewords > 0)
        negative_weights = self.trust * (self.codewords < 0)
        losses = np.einsum("tb,lb->tl", np.logaddexp(0, -margins), positive_weights)
        losses += np.einsum("tb,lb->tl", np.logaddexp(0, margins), negative_weights)
        # Two codewords differ in about half their bits, so doubling the difference in mean loss gives log-odds.
        likelihoods = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def _margins(self, texts: list[str]) -> np.ndarray:
        """Return per-bit log-odds averaged over each text's snippets, so that mixed-language text stays ambiguous."""
        code_points, starts = to_word_code_points(texts, "LM")
        buckets = _hash_ngrams(code_points)
        totals = np.zeros((len(texts), self.weights.shape[1]))
        for total, start, end in zip(totals, starts, [*starts[1:], len(code_points)]):
            for block_start in range(start, end, BLOCK_CHARS):
                block = buckets[
                    :, block_start : min(block_start + BLOCK_CHARS, end)
                ].ravel()
                total += np.ones(len(block), np.float32) @ self.weights.take(
                    block, axis=0
                )
        n_chars = np.add.reduceat(buckets[-1] != 0, starts, dtype=np.int64)
        return totals / np.maximum(n_chars / SNIPPET_CHARS, 1)[:, None]


def fit_language_model(
    docs: DataFrame,
    lang_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_training_docs: int = 4000,
    max_training_chars: int = 3_000_000,
    seed: int = SEED,
) -> LanguageModel:
    """Train a language classifier on a sample, splitting the document and character limits evenly across languages.

    Rows with a null id, a null language or no letters are ignored. Duplicate texts count once.
    """
    texts_df = docs.select(
        column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    labels_df = docs.select(
        column(id_col).alias("doc_id"), column(lang_col).cast("string").alias("label")
    )
    sample_df = sample_labelled_texts(
        texts_df, labels_df, max_training_docs, max_training_chars
    )
    rows = sorted(
        row
        for row in sample_df.select("label", "text").collect()
        if any(map(str.isalpha, row.text))
    )
    snippets = {
        label: _build_snippets([row.text for row in group])
        for label, group in groupby(rows, lambda row: row.label)
    }

    rng = np.random.default_rng(seed)
    codewords = design_codewords(len(snippets), rng)
    weights = _fit_bit_classifiers(list(snippets.values()), codewords, rng)
    decoding_weights = np.ones(codewords.shape)
    for row, codeword, lang_snippets in zip(
        decoding_weights, codewords, snippets.values()
    ):
        margins = weights[rng.choice(lang_snippets, 1024)].sum(axis=1)
        accuracy = (margins * codeword > 0).mean(axis=0) + 1e-3
        row[:] = accuracy / accuracy.sum()
    return LanguageModel(list(snippets), codewords, decoding_weights, weights)


def design_codewords(n_languages: int, rng: np.random.Generator) -> np.ndarray:
    """Return an exhaustive code for a few languages, or else the best separated of many random balanced codes."""
    if n_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 1 << max(n_languages - 1, 1))
        return 2.0 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    balanced_code = np.tile(
        np.arange(n_languages)[:, None] % 2 * 2.0 - 1,
        math.ceil(10 * math.log2(n_languages)),
    )
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max()
    )


def _hash_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Return the hash bucket of the n-gram ending at each position, for each n. N-grams stop at word boundaries.

    Positions between words map to bucket 0, whose weight is always zero.
    """
    buckets = np.empty((MAX_NGRAM, len(code_points)), np.int32)
    multipliers = np.where(code_points[:-1] != 0, np.uint32(0x01000193), np.uint32(0))
    hashes = code_points.copy()
    for context_length, row in enumerate(buckets):
        if context_length:
            hashes[1:] = hashes[:-1] * multipliers + code_points[1:]
        row[:] = hashes * np.uint32(0x9E3779B1 + 0x1234566 * context_length) >> (
            32 - BUCKET_BITS
        )
    return buckets


def _build_snippets(texts: list[str]) -> np.ndarray:
    """Hash the full texts into n-gram buckets and split them into rows of ``SNIPPET_CHARS`` positions."""
    buckets = _hash_ngrams(to_word_code_points(texts, "LM")[0]).T
    buckets = buckets[buckets[:, -1] != 0]
    return np.pad(buckets, ((0, -len(buckets) % SNIPPET_CHARS), (0, 0))).reshape(
        -1, SNIPPET_CHARS * MAX_NGRAM
    )


def _fit_bit_classifiers(
    snippets: list[np.ndarray], codewords: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Fit the logistic classifiers for all bits at once with AdaGrad, on mini-batches balanced across languages."""
    weights = np.zeros((1 << BUCKET_BITS, codewords.shape[1]), np.float32)
    if len(snippets) < 2:
        return weights
    squared_gradient_sum = np.ones_like(weights)
    n_per_language = math.ceil(BATCH_SNIPPETS / len(snippets))
    targets = (codewords > 0).repeat(n_per_language, axis=0)
    for _ in range(max(MIN_STEPS, EPOCHS * sum(map(len, snippets)) // len(targets))):
        batch = np.concatenate(
            [rng.choice(lang_snippets, n_per_language) for lang_snippets in snippets]
        )
        errors = sigmoid(weights.take(batch.T, axis=0).sum(axis=0)) - targets
        active_buckets, inverse = np.unique(batch.ravel(), return_inverse=True)
        gradient = np.column_stack(
            [
                np.bincount(inverse, bit_errors.repeat(batch.shape[1]))
                for bit_errors in errors.T
            ]
        )
        squared_gradient_sum[active_buckets] += gradient**2
        weights[active_buckets] -= (
            LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum[active_buckets])
        )
        weights[0] = 0
    return weights
