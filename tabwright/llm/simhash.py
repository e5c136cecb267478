"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct
from xxhash import xxh64_intdigest

from tabwright.functions.columns import column
from tabwright.llm.batches import apply_text_udf
from tabwright.llm.columns import filter_documents, text_or_empty
from tabwright.llm.components import connected_components
from tabwright.llm.hamming import build_hamming_edges
from tabwright.operators.lookup import Lookup
from tabwright.sources.storage import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a long, setting each bit that is set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and ASCII letters are lowercased. Every occurrence of a shingle counts.
    A text with fewer than ``shingle_words`` words forms one shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: list[str]) -> list[np.ndarray]:
        return [
            np.frombuffer(
                b"".join(_compute_fingerprint(text, shingle_words) for text in texts),
                "<i8",
            )
        ]

    return apply_text_udf(text, "fingerprint long", compute_fingerprints)["fingerprint"]


def find_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return every row with its text column replaced by ``fingerprint``, ``component_id`` and ``kept``.

    Fingerprints within a Hamming distance of ``max_distance`` are connected. ``component_id`` is the smallest id
    in the connected component, and the row with that id is marked ``kept``. Null and empty texts have fingerprint 0
    and are matched like any other. Duplicate rows get the same result. A null id is kept only if its component has
    no other id. Existing columns with the output names are overwritten, and empty input returns no rows.
    """
    fingerprint = simhash(text_or_empty(text_col), shingle_words)
    passthrough_cols = docs.drop(
        text_col, "fingerprint", "component_id", "kept"
    ).columns
    fingerprinted = materialize(
        docs.select(
            struct(*map(column, passthrough_cols)).alias("row"),
            fingerprint.alias("fingerprint"),
        )
    )
    doc_id = col("row")[id_col]

    # Deduplicate first, so even a heavily skewed fingerprint (say, a third of the corpus) is searched only once.
    distinct_fingerprints = fingerprinted.groupBy("fingerprint").agg(
        F.min(doc_id).alias("first_id"), count("*").alias("n_docs")
    )
    distinct_fingerprints, metrics = materialize_with_metrics(
        distinct_fingerprints, n_rows="count(*)"
    )
    components = connected_components(
        build_hamming_edges(distinct_fingerprints, metrics["n_rows"], max_distance)
    )

    component_id = coalesce("component_id", doc_id)
    return (
        _build_component_id_lookup(distinct_fingerprints, components)
        .attach(fingerprinted, "left")
        .select(
            "row.*",
            "fingerprint",
            component_id.alias("component_id"),
            component_id.eqNullSafe(doc_id).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one unchanged row per ``find_near_copies`` component: the one with the smallest id."""
    flag_duplicates = partial(
        find_near_copies, shingle_words=shingle_words, max_distance=max_distance
    )
    return filter_documents(docs, flag_duplicates, id_col, text_col)


def _compute_fingerprint(text: str, shingle_words: int) -> bytes:
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _build_component_id_lookup(
    distinct_fingerprints: DataFrame, components: DataFrame
) -> Lookup:
    """Map each connected or shared fingerprint to its ``component_id``. Singleton documents are omitted."""
    members = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.where("component is not null or n_docs > 1")
    members = materialize(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id"), count("*").alias("size")
    )
    members_with_ids = Lookup.of(component_ids, ["component"], weight="size").attach(
        members
    )
    return Lookup.of(
        members_with_ids.select("fingerprint", "component_id", "n_docs"),
        ["fingerprint"],
        weight="n_docs",
    )
