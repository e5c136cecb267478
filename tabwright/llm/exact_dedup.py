"""Exact deduplication by progressive key refinement: length, then a prefix hash, then a hash of the full text.

Each stage only hashes rows whose previous key may be duplicated. The duplicated keys are broadcast back to the scan
as a fixed-size bitmap, so text is never shuffled. A false positive costs one extra hash and does not affect results.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tabwright.functions.columns import column
from tabwright.llm.columns import filter_documents, lower_ascii, text_or_empty
from tabwright.operators.lookup import Lookup
from tabwright.sources.storage import materialize


def find_exact_copies(
    docs: DataFrame,
    ignore_case: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
    length_col: str | None = None,
    prefix_chars: int = 64,
    bitmap_bits: int = 1 << 26,
) -> DataFrame:
    """Return every row with its text column replaced by ``keep_id``, ``group_size`` and ``kept``.

    Texts are duplicates if they are identical, after lowercasing A-Z when ``ignore_case`` is set. The largest id in
    each group is kept. Null text is treated as empty. Repeated rows each count towards ``group_size`` and get the
    same result. A null id is kept only if its group has no non-null id. Existing columns with the output names are
    replaced, and empty input returns no rows.

    ``length_col`` can name a precomputed length column, which must be equal for duplicate texts. The first stage
    then avoids reading the text.
    """
    text = text_or_empty(text_col)
    normalize = lower_ascii if ignore_case else lambda value: value
    passthrough_cols = docs.drop(text_col, "keep_id", "group_size", "kept").columns
    length = column(length_col) if length_col else octet_length(text)
    keyed = docs.select(
        struct(*map(column, passthrough_cols)).alias("row"),
        text.alias("text"),
        xxhash64(length).alias("key"),
    )

    keyed = _refine_dedup_key(
        keyed,
        xxhash64("key", normalize(substring("text", 1, prefix_chars))),
        bitmap_bits,
    )
    keyed = _refine_dedup_key(
        keyed, unhex(sha2(normalize(col("text")), 256)), bitmap_bits
    )
    keyed = materialize(keyed.drop("text"))

    doc_id = col("row")[id_col]
    candidates = keyed.where("key is not null")
    groups = candidates.groupBy("key").agg(
        F.max(doc_id).alias("keep_id"), count("*").alias("group_size")
    )
    joined = Lookup.of(
        groups.where("group_size > 1"), ["key"], weight="group_size"
    ).attach(candidates, "left")
    keep_id = coalesce("keep_id", doc_id)
    return joined.unionByName(
        keyed.where("key is null"), allowMissingColumns=True
    ).select(
        "row.*",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(doc_id).alias("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    ignore_case: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one unmodified row per ``find_exact_copies`` group, keeping the largest id."""
    return filter_documents(
        docs, partial(find_exact_copies, ignore_case=ignore_case), id_col, text_col
    )


def _refine_dedup_key(
    df: DataFrame, refined_key: Column, bitmap_bits: int
) -> DataFrame:
    """Set ``key`` to ``refined_key`` for possible duplicates, and to null for rows known to be unique."""
    bit_index = f"pmod(key, {bitmap_bits}L)"
    word_index = expr(f"{bit_index} div 64")
    bit_mask = expr(f"shiftleft(1L, int({bit_index} % 64))")
    duplicate_keys = df.groupBy("key").count().where("count > 1")
    # The bitmap has at most bitmap_bits / 64 rows, regardless of corpus size.
    bitmap = materialize(
        duplicate_keys.groupBy(word_index.alias("word_no")).agg(
            bit_or(bit_mask).alias("word")
        )
    )
    joined = df.join(broadcast(bitmap), word_index == col("word_no"), "left")
    return joined.select(
        "row",
        "text",
        when(col("word").bitwiseAND(bit_mask) != 0, refined_key).alias("key"),
    )
