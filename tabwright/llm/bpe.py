"""BPE encoding with a cache of the chunks that repeat across documents, and BPE decoding.

The first scan counts the hashes of all content-defined chunks. Repeated chunks are fetched, encoded once and
broadcast. The second scan reads their ids from that cache, encodes the remaining chunks, and re-encodes the text
around chunk boundaries. Only hashes are shuffled; documents and their token ids stay in their input partitions.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    min_by,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tabwright.functions.columns import column
from tabwright.llm.batches import (
    apply_text_udf,
    broadcast_lazy,
    iter_text_slices,
    limit_arrow_batch_size,
)
from tabwright.llm.chunks import ChunkEncoder, find_chunk_boundaries, pack_token_ids
from tabwright.llm.columns import text_or_empty, with_struct_fields
from tabwright.llm.vocabulary import (
    ENCODING_SLICE_BYTES,
    Vocabulary,
    read_tokenizer_definition,
)

CHUNK_CHARS = 512
MAX_SHARED_CHARS = 16_000_000

# Must match the seed of Spark's xxhash64, because hashes computed in Python are used to join back to the texts.
_SPARK_HASH_SEED = 42


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str,
    text_col: str = "text",
    with_decoded: bool = False,
    chunk_chars: int = CHUNK_CHARS,
    max_shared_chars: int = MAX_SHARED_CHARS,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. The ids equal those from encoding the whole text without special tokens.

    ``with_decoded`` also adds ``decoded``, the text that the ids decode to. Null text is treated as empty and has no
    ids. Every row is encoded, including duplicates. Existing columns with the output names are replaced, and empty
    input returns no rows.

    ``max_shared_chars`` limits the size of the broadcast chunk cache. The most frequent chunks are cached first; the
    rest are encoded where they occur, with the same result.
    """
    definition = read_tokenizer_definition(tokenizer_file)
    texts = docs.select(text_or_empty(text_col).alias("text"))
    chunk_cache = build_chunk_cache(texts, definition, chunk_chars, max_shared_chars)
    encoder = broadcast_lazy(
        docs.sparkSession,
        ChunkEncoder,
        definition=definition,
        mean_chars=chunk_chars,
        shared=chunk_cache,
    )

    def encode(texts: list[str]) -> list:
        ids = encoder().encode(texts)
        lengths = ids.value_lengths().to_numpy()
        return (
            [ids, lengths, encoder().vocabulary.decode(ids)]
            if with_decoded
            else [ids, lengths]
        )

    fields = {"token_ids": "array<int>", "n_tokens": "long"} | (
        {"decoded": "string"} if with_decoded else {}
    )
    encoded = apply_text_udf(
        text_or_empty(text_col),
        ", ".join(map(" ".join, fields.items())),
        encode,
        ENCODING_SLICE_BYTES,
    )
    return with_struct_fields(docs, encoded, list(fields))


def decode_documents(
    docs: DataFrame, tokenizer_file: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, including special tokens. Null and unknown ids are skipped; a null list decodes to empty text."""
    definition = read_tokenizer_definition(tokenizer_file)
    vocab_size = Vocabulary(definition).tokenizer.get_vocab_size()
    vocabulary = broadcast_lazy(docs.sparkSession, Vocabulary, definition=definition)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary().decode(ids)

    valid_ids = F.filter(
        column(ids_col), lambda token_id: token_id.between(0, vocab_size - 1)
    )
    return docs.withColumn(
        "decoded", decode(coalesce(valid_ids, array()).cast("array<int>"))
    )


def build_chunk_cache(
    texts: DataFrame, definition: str, chunk_chars: int, max_chars: int
) -> dict[str, bytes]:
    """Map the most frequent repeated chunks of ``text`` to their packed ids, up to ``max_chars`` characters in total."""

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                rows = np.array(
                    [
                        row
                        for text in text_slice
                        for row in _iter_chunk_occurrences(text, chunk_chars)
                    ],
                    np.uint64,
                )
                yield pa.record_batch(
                    list(rows.view(np.int64).T),
                    names=["chunk_key", "text_key", "start", "length"],
                )

    limit_arrow_batch_size(texts.sparkSession)
    occurrences = texts.mapInArrow(
        extract_occurrences, "chunk_key long, text_key long, start long, length long"
    )
    chunk_counts = occurrences.groupBy("chunk_key", "length").agg(
        count("*").alias("n_uses"),
        F.min("text_key").alias("text_key"),
        min_by("start", "text_key").alias("start"),
    )
    sort_keys = [desc("n_uses"), "chunk_key"]
    repeated = (
        chunk_counts.where("n_uses > 1 and length > 0")
        .orderBy(*sort_keys)
        .limit(2 * max_chars // chunk_chars)
    )
    top_chunks = repeated.withColumn(
        "chars", F.sum("length").over(Window.orderBy(*sort_keys))
    ).where(f"chars <= {max_chars}")

    source_texts = texts.join(
        broadcast(top_chunks), xxhash64("text") == col("text_key")
    )
    chunks = source_texts.selectExpr(
        "substring(text, int(start) + 1, int(length)) as chunk"
    ).distinct()
    vocabulary = broadcast_lazy(texts.sparkSession, Vocabulary, definition=definition)
    encoded = apply_text_udf(
        col("chunk"),
        "ids binary",
        lambda batch: [pack_token_ids(vocabulary().encode(batch))],
        ENCODING_SLICE_BYTES,
    )
    return {
        chunk: bytes(ids)
        for chunk, ids in chunks.select("chunk", encoded["ids"]).collect()
    }


def _iter_chunk_occurrences(
    text: str, chunk_chars: int
) -> Iterator[tuple[int, int, int, int]]:
    text_key = xxh64_intdigest(text.encode(), _SPARK_HASH_SEED)
    for start, end in pairwise(find_chunk_boundaries(text, chunk_chars)):
        yield xxh64_intdigest(text[start:end].encode()), text_key, start, end - start
