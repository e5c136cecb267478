"""Helpers for applying vectorized Python functions to a text column in size-bounded slices."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 1 << 17
BATCH_BYTES = 1 << 21
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# 2**64 divided by the golden ratio: the odd multiplier used in Fibonacci hashing to mix a value into the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def apply_text_udf(
    text_col: Column,
    schema_ddl: str,
    batch_fn: Callable[[list[str]], Sequence],
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``batch_fn`` to a non-null text column as an Arrow UDF, returning a struct with the given schema.

    ``batch_fn`` maps a list of texts to one array per field. It receives about ``slice_bytes`` of text per call,
    or one longer text, regardless of Spark's batch size.
    """
    limit_arrow_batch_size(SparkSession.active())
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    @arrow_udf(schema)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch, slice_bytes):
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(batch_fn(texts), arrow_fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    return text_udf(text_col)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size in bytes, unless a limit is already configured.

    Spark's default lets a batch of texts grow to 64 MB, and each task holds several off-heap copies of it.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[list[str]]:
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end].to_pylist()


def broadcast_lazy[Built](
    spark: SparkSession, factory: Callable[..., Built], **parts: object
) -> Callable[[], Built]:
    """Broadcast plain values of bounded size and return a getter that builds ``factory(**parts)`` once per worker."""
    broadcast_var = spark.sparkContext.broadcast({"parts": parts})

    def get_or_build() -> Built:
        cache = broadcast_var.value
        if "built" not in cache:
            cache["built"] = factory(**cache["parts"])
        return cache["built"]

    return get_or_build


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.cumulative_sum(lengths, dtype=np.int32, include_initial=True), values
    )


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")


def to_word_code_points(
    texts: Sequence[str], category_prefixes: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points of the texts and the start offset of each text.

    Characters whose Unicode category does not start with a letter in ``category_prefixes`` map to 0, and each
    text is terminated by a 0.
    """
    code_points = to_code_points("".join(f"{text} " for text in texts))
    alphabet = [
        *range(128),
        *np.flatnonzero(np.bincount(code_points[code_points > 127])).tolist(),
    ]
    lowercase_lookup = np.zeros(alphabet[-1] + 1, np.uint32)
    for code_point in alphabet:
        if unicodedata.category(chr(code_point))[0] in category_prefixes:
            lowercase_lookup[code_point] = ord(chr(code_point).lower()[0])
    offsets = np.cumulative_sum(
        [len(text) + 1 for text in texts], dtype=np.int64, include_initial=True
    )
    return lowercase_lookup.take(code_points), offsets[:-1]
