"""Text column expressions, and helpers for adding results to a corpus with an arbitrary schema."""

from collections.abc import Callable, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    make_valid_utf8,
    min_by,
    octet_length,
    regexp_count,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from tabwright.functions.columns import column
from tabwright.operators.lookup import Lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str) -> Column:
    """Return the column as a string, with nulls converted to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is much faster and gives the same result."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named struct fields as columns, replacing existing columns with the same names."""
    return df.withColumns({name: struct_col[name] for name in names})


def join_lookup_columns(
    df: DataFrame, lookup: Lookup, keys: Mapping[str, Column], names: Sequence[str]
) -> DataFrame:
    """Left join the named lookup columns onto ``df``, replacing existing columns with the same names.

    Input rows are packed into a struct for the join, so their column names cannot collide with the lookup's.
    """
    packed = df.select(
        struct("*").alias("_row"), *(key.alias(name) for name, key in keys.items())
    )
    passthrough_cols = [
        col("_row")[name].alias(name)
        for name in df.columns
        if name.lower() not in names
    ]
    return lookup.attach(packed, "left").select(*passthrough_cols, *names)


def filter_documents(
    docs: DataFrame,
    flag_fn: Callable[[DataFrame], DataFrame],
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return the rows that ``flag_fn`` marks as ``kept``, with all their columns, deduplicated by id and text.

    ``flag_fn`` receives ``doc_id``, ``text`` and ``text_key``, and must preserve both key columns. Only rejected or
    duplicated keys are joined back to ``docs``.
    """
    keys = {"doc_id": column(id_col), "text_key": xxhash64(text_or_empty(text_col))}
    flagged = flag_fn(
        docs.select(
            column(text_col).alias("text"),
            *(key.alias(name) for name, key in keys.items())
        )
    )
    key_stats = flagged.groupBy(*keys).agg(
        bool_or("kept").alias("kept"), count("*").alias("n_rows")
    )
    rejected_or_duplicated = Lookup.of(
        key_stats.where("not kept or n_rows > 1"), list(keys), weight="n_rows"
    )

    packed = docs.select(
        struct("*").alias("row"), *(key.alias(name) for name, key in keys.items())
    )
    joined = rejected_or_duplicated.attach(packed, "left")
    retained = joined.where("kept is null")
    if not rejected_or_duplicated.table.where("kept").isEmpty():
        deduplicated = (
            joined.where("kept")
            .groupBy(*keys)
            .agg(min_by("row", to_json("row")).alias("row"))
        )
        retained = retained.select("row").union(deduplicated.select("row"))
    return retained.select("row.*")
