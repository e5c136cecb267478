"""Parse multiple CSV files, each with its own header, from a single DataFrame of lines.

Spark's CSV reader requires one schema for all input and tolerates malformed quoting, so records are split
with a regex instead. Every step is per-line or an aggregation, so a whole file is never collected.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from tabwright.functions import text
from tabwright.functions.sql import aliased_columns
from tabwright.operators.lookup import Lookup
from tabwright.operators.sampling import sample_per_group
from tabwright.sources.storage import materialize

# One RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_IS_WELL_QUOTED = text.matches(
    "line_text", f"(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+"
)
_FIELDS_EXPR = f"""transform(regexp_extract_all(line_text || ',', r'\\G({_FIELD_PATTERN}),', 1),
    field -> if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field))"""

_TYPE_PATTERNS = {
    "integer": text.INTEGER_PATTERN,
    "double": text.DECIMAL_PATTERN,
    "boolean": text.BOOLEAN_PATTERN,
}


@dataclass(frozen=True)
class ParsedFiles:
    """CSV parsing results, keyed by ``dataset_id``.

    ``records`` holds the ``fields`` of every ``line_no`` after an accepted file's header, with nulls for
    missing values. ``columns`` holds the inferred schemas of those files, and ``rejected`` holds the
    ``reason`` and first offending ``line_no`` for each rejected file.
    """

    records: DataFrame
    columns: DataFrame
    rejected: DataFrame


def parse_files(lines_df: DataFrame) -> ParsedFiles:
    """Parse every file, rejecting those with malformed quoting or with more fields than their header."""
    fields_df = materialize(
        _deduplicate_lines(lines_df).selectExpr(
            "dataset_id",
            "line_no",
            f"if({_IS_WELL_QUOTED}, {_FIELDS_EXPR}, null) as fields",
        )
    )
    file_lookup = Lookup.of(
        fields_df.groupBy("dataset_id")
        .agg(
            *aliased_columns(
                header_line="min(line_no)",
                header="min_by(fields, line_no)",
                n_rows="count(*) - 1",
                broken_line="min(if(fields is null, line_no, null))",
                longest="min(named_struct('lack', -coalesce(array_size(fields), 0), 'line_no', line_no))",
            )
        )
        .select(
            "*",
            *aliased_columns(
                reason="""case when broken_line is not null then 'broken_quoting'
                    when -longest.lack > array_size(header) then 'too_many_fields' end"""
            ),
        ),
        ["dataset_id"],
        weight="n_rows",
    )
    padded_fields_expr = f"transform(header, (name, place) -> {text.null_if_missing('get(fields, place)')}) as fields"
    records_df = file_lookup.attach(fields_df).where(
        "reason is null and line_no > header_line"
    )
    records_df = records_df.selectExpr("dataset_id", "line_no", padded_fields_expr)
    rejected_df = file_lookup.table.where("reason is not null")
    return ParsedFiles(
        records_df,
        _infer_column_schemas(file_lookup.table.where("reason is null"), records_df),
        rejected_df.selectExpr(
            "dataset_id", "reason", "coalesce(broken_line, longest.line_no) as line_no"
        ),
    )


def sample_records(lines_df: DataFrame, sample_size: int) -> DataFrame:
    """Return a deterministic uniform sample of each file's non-header lines, with the file's ``n_records``."""
    deduped_df = materialize(_deduplicate_lines(lines_df))
    file_stats_df = deduped_df.groupBy("dataset_id").agg(
        *aliased_columns(header_line="min(line_no)", n_records="count(*) - 1")
    )
    records_df = (
        Lookup.of(file_stats_df, ["dataset_id"], weight="n_records")
        .attach(deduped_df)
        .where("line_no > header_line")
    )
    return sample_per_group(
        records_df.drop("header_line"),
        ["dataset_id"],
        "line_no",
        sample_size,
        "n_records",
    )


def _deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    return (
        lines_df.where("line_text != ''")
        .select("dataset_id", "line_no", "line_text")
        .distinct()
    )


def _infer_column_schemas(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    type_cases = " ".join(
        f"when every({text.matches('field', pattern)}) then '{type_name}'"
        for type_name, pattern in _TYPE_PATTERNS.items()
    )
    column_stats_df = (
        records_df.select("dataset_id", posexplode("fields").alias("place", "field"))
        .where("field is not null")
        .groupBy("dataset_id", "place")
        .agg(
            *aliased_columns(
                n_present="count(*)", fitting_type=f"case {type_cases} end"
            )
        )
    )
    return (
        files_df.select(
            "dataset_id", "n_rows", posexplode("header").alias("place", "column_name")
        )
        .join(column_stats_df, ["dataset_id", "place"], "left")
        .selectExpr(
            "dataset_id",
            "place + 1 as column_no",
            "column_name",
            "coalesce(fitting_type, 'string') as inferred_type",
            "n_rows",
            "n_rows - coalesce(n_present, 0) as n_missing",
        )
    )
