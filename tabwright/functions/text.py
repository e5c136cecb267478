"""SQL expressions that trim, compare and parse text."""

from tabwright.functions.sql import finite_or_null

# The code points with the Unicode White_Space property.
WHITESPACE_CODE_POINTS = (
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

# CSV field values that are treated as null (exact match).
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
BOOLEAN_PATTERN = r"(?i:true|false)"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = (
    DATE_PATTERN
    + r"[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]++)?)?(?:Z|[+-][0-9:]{2,8})?"
)


def matches(text: str, pattern: str) -> str:
    """Check that the entire string matches the pattern; the anchors do not allow a trailing newline."""
    return rf"({text} rlike r'\A(?:{pattern})\z')"


def trim_whitespace(text: str) -> str:
    escapes = "".join(f"\\u{code_point:04x}" for code_point in WHITESPACE_CODE_POINTS)
    return f"btrim({text}, '{escapes}')"


def normalize_text(text: str) -> str:
    """Lowercase a string and trim its leading and trailing whitespace."""
    return f"lower({trim_whitespace(text)})"


def word_count(text: str) -> str:
    return rf"regexp_count({text}, r'\P{{IsWhite_Space}}+')"


def null_if_missing(field: str) -> str:
    """Replace a CSV field with null if it is one of ``NULL_MARKERS``."""
    markers = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return f"if({field} in ({markers}), null, {field})"


def parse_number(text: str) -> str:
    """Parse a finite ASCII decimal as a double, or null if invalid. A plain cast would also accept '4d' and 'NaN'."""
    return f"if({matches(text, DECIMAL_PATTERN)}, {finite_or_null(f'try_cast({text} as double)')}, null)"


def parse_date(text: str) -> str:
    """Parse a yyyy-MM-dd string as a date, or null if invalid. A plain cast would also accept '2024' and '2024-1-5'."""
    return f"if({matches(text, DATE_PATTERN)}, try_cast({text} as date), null)"
