"""Builders for SQL expression strings.

Per-column expressions are composed as strings and parsed once, because building them as Column objects costs
several JVM calls each, which dominates planning time on wide tables. Only column names and numbers are
interpolated; string values from the data are always passed to the plan as literals.
"""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit

MICROS_PER_DAY = 86_400_000_000


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Return a double literal that round-trips to exactly ``value``."""
    return "double(null)" if value is None else f"double('{float(value)!r}')"


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def is_finite(value: str) -> str:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity, so one comparison suffices."""
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace a NaN or infinite value with null."""
    return f"if({is_finite(value)}, {value}, null)"


def number(name: str) -> str:
    """Cast a column to double, replacing non-finite values with null."""
    return finite_or_null(f"double({quoted(name)})")


def clamp(value: str, low: str | float, high: str | float) -> str:
    return f"least(greatest({value}, {low}), {high})"


def count_leading_true(conditions: Sequence[str], offset: int = 0) -> str:
    """Count the true conditions, which must precede the false ones. Binary search limits the evaluations per row."""
    if not conditions:
        return str(offset)
    middle = len(conditions) // 2
    lower_expr = count_leading_true(conditions[:middle], offset)
    upper_expr = count_leading_true(conditions[middle + 1 :], offset + middle + 1)
    return f"if({conditions[middle]}, {upper_expr}, {lower_expr})"


def bin_index(value: str, edges: Iterable[float]) -> str:
    """Compute the zero-based index of a right-closed bin by counting the ascending edges strictly below the value."""
    return count_leading_true([f"{double(edge)} < {value}" for edge in edges])


def utc_day(timestamp: str) -> str:
    """Extract the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(int(({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY}))"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns from ``name="expression"`` pairs, for use in ``agg`` and ``select``."""
    return [
        expr(f"{expression} as {quoted(name)}")
        for name, expression in expressions.items()
    ]


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of the given Spark type."""
    return from_json(lit(json.dumps(value)), data_type)
