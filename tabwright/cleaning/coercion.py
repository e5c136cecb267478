"""Type coercion for numbers and dates uploaded as strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabwright.functions.columns import replace_columns
from tabwright.functions.sql import quoted
from tabwright.functions.text import parse_date, parse_number, trim_whitespace

FAILURE_SUFFIX = "_failed"


def coerce_columns(
    df: DataFrame, numbers: Sequence[str] = (), dates: Sequence[str] = ()
) -> DataFrame:
    """Parse string columns in place. An unparseable value becomes null and sets the column's ``_failed`` flag."""
    parse_exprs = {
        name: parse_number(trim_whitespace(quoted(name))) for name in numbers
    }
    parse_exprs |= {name: parse_date(trim_whitespace(quoted(name))) for name in dates}
    failure_flags = [
        f"{quoted(name)} is not null and {expr} is null as {quoted(name + FAILURE_SUFFIX)}"
        for name, expr in parse_exprs.items()
    ]
    return replace_columns(df.selectExpr("*", *failure_flags), parse_exprs)
