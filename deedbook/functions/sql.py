"""Helpers that build conditions and expressions as Spark SQL strings.

Rule catalogs and view definitions use SQL strings so they can be listed and stored in a catalog. Arguments
named ``column`` are SQL expressions; literal values are quoted.
"""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for methods such as ``agg`` that do not accept SQL strings."""
    return [expr(expression) for expression in expressions]


def quoted(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def timestamp_literal(timestamp: datetime) -> str:
    """Return a ``TIMESTAMP_NTZ`` literal, which is unaffected by the session time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(' ')}'"


def is_blank(column: str) -> str:
    """True if the value is null, empty or only spaces. Tabs and line breaks do not count as blank."""
    return f"(coalesce(trim({column}), '') = '')"


def is_not_blank(column: str) -> str:
    """Negate ``is_blank``. The result is never null."""
    return f"(NOT {is_blank(column)})"


def blank_to_null(column: str) -> str:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return f"nullif(trim({column}), '')"


def is_digit_string(column: str, *lengths: int) -> str:
    """True if the untrimmed value is all ASCII digits and has one of the given lengths. Null for null input."""
    return f"(octet_length({column}) IN ({', '.join(map(str, lengths))}) AND {column} NOT RLIKE '[^0-9]')"


def matches(column: str, pattern: str) -> str:
    """True if the entire value matches the pattern. Unlike ``$``, the end anchor rejects a trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({column} RLIKE {quoted(anchored)})"


def is_in(column: str, codes: Iterable[str]) -> str:
    """True if the value is one of the codes. Null input returns false rather than null."""
    return f"({column} IS NOT NULL AND {column} IN ({', '.join(map(quoted, codes))}))"


def lookup(column: str, mapping: Mapping[str, str], default: str = "NULL") -> str:
    """Build a ``CASE`` expression that looks up the value in ``mapping``, falling back to the ``default`` expression."""
    cases = " ".join(
        f"WHEN {quoted(code)} THEN {quoted(text)}" for code, text in mapping.items()
    )
    return f"CASE {column} {cases} ELSE {default} END"


def first_matching_code(conditions: Mapping[str, str], default_code: str | None) -> str:
    """Build a ``CASE`` expression that returns the first code whose condition is true, or else ``default_code``."""
    cases = " ".join(
        f"WHEN {condition} THEN {quoted(code)}"
        for code, condition in conditions.items()
    )
    return f"CASE {cases} ELSE {'NULL' if default_code is None else quoted(default_code)} END"


def null_unless(condition: str, *columns: str) -> list[str]:
    """Return select expressions that set the given columns to null unless the condition is true."""
    return [f"IF({condition}, {column}, NULL) AS {column}" for column in columns]


def month_start(column: str) -> str:
    """Truncate a date or ``TIMESTAMP_NTZ`` to the first day of its month."""
    return f"trunc(CAST({column} AS date), 'month')"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds between two ``TIMESTAMP_NTZ`` values, with microsecond precision and ignoring DST."""
    return f"CAST(CAST({end} - {start} AS decimal(20, 6)) AS double)"
