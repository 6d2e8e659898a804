"""Normalization of user-entered text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    regexp_replace,
    replace,
    rtrim,
    trim,
    when,
)

from deedbook.model.form import MISSING_VALUE_MARKERS

# Spark's trim removes only ASCII spaces, and its \s does not match the non-breaking spaces common in pasted text.
WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x10000))))
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]+"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE_CHARS))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, _WHITESPACE_PATTERN, " "))


def fold_case(text: Column) -> Column:
    """Lowercase the text and replace ё with е, since the two letters are used interchangeably in Russian."""
    return replace(lower(text), lit("ё"), lit("е"))


def clean_value(cell: Column, markers: Sequence[str] = MISSING_VALUE_MARKERS) -> Column:
    """Return the stripped cell value, or null if the cell is empty or exactly matches a missing-value marker."""
    return when(~cell.isin("", *markers), strip(cell))


def normalize_label(label: Column) -> Column:
    """Normalize a form label to match the label lists. Colons are stripped last, so ``ИНН :`` keeps a trailing space."""
    return rtrim(normalize_search_text(label), lit(":"))


def normalize_search_text(text: Column) -> Column:
    """Case-fold the text and normalize its whitespace. Null becomes an empty string."""
    return normalize_whitespace(fold_case(coalesce(text, lit(""))))
