"""Spark SQL conditions that validate the check digits of Russian tax, registration and account numbers.

Each condition is true only for a well-formed value that fails its checksum. Malformed values are handled by
the format rules.
"""

from collections.abc import Sequence
from itertools import cycle, islice

from deedbook.functions.sql import is_digit_string

# The INN (tax number) check digit that follows k digits is computed with the last k of these weights.
INN_WEIGHTS = (3, 7, 2, 4, 10, 3, 5, 9, 4, 6, 8)
# Cycled over the last 3 digits of the BIK (bank code) and the 20 digits of the account number.
ACCOUNT_WEIGHTS = (7, 1, 3)


def has_invalid_inn_checksum(column: str) -> str:
    """True if the INN fails its checksum. A company's INN has one check digit, a sole proprietor's has two."""

    def check_digit_mismatch(position: int) -> str:
        expected = f"{_weighted_sum(column, INN_WEIGHTS[1 - position :])} % 11 % 10"
        return f"{expected} <> {_digit_at(column, position)}"

    return (
        f"CASE WHEN {is_digit_string(column, 10)} THEN {check_digit_mismatch(10)} "
        f"WHEN {is_digit_string(column, 12)} THEN {check_digit_mismatch(11)} OR {check_digit_mismatch(12)} ELSE false END"
    )


def has_invalid_registration_checksum(column: str, length: int, modulus: int) -> str:
    """True if the last digit differs from ``prefix % modulus % 10``, where the prefix is all preceding digits."""
    expected = f"CAST(left({column}, {length - 1}) AS bigint) % {modulus} % 10"
    return f"IF({is_digit_string(column, length)}, {expected} <> {_digit_at(column, length)}, false)"


def has_invalid_account_checksum(account: str, bik: str) -> str:
    """True if the account number fails its checksum, which also covers the bank's BIK."""
    weights = list(islice(cycle(ACCOUNT_WEIGHTS), 23))
    total = f"{_weighted_sum(bik, weights[:3], start=7)} + {_weighted_sum(account, weights[3:])}"
    return f"IF({is_digit_string(account, 20)} AND {is_digit_string(bik, 9)}, ({total}) % 10 <> 0, false)"


def _digit_at(column: str, position: int) -> str:
    return f"(ascii(substr({column}, {position}, 1)) - ascii('0'))"


def _weighted_sum(column: str, weights: Sequence[int], start: int = 1) -> str:
    terms = (
        f"{weight} * {_digit_at(column, position)}"
        for position, weight in enumerate(weights, start)
    )
    return f"({' + '.join(terms)})"
