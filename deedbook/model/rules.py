"""Data quality rules for staged counterparty forms.

Rules are evaluated independently. An error blocks the import of the row's entire batch; a warning does not.
Blank checks trim spaces but format checks do not, so a padded number is malformed. Messages are in Russian
because they are sent to the counterparties that submitted the forms.
"""

from typing import NamedTuple

from deedbook.functions.sql import (
    is_blank,
    is_digit_string,
    is_not_blank,
    matches,
    is_in,
)
from deedbook.model.codes import COMPANY, COUNTERPARTY_TYPES, ENTREPRENEUR
from deedbook.model.form import BANK_FIELDS

ERROR = "ERROR"
WARNING = "WARNING"

EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PHONE_PATTERN = r"\+?[0-9\-\s()]{7,30}"

# Required lengths of the numeric bank fields.
BANK_DIGITS = {"account_number": 20, "corr_account": 20, "bik": 9}


class Rule(NamedTuple):
    """A validation rule whose SQL condition is true on violation. A scope restricts it to one counterparty type."""

    field_name: str
    error_code: str
    error_message: str
    condition: str
    scope: str | None = None
    severity: str = ERROR


def required_rule(
    field: str, code: str, scope: str | None = None, severity: str = ERROR
) -> Rule:
    """Build a rule that requires the field to be non-blank."""
    return Rule(
        field, code, "Этот пункт остался пустым.", is_blank(field), scope, severity
    )


def not_applicable_rule(
    field: str, code: str, scope: str, severity: str = ERROR
) -> Rule:
    """Build a rule that flags a populated field that does not apply to the counterparty type ``scope``."""
    message = f"Лишний пункт для анкеты вида «{COUNTERPARTY_TYPES[scope]}»."
    return Rule(field, code, message, is_not_blank(field), scope, severity)


def numeric_rule(field: str, length: int, code: str, scope: str | None = None) -> Rule:
    """Build a rule that requires the field, if populated, to be exactly ``length`` digits."""
    condition = f"{is_not_blank(field)} AND NOT {is_digit_string(field, length)}"
    return Rule(
        field,
        code,
        f"Нужно ровно {length} цифр, без пробелов и других знаков.",
        condition,
        scope,
    )


def pattern_rule(field: str, pattern: str, code: str) -> Rule:
    """Build a rule that warns when a populated field does not match the regular expression."""
    condition = f"{is_not_blank(field)} AND NOT {matches(field, pattern)}"
    return Rule(
        field,
        code,
        "Запись выглядит необычно, возможна опечатка.",
        condition,
        severity=WARNING,
    )


def optional_bank_slot_rules(slot: int) -> list[Rule]:
    """Build the rules for an optional bank account, which must be either empty or complete and well-formed."""
    filled_count_expr = " + ".join(
        f"int({is_not_blank(f'{name}_{slot}')})" for name in BANK_FIELDS
    )
    completeness_rule = Rule(
        f"bank_account_{slot}",
        f"INCOMPLETE_BANK_ACCOUNT_{slot}",
        f"По счёту {slot} нужны либо все четыре сведения, либо ни одного.",
        f"{filled_count_expr} NOT IN (0, {len(BANK_FIELDS)})",
    )
    format_rules = [
        numeric_rule(f"{name}_{slot}", length, f"INVALID_{name.upper()}_{slot}_FORMAT")
        for name, length in BANK_DIGITS.items()
    ]
    return [completeness_rule, *format_rules]


IDENTITY_RULES = (
    required_rule("counterparty_type", "REQUIRED_FIELD_MISSING"),
    Rule(
        "counterparty_type",
        "INVALID_COUNTERPARTY_TYPE",
        "Непонятно, кто прислал анкету: юрлицо или ИП.",
        f"{is_not_blank('counterparty_type')} AND NOT {is_in('counterparty_type', COUNTERPARTY_TYPES)}",
    ),
    required_rule("full_name", "REQUIRED_FIELD_MISSING"),
    required_rule("inn", "REQUIRED_FIELD_MISSING"),
    numeric_rule("inn", 10, "INVALID_INN_FORMAT", COMPANY),
    numeric_rule("inn", 12, "INVALID_INN_FORMAT", ENTREPRENEUR),
    required_rule("kpp", "KPP_REQUIRED_FOR_LEGAL_ENTITY", COMPANY),
    numeric_rule("kpp", 9, "INVALID_KPP_FORMAT"),
    not_applicable_rule("kpp", "KPP_NOT_ALLOWED_FOR_IE", ENTREPRENEUR),
    required_rule("ogrn", "OGRN_REQUIRED", COMPANY),
    numeric_rule("ogrn", 13, "INVALID_OGRN_FORMAT", COMPANY),
    not_applicable_rule("ogrnip", "OGRNIP_NOT_ALLOWED_FOR_LEGAL_ENTITY", COMPANY),
    required_rule("ogrnip", "OGRNIP_REQUIRED", ENTREPRENEUR),
    numeric_rule("ogrnip", 15, "INVALID_OGRNIP_FORMAT", ENTREPRENEUR),
    not_applicable_rule("ogrn", "OGRN_NOT_ALLOWED_FOR_IE", ENTREPRENEUR),
)

SIGNATORY_CONTACT_RULES = (
    required_rule("position_nom", "SIGNATORY_FIELD_MISSING"),
    required_rule("full_name_nom", "SIGNATORY_FIELD_MISSING"),
    required_rule("full_name_gen", "SIGNATORY_GENITIVE_MISSING", COMPANY, WARNING),
    required_rule("initials_lastname", "SIGNATORY_FIELD_MISSING"),
    required_rule("legal_basis_gen", "SIGNATORY_FIELD_MISSING"),
    required_rule("passport_data", "PASSPORT_REQUIRED_FOR_IE", ENTREPRENEUR),
    not_applicable_rule(
        "passport_data", "PASSPORT_NOT_EXPECTED_FOR_LEGAL_ENTITY", COMPANY, WARNING
    ),
    required_rule("email_address", "EMAIL_MISSING", severity=WARNING),
    pattern_rule("email_address", EMAIL_PATTERN, "INVALID_EMAIL_FORMAT"),
    pattern_rule("phone_number", PHONE_PATTERN, "PHONE_FORMAT_WARNING"),
)

BANK_RULES = (
    required_rule("account_number_1", "BANK_ACCOUNT_REQUIRED"),
    numeric_rule("account_number_1", 20, "INVALID_ACCOUNT_NUMBER_FORMAT"),
    required_rule("corr_account_1", "CORR_ACCOUNT_REQUIRED"),
    numeric_rule("corr_account_1", 20, "INVALID_CORR_ACCOUNT_FORMAT"),
    required_rule("bik_1", "BIK_REQUIRED"),
    numeric_rule("bik_1", 9, "INVALID_BIK_FORMAT"),
    required_rule("bank_name_1", "BANK_NAME_REQUIRED"),
    *optional_bank_slot_rules(2),
    *optional_bank_slot_rules(3),
)

# Row-level rules, which depend only on the row being validated.
FIELD_RULES = IDENTITY_RULES + SIGNATORY_CONTACT_RULES + BANK_RULES

# Cross-row rules. Their conditions are flag columns that validation joins in beforehand.
INN_RULES = (
    Rule(
        "inn",
        "COUNTERPARTY_ALREADY_EXISTS",
        "Этот ИНН у нас уже записан.",
        "inn_is_stored",
        severity=WARNING,
    ),
    Rule(
        "inn",
        "DUPLICATE_INN_IN_BATCH",
        "Тот же ИНН стоит и в другой анкете этой загрузки.",
        "inn_is_repeated",
    ),
)

ALL_RULES = FIELD_RULES + INN_RULES
