"""Field definitions for the counterparty details form, which has labels in column A and values in column B."""

from typing import NamedTuple


class FormField(NamedTuple):
    """A form field's optional length limit in staging and its normalized labels, in priority order."""

    limit: int | None
    labels: tuple[str, ...]


_GENERAL_FIELDS = {
    "legal_form": FormField(
        50,
        (
            "форма организации",
            "форма организации собственности",
            "организационно-правовая форма",
        ),
    ),
    "full_name": FormField(
        500,
        (
            "юр. наименование",
            "юридическое наименование",
            "полное наименование",
            "юр. наименование организации",
        ),
    ),
    "short_name": FormField(
        255,
        (
            "сокр. наименование (опционально)",
            "сокр. наименование",
            "сокращенное наименование",
        ),
    ),
    "inn": FormField(50, ("инн",)),
    "kpp": FormField(50, ("кпп",)),
    "ogrn": FormField(50, ("огрн",)),
    "ogrnip": FormField(50, ("огрнип",)),
    "position_nom": FormField(255, ("должность подписанта (именительный падеж)",)),
    "position_gen": FormField(255, ("должность подписанта (родительный падеж)",)),
    "full_name_nom": FormField(255, ("фио (именительный падеж)",)),
    "full_name_gen": FormField(255, ("фио (родительный падеж)",)),
    "initials_lastname": FormField(100, ("и.о. фамилия", "и. о. фамилия")),
    "legal_basis_gen": FormField(
        255,
        (
            "юр основание (родительный падеж)",
            "юридическое основание (родительный падеж)",
            "основание полномочий",
        ),
    ),
    "legal_address": FormField(None, ("юр адрес", "юридический адрес")),
    "mailing_address": FormField(None, ("почтовый адрес",)),
    "phone_number": FormField(100, ("номер телефона", "телефон")),
    "email_address": FormField(255, ("e-mail", "email")),
    "passport_data": FormField(None, ("паспортные данные", "паспортные данные ип")),
}

# The form has three bank account slots. Labels in the second and third are suffixed with the slot number.
BANK_SLOTS = (1, 2, 3)
BANK_FIELDS = {
    "account_number": FormField(50, ("р/с", "расчетный счет")),
    "corr_account": FormField(50, ("к/с", "корреспондентский счет")),
    "bik": FormField(50, ("бик банка", "бик")),
    "bank_name": FormField(255, ("банк", "наименование банка")),
}

FORM_FIELDS = _GENERAL_FIELDS | {
    f"{name}_{slot}": FormField(
        field.limit,
        tuple(label if slot == 1 else f"{label} {slot}" for label in field.labels),
    )
    for slot in BANK_SLOTS
    for name, field in BANK_FIELDS.items()
}
LABEL_TO_FIELD = {
    label: name for name, field in FORM_FIELDS.items() for label in field.labels
}

SIGNATORY_FIELDS = (
    "position_nom",
    "position_gen",
    "full_name_nom",
    "full_name_gen",
    "initials_lastname",
    "legal_basis_gen",
)

# Counterparty attributes that a later form may update.
UPDATABLE_FIELDS = (
    "full_name",
    "short_name",
    "kpp",
    "legal_address",
    "mailing_address",
    "phone_number",
    "email_address",
)

# Placeholder strings that spreadsheet and data tools write for missing values.
MISSING_VALUE_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
