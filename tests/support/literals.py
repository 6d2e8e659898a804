"""Expected business labels, limits, codes and file names, defined independently of the library's constants."""

# Form field -> (maximum length, labels in priority order).
FORM_SPEC = {
    "legal_form": (
        50,
        "форма организации; форма организации собственности; организационно-правовая форма",
    ),
    "full_name": (
        500,
        "юр. наименование; юридическое наименование; полное наименование; юр. наименование организации",
    ),
    "short_name": (
        255,
        "сокр. наименование (опционально); сокр. наименование; сокращенное наименование",
    ),
    "inn": (50, "инн"),
    "kpp": (50, "кпп"),
    "ogrn": (50, "огрн"),
    "ogrnip": (50, "огрнип"),
    "position_nom": (255, "должность подписанта (именительный падеж)"),
    "position_gen": (255, "должность подписанта (родительный падеж)"),
    "full_name_nom": (255, "фио (именительный падеж)"),
    "full_name_gen": (255, "фио (родительный падеж)"),
    "initials_lastname": (100, "и.о. фамилия; и. о. фамилия"),
    "legal_basis_gen": (
        255,
        "юр основание (родительный падеж); юридическое основание (родительный падеж); основание полномочий",
    ),
    "legal_address": (None, "юр адрес; юридический адрес"),
    "mailing_address": (None, "почтовый адрес"),
    "phone_number": (100, "номер телефона; телефон"),
    "email_address": (255, "e-mail; email"),
    "passport_data": (None, "паспортные данные; паспортные данные ип"),
    "account_number_1": (50, "р/с; расчетный счет"),
    "corr_account_1": (50, "к/с; корреспондентский счет"),
    "bik_1": (50, "бик банка; бик"),
    "bank_name_1": (255, "банк; наименование банка"),
    "account_number_2": (50, "р/с 2; расчетный счет 2"),
    "corr_account_2": (50, "к/с 2; корреспондентский счет 2"),
    "bik_2": (50, "бик банка 2; бик 2"),
    "bank_name_2": (255, "банк 2; наименование банка 2"),
    "account_number_3": (50, "р/с 3; расчетный счет 3"),
    "corr_account_3": (50, "к/с 3; корреспондентский счет 3"),
    "bik_3": (50, "бик банка 3; бик 3"),
    "bank_name_3": (255, "банк 3; наименование банка 3"),
}
LABELS = {field: labels.split("; ") for field, (_, labels) in FORM_SPEC.items()}
MAX_LENGTHS = {field: limit for field, (limit, _) in FORM_SPEC.items() if limit}
BANK_FIELDS = ["account_number", "corr_account", "bik", "bank_name"]
SIGNATORY_FIELDS = "position_nom position_gen full_name_nom full_name_gen initials_lastname legal_basis_gen".split()
MISSING_VALUE_MARKERS = "#N/A|#N/A N/A|#NA|-1.#IND|-1.#QNAN|-NaN|-nan|1.#IND|1.#QNAN|<NA>|N/A|NA|NULL|NaN|None|n/a|nan|null".split(
    "|"
)

DOCUMENT_STATUSES = [
    "GENERATED",
    "SENT",
    "DELIVERED",
    "SIGNED",
    "REJECTED",
    "NEEDS_CORRECTION",
    "ARCHIVED",
]
DELIVERY_CHANNELS = ["INTERNAL", "EDO", "ORIGINAL", "EMAIL", "OTHER"]
GENERATION_STATUSES = ["SUCCESS", "ERROR", "SKIPPED"]

# Document type -> (file name prefix, output folder).
FILING = {
    "CONTRACT": ("Договор", "Договоры"),
    "NEW_EDITION": ("Новая редакция", "Договоры"),
    "ADDITIONAL_AGREEMENT": ("Доп. соглашение", "Доп. соглашения"),
    "PROTOCOL_OF_DISAGREEMENT": ("Протокол разногласий", "Протоколы разногласий"),
    "PERSONAL_ADDITIONAL_AGREEMENT": ("Персональное ДС", "Персональные ДС"),
}
OTHER_FILING = ("Документ", "Документы")
NUMBER_SUFFIXES = {
    "NEW_EDITION": "-РЕД",
    "ADDITIONAL_AGREEMENT": "-ДС-",
    "PROTOCOL_OF_DISAGREEMENT": "-ПР",
    "PERSONAL_ADDITIONAL_AGREEMENT": "-ПДС",
}
