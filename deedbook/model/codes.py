"""Code lists in business order, mapping each code to its display name."""

from typing import NamedTuple

COMPANY = "LEGAL_ENTITY"
ENTREPRENEUR = "INDIVIDUAL_ENTREPRENEUR"
COUNTERPARTY_TYPES = {COMPANY: "Юрлицо", ENTREPRENEUR: "ИП"}

DOCUMENT_TYPES = {
    "CONTRACT": "Договор",
    "NEW_EDITION": "Новая редакция договора",
    "ADDITIONAL_AGREEMENT": "Дополнительное соглашение",
    "PROTOCOL_OF_DISAGREEMENT": "Протокол разногласий",
    "PERSONAL_ADDITIONAL_AGREEMENT": "Персональное дополнительное соглашение",
}

DOCUMENT_STATUSES = {
    "GENERATED": "Сформирован",
    "SENT": "Отправлен",
    "DELIVERED": "Доставлен",
    "SIGNED": "Подписан",
    "REJECTED": "Отклонён",
    "NEEDS_CORRECTION": "Требует правок",
    "ARCHIVED": "Архив",
}
FINAL_STATUSES = ("SIGNED", "ARCHIVED")
ACTION_STATUSES = ("GENERATED", "NEEDS_CORRECTION")
REWORK_STATUSES = ("REJECTED", "NEEDS_CORRECTION")
ANSWER_STATUSES = ("DELIVERED", "SIGNED", "REJECTED", "NEEDS_CORRECTION", "ARCHIVED")

DELIVERY_CHANNELS = {
    "INTERNAL": "Внутреннее действие",
    "EDO": "Электронный документооборот",
    "ORIGINAL": "Бумажный оригинал",
    "EMAIL": "Email",
    "OTHER": "Прочее",
}

GENERATION_STATUSES = {"SUCCESS": "Успешно", "ERROR": "Ошибка", "SKIPPED": "Пропущено"}

USER_ROLES = {
    "ADMIN": "Администратор",
    "OPERATOR": "Оператор",
    "MANAGER": "Менеджер",
    "READONLY": "Только просмотр",
    "SERVICE": "Сервисный пользователь",
}

# Code lists that are also stored as reference tables, keyed by table name.
DICTIONARIES = {
    "document_types": DOCUMENT_TYPES,
    "document_statuses": DOCUMENT_STATUSES,
    "delivery_channels": DELIVERY_CHANNELS,
    "generation_statuses": GENERATION_STATUSES,
    "user_roles": USER_ROLES,
}

LOAD_STATUSES = {
    "UPLOADED": "Загружено",
    "VALIDATED": "Проверено",
    "INVALID": "Есть ошибки",
    "IMPORTED": "Импортировано",
    "FAILED": "Ошибка",
}
PROCESSING_STATUSES = ("RAW", "VALID", "VALID_WITH_WARNINGS", "INVALID", "IMPORTED")

# Suffixes appended to the parent's document number to form a child's. A suffix ending in a hyphen is followed by
# a sequence number; a parent can have only one child of each other type.
NUMBER_SUFFIXES = {
    "NEW_EDITION": "-РЕД",
    "ADDITIONAL_AGREEMENT": "-ДС-",
    "PROTOCOL_OF_DISAGREEMENT": "-ПР",
    "PERSONAL_ADDITIONAL_AGREEMENT": "-ПДС",
}


class FilingConvention(NamedTuple):
    """The file name prefix and output folder for a document type."""

    prefix: str
    folder: str


FILING = {
    "CONTRACT": FilingConvention("Договор", "Договоры"),
    "NEW_EDITION": FilingConvention("Новая редакция", "Договоры"),
    "ADDITIONAL_AGREEMENT": FilingConvention("Доп. соглашение", "Доп. соглашения"),
    "PROTOCOL_OF_DISAGREEMENT": FilingConvention(
        "Протокол разногласий", "Протоколы разногласий"
    ),
    "PERSONAL_ADDITIONAL_AGREEMENT": FilingConvention(
        "Персональное ДС", "Персональные ДС"
    ),
}
OTHER_FILING = FilingConvention("Документ", "Документы")
