"""Russian labels and column headers for business-facing reports."""

from collections import ChainMap
from collections.abc import Container, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.functions.sql import lookup
from deedbook.model import codes
from deedbook.model.form import FORM_FIELDS
from deedbook.operators.marts import evaluate_definition

# Completeness report columns mapped to their headers, in output order.
COUNTERPARTY_HEADERS = {
    "counterparty_id": "ID",
    "counterparty_type": "Тип",
    "legal_form": "Форма",
    "short_name": "Сокр. наименование",
    "full_name": "Полное наименование",
    "inn": "ИНН",
    "active_signatory_count": "Активных подписантов",
    "bank_account_count": "Банковских счетов",
    "missing_required_fields": "Не хватает",
    "is_ready_for_contract": "Готов к договору",
}

_DOCUMENT_COLUMNS = {
    "Документ": "concat(coalesce(document_type_name, document_type_code), ' № ', document_number)",
    "С кем заключается": "coalesce(nullif(counterparty_short_name, ''), counterparty_full_name)",
    "От чьего имени": "legal_entity_short_name",
}
_FORM_LABELS = {name: field.labels[0] for name, field in FORM_FIELDS.items()} | {
    "counterparty_type": "юрлицо или ИП",
    "bank_account_2": "второй счёт",
    "bank_account_3": "третий счёт",
}

# The remaining reports have audience-specific layouts that map each header to a SQL expression.
# For the company that submitted a form: the form and field of each issue, and whether a correction is required.
CORRECTION_LIST_COLUMNS = {
    "Присланный файл": "concat(source_file_name, ' (загрузка ', load_batch_id, ')')",
    "Анкета по счёту": "row_number",
    "Пункт анкеты": lookup("field_name", _FORM_LABELS, "field_name"),
    "Что не так": "error_message",
    "Что сделать": "IF(severity = 'ERROR', 'Исправить и прислать заново', 'Проверить, исправлять не обязательно')",
}
# For managers tracking documents: the current status of each, and whether it requires action on our side.
PROGRESS_SHEET_COLUMNS = _DOCUMENT_COLUMNS | {
    "От какого числа": "document_date",
    "На каком этапе": "coalesce(current_status_name, current_status_code)",
    "С какого времени": "last_status_date",
    "Ход за нами": "IF(requires_action, 'да', 'нет')",
    "Где взять готовый файл": "IF(generation_status_code = 'SUCCESS', generated_file_path, NULL)",
}
# For the operator processing the generation queue: the next step for each document.
RENDER_WORKLIST_COLUMNS = _DOCUMENT_COLUMNS | {
    "Следующий шаг": """CASE WHEN NOT has_active_template THEN 'Назначить бланк'
        WHEN queue_reason = 'RETRY_REQUIRED' THEN 'Устранить сбой и повторить' ELSE 'Сформировать' END""",
    "По какому бланку": "template_name",
    "Когда пробовали": "last_generated_at",
    "Что помешало": "last_generation_error",
}

# Code columns whose values are replaced with labels, and code columns that get an extra ``*_name`` column.
LABELLED_COLUMNS = {
    "load_status": codes.LOAD_STATUSES,
    "counterparty_type": codes.COUNTERPARTY_TYPES,
}
DICTIONARY_BY_COLUMN = {
    "document_type_code": "document_types",
    "current_status_code": "document_statuses",
    "status_code": "document_statuses",
    "delivery_channel_code": "delivery_channels",
    "generation_status_code": "generation_statuses",
    "last_generation_status_code": "generation_statuses",
    "role_code": "user_roles",
}


def localize(rows: DataFrame, headers: Mapping[str, str] | None = None) -> DataFrame:
    """Replace batch status and counterparty type codes with labels, and rename columns. Unknown codes are kept."""
    label_columns = {
        column: F.expr(lookup(column, labels, default=column))
        for column, labels in LABELLED_COLUMNS.items()
        if column in rows.columns
    }
    return rows.withColumns(label_columns).withColumnsRenamed(dict(headers or {}))


def lay_out(rows: DataFrame, layout: Mapping[str, str]) -> DataFrame:
    """Select each SQL expression in ``layout``, aliased to its report header."""
    return rows.select([F.expr(expr).alias(header) for header, expr in layout.items()])


def with_code_names(rows: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add a ``*_name`` column after each known code column; see ``build_select_with_code_names``."""
    return evaluate_definition(
        f"SELECT {build_select_with_code_names(rows.columns, tables)} FROM $rows",
        ChainMap({"rows": rows}, tables),
    )


def build_select_with_code_names(
    columns: Sequence[str], stored_tables: Container[str]
) -> str:
    """Build a select list with a ``*_name`` column after each ``*_code`` column in ``DICTIONARY_BY_COLUMN``.

    Names come from the lookup table if it is in ``stored_tables``, otherwise from the built-in defaults. Unknown
    codes get a null name.
    """
    select_exprs = []
    for column in columns:
        select_exprs.append(column)
        if lookup_table := DICTIONARY_BY_COLUMN.get(column):
            name_subquery = (
                f"(SELECT max(name) FROM ${lookup_table} WHERE code = {column})"
            )
            name_expr = (
                name_subquery
                if lookup_table in stored_tables
                else lookup(column, codes.DICTIONARIES[lookup_table])
            )
            select_exprs.append(f"{name_expr} AS {column.removesuffix('_code')}_name")
    return ", ".join(select_exprs)
