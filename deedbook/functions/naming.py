"""Column expressions for document file names and paths.

Functions without a column argument read ``document_type_code``, ``document_number``,
``legal_entity_short_name``, ``counterparty_short_name`` and ``counterparty_full_name`` from the current row.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    expr,
    lit,
    regexp_replace,
)

from deedbook.functions.sql import lookup, quoted
from deedbook.functions.text import normalize_whitespace
from deedbook.model.codes import FILING, OTHER_FILING

# Base directories for saving rendered files and for recording files that an external system reports as rendered.
OUTPUT_BASE = "generated_documents"
REGISTERED_BASE = "06_app/generated_documents"

UNTITLED = "Без названия"
_INVALID_FILE_NAME_CHARS = r'[<>:"/\\|?*]'


def sanitize_path_part(part: Column) -> Column:
    """Sanitize a single file or directory name for use on any platform. Null becomes an empty string."""
    sanitized = btrim(
        normalize_whitespace(regexp_replace(part, _INVALID_FILE_NAME_CHARS, "_")),
        lit(" ."),
    )
    return coalesce(regexp_replace(sanitized, r"\A\z", UNTITLED), lit(""))


def format_document_date(date: Column) -> Column:
    """Format a date as ``dd.MM.yyyy`` for use in documents. Null becomes an empty string."""
    return coalesce(date_format(date, "dd.MM.yyyy"), lit(""))


def planned_file_name() -> Column:
    """Return the expected PDF file name of a document that has not been rendered yet. The name is not sanitized."""
    return concat(_title(_counterparty_name()), lit(".pdf"))


def registered_file_path(base: str = REGISTERED_BASE) -> Column:
    """Return the unsanitized path logged for an externally rendered file, with one directory per company."""
    return concat(
        lit(f"{base}/"), "legal_entity_short_name", lit("/"), planned_file_name()
    )


def output_file_name(extension: Column) -> Column:
    """Return the sanitized file name used to save a rendered document."""
    return concat(
        sanitize_path_part(_title(sanitize_path_part(_counterparty_name()))),
        lit("."),
        extension,
    )


def output_file_path(file_name: Column, base: str = OUTPUT_BASE) -> Column:
    """Return ``<base>/<company>/<document type folder>/<file name>``. A blank base falls back to ``OUTPUT_BASE``."""
    folders = {code: filing.folder for code, filing in FILING.items()}
    folder = expr(lookup("document_type_code", folders, quoted(OTHER_FILING.folder)))
    company = sanitize_path_part(col("legal_entity_short_name"))
    return concat_ws(
        "/", lit(base if base.strip() else OUTPUT_BASE), company, folder, file_name
    )


def _counterparty_name() -> Column:
    return expr("coalesce(nullif(counterparty_short_name, ''), counterparty_full_name)")


def _title(counterparty_name: Column) -> Column:
    prefixes = {code: filing.prefix for code, filing in FILING.items()}
    prefix = lookup("document_type_code", prefixes, quoted(OTHER_FILING.prefix))
    return concat(
        expr(f"concat({prefix}, ' ', document_number, ' (')"),
        counterparty_name,
        lit(")"),
    )
