"""Schemas, keys, length limits and foreign keys for all stored tables.

Identifiers such as tax and account numbers are strings to preserve leading zeros. Length limits and foreign
keys are not enforced on read: legacy rows violate them, and the integrity checks report those violations.
"""

from typing import NamedTuple

from deedbook.model.codes import DICTIONARIES
from deedbook.model.form import FORM_FIELDS, SIGNATORY_FIELDS


class Table(NamedTuple):
    """A table's key and DDL schema. A table with no declared schema uses that of the report written to it."""

    key: tuple[str, ...]
    schema: str | None = None
    partition_by: tuple[str, ...] = ()
    write_options: dict[str, str] = {}


class NestedTable(NamedTuple):
    """A child table stored as an array column of its parent table."""

    owner: str
    column: str


class ForeignKey(NamedTuple):
    """A column that references the ID column of the target table."""

    table: str
    column: str
    target: str


_FORM_SCHEMA = ", ".join(f"{name} string" for name in FORM_FIELDS)
_SIGNATORY_SCHEMA = ", ".join(f"{name} string" for name in SIGNATORY_FIELDS)
_UPLOAD_SCHEMA = "upload_id bigint, source_file_name string, username string, uploaded_at timestamp_ntz, sheet_name string"
_ROW_COUNTERS_SCHEMA = (
    "total_rows bigint, valid_rows bigint, warning_rows bigint, invalid_rows bigint"
)
_REQUEST_SCHEMA = """request_seq bigint, requested_at timestamp_ntz, request_kind string, username string,
    legal_entity_short_name string, counterparty_inn string, document_type_code string,
    parent_document_number string, document_date date, document_number string, new_status_code string,
    delivery_channel_code string, generation_status_code string, error_message string, output_format string,
    comment string"""

# Input queues. Delivery is at-least-once, so rows may be duplicated.
INPUT_TABLES = {
    "form_uploads": Table(("upload_id",), f"{_UPLOAD_SCHEMA}, content binary"),
    "document_requests": Table(("request_seq",), _REQUEST_SCHEMA),
}

# Argument columns for each kind of document request.
REQUEST_ARGUMENTS = {
    "CREATE": (
        "legal_entity_short_name",
        "counterparty_inn",
        "document_type_code",
        "parent_document_number",
        "document_date",
        "comment",
    ),
    "STATUS": (
        "document_number",
        "new_status_code",
        "delivery_channel_code",
        "comment",
    ),
    "REGISTER": ("document_number", "generation_status_code", "error_message"),
    "RENDER": ("document_number", "output_format"),
}

STAGING_TABLES = {
    "load_batches": Table(
        ("load_batch_id",),
        f"""load_batch_id bigint, source_file_name string, uploaded_by bigint, uploaded_at timestamp_ntz,
        load_status string, imported_at timestamp_ntz, comment string, {_ROW_COUNTERS_SCHEMA}""",
    ),
    "requisites_raw": Table(
        ("raw_id",),
        f"""raw_id bigint, load_batch_id bigint, row_number int, source_sheet_name string, counterparty_type string,
        {_FORM_SCHEMA}, processing_status string, processed_counterparty_id bigint, created_at timestamp_ntz""",
    ),
}

CORE_TABLES = {
    "counterparties": Table(
        ("counterparty_id",),
        """counterparty_id bigint, full_name string, short_name string, legal_form string, counterparty_type string,
        inn string, kpp string, ogrn string, legal_address string, mailing_address string, phone_number string,
        email_address string, passport_data string,
        bank_accounts array<struct<bank_account_id bigint, account_number string, corr_account string, bik string,
            bank_name string, account_order smallint>>""",
    ),
    "counterparty_signatories": Table(
        ("signatory_id",),
        f"signatory_id bigint, counterparty_id bigint, {_SIGNATORY_SCHEMA}, is_active boolean",
    ),
    "contract_links": Table(
        ("contract_id",),
        """contract_id bigint, legal_entity_id bigint, counterparty_id bigint, created_at timestamp_ntz,
        is_active boolean""",
    ),
    "contract_documents": Table(
        ("document_id",),
        """document_id bigint, contract_id bigint, document_type_code string, document_number string,
        document_date date, parent_document_id bigint, counterparty_signatory_id bigint,
        legal_entity_signatory_id bigint, is_actual boolean, is_archived boolean, comment string""",
    ),
    "document_status_history": Table(
        ("status_history_id",),
        """status_history_id bigint, document_id bigint, status_code string, delivery_channel_code string,
        status_date timestamp_ntz, changed_by bigint, comment string""",
    ),
    "document_generation_log": Table(
        ("generation_id",),
        """generation_id bigint, document_id bigint, template_id bigint, generated_by bigint,
        generated_at timestamp_ntz, generation_status_code string, generated_file_name string,
        generated_file_path string, error_message string""",
    ),
    "legal_entities": Table(
        ("legal_entity_id",),
        f"""legal_entity_id bigint, full_name string, short_name string,
        signatories array<struct<signatory_id bigint, {_SIGNATORY_SCHEMA}, is_active boolean>>,
        templates array<struct<template_id bigint, document_type_code string, template_name string,
            template_path string, template_version string, is_active boolean, content binary>>""",
    ),
    "app_users": Table(
        ("user_id",),
        """user_id bigint, username string, full_name string, role_code string, email string, is_active boolean,
        created_at timestamp_ntz""",
    ),
}

# An export directory stores each of these tables as ``<name>.parquet``, either a file or a directory of files.
EXPORTED_TABLES = INPUT_TABLES | STAGING_TABLES | CORE_TABLES

_REQUEST_OUTCOMES = Table(
    ("request_seq",),
    """request_seq bigint, request_kind string, outcome string, document_id bigint, document_number string,
    planned_file_name string, new_status_code string, previous_status_code string, status_history_id bigint,
    generation_id bigint, template_id bigint, generation_status_code string, generated_file_name string,
    generated_file_path string, body_text string, error_message string""",
)
_REJECTED_REQUESTS = Table(
    ("request_seq",), f"{_REQUEST_SCHEMA}, reason string, rejected_at timestamp_ntz"
)

# Job outcomes and their reasons. A restarted job also uses the outcome tables to skip completed work.
LEDGER_TABLES = {
    "upload_outcomes": Table(
        ("upload_id",),
        """upload_id bigint, outcome string, source_sheet_name string, counterparty_type string, inn string,
        full_name string, filled_fields bigint, uploaded_by bigint, load_batch_id bigint, uploaded_at timestamp_ntz,
        byte_count bigint""",
    ),
    "rejected_uploads": Table(
        ("upload_id",), f"{_UPLOAD_SCHEMA}, reason string, rejected_at timestamp_ntz"
    ),
    "validation_findings": Table(
        ("raw_id", "field_name", "error_code"),
        """raw_id bigint, field_name string, error_code string, load_batch_id bigint, row_number int, severity string,
        error_message string, created_at timestamp_ntz""",
    ),
    "raw_row_states": Table(
        ("raw_id",),
        "raw_id bigint, processing_status string, processed_counterparty_id bigint",
    ),
    "rejected_batches": Table(
        ("load_batch_id",),
        "load_batch_id bigint, reason string, rejected_at timestamp_ntz",
    ),
    "onboarding_outcomes": Table(
        ("load_batch_id",),
        "load_batch_id bigint, outcome string, error_count bigint, warning_count bigint, counterparty_id bigint",
    ),
    "request_outcomes": _REQUEST_OUTCOMES,
    "rejected_requests": _REJECTED_REQUESTS,
    "pdf_request_outcomes": _REQUEST_OUTCOMES,
    "rejected_pdf_requests": _REJECTED_REQUESTS,
    "file_clashes": Table(
        (),
        "generated_file_path string, document_id bigint, saved_document_id bigint, found_at timestamp_ntz",
    ),
    "audit_log": Table(
        ("audit_id",),
        """audit_id bigint, table_name string, record_id bigint, operation string, old_data string, new_data string,
        source_raw_id bigint, request_seq bigint, document_number string, changed_by bigint,
        changed_at timestamp_ntz""",
    ),
}

DICTIONARY_TABLES = {
    name: Table(("code",), "id bigint, code string, name string, is_final boolean")
    for name in DICTIONARIES
}

REPORT_TABLES = {
    "contract_status": Table(("document_id",)),
    "document_generation_queue": Table(("document_id",)),
    "counterparty_completeness": Table(("counterparty_id",)),
    "incremental_registry": Table(("document_id",)),
    "latest_events": Table(("document_id",)),
    "latest_attempts": Table(("document_id",)),
    "counterparty_history": Table(("inn", "version")),
    "source_manifest": Table(("upload_id",)),
    "importable_rows": Table(("raw_id",)),
    "invalid_rows": Table(("raw_id",)),
    "monthly_status_snapshots": Table(
        ("month", "legal_entity_id", "status_code"),
        "legal_entity_id bigint, status_code string, document_count bigint, month date",
        partition_by=("month",),
    ),
}

# Tables maintained by the streaming jobs.
LIVE_TABLES = {
    "inn_tallies": Table(
        ("load_batch_id", "inn"),
        f"load_batch_id bigint, inn string, {_ROW_COUNTERS_SCHEMA}",
    ),
    "batch_verdicts": Table(
        ("load_batch_id",),
        f"load_batch_id bigint, load_status string, {_ROW_COUNTERS_SCHEMA}",
    ),
    "current_statuses": Table(
        ("document_id",),
        """document_id bigint, status_history_id bigint, current_status_code string, delivery_channel_code string,
        last_status_date timestamp_ntz, requires_action boolean, event_count bigint""",
    ),
    "numbered_documents": Table(
        ("request_seq",),
        """request_seq bigint, document_type_code string, legal_entity_id bigint, counterparty_id bigint,
        document_date date, parent_document_number string, outcome string, document_number string""",
    ),
    "live_generation_queue": Table(
        ("document_id",),
        """document_id bigint, document_number string, queue_reason string, last_generated_at timestamp_ntz,
        last_generation_error string, error_count bigint""",
    ),
    "hourly_generation_errors": Table(
        ("window_start",),
        "window_start timestamp_ntz, attempt_count bigint, error_count bigint, error_rate double, is_alert boolean",
    ),
    "send_answers": Table(
        ("status_history_id",),
        "status_history_id bigint, document_id bigint, status_date timestamp_ntz",
    ),
    "unanswered_sends": Table(
        ("status_history_id",),
        """status_history_id bigint, document_id bigint, delivery_channel_code string, sent_at timestamp_ntz,
        deadline timestamp_ntz""",
    ),
}


def _lookup_table(key: tuple[str, ...], schema: str) -> Table:
    """Define a table for point lookups on its first key column, using small row groups with Bloom filters."""
    options = {
        "parquet.block.row.count.limit": "10000",
        "parquet.page.row.count.limit": "1000",
        f"parquet.enable.dictionary#{key[0]}": "false",
        f"parquet.bloom.filter.enabled#{key[0]}": "true",
        f"parquet.bloom.filter.fpp#{key[0]}": "0.00001",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": "65536",
    }
    return Table(("bucket", *key), f"{schema}, bucket int", ("bucket",), options)


# Tables that streaming jobs look up by key: their own state and indexes on the core tables.
LOOKUP_TABLES = {
    "document_standings": _lookup_table(
        ("document_number",),
        f"""{CORE_TABLES["contract_documents"].schema}, current_status_code string, last_status_date timestamp_ntz,
        applied_count bigint, rejected_count bigint, last_applied_seq bigint""",
    ),
    "serial_ranges": _lookup_table(
        ("series", "first_serial"),
        "series string, first_serial bigint, last_serial bigint",
    ),
    "contract_counters": _lookup_table(
        ("entity_day",), "entity_day string, contract_count bigint"
    ),
    "addendum_counters": _lookup_table(
        ("parent_document_number", "legal_entity_id", "counterparty_id"),
        """parent_document_number string, legal_entity_id bigint, counterparty_id bigint, parent_document_id bigint,
        addendum_count bigint""",
    ),
    "signing_counterparties": _lookup_table(
        ("counterparty_inn",),
        """counterparty_inn string, counterparty_id bigint, counterparty_short_name string,
        counterparty_full_name string, counterparty_signatory_id bigint""",
    ),
    "known_tax_numbers": _lookup_table(("inn",), "inn string"),
    "known_uploads": _lookup_table(("upload_key",), "upload_key string"),
}

# Each search index has a table of result rows and a postings table that maps trigrams to pages of those rows.
SEARCH_INDEXES = {
    f"search_{name}_{part}": Table(
        key, write_options={"parquet.page.row.count.limit": "1000"}
    )
    for name in ("registry", "generation_queue", "documents", "ready_counterparties")
    for part, key in (("rows", ("page", "bit")), ("postings", ()))
}

# Quarantine table for the invalid rows of each cleanable core table, in dependency order (referenced tables first).
QUARANTINE_TABLE_NAMES = {
    name: f"quarantined_{name}"
    for name in CORE_TABLES
    if name not in ("legal_entities", "app_users")
}
QUARANTINE_TABLES = {
    quarantine_name: Table(
        CORE_TABLES[name].key,
        f"{CORE_TABLES[name].schema}, reason string, distance bigint",
    )
    for name, quarantine_name in QUARANTINE_TABLE_NAMES.items()
} | {"core_reconciliation": Table(("table_name",))}

# Validation and import update two columns of a raw row and never its form fields. Those columns are written to a
# separate narrow table, which is merged with the wide rows on read.
OVERLAY_TABLE_NAMES = {"requisites_raw": "raw_row_states"}

# Validation and import overwrite nearly every row of these narrow tables, so change volume scales with table size.
FREQUENTLY_UPDATED_TABLES = ("load_batches", "raw_row_states", "validation_findings")

NESTED_TABLES = {
    "bank_accounts": NestedTable("counterparties", "bank_accounts"),
    "legal_entity_signatories": NestedTable("legal_entities", "signatories"),
    "document_templates": NestedTable("legal_entities", "templates"),
}

# Data embedded in core rows that a deployment also stores as separate tables.
CHILD_TABLES = {
    "bank_accounts": Table(("bank_account_id",)),
    "legal_entity_signatories": Table(("signatory_id",)),
    "document_templates": Table(("template_id",)),
    "individual_entrepreneur_details": Table(("counterparty_id",)),
}

TABLES = (
    EXPORTED_TABLES
    | LEDGER_TABLES
    | DICTIONARY_TABLES
    | REPORT_TABLES
    | LIVE_TABLES
    | LOOKUP_TABLES
    | SEARCH_INDEXES
    | QUARANTINE_TABLES
    | CHILD_TABLES
)

FOREIGN_KEYS = (
    ForeignKey("load_batches", "uploaded_by", "app_users"),
    ForeignKey("requisites_raw", "load_batch_id", "load_batches"),
    ForeignKey("requisites_raw", "processed_counterparty_id", "counterparties"),
    ForeignKey("counterparty_signatories", "counterparty_id", "counterparties"),
    ForeignKey("contract_links", "legal_entity_id", "legal_entities"),
    ForeignKey("contract_links", "counterparty_id", "counterparties"),
    ForeignKey("contract_documents", "contract_id", "contract_links"),
    ForeignKey("contract_documents", "parent_document_id", "contract_documents"),
    ForeignKey(
        "contract_documents", "counterparty_signatory_id", "counterparty_signatories"
    ),
    ForeignKey(
        "contract_documents", "legal_entity_signatory_id", "legal_entity_signatories"
    ),
    ForeignKey("document_status_history", "document_id", "contract_documents"),
    ForeignKey("document_status_history", "changed_by", "app_users"),
    ForeignKey("document_generation_log", "document_id", "contract_documents"),
    ForeignKey("document_generation_log", "template_id", "document_templates"),
    ForeignKey("document_generation_log", "generated_by", "app_users"),
)

# Foreign key columns that may be null.
NULLABLE_FOREIGN_KEYS = (
    "uploaded_by",
    "processed_counterparty_id",
    "parent_document_id",
    "counterparty_signatory_id",
    "legal_entity_signatory_id",
    "changed_by",
    "generated_by",
)

# Business keys that must be unique within each core table.
UNIQUE_KEYS = {
    "counterparties": ("inn",),
    "contract_links": ("legal_entity_id", "counterparty_id"),
    "contract_documents": ("document_number",),
}

# The table and column that reference each code list.
CODE_COLUMNS = {
    "document_types": ("contract_documents", "document_type_code"),
    "document_statuses": ("document_status_history", "status_code"),
    "delivery_channels": ("document_status_history", "delivery_channel_code"),
    "generation_statuses": ("document_generation_log", "generation_status_code"),
    "user_roles": ("app_users", "role_code"),
}

# Maximum lengths in characters.
MAX_NUMBER_LENGTH = 100
MAX_FILE_NAME_LENGTH = 255
LENGTH_LIMITS = {
    "load_batches": {"source_file_name": MAX_FILE_NAME_LENGTH},
    "requisites_raw": {"source_sheet_name": 255, "counterparty_type": 50}
    | {name: field.limit for name, field in FORM_FIELDS.items() if field.limit},
    "counterparties": {
        "full_name": 500,
        "short_name": 255,
        "legal_form": 50,
        "counterparty_type": 50,
        "inn": 12,
        "kpp": 9,
        "ogrn": 15,
        "phone_number": 100,
        "email_address": 255,
    },
    "bank_accounts": {"bank_name": 255},
}


def id_column(table: str) -> str:
    """Return the name of the table's surrogate key column."""
    return TABLES[table].key[0]
