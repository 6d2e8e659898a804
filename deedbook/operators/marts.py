"""SQL definitions of the three data marts and their shared subqueries.

Each definition is a Spark SQL template with ``$name`` placeholders for tables, so the same SQL backs both the
DataFrame functions below and the permanent views of a deployed warehouse.

The logs are deduplicated to one row per document before any join, which prevents fan-out. The
``row_number() = 1`` filters run map-side first, which reduces skew from hot documents before the shuffle. Links and
parties are joined first, and the resulting wide rows are joined to the documents last, after all filters. There are
no join hints: Spark broadcasts a side only after checking its size, and otherwise splits skewed partitions.
"""

from collections.abc import Mapping
from datetime import datetime
from string import Template

from pyspark.sql import DataFrame

from deedbook.functions.sql import (
    is_digit_string,
    is_not_blank,
    is_in,
    timestamp_literal,
)
from deedbook.model.codes import ACTION_STATUSES, COMPANY, ENTREPRENEUR, FINAL_STATUSES

LATEST_EVENTS = """
    SELECT * EXCEPT (recency) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY document_id ORDER BY status_date DESC, status_history_id DESC) AS recency
        FROM $document_status_history)
    WHERE recency = 1"""

LATEST_ATTEMPTS = """
    SELECT * EXCEPT (recency) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY document_id ORDER BY generated_at DESC, generation_id DESC) AS recency
        FROM $document_generation_log)
    WHERE recency = 1"""

# The active template with the highest id per legal entity and document type.
ACTIVE_TEMPLATES = """
    SELECT legal_entity_id, template.* FROM (
        SELECT legal_entity_id, template, row_number() OVER (
            PARTITION BY legal_entity_id, template.document_type_code
            ORDER BY template.template_id DESC, list_position) AS recency
        FROM $legal_entities LATERAL VIEW posexplode(templates) AS list_position, template
        WHERE template.is_active)
    WHERE recency = 1"""

# Contract links inner-joined to their legal entity and counterparty details.
PARTIES = """
    SELECT contract_id, legal_entity_id, own.short_name AS legal_entity_short_name,
        own.full_name AS legal_entity_full_name, counterparty_id, counterparty_type,
        other.full_name AS counterparty_full_name, other.short_name AS counterparty_short_name,
        inn, kpp, ogrn, legal_address, mailing_address, phone_number, email_address,
        get(filter(bank_accounts, account -> account.account_order = 1), 0) AS first_account
    FROM $contract_links
    JOIN $legal_entities AS own USING (legal_entity_id)
    JOIN $counterparties AS other USING (counterparty_id)"""

DOCUMENTS_WITH_PARTIES = (
    f"SELECT * FROM $contract_documents JOIN ({PARTIES}) USING (contract_id)"
)

# Registry columns derived from the latest status event and the latest render attempt.
REGISTRY_STATUSES = f"""
    SELECT document_id, status_history_id, status_code AS current_status_code,
        {is_in("status_code", FINAL_STATUSES)} AS is_final_status, delivery_channel_code,
        status_date AS last_status_date, username AS status_changed_by, comment AS status_comment
    FROM ({LATEST_EVENTS}) LEFT JOIN $app_users ON user_id = changed_by"""

REGISTRY_ATTEMPTS = f"""
    SELECT document_id, generation_id, generation_status_code, generated_file_name, generated_file_path,
        generated_at, username AS generated_by
    FROM ({LATEST_ATTEMPTS}) LEFT JOIN $app_users ON user_id = generated_by"""

REGISTRY_FLAGS = {
    "is_generated": "generation_id IS NOT NULL",
    "requires_action": is_in("current_status_code", ACTION_STATUSES),
}

# The reason an open document is queued for rendering, based on its latest attempt; null if it is not queued.
QUEUE_REASON_SQL = """
    CASE WHEN generation_id IS NULL THEN 'NOT_GENERATED'
        WHEN generation_status_code = 'ERROR' THEN 'RETRY_REQUIRED' END"""

# The equivalent predicate on a registry row, so reports can avoid joining the two marts.
IS_QUEUED = "is_actual AND NOT is_archived AND (NOT is_generated OR generation_status_code = 'ERROR')"

_DOCUMENT_BASE_COLUMNS = """document_id, document_number, document_date, document_type_code, legal_entity_id,
    legal_entity_short_name, legal_entity_full_name, counterparty_id, counterparty_type, counterparty_full_name,
    counterparty_short_name, inn"""

# Registry rows, including the ids of their source log rows.
REGISTRY_WITH_LOG_IDS = f"""
    SELECT {_DOCUMENT_BASE_COLUMNS}, kpp, ogrn, is_actual, is_archived,
        event.* EXCEPT (document_id), attempt.* EXCEPT (document_id),
        {", ".join(f"{condition} AS {flag}" for flag, condition in REGISTRY_FLAGS.items())},
        $as_of AS mart_updated_at
    FROM $contract_documents
    LEFT JOIN ({REGISTRY_STATUSES}) AS event USING (document_id)
    LEFT JOIN ({REGISTRY_ATTEMPTS}) AS attempt USING (document_id)
    JOIN ({PARTIES}) USING (contract_id)"""

CONTRACT_STATUS = (
    f"SELECT * EXCEPT (status_history_id, generation_id) FROM ({REGISTRY_WITH_LOG_IDS})"
)

# A registry variant that skips the user lookup, for reports that do not need usernames.
_EMPTY_USERS_SQL = "(SELECT 0L AS user_id, '' AS username WHERE false)"
DOCUMENT_STATES = f"""
    SELECT * EXCEPT (status_changed_by, generated_by, mart_updated_at)
    FROM ({Template(CONTRACT_STATUS).safe_substitute(app_users=_EMPTY_USERS_SQL)})"""

QUEUED_DOCUMENTS = f"""
    SELECT * FROM (
        SELECT document.*, generation_status_code AS last_generation_status_code, generated_at AS last_generated_at,
            generated_file_name AS last_generated_file_name, generated_file_path AS last_generated_file_path,
            error_message AS last_generation_error, {QUEUE_REASON_SQL} AS queue_reason
        FROM $contract_documents AS document
        LEFT JOIN ({LATEST_ATTEMPTS}) USING (document_id)
        WHERE is_actual AND NOT is_archived AND {QUEUE_REASON_SQL} IS NOT NULL)
    JOIN ({PARTIES}) USING (contract_id)"""

GENERATION_QUEUE = f"""
    SELECT {_DOCUMENT_BASE_COLUMNS}, template_id, template_name, template_path, template_version,
        last_generation_status_code, last_generated_at, last_generated_file_name, last_generated_file_path,
        last_generation_error, queue_reason, template.is_active IS NOT NULL AS has_active_template,
        $as_of AS mart_updated_at
    FROM ({QUEUED_DOCUMENTS})
    LEFT JOIN ({ACTIVE_TEMPLATES}) AS template USING (legal_entity_id, document_type_code)"""


def _case_by_counterparty_type(company_expr: str, entrepreneur_expr: str) -> str:
    return f"CASE counterparty_type WHEN '{COMPANY}' THEN {company_expr} WHEN '{ENTREPRENEUR}' THEN {entrepreneur_expr} END"


# Contract readiness checks: flag -> (condition, field name reported on failure, or null to report none).
# A sole proprietor with a kpp fails that check although no field is missing, so readiness is derived from the flags.
_COMPLETENESS_CHECKS = {
    "has_full_name": (is_not_blank("full_name"), "'full_name'"),
    "has_valid_inn": (
        _case_by_counterparty_type(
            is_digit_string("inn", 10), is_digit_string("inn", 12)
        ),
        _case_by_counterparty_type("'inn'", "'inn'"),
    ),
    "has_valid_kpp": (
        _case_by_counterparty_type(is_digit_string("kpp", 9), "kpp IS NULL"),
        _case_by_counterparty_type("'kpp'", "NULL"),
    ),
    "has_valid_ogrn": (
        _case_by_counterparty_type(
            is_digit_string("ogrn", 13), is_digit_string("ogrn", 15)
        ),
        _case_by_counterparty_type("'ogrn'", "'ogrnip'"),
    ),
    "has_legal_address": (is_not_blank("legal_address"), "'legal_address'"),
    "has_mailing_address": (is_not_blank("mailing_address"), "'mailing_address'"),
    "has_active_signatory": ("active_signatories > 0", "'active_signatory'"),
    "has_bank_account": ("array_size(bank_accounts) > 0", "'bank_account'"),
    "has_required_passport_data": (
        _case_by_counterparty_type("true", is_not_blank("passport_data")),
        _case_by_counterparty_type("NULL", "'passport_data'"),
    ),
}
_COMPLETENESS_FLAGS_SQL = ", ".join(
    f"coalesce({condition}, false) AS {flag}"
    for flag, (condition, _) in _COMPLETENESS_CHECKS.items()
)
_MISSING_FIELDS_SQL = ", ".join(
    f"IF({flag}, NULL, {field_name})"
    for flag, (_, field_name) in _COMPLETENESS_CHECKS.items()
)

COUNTERPARTY_COMPLETENESS = f"""
    SELECT *, array_compact(array({_MISSING_FIELDS_SQL})) AS missing_required_fields,
        {" AND ".join(_COMPLETENESS_CHECKS)} AS is_ready_for_contract, $as_of AS mart_updated_at
    FROM (
        SELECT counterparty_id, counterparty_type, legal_form, full_name, short_name, inn, kpp, ogrn,
            legal_address, mailing_address, phone_number, email_address,
            coalesce(active_signatories, 0) AS active_signatory_count,
            bigint(coalesce(array_size(bank_accounts), 0)) AS bank_account_count,
            {_case_by_counterparty_type("NULL", "passport_data")} AS passport_data,
            {_COMPLETENESS_FLAGS_SQL}, {is_not_blank("email_address")} AS has_email, {is_not_blank("phone_number")} AS has_phone
        FROM $counterparties
        LEFT JOIN (
            SELECT counterparty_id, count(*) AS active_signatories
            FROM $counterparty_signatories WHERE is_active GROUP BY counterparty_id
        ) USING (counterparty_id))"""

# Mart definitions keyed by view name.
MARTS = {
    "contract_status": CONTRACT_STATUS,
    "document_generation_queue": GENERATION_QUEUE,
    "counterparty_completeness": COUNTERPARTY_COMPLETENESS,
}


def get_referenced_tables(definition: str) -> list[str]:
    """Return the names of the tables referenced by a SQL definition."""
    return [name for name in Template(definition).get_identifiers() if name != "as_of"]


def render_sql(
    definition: str, table_names: Mapping[str, str], as_of: datetime | None = None
) -> str:
    """Substitute table names into a SQL definition. Without ``as_of``, rows are timestamped at query time."""
    return Template(definition).substitute(
        table_names, as_of=timestamp_literal(as_of) if as_of else "localtimestamp()"
    )


def evaluate_definition(
    definition: str, tables: Mapping[str, DataFrame], as_of: datetime | None = None
) -> DataFrame:
    """Build a lazy DataFrame from a SQL definition over the given tables."""
    input_dfs = {name: tables[name] for name in get_referenced_tables(definition)}
    spark = next(iter(input_dfs.values())).sparkSession
    return spark.sql(
        render_sql(definition, {name: f"{{{name}}}" for name in input_dfs}, as_of),
        **input_dfs,
    )


def latest_events(history_df: DataFrame) -> DataFrame:
    """Return the latest status event per document. The id only breaks ties, so a backdated event is never chosen."""
    return evaluate_definition(LATEST_EVENTS, {"document_status_history": history_df})


def get_active_templates(entities_df: DataFrame) -> DataFrame:
    """Return the active template for each legal entity and document type."""
    return evaluate_definition(ACTIVE_TEMPLATES, {"legal_entities": entities_df})


def get_documents_with_parties(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return documents inner-joined to their contract link, legal entity and counterparty details."""
    return evaluate_definition(DOCUMENTS_WITH_PARTIES, tables)


def get_queued_documents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the documents in the generation queue with full party details."""
    return evaluate_definition(QUEUED_DOCUMENTS, tables)


def contract_status(
    tables: Mapping[str, DataFrame], as_of: datetime | None = None
) -> DataFrame:
    """Build the registry: one row per document with its parties, current status and latest render attempt."""
    return evaluate_definition(CONTRACT_STATUS, tables, as_of)


def get_document_states(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the registry without the username columns and ``mart_updated_at``."""
    return evaluate_definition(DOCUMENT_STATES, tables)


def generation_queue(
    tables: Mapping[str, DataFrame], as_of: datetime | None = None
) -> DataFrame:
    """Return current, unarchived documents that were never rendered or whose latest attempt failed."""
    return evaluate_definition(GENERATION_QUEUE, tables, as_of)


def counterparty_completeness(
    tables: Mapping[str, DataFrame], as_of: datetime | None = None
) -> DataFrame:
    """Return one row per counterparty with its completeness flags and contract readiness."""
    return evaluate_definition(COUNTERPARTY_COMPLETENESS, tables, as_of)
