"""Build template context, render documents in bulk, and validate registrations of externally rendered documents."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from deedbook.functions import naming
from deedbook.functions.sql import (
    first_matching_code,
    is_in,
    null_unless,
    timestamp_literal,
)
from deedbook.model.codes import GENERATION_STATUSES
from deedbook.model.form import BANK_FIELDS, SIGNATORY_FIELDS
from deedbook.model.tables import MAX_FILE_NAME_LENGTH
from deedbook.operators.groups import first_per_group, skew_join
from deedbook.operators.lineage import materialize, union_all
from deedbook.operators.marts import get_active_templates, get_documents_with_parties
from deedbook.operators.parties import (
    lookup_requested_rows,
    with_document,
    with_user_id,
)
from deedbook.sources.document_files import WRITE_ORDER, TEMPLATE_KEY, render_files

# Template placeholders mapped to the SQL expressions that populate them.
CONTEXT_FIELDS = {
    "document_id": "document_id",
    "document_number": "document_number",
    "document_date": "printed_date",
    "document_date_ru": "printed_date",
    "document_type_code": "document_type_code",
    "legal_entity_id": "legal_entity_id",
    "legal_entity_short_name": "legal_entity_short_name",
    "legal_entity_full_name": "legal_entity_full_name",
    "counterparty_id": "counterparty_id",
    "counterparty_type": "counterparty_type",
    "counterparty_full_name": "counterparty_full_name",
    "counterparty_short_name": "counterparty_short_name",
    "counterparty_inn": "inn",
    "counterparty_kpp": "kpp",
    "counterparty_ogrn": "ogrn",
    "counterparty_legal_address": "legal_address",
    "counterparty_mailing_address": "mailing_address",
    "counterparty_phone_number": "phone_number",
    "counterparty_email_address": "email_address",
    **{
        f"counterparty_signatory_{name}": f"counterparty_signatory.{name}"
        for name in SIGNATORY_FIELDS
    },
    **{
        f"legal_entity_signatory_{name}": f"legal_entity_signatory.{name}"
        for name in SIGNATORY_FIELDS
    },
    **{f"counterparty_{name}_1": f"first_account.{name}" for name in BANK_FIELDS},
    "template_id": "template_id",
    "template_name": "template_name",
    "template_path": "template_path",
}

FORMATS = ("DOCX", "PDF")
ATTEMPT_KEY = ["document_id", "extension"]
ATTEMPT_COLUMNS = (
    "document_id",
    "template_id",
    "generated_file_name",
    "generated_file_path",
)

_REJECTION_CONDITIONS = {
    "UNKNOWN_DOCUMENT": "document_id IS NULL",
    "NO_ACTIVE_TEMPLATE": "NOT has_active_template",
    "UNKNOWN_USER": "user_id IS NULL",
}


def with_active_template(documents_df: DataFrame, entities_df: DataFrame) -> DataFrame:
    """Add ``has_active_template`` and the active template's id, name and path."""
    templates_df = get_active_templates(entities_df).selectExpr(
        *TEMPLATE_KEY,
        "template_id",
        "template_name",
        "template_path",
        "true AS has_active_template",
    )
    return skew_join(documents_df, templates_df, TEMPLATE_KEY).fillna(
        {"has_active_template": False}
    )


def with_template_fields(
    tables: Mapping[str, DataFrame], documents_df: DataFrame
) -> DataFrame:
    """Add a ``fields`` struct containing the ``CONTEXT_FIELDS`` as non-null strings.

    ``documents_df`` must already include party and template columns. The signatories are those recorded when the
    document was created, even if they are no longer active.
    """
    signatory_struct = f"struct({', '.join(SIGNATORY_FIELDS)})"
    counterparty_signatories_df = tables["counterparty_signatories"].selectExpr(
        "signatory_id AS counterparty_signatory_id",
        f"{signatory_struct} AS counterparty_signatory",
    )
    entity_signatories_df = first_per_group(
        tables["legal_entity_signatories"],
        ["legal_entity_id", "signatory_id"],
        "list_position",
    )
    entity_signatories_df = entity_signatories_df.selectExpr(
        "legal_entity_id",
        "signatory_id AS legal_entity_signatory_id",
        f"{signatory_struct} AS legal_entity_signatory",
    )
    joined_df = skew_join(
        documents_df, counterparty_signatories_df, "counterparty_signatory_id"
    )
    joined_df = skew_join(
        joined_df,
        entity_signatories_df,
        ["legal_entity_id", "legal_entity_signatory_id"],
    )
    context_df = joined_df.withColumn(
        "printed_date", naming.format_document_date(col("document_date"))
    )
    field_exprs = ", ".join(
        f"coalesce(string({expr}), '') AS {name}"
        for name, expr in CONTEXT_FIELDS.items()
    )
    return context_df.selectExpr(
        *documents_df.columns, f"struct({field_exprs}) AS fields"
    )


def with_output_path(
    documents_df: DataFrame, base_path: str = naming.OUTPUT_BASE
) -> DataFrame:
    """Add each document's output file name and path. Requires the party columns and an ``extension`` column."""
    with_file_name_df = documents_df.withColumn(
        "generated_file_name", naming.output_file_name(col("extension"))
    )
    return with_file_name_df.withColumn(
        "generated_file_path",
        naming.output_file_path(col("generated_file_name"), base_path),
    )


def render_documents(
    tables: Mapping[str, DataFrame], documents_df: DataFrame, output_dir: str
) -> DataFrame:
    """Render one file per row under ``output_dir``. Requires party, template and ``extension`` columns.

    Returns one attempt per row, with ``generation_status_code`` SUCCESS and a ``body_text``, or ERROR and an
    ``error_message``. Rendering is eager, so the files exist when this returns.

    Numbers such as A/1 and A_1 map to the same path. Documents that share a path are written by a single task in a
    fixed order, so the final file content is deterministic; ``file_clashes`` reports which document it holds.
    """
    jobs_df = with_output_path(with_template_fields(tables, documents_df))
    jobs_df = jobs_df.select(*ATTEMPT_COLUMNS, *TEMPLATE_KEY, "extension", "fields")
    rendered_df = render_files(
        jobs_df, get_active_templates(tables["legal_entities"]), output_dir
    )
    status_expr = (
        "IF(error_message IS NULL, 'SUCCESS', 'ERROR') AS generation_status_code"
    )
    return materialize(rendered_df.selectExpr("*", status_expr))


def file_clashes(
    attempts_df: DataFrame, log_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Return documents whose file these attempts overwrote with another document, given as ``saved_document_id``.

    The overwritten document may come from these attempts or from an earlier run recorded in ``log_df``.
    """
    is_success = "generation_status_code = 'SUCCESS'"
    path_column = "generated_file_path"
    last_written_expr = (
        f"max(struct({', '.join(WRITE_ORDER)})).document_id AS saved_document_id"
    )
    last_written_df = (
        attempts_df.filter(is_success)
        .groupBy(path_column)
        .agg(F.expr(last_written_expr))
    )
    all_writes_df = union_all(
        df.filter(is_success).select(path_column, "document_id")
        for df in (attempts_df, log_df)
    )
    overwritten_df = (
        skew_join(all_writes_df, last_written_df, path_column, "inner")
        .filter("document_id <> saved_document_id")
        .distinct()
    )
    return overwritten_df.selectExpr("*", f"{timestamp_literal(as_of)} AS found_at")


def process_render_requests(
    tables: Mapping[str, DataFrame],
    requests_df: DataFrame,
    output_dir: str,
    formats: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Render the requested documents. Returns the requests with an ``outcome`` column, and the render attempts.

    Each document is rendered once per format, regardless of duplicate requests. Requests for a format not in
    ``formats`` are rejected. Each request includes its attempt's columns except the large ``body_text``, which can be
    retrieved by joining on ``ATTEMPT_KEY``.
    """
    if not set(formats) <= set(FORMATS):
        raise ValueError(f"Only {' and '.join(FORMATS)} can be rendered.")
    is_supported = is_in("upper(output_format)", formats)
    documents_df = materialize(
        _get_requested_documents(tables, requests_df.filter(is_supported))
    )
    rejection_conditions = {
        "UNSUPPORTED_FORMAT": f"NOT {is_supported}",
        **_REJECTION_CONDITIONS,
    }
    validated_df = with_document(
        with_user_id(requests_df, tables["app_users"]), documents_df
    ).selectExpr(
        *requests_df.columns,
        "user_id",
        "lower(output_format) AS extension",
        f"{first_matching_code(rejection_conditions, None)} AS rejection",
        *null_unless("rejection IS NULL", "document_id"),
    )
    validated_df = materialize(validated_df)
    attempt_keys_df = (
        validated_df.filter("rejection IS NULL").select(ATTEMPT_KEY).distinct()
    )
    attempts_df = render_documents(
        tables, documents_df.join(attempt_keys_df, "document_id"), output_dir
    )
    results_df = skew_join(
        validated_df, attempts_df.drop("body_text", *TEMPLATE_KEY), ATTEMPT_KEY
    )
    return (
        results_df.selectExpr(
            "* EXCEPT (rejection)",
            "coalesce(rejection, generation_status_code) AS outcome",
        ),
        attempts_df,
    )


def process_registration_requests(
    tables: Mapping[str, DataFrame], requests_df: DataFrame
) -> DataFrame:
    """Validate requests to register external renders, adding an ``outcome`` and, if LOGGED, the attempt to log."""
    documents_df = _get_requested_documents(tables, requests_df).withColumns(
        {
            "generated_file_name": naming.planned_file_name(),
            "generated_file_path": naming.registered_file_path(),
        }
    )
    rejection_conditions = {
        **_REJECTION_CONDITIONS,
        "UNKNOWN_STATUS": f"NOT {is_in('generation_status_code', GENERATION_STATUSES)}",
        "NAME_TOO_LONG": f"length(generated_file_name) > {MAX_FILE_NAME_LENGTH}",
    }
    registrations_df = requests_df.fillna({"generation_status_code": "SUCCESS"})
    return with_document(
        with_user_id(registrations_df, tables["app_users"]), documents_df
    ).selectExpr(
        *requests_df.columns,
        "user_id",
        f"{first_matching_code(rejection_conditions, 'LOGGED')} AS outcome",
        *null_unless("outcome = 'LOGGED'", *ATTEMPT_COLUMNS),
    )


def _get_requested_documents(
    tables: Mapping[str, DataFrame], requests_df: DataFrame
) -> DataFrame:
    documents_df = lookup_requested_rows(
        get_documents_with_parties(tables),
        requests_df,
        "document_number",
        "document_id",
    )
    return with_active_template(documents_df, tables["legal_entities"])
