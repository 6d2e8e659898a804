"""Jobs that apply ``document_requests``: one per request kind, and one for all kinds together."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deedbook.functions.sql import null_unless, quoted
from deedbook.operators.rendering import ATTEMPT_COLUMNS
from deedbook.plans.documents.requests import Ledger, apply_requests
from deedbook.session import DEFAULT_AS_OF
from deedbook.sources.warehouse import Warehouse

PDF_LEDGER = Ledger("pdf_request_outcomes", "rejected_pdf_requests")

_RENDER_RESULT_COLUMNS = (*ATTEMPT_COLUMNS, "body_text", "error_message")


def create_documents(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply the CREATE requests, creating numbered documents with a contract link and an initial GENERATED event."""
    outcomes = _apply_requests_of_kind(
        Warehouse(spark, folder, output), "CREATE", as_of
    )
    return outcomes.select(
        "request_seq", "outcome", "document_id", "document_number", "planned_file_name"
    )


def update_document_statuses(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply the STATUS requests to the append-only history.

    Repeated statuses and changes to archived documents are rejected.
    """
    outcomes = _apply_requests_of_kind(
        Warehouse(spark, folder, output), "STATUS", as_of
    )
    return outcomes.select(
        "request_seq",
        "outcome",
        "document_number",
        "new_status_code",
        "previous_status_code",
        "status_history_id",
    )


def register_generations(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply the REGISTER requests, which log an external render against the document's active template."""
    outcomes = _apply_requests_of_kind(
        Warehouse(spark, folder, output), "REGISTER", as_of
    )
    return outcomes.selectExpr(
        "request_seq",
        "outcome",
        "generation_id",
        "document_id",
        "template_id",
        *null_unless("outcome = 'LOGGED'", "generation_status_code", "error_message"),
        "generated_file_name",
        "generated_file_path",
    )


def generate_documents(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply the RENDER requests: save each document as DOCX under ``output`` and log the attempt."""
    outcomes = _apply_requests_of_kind(
        Warehouse(spark, folder, output), "RENDER", as_of
    )
    return outcomes.select("request_seq", "outcome", *_RENDER_RESULT_COLUMNS)


def generate_pdf_documents(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply the RENDER requests whose format is PDF or null, saving a plain-text PDF of each document.

    This job tracks outcomes in its own tables, so it can run before or after the jobs that reject PDF as unsupported.
    """
    warehouse = Warehouse(spark, folder, output)
    requests = warehouse["document_requests"].fillna({"output_format": "PDF"})
    requests = requests.filter(
        "request_kind = 'RENDER' AND upper(output_format) = 'PDF'"
    )
    apply_requests(
        warehouse, requests, as_of, kinds=["RENDER"], formats=["PDF"], ledger=PDF_LEDGER
    )
    return warehouse[PDF_LEDGER.outcomes].select(
        "request_seq", "outcome", *_RENDER_RESULT_COLUMNS
    )


def replay_document_requests(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    formats: Sequence[str] = ("DOCX",),
) -> DataFrame:
    """Apply requests of all kinds in ``request_seq`` order. ``formats`` lists the allowed output formats."""
    warehouse = Warehouse(spark, folder, output)
    apply_requests(warehouse, warehouse["document_requests"], as_of, formats=formats)
    return warehouse["request_outcomes"].select(
        "request_seq",
        "request_kind",
        "outcome",
        "document_number",
        "previous_status_code",
    )


def record_audit_trail(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply any pending requests, and return the ``audit_log`` entries of all requests applied so far.

    Each entry holds the full inserted or updated row before and after the change as JSON, and the requesting user.
    Every job that applies requests writes these entries in the same commit as the changes.
    """
    warehouse = Warehouse(spark, folder, output)
    apply_requests(warehouse, warehouse["document_requests"], as_of)
    entries = warehouse["audit_log"].filter("request_seq IS NOT NULL")
    key_columns = [
        "request_seq",
        "table_name",
        "operation",
        "document_number",
        "record_id",
    ]
    return entries.select(
        *key_columns, "old_data", "new_data", "changed_by", "changed_at"
    )


def _apply_requests_of_kind(
    warehouse: Warehouse, kind: str, as_of: datetime
) -> DataFrame:
    kind_filter = f"request_kind = {quoted(kind)}"
    apply_requests(
        warehouse,
        warehouse["document_requests"].filter(kind_filter),
        as_of,
        kinds=[kind],
    )
    return warehouse["request_outcomes"].filter(kind_filter)
