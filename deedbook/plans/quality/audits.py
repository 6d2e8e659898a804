"""Data quality audits for document states and numbering anomalies that constraints do not catch."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.functions.sql import matches, is_in
from deedbook.model.codes import FINAL_STATUSES
from deedbook.operators import marts
from deedbook.operators.groups import skew_join
from deedbook.operators.sequences import build_ordered_groups, previous_non_null
from deedbook.sources.warehouse import Tables

_IS_OPEN = f"NOT is_archived AND NOT {is_in('status_code', FINAL_STATUSES)}"
DOCUMENT_ISSUES = {
    "NO_STATUS": "status_code IS NULL",
    "ARCHIVE_FLAG_MISMATCH": "is_archived <> (status_code = 'ARCHIVED')",
    "DATED_BEFORE_PARENT": "document_date < parent_date",
    "PARENT_ARCHIVED": "NOT is_archived AND parent_is_archived",
    "COUNTERPARTY_NOT_READY": f"{_IS_OPEN} AND NOT is_ready_for_contract",
    "SIGNATORY_NOT_ACTIVE": f"{_IS_OPEN} AND NOT signs_for <=> counterparty_id",
}


def audit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per registry document and issue, covering inconsistent states and bypassed validations."""
    tables = Tables(spark, folder)
    parents = tables["contract_documents"].selectExpr(
        "document_id AS parent_document_id",
        "document_date AS parent_date",
        "is_archived AS parent_is_archived",
    )
    signatories = tables["counterparty_signatories"].filter("is_active")
    signatories = signatories.selectExpr(
        "signatory_id AS counterparty_signatory_id", "counterparty_id AS signs_for"
    )
    latest_statuses = marts.latest_events(tables["document_status_history"]).select(
        "document_id", "status_code"
    )
    registry = marts.get_documents_with_parties(tables).join(
        latest_statuses, "document_id", "left"
    )
    registry = skew_join(registry, parents, "parent_document_id")
    registry = skew_join(registry, signatories, "counterparty_signatory_id")
    readiness = marts.counterparty_completeness(tables).select(
        "counterparty_id", "is_ready_for_contract"
    )
    issue_exprs = ", ".join(
        f"IF({condition}, '{issue}', NULL)"
        for issue, condition in DOCUMENT_ISSUES.items()
    )
    return (
        skew_join(registry, readiness, "counterparty_id")
        .selectExpr(
            "document_id", f"explode(array({issue_exprs})) AS issue", "document_number"
        )
        .filter("issue IS NOT NULL")
    )


def audit_contract_numbering(spark: SparkSession, folder: str) -> DataFrame:
    """Find sequence gaps in the daily contract numbers and in each parent document's addendum numbers."""
    documents = Tables(spark, folder)["contract_documents"]
    serials = (
        documents.filter(
            "document_type_code IN ('CONTRACT', 'ADDITIONAL_AGREEMENT') AND contains(document_number, '-')"
        )
        .selectExpr(
            "document_id",
            "document_number",
            "substring_index(document_number, '-', -1) AS tail",
        )
        .filter(matches("tail", "[1-9][0-9]{0,8}"))
        .selectExpr(
            "document_id",
            "left(document_number, length(document_number) - length(tail) - 1) AS series",
            "try_cast(tail AS bigint) AS serial",
        )
    )
    with_previous = build_ordered_groups(
        serials, ["series"], ["serial", "document_id"]
    ).scan(before=previous_non_null("serial"))
    return with_previous.rows.selectExpr(
        "series",
        "coalesce(before, 0) + 1 AS gap_start",
        "serial - 1 AS gap_end",
        "serial - gap_start AS missing_count",
    ).filter("missing_count > 0")
