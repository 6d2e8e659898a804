"""Run the end-to-end workflow as a single restartable job."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deedbook.plans.documents.requests import apply_requests
from deedbook.plans.intake.imports import onboard_uploads
from deedbook.plans.registry.marts import publish_marts
from deedbook.session import DEFAULT_AS_OF
from deedbook.sources.warehouse import Warehouse


def run_forms_to_documents(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    formats: Sequence[str] = ("DOCX",),
) -> DataFrame:
    """Onboard uploaded counterparties, apply all document requests, publish the marts and return each document's state.

    The staging, import, request and publishing stages each commit under ``output``. On a restart with the same
    ``output``, completed stages are no-ops and the run resumes at the first incomplete stage.
    """
    warehouse = Warehouse(spark, folder, output)
    onboard_uploads(warehouse, warehouse["form_uploads"], as_of)
    apply_requests(
        warehouse,
        warehouse["document_requests"],
        as_of,
        formats=formats,
        after_stored=True,
    )
    publish_marts(warehouse, as_of)

    created = (
        warehouse["request_outcomes"]
        .filter("outcome = 'CREATED'")
        .select("document_id", "request_seq")
    )
    queue = warehouse["document_generation_queue"].select("document_id", "queue_reason")
    documents = (
        warehouse["contract_status"]
        .join(created, "document_id", "left")
        .join(queue, "document_id", "left")
    )
    return documents.selectExpr(
        "document_number",
        "request_seq IS NOT NULL AS is_new",
        "inn",
        "current_status_code",
        "delivery_channel_code",
        "is_archived",
        "generation_status_code",
        "requires_action",
        "queue_reason",
    )
