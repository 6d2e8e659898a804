"""Expose the marts as views and published tables, along with the current-state queries they build on."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from deedbook.model.form import SIGNATORY_FIELDS
from deedbook.operators import marts, parties
from deedbook.operators.lineage import union_all
from deedbook.operators.presentation import with_code_names
from deedbook.operators.rendering import with_active_template
from deedbook.session import DEFAULT_AS_OF
from deedbook.sources.warehouse import Replace, Tables, Warehouse


def mart_contract_status(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build the document registry and register it as the temp view ``contract_status``.

    Each row holds a document's parties, current status, latest render attempt and whether it requires action.
    """
    registry = marts.contract_status(Tables(spark, folder), as_of)
    registry.createOrReplaceTempView("contract_status")
    return registry


def mart_generation_queue(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return documents never rendered or whose last render failed, and register ``document_generation_queue``."""
    queue = marts.generation_queue(Tables(spark, folder), as_of)
    queue.createOrReplaceTempView("document_generation_queue")
    return queue


def mart_counterparty_completeness(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each counterparty's missing contract fields and register the temp view ``counterparty_completeness``.

    ``missing_required_fields`` is an array in the view and a comma-separated string in the returned DataFrame.
    """
    completeness = marts.counterparty_completeness(Tables(spark, folder), as_of)
    completeness.createOrReplaceTempView("counterparty_completeness")
    return with_missing_fields_as_text(completeness)


def named_registry(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the document registry with display names for the type, status and channel codes."""
    tables = Tables(spark, folder)
    return with_code_names(marts.contract_status(tables, as_of), tables)


def named_generation_queue(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the generation queue with display names for the document type and last render status."""
    tables = Tables(spark, folder)
    return with_code_names(marts.generation_queue(tables, as_of), tables)


def outdated_renders(spark: SparkSession, folder: str) -> DataFrame:
    """Return open documents whose last successful render used a template that has since been replaced."""
    tables = Tables(spark, folder)
    log = "document_generation_log"
    successes = {log: tables[log].filter("generation_status_code = 'SUCCESS'")}
    latest_successes = marts.evaluate_definition(
        marts.LATEST_ATTEMPTS, successes
    ).selectExpr(
        "document_id",
        "template_id AS rendered_template_id",
        "generated_at",
        "generated_file_path",
    )
    open_documents = marts.get_document_states(tables).filter(
        "is_actual AND NOT is_archived AND is_final_status IS NOT TRUE"
    )
    rendered = open_documents.drop("generated_at", "generated_file_path").join(
        latest_successes, "document_id"
    )
    outdated = with_active_template(rendered, tables["legal_entities"]).filter(
        "template_id <> rendered_template_id"
    )
    return outdated.selectExpr(
        *(
            "document_id",
            "document_number",
            "document_type_code",
            "legal_entity_id",
            "current_status_code",
        ),
        *(
            "rendered_template_id",
            "template_id AS active_template_id",
            "generated_at",
            "generated_file_path",
        ),
        f"{marts.IS_QUEUED} AS is_queued",
    )


def latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest status event for each document in the history, with the user who created it."""
    return marts.evaluate_definition(marts.REGISTRY_STATUSES, Tables(spark, folder))


def latest_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest render attempt for each document in the log, with the user who ran it."""
    return marts.evaluate_definition(marts.REGISTRY_ATTEMPTS, Tables(spark, folder))


def current_signatories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the signatory that a new document would use for each legal entity and counterparty."""
    tables = Tables(spark, folder)
    signatory_sources = {
        "OWN": ("legal_entity_signatories", "legal_entity_id"),
        "COUNTERPARTY": ("counterparty_signatories", "counterparty_id"),
    }
    return union_all(
        parties.get_current_signatories(tables[table], party_key).selectExpr(
            f"'{side}' AS side",
            f"{party_key} AS party_id",
            "signatory_id",
            *SIGNATORY_FIELDS,
        )
        for side, (table, party_key) in signatory_sources.items()
    )


def publish_marts(warehouse: Warehouse, as_of: datetime) -> None:
    """Rebuild the three marts in one commit if they are stale, then register them as temp views."""
    if warehouse.marks.get("marts_version") != warehouse.version:
        changes = [
            Replace(name, marts.evaluate_definition(query, warehouse, as_of))
            for name, query in marts.MARTS.items()
        ]
        warehouse.commit(*changes, marks={"marts_version": warehouse.version + 1})
    for name in marts.MARTS:
        warehouse[name].createOrReplaceTempView(name)


def with_missing_fields_as_text(completeness: DataFrame) -> DataFrame:
    """Convert ``missing_required_fields`` to a comma-separated string for consumers that do not support arrays."""
    return completeness.withColumn(
        "missing_required_fields", array_join("missing_required_fields", ",")
    )
