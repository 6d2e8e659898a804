"""Document file generation: template context, output paths and processing of the generation queue."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deedbook.functions.naming import OUTPUT_BASE
from deedbook.operators import marts, rendering
from deedbook.operators.ids import assign_ids
from deedbook.operators.lineage import materialize_and_measure
from deedbook.plans.documents.effects import LOG, with_log_timestamp
from deedbook.session import DEFAULT_AS_OF, submit_in_background
from deedbook.sources.last_ids import get_last_used_ids
from deedbook.sources.warehouse import Append, Tables, Warehouse


def document_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return the template fields of every document with an active template. Missing text is empty, never null."""
    tables = Tables(spark, folder)
    documents = rendering.with_active_template(
        marts.get_documents_with_parties(tables), tables["legal_entities"]
    )
    enriched = rendering.with_template_fields(
        tables, documents.filter("has_active_template")
    )
    return enriched.selectExpr(
        *(
            name if name.endswith("_id") else f"fields.{name}"
            for name in rendering.CONTEXT_FIELDS
        )
    )


def plan_output_paths(
    spark: SparkSession, folder: str, extension: str = "docx", base: str = OUTPUT_BASE
) -> DataFrame:
    """Return each document's sanitized file name and output path, organized by legal entity and document type."""
    documents = marts.get_documents_with_parties(Tables(spark, folder)).withColumn(
        "extension", lit(extension)
    )
    with_paths = rendering.with_output_path(documents, base)
    return with_paths.select(
        "document_id", "generated_file_name", "generated_file_path"
    )


def render_queued_documents(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Render, save and log every queued document. Documents that fail or have no active template stay queued."""
    warehouse = Warehouse(spark, folder, output)
    last_ids_future = submit_in_background(
        spark, lambda: get_last_used_ids(warehouse, LOG)
    )
    queue = rendering.with_active_template(
        marts.get_queued_documents(warehouse), warehouse["legal_entities"]
    )
    queue, row_count = materialize_and_measure(queue, "count(*)")
    renderable = queue.filter("has_active_template").selectExpr(
        "*", "'docx' AS extension"
    )
    attempts = rendering.render_documents(warehouse, renderable, warehouse.folder)
    attempts_with_ids = assign_ids(
        attempts,
        "generation_id",
        last_ids_future.result()[LOG],
        ["document_id"],
        row_count,
    )
    # New attempts must sort last: a success dated before an existing attempt would leave its document queued forever.
    log_rows = with_log_timestamp(
        warehouse, LOG, attempts_with_ids, as_of, after_stored=True
    )
    collisions = rendering.file_clashes(attempts, warehouse[LOG], as_of)
    warehouse.commit(Append(LOG, log_rows), Append("file_clashes", collisions))
    results = queue.select("document_id", "queue_reason").join(
        attempts, "document_id", "left"
    )
    return results.selectExpr(
        "document_id",
        "queue_reason",
        "coalesce(generation_status_code, 'NO_ACTIVE_TEMPLATE') AS outcome",
        "generated_file_path",
        "body_text",
    )
