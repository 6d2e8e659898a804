"""Streaming jobs that maintain tables from document generation attempts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from deedbook.functions.sql import to_columns
from deedbook.operators.groups import build_range_filter
from deedbook.operators.lineage import materialize_sorted
from deedbook.operators.marts import get_documents_with_parties
from deedbook.sources.warehouse import Change, Merge, Replace, Warehouse
from deedbook.streaming.runner import Pace, read_stream, run_stream

# An hour is flagged as an outage if both its error count and its error rate reach these thresholds.
ALERT_ERROR_COUNT = 3
ALERT_ERROR_RATE = 0.5

_ERROR_COUNT_EXPR = "count_if(generation_status_code = 'ERROR') AS error_count"


def stream_generation_queue(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain ``live_generation_queue``. All open documents start queued; a success dequeues, an error requeues."""
    warehouse = Warehouse(spark, folder, output)
    queue_table = "live_generation_queue"
    documents = get_documents_with_parties(warehouse).filter(
        "is_actual AND NOT is_archived"
    )
    documents = materialize_sorted(
        documents.select("document_id", "document_number"), "document_id"
    )
    if queue_table not in warehouse:
        initial_queue = documents.selectExpr(
            "*", "'NOT_GENERATED' AS queue_reason", "0 AS error_count"
        )
        warehouse.commit(Replace(queue_table, initial_queue))

    def build_changes(batch_df: DataFrame) -> list[Change]:
        errors = batch_df.filter("latest.generation_status_code = 'ERROR'")
        failed = documents.filter(build_range_filter(errors, "document_id")).join(
            errors, "document_id"
        )
        failed = failed.selectExpr(
            "*",
            "'RETRY_REQUIRED' AS queue_reason",
            "latest.generated_at AS last_generated_at",
            "latest.error_message AS last_generation_error",
        )
        return [
            Merge(
                queue_table,
                failed,
                removed=batch_df.filter("latest.generation_status_code <> 'ERROR'"),
            )
        ]

    latest_expr = "max(struct(generated_at, generation_id, generation_status_code, error_message)) AS latest"
    attempts = read_stream(spark, "document_generation_log", folder, pace)
    document_stats = attempts.groupBy("document_id").agg(
        *to_columns(latest_expr, _ERROR_COUNT_EXPR)
    )
    run_stream("generation_queue", document_stats, warehouse, build_changes, pace)
    return warehouse[queue_table]


def stream_generation_errors(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the generation error rate per clock hour in ``hourly_generation_errors``, flagging outages."""
    warehouse = Warehouse(spark, folder, output)
    table = "hourly_generation_errors"
    hourly_stats = (
        read_stream(spark, "document_generation_log", folder, pace)
        .groupBy(window("generated_at", "1 hour"))
        .agg(*to_columns("count(*) AS attempt_count", _ERROR_COUNT_EXPR))
        .selectExpr(
            "window.start AS window_start",
            "attempt_count",
            "error_count",
            "error_count / attempt_count AS error_rate",
            f"error_count >= {ALERT_ERROR_COUNT} AND error_rate >= {ALERT_ERROR_RATE} AS is_alert",
        )
    )
    run_stream(
        "generation_errors",
        hourly_stats,
        warehouse,
        lambda batch_df: [Merge(table, batch_df)],
        pace,
    )
    return warehouse[table]
