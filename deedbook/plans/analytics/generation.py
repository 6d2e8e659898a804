"""Reports on template reliability and coverage."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.functions.sql import to_columns, first_matching_code, seconds_between
from deedbook.operators import marts
from deedbook.operators.lineage import materialize_and_measure
from deedbook.operators.sequences import (
    descending,
    next_non_null,
    number_rows,
    build_ordered_groups,
    running_total,
)
from deedbook.sources.document_files import TEMPLATE_KEY
from deedbook.sources.warehouse import Tables


def generation_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Return the error rate, recovered errors, mean time to recovery and longest error streak per template."""
    generation_log = Tables(spark, folder)["document_generation_log"]
    group_keys = ["template_id", "document_id"]
    is_error = "generation_status_code = 'ERROR'"
    # Gaps and islands: consecutive errors share the same running count of non-errors, which serves as the streak id.
    attempts = build_ordered_groups(
        generation_log, group_keys, ["generated_at", "generation_id"]
    ).scan(
        streak=running_total(f"int(NOT {is_error})"),
        next_success=next_non_null(
            "IF(generation_status_code = 'SUCCESS', generated_at, NULL)"
        ),
    )
    streaks = attempts.rows.groupBy(*group_keys, "streak").agg(
        *to_columns(
            "count(*) AS attempts",
            f"count_if({is_error}) AS errors",
            f"count(next_success) FILTER (WHERE {is_error}) AS recovered",
            f"sum({seconds_between('generated_at', 'next_success')}) FILTER (WHERE {is_error}) AS recovery_seconds",
        )
    )
    return streaks.groupBy("template_id").agg(
        *to_columns(
            "sum(attempts) AS attempt_count",
            "sum(errors) AS error_count",
            "sum(errors) / sum(attempts) AS error_rate",
            "sum(recovered) AS recovered_errors",
            "try_divide(sum(recovery_seconds), sum(recovered)) / 60 AS mean_recovery_minutes",
            "max(errors) AS longest_error_streak",
        )
    )


def template_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count queued documents per legal entity and type, ranking groups blocked by a missing template or file first."""
    tables = Tables(spark, folder)
    queued = marts.get_queued_documents(tables).groupBy(TEMPLATE_KEY)
    queued = queued.agg(
        *to_columns(
            "count_if(queue_reason = 'NOT_GENERATED') AS not_generated_count",
            "count_if(queue_reason = 'RETRY_REQUIRED') AS retry_count",
            "min(document_date) AS oldest_document_date",
        )
    )
    state_expr = first_matching_code(
        {"NO_TEMPLATE": "is_active IS NULL", "FILE_MISSING": "content IS NULL"},
        "PRESENT",
    )
    coverage = queued.join(
        marts.get_active_templates(tables["legal_entities"]), TEMPLATE_KEY, "left"
    ).selectExpr(
        *TEMPLATE_KEY,
        "template_id",
        f"{state_expr} AS template_state",
        *queued.columns[2:],
    )
    coverage, row_count = materialize_and_measure(coverage, "count(*)")
    order_by = [
        "template_state = 'PRESENT'",
        descending("not_generated_count + retry_count"),
        *TEMPLATE_KEY,
    ]
    return number_rows(coverage, "sort_position", order_by, largest=row_count)
