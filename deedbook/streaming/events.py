"""Streaming jobs that maintain tables from document status events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deedbook.functions.sql import to_columns, is_in, timestamp_literal
from deedbook.model.codes import ACTION_STATUSES, ANSWER_STATUSES
from deedbook.operators.groups import build_range_filter, skew_join
from deedbook.operators.lineage import materialize, materialize_and_measure, union_all
from deedbook.operators.sequences import next_non_null, build_ordered_groups
from deedbook.session import DEFAULT_AS_OF
from deedbook.sources.warehouse import Append, Change, Merge, Warehouse
from deedbook.streaming.runner import Pace, read_stream, run_stream

RESPONSE_WINDOW_HOURS = 168


def stream_current_status(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each document's status in ``current_statuses``. Late events are counted but never replace newer ones."""
    warehouse = Warehouse(spark, folder, output)
    latest_expr = "max(struct(status_date, status_history_id, status_code, delivery_channel_code)) AS latest"
    current_statuses = (
        read_stream(spark, "document_status_history", folder, pace)
        .groupBy("document_id")
        .agg(*to_columns(latest_expr, "count(*) AS event_count"))
        .selectExpr(
            "document_id",
            "latest.status_history_id",
            "latest.status_code AS current_status_code",
            "latest.delivery_channel_code",
            "latest.status_date AS last_status_date",
            f"{is_in('latest.status_code', ACTION_STATUSES)} AS requires_action",
            "event_count",
        )
    )
    run_stream(
        "current_status",
        current_statuses,
        warehouse,
        lambda batch_df: [Merge("current_statuses", batch_df)],
        pace,
    )
    return warehouse["current_statuses"]


def stream_unanswered_sends(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain sends without a timely answer in ``unanswered_sends``, and return those overdue at ``as_of``.

    Events may arrive out of order, so answers are stored too: a late-arriving answer retracts an alert, and a
    late-arriving send may already have been answered. Each send is compared only with the next answer in its
    document's event order, rather than with every answer.
    """
    warehouse = Warehouse(spark, folder, output)

    def build_changes(events: DataFrame) -> list[Change]:
        sends = events.filter("is_send")
        answers = events.filter("NOT is_send")
        stored_alerts = _filter_to_event_window(
            warehouse["unanswered_sends"], "sent_at", answers, -RESPONSE_WINDOW_HOURS
        ).selectExpr(
            "* EXCEPT (sent_at, deadline)",
            "sent_at AS status_date",
            "true AS is_send",
            "true AS is_stored",
        )
        stored_answers = _filter_to_event_window(
            warehouse["send_answers"], "status_date", sends, RESPONSE_WINDOW_HOURS
        )
        stored_answers = stored_answers.selectExpr("*", "false AS is_send")
        timeline, row_count = materialize_and_measure(
            union_all([events, stored_alerts, stored_answers]), "count(*)"
        )
        ordered_events = build_ordered_groups(
            timeline, ["document_id"], ["status_date", "status_history_id"], row_count
        )
        evaluated_sends = ordered_events.scan(
            answered_at=next_non_null("IF(is_send, NULL, status_date)")
        ).rows.filter("is_send")
        evaluated_sends = evaluated_sends.selectExpr(
            "*",
            "status_date AS sent_at",
            f"status_date + INTERVAL {RESPONSE_WINDOW_HOURS} HOURS AS deadline",
            "coalesce(answered_at <= deadline, false) AS is_answered",
        )
        # Only stored alerts that are now answered and new unanswered sends change the table.
        changed = materialize(
            evaluated_sends.filter("IF(is_stored, is_answered, NOT is_answered)")
        )
        return [
            Append("send_answers", answers),
            Merge(
                "unanswered_sends",
                changed.filter("NOT is_answered"),
                removed=changed.filter("is_answered"),
            ),
        ]

    stream = read_stream(spark, "document_status_history", folder, pace)
    stream = stream.filter(is_in("status_code", ["SENT", *ANSWER_STATUSES])).selectExpr(
        "status_history_id",
        "document_id",
        "delivery_channel_code",
        "status_date",
        "status_code = 'SENT' AS is_send",
    )
    run_stream("unanswered_sends", stream, warehouse, build_changes, pace)
    return warehouse["unanswered_sends"].filter(
        f"deadline < {timestamp_literal(as_of)}"
    )


def _filter_to_event_window(
    rows: DataFrame, time_column: str, events: DataFrame, offset_hours: int
) -> DataFrame:
    """Filter rows to the events' documents and time range, with the range extended by ``offset_hours``."""
    time_bounds = events.selectExpr(
        f"explode(array(status_date, status_date + INTERVAL {offset_hours} HOURS)) AS {time_column}"
    )
    document_ids = events.select("document_id").distinct()
    return skew_join(
        rows.filter(build_range_filter(time_bounds, time_column)),
        document_ids,
        "document_id",
        "left_semi",
    )
