"""Current document statuses, and batch processing of status requests with sequential semantics."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.functions.sql import first_matching_code, is_in, timestamp_literal
from deedbook.model.codes import DELIVERY_CHANNELS, DOCUMENT_STATUSES
from deedbook.operators.groups import first_per_group, skew_join
from deedbook.operators.lineage import materialize_and_measure
from deedbook.operators.marts import latest_events
from deedbook.operators.parties import with_document, with_user_id
from deedbook.operators.sequences import (
    build_ordered_groups,
    previous_non_null,
    running_total,
)

_UNKNOWN_ARGUMENT_CONDITIONS = {
    "UNKNOWN_STATUS": f"NOT {is_in('new_status_code', DOCUMENT_STATUSES)}",
    "UNKNOWN_CHANNEL": f"NOT {is_in('delivery_channel_code', DELIVERY_CHANNELS)}",
    "UNKNOWN_USER": "user_id IS NULL",
}


def document_standings(documents: DataFrame, history: DataFrame) -> DataFrame:
    """Add each document's ``current_status_code`` (NO_STATUS if it has no events) and ``last_status_date``."""
    current_statuses = latest_events(history).selectExpr(
        "document_id",
        "status_code AS current_status_code",
        "status_date AS last_status_date",
    )
    return documents.join(current_statuses, "document_id", "left").fillna(
        {"current_status_code": "NO_STATUS"}
    )


def get_first_sent_events(history: DataFrame) -> DataFrame:
    """Return ``sent_at`` and the channel of each document's first SENT event, with the first ``signed_at`` after it."""
    sent = first_per_group(
        history.filter("status_code = 'SENT'"),
        ["document_id"],
        "status_date, status_history_id",
    )
    sent = sent.selectExpr(
        "document_id",
        "delivery_channel_code",
        "status_date AS sent_at",
        "status_history_id AS sent_id",
    )
    signed = history.filter("status_code = 'SIGNED'").select(
        "document_id", "status_date", "status_history_id"
    )
    is_after_sent = "(status_date, status_history_id) > (sent_at, sent_id)"
    signed_after_sent = skew_join(signed, sent, "document_id", "inner").filter(
        is_after_sent
    )
    first_signed = signed_after_sent.groupBy("document_id").agg(
        F.min("status_date").alias("signed_at")
    )
    return sent.drop("sent_id").join(first_signed, "document_id", "left")


def process_status_requests(
    requests: DataFrame,
    current_statuses: DataFrame,
    users: DataFrame,
    as_of: datetime | None,
) -> DataFrame:
    """Add ``outcome``, ``document_id``, ``user_id`` and, where the outcome is APPLIED, ``previous_status_code``.

    ``current_statuses`` has one ``document_standings`` row per ``document_number``. Any transition is allowed until
    a document is archived; repeating the current status is not. New events are dated ``as_of``, so a stored event
    with a later date remains current whatever is applied. Without ``as_of``, they follow all stored events.

    Each outcome depends on the earlier ones, but no iteration is needed. Until a document is archived, a valid
    request leaves it in the requested status whether it is applied or rejected as a repeat, so the status before
    any request is that of the previous valid one. Once the document is archived, no further requests are applied.
    """
    is_valid = f"""document_id IS NOT NULL AND NOT ({" OR ".join(_UNKNOWN_ARGUMENT_CONDITIONS.values())})
        AND (NOT is_archived OR new_status_code = 'ARCHIVED')"""
    enriched = with_document(with_user_id(requests, users), current_statuses)
    enriched = enriched.selectExpr(
        "*", f"IF({is_valid}, new_status_code, NULL) AS sound_status"
    )
    enriched, row_count = materialize_and_measure(enriched, "count(*)")

    has_later_event = (
        f"coalesce(last_status_date > {timestamp_literal(as_of)}, false)"
        if as_of
        else "false"
    )
    previous_status = f"IF({has_later_event}, current_status_code, coalesce(last_sound_status, current_status_code))"
    archive_flag = (
        f"int(sound_status <=> 'ARCHIVED' AND {previous_status} <> 'ARCHIVED')"
    )
    archived_in_run = f"archivings > {archive_flag}"
    replayed = (
        build_ordered_groups(enriched, ["document_number"], ["request_seq"], row_count)
        .scan(last_sound_status=previous_non_null("sound_status"))
        .scan(archivings=running_total(archive_flag))
    )
    rejection_rules = {
        "UNKNOWN_DOCUMENT": "document_id IS NULL",
        "DOCUMENT_ARCHIVED": f"(is_archived OR {archived_in_run}) AND new_status_code <> 'ARCHIVED'",
        **_UNKNOWN_ARGUMENT_CONDITIONS,
        "SAME_STATUS": f"{archived_in_run} AND NOT {has_later_event} OR new_status_code = {previous_status}",
    }
    return replayed.rows.selectExpr(
        "*", f"{first_matching_code(rejection_rules, 'APPLIED')} AS outcome"
    ).selectExpr(
        *requests.columns,
        "outcome",
        "document_id",
        "user_id",
        f"IF(outcome = 'APPLIED', {previous_status}, NULL) AS previous_status_code",
    )
