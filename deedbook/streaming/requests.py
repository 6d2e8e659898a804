"""Streaming processing of status requests.

Files must arrive in ascending ranges of ``request_seq``. Duplicate requests may arrive at any time and are processed
only once.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.functions.sql import to_columns, timestamp_literal
from deedbook.operators import statuses
from deedbook.operators.groups import first_per_group
from deedbook.operators.lineage import materialize, materialize_and_measure
from deedbook.plans.documents import effects
from deedbook.plans.documents.effects import AUDIT_LOG, HISTORY
from deedbook.plans.documents.requests import get_requests_by_kind
from deedbook.session import DEFAULT_AS_OF, submit_in_background
from deedbook.sources.keyed_tables import KeyedTable
from deedbook.sources.last_ids import last_id_watermark, marked_last_ids
from deedbook.sources.warehouse import Append, Change, Tables, Warehouse
from deedbook.streaming.runner import Pace, read_stream, run_stream


def stream_status_requests(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    pace: Pace = Pace(),
) -> DataFrame:
    """Apply or reject STATUS requests, and return the current state of each document they reference.

    The ``document_standings`` state table is built once, on the first run, from the documents and their history. Each
    micro-batch reads and upserts only the states of the documents it references, and appends its events, rejections
    and audit entries in the same way as the batch job.
    """
    warehouse = Warehouse(spark, folder, output)
    state_table = KeyedTable(warehouse, "document_standings")
    warehouse.commit(*state_table.fill(lambda: _build_initial_states(warehouse)))

    def build_changes(batch_df: DataFrame) -> list[Change]:
        last_ids_future = submit_in_background(
            spark, lambda: marked_last_ids(warehouse, HISTORY, AUDIT_LOG)
        )
        requests_df = get_requests_by_kind(
            warehouse.unseen(batch_df, "request_outcomes"), "STATUS"
        )
        states_df = materialize(state_table.lookup(batch_df))
        outcomes_df = statuses.process_status_requests(
            requests_df, states_df.drop("comment"), warehouse["app_users"], as_of
        )
        outcomes_df, request_count, applied_count = materialize_and_measure(
            outcomes_df, "count(*)", "count_if(outcome = 'APPLIED')"
        )
        outcomes_with_ids_df = effects.with_log_ids(
            outcomes_df, request_count, last_ids := last_ids_future.result()
        )
        (event_effect,) = effects.build_log_effects(
            warehouse, outcomes_with_ids_df, as_of
        )
        archive_effect = effects.archivings(
            {"contract_documents": states_df}, outcomes_df
        )
        return [
            state_table.merge(_apply_status_transitions(states_df, outcomes_df, as_of)),
            Append("request_outcomes", outcomes_with_ids_df),
            Append("rejected_requests", effects.rejections(outcomes_df, as_of)),
            event_effect.change,
            archive_effect.change,
            effects.build_audit_trail(
                [event_effect, archive_effect],
                outcomes_df,
                request_count,
                last_ids[AUDIT_LOG],
                as_of,
            ),
            last_id_watermark(warehouse, HISTORY, last_ids[HISTORY] + applied_count),
            last_id_watermark(
                warehouse,
                AUDIT_LOG,
                last_ids[AUDIT_LOG] + applied_count + archive_effect.rows.count(),
            ),
        ]

    stream_df = read_stream(spark, "document_requests", folder, pace).filter(
        "request_kind = 'STATUS'"
    )
    run_stream("status_requests", stream_df, warehouse, build_changes, pace)
    referenced_df = warehouse["document_standings"].filter(
        "applied_count > 0 OR rejected_count > 0"
    )
    return referenced_df.select(
        "document_id",
        "current_status_code",
        "is_archived",
        "applied_count",
        "rejected_count",
        "last_applied_seq",
    )


def _build_initial_states(tables: Tables) -> DataFrame:
    documents_df = first_per_group(
        tables["contract_documents"], ["document_number"], "document_id"
    )
    states_df = statuses.document_standings(documents_df, tables[HISTORY])
    return states_df.selectExpr("*", "0 AS applied_count", "0 AS rejected_count")


def _apply_status_transitions(
    states_df: DataFrame, outcomes_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the updated state of each document referenced by the processed requests."""
    transitions_df = outcomes_df.groupBy("document_id").agg(
        *to_columns(
            "count_if(outcome = 'APPLIED') AS applied",
            "count_if(outcome <> 'APPLIED') AS rejected",
            "max(struct(request_seq, new_status_code)) FILTER (WHERE outcome = 'APPLIED') AS last",
        )
    )
    keep_current_status = (
        f"applied = 0 OR last_status_date > {timestamp_literal(as_of)}"
    )
    update_exprs = {
        "current_status_code": f"IF({keep_current_status}, current_status_code, last.new_status_code)",
        "last_status_date": f"IF({keep_current_status}, last_status_date, {timestamp_literal(as_of)})",
        "is_archived": "is_archived OR last.new_status_code <=> 'ARCHIVED'",
        "applied_count": "applied_count + applied",
        "rejected_count": "rejected_count + rejected",
        "last_applied_seq": "coalesce(last.request_seq, last_applied_seq)",
    }
    return states_df.join(transitions_df, "document_id").withColumns(
        {name: F.expr(expr) for name, expr in update_exprs.items()}
    )
