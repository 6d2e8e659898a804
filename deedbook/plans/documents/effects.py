"""Inserts and updates that processed requests make to the core tables, and their audit trail."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, to_json, when

from deedbook.functions.sql import is_in, quoted, timestamp_literal
from deedbook.model.tables import id_column
from deedbook.operators.groups import skew_join
from deedbook.operators.ids import assign_ids
from deedbook.operators.lineage import union_all
from deedbook.operators.sequences import build_ordered_groups, running_total
from deedbook.sources.warehouse import Append, Change, Merge, declared_schema

HISTORY = "document_status_history"
LOG = "document_generation_log"
AUDIT_LOG = "audit_log"
FIRST_EVENT_COMMENT = "Документ заведён в реестре"

# Per log table: its timestamp column, and the outcomes that append a row to it. Any other outcome is a rejection.
_TIMESTAMP_COLUMNS = {HISTORY: "status_date", LOG: "generated_at"}
_APPEND_CONDITIONS = {
    HISTORY: is_in("outcome", ["CREATED", "APPLIED"]),
    LOG: is_in("outcome", ["LOGGED", "SUCCESS", "ERROR"]),
}
_AUDIT_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class TableEffect(NamedTuple):
    """Inserted or updated rows of one table, each in its state after the request identified by ``request_seq``.

    A request either inserts rows or sets one boolean column to true. For updates, ``raised_flag`` names that column.
    """

    table: str
    rows: DataFrame
    raised_flag: str | None = None

    @property
    def change(self) -> Change:
        """The warehouse write for this effect: a merge for updates, an append for inserts."""
        return (Merge if self.raised_flag else Append)(self.table, self.rows)


def with_log_ids(
    outcomes: DataFrame, row_count: int, last_ids: Mapping[str, int]
) -> DataFrame:
    """Add an id column per log table in ``last_ids``, holding the id of the row that each request appends, if any.

    ``row_count`` is the number of requests in ``outcomes``.
    """
    log_tables = [table for table in _APPEND_CONDITIONS if table in last_ids]
    ordered = build_ordered_groups(outcomes, [], ["request_seq"], row_count)
    ordered = ordered.scan(
        **{
            id_column(table): running_total(f"int({_APPEND_CONDITIONS[table]})")
            for table in log_tables
        }
    )
    return ordered.rows.withColumns(
        {
            id_column(table): expr(
                f"IF({_APPEND_CONDITIONS[table]}, {last_ids[table]} + {id_column(table)}, NULL)"
            )
            for table in log_tables
        }
    )


def build_log_effects(
    tables: Mapping[str, DataFrame],
    outcomes: DataFrame,
    as_of: datetime,
    after_stored: bool = False,
) -> list[TableEffect]:
    """Build the status history and generation log inserts for outcomes that already have their log ids."""
    new_rows = {}
    if id_column(HISTORY) in outcomes.columns:
        new_rows[HISTORY] = outcomes.filter(_APPEND_CONDITIONS[HISTORY]).selectExpr(
            "* EXCEPT (comment)",
            "new_status_code AS status_code",
            "user_id AS changed_by",
            f"IF(outcome = 'CREATED', {quoted(FIRST_EVENT_COMMENT)}, comment) AS comment",
        )
    if id_column(LOG) in outcomes.columns:
        new_rows[LOG] = outcomes.filter(_APPEND_CONDITIONS[LOG]).selectExpr(
            "*", "user_id AS generated_by"
        )
    return [
        TableEffect(table, with_log_timestamp(tables, table, df, as_of, after_stored))
        for table, df in new_rows.items()
    ]


def archivings(tables: Mapping[str, DataFrame], outcomes: DataFrame) -> TableEffect:
    """Build the update that archives documents with an applied ARCHIVED status. It does not cascade to children."""
    archive_requests = outcomes.filter(
        "outcome = 'APPLIED' AND new_status_code = 'ARCHIVED'"
    )
    first_requests = archive_requests.groupBy("document_id").agg(
        F.min("request_seq").alias("request_seq")
    )
    to_archive = (
        tables["contract_documents"]
        .filter("NOT is_archived")
        .join(first_requests, "document_id")
    )
    return TableEffect(
        "contract_documents",
        to_archive.withColumn("is_archived", lit(True)),
        "is_archived",
    )


def rejections(outcomes: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rejected requests with their ``reason``."""
    rejected = outcomes.filter(f"NOT ({' OR '.join(_APPEND_CONDITIONS.values())})")
    return rejected.selectExpr(
        "*", "outcome AS reason", f"{timestamp_literal(as_of)} AS rejected_at"
    )


def with_log_timestamp(
    tables: Mapping[str, DataFrame],
    log_table: str,
    df: DataFrame,
    as_of: datetime,
    after_stored: bool = False,
) -> DataFrame:
    """Set the timestamp column of new status history or generation log rows to ``as_of``.

    With ``after_stored``, a document with existing rows later than ``as_of`` uses their latest timestamp instead, so
    the new rows sort last.
    """
    as_of_expr = timestamp_literal(as_of)
    timestamp_column = _TIMESTAMP_COLUMNS[log_table]
    if not after_stored:
        return df.withColumn(timestamp_column, expr(as_of_expr))
    later_timestamps = (
        tables[log_table]
        .filter(f"{timestamp_column} > {as_of_expr}")
        .groupBy("document_id")
        .agg(F.max(timestamp_column).alias(timestamp_column))
    )
    return skew_join(df, later_timestamps, "document_id").withColumn(
        timestamp_column, expr(f"coalesce({timestamp_column}, {as_of_expr})")
    )


def build_audit_trail(
    effects: Sequence[TableEffect],
    outcomes: DataFrame,
    row_count: int,
    last_id: int,
    as_of: datetime,
) -> Change:
    """Build an audit log append with one entry per row of ``effects``, assigning sequential ids after ``last_id``.

    Each entry holds the full row before and after the change as JSON, and the requesting user. ``row_count`` is the
    number of requests in ``outcomes``.
    """
    requests = outcomes.selectExpr(
        "request_seq",
        "document_number",
        "user_id AS changed_by",
        f"{timestamp_literal(as_of)} AS changed_at",
    )
    entries = union_all(map(_build_audit_rows, effects)).join(requests, "request_seq")
    order_by = ["request_seq", "table_name"]
    return Append(
        AUDIT_LOG,
        assign_ids(entries, "audit_id", last_id, order_by, row_count * len(effects)),
    )


def _build_audit_rows(effect: TableEffect) -> DataFrame:
    after = struct(declared_schema(effect.table).names)
    before = (
        after.withField(effect.raised_flag, lit(False))
        if effect.raised_flag
        else when(lit(False), after)
    )
    return effect.rows.select(
        "request_seq",
        lit(effect.table).alias("table_name"),
        lit("UPDATE" if effect.raised_flag else "INSERT").alias("operation"),
        col(id_column(effect.table)).alias("record_id"),
        to_json(before, _AUDIT_JSON_OPTIONS).alias("old_data"),
        to_json(after, _AUDIT_JSON_OPTIONS).alias("new_data"),
    )
