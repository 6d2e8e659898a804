"""Reports on the status history. Events are ordered by timestamp, with the id as a tiebreaker."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, expr, hll_sketch_agg

from deedbook.functions.sql import (
    to_columns,
    first_matching_code,
    month_start,
    is_in,
    seconds_between,
    timestamp_literal,
)
from deedbook.model.codes import FINAL_STATUSES, REWORK_STATUSES
from deedbook.operators import marts
from deedbook.operators.groups import first_per_group
from deedbook.operators.lineage import materialize
from deedbook.operators.sequences import (
    collapse_runs,
    build_ordered_groups,
    previous_non_null,
)
from deedbook.operators.statuses import get_first_sent_events
from deedbook.plans.quality.staging import SKETCH_BITS
from deedbook.session import DEFAULT_AS_OF
from deedbook.sources.warehouse import Merge, Replace, Tables, Warehouse

# Inclusive upper bound, in days, of each backlog age band. The oldest band is unbounded.
AGE_BANDS = {"0-7": 7, "8-30": 30, "31-90": 90}
OLDEST_BAND = "91+"


def status_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse the history into contiguous validity intervals, one per run of events with the same status."""
    history = Tables(spark, folder)["document_status_history"]
    return collapse_runs(
        history, "document_id", "status_date", "status_history_id", ["status_code"]
    ).selectExpr(
        "document_id",
        "run_number AS interval_number",
        "status_code",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "row_count AS event_count",
    )


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return status transition counts and durations per delivery channel, flagging those that leave a final status."""
    history = Tables(spark, folder)["document_status_history"]
    events = build_ordered_groups(
        history, ["document_id"], ["status_date", "status_history_id"]
    )
    transitions = events.scan(
        status_before=previous_non_null("status_code"),
        time_before=previous_non_null("status_date"),
    ).rows.selectExpr(
        "document_id",
        "coalesce(status_before, 'NO_STATUS') AS from_status",
        "status_code AS to_status",
        "delivery_channel_code",
        f"{seconds_between('time_before', 'status_date')} / 3600 AS hours",
    )
    transition_stats = transitions.groupBy(
        "from_status", "to_status", "delivery_channel_code"
    ).agg(
        *to_columns(
            "count(*) AS transition_count",
            "count(DISTINCT document_id) AS document_count",
            "avg(hours) AS mean_hours",
            "max(hours) AS max_hours",
        )
    )
    leaves_final = f"{is_in('from_status', FINAL_STATUSES)} AND NOT {is_in('to_status', FINAL_STATUSES)}"
    return transition_stats.selectExpr("*", f"{leaves_final} AS leaves_final")


def signing_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count sent, delivered, reworked and signed documents per legal entity, document type and document month."""
    tables = Tables(spark, folder)
    first_event_expr = "min(struct(status_date, status_history_id))"
    milestones = tables["document_status_history"].groupBy("document_id")
    milestones = milestones.agg(
        *to_columns(
            "bool_or(status_code = 'SENT') AS was_sent",
            "bool_or(status_code = 'DELIVERED') AS was_delivered",
            f"{first_event_expr} FILTER (WHERE status_code = 'SIGNED') AS signing",
            f"{first_event_expr} FILTER (WHERE {is_in('status_code', REWORK_STATUSES)}) AS rework",
        )
    )
    return (
        _join_documents_to_links(tables)
        .join(milestones, "document_id", "left")
        .groupBy(
            "legal_entity_id",
            "document_type_code",
            expr(month_start("document_date")).alias("month"),
        )
        .agg(
            *to_columns(
                "count(*) AS document_count",
                "count_if(was_sent) AS sent_count",
                "count_if(was_delivered) AS delivered_count",
                "count(signing) AS signed_count",
                "count(rework) AS reworked_count",
                "count(signing) - count_if(rework < signing) AS first_pass_count",
                "count(signing) / count(*) AS signed_share",
            )
        )
    )


def action_backlog(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count open documents that require action per legal entity, status and age band."""
    backlog = marts.get_document_states(Tables(spark, folder)).filter(
        "is_actual AND NOT is_archived AND requires_action"
    )
    age_expr = f"date_diff(CAST({timestamp_literal(as_of)} AS date), CAST(last_status_date AS date))"
    band_expr = first_matching_code(
        {name: f"{age_expr} <= {days}" for name, days in AGE_BANDS.items()}, OLDEST_BAND
    )
    return backlog.groupBy(
        "legal_entity_id", "current_status_code", expr(band_expr).alias("age_band")
    ).agg(
        *to_columns(
            "count(*) AS document_count",
            "count(DISTINCT counterparty_id) AS counterparty_count",
            f"count_if({marts.IS_QUEUED}) AS queued_count",
            "min(struct(last_status_date, document_id)).document_id AS oldest_document_id",
        )
    )


def monthly_status_snapshots(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Write and return month-end document counts per legal entity and status.

    The counts are computed from ``folder``. The table under ``output`` is partitioned by month; if ``months`` is
    given, as first-of-month dates, only those partitions are overwritten.

    To avoid exploding each document into one row per month, a document emits +1 when it enters a status and -1 when
    it leaves. The counts are running sums over the much smaller set of aggregated deltas.
    """
    warehouse = Warehouse(spark, folder, output)
    tables = Tables(spark, folder)
    events = tables["document_status_history"].selectExpr(
        "*", f"{month_start('status_date')} AS month"
    )
    month_end_events = first_per_group(
        events, ["document_id", "month"], "status_date DESC, status_history_id DESC"
    )
    # From here on each window partition has at most one row per calendar month, so skew is not a concern.
    deltas = (
        month_end_events.join(
            _join_documents_to_links(tables).select("document_id", "legal_entity_id"),
            "document_id",
        )
        .selectExpr(
            "*",
            "lag(status_code) OVER (PARTITION BY document_id ORDER BY month) AS status_before",
        )
        .selectExpr(
            "legal_entity_id",
            "month",
            "stack(2, status_code, 1, status_before, -1) AS (status_code, move)",
        )
        .filter("status_code IS NOT NULL")
        .groupBy("legal_entity_id", "status_code", "month")
        .agg(F.sum("move").alias("move"))
    )
    event_months = events.select("month").distinct()
    window = "OVER (PARTITION BY legal_entity_id, status_code ORDER BY month)"
    snapshots = (
        deltas.selectExpr(
            "*",
            f"sum(move) {window} AS document_count",
            f"lead(month) {window} AS next_move",
        )
        .filter("document_count > 0")
        .withColumn(
            "until",
            coalesce(
                add_months("next_move", -1), event_months.agg(F.max("month")).scalar()
            ),
        )
        .selectExpr(
            "* EXCEPT (month)",
            "explode(sequence(month, until, INTERVAL 1 MONTH)) AS month",
        )
        .join(event_months, "month", "left_semi")
    )
    table = "monthly_status_snapshots"
    if months is None:
        warehouse.commit(Replace(table, snapshots))
    else:
        month_filter = col("month").isin(list(months))
        warehouse.commit(
            Merge(
                table,
                materialize(snapshots.filter(month_filter)),
                removed=warehouse[table].filter(month_filter),
            )
        )
    return warehouse[table].select(
        "month", "legal_entity_id", "status_code", "document_count"
    )


def approx_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct documents and counterparties with activity per legal entity, by month, year and overall.

    Only the monthly HyperLogLog sketches are built from the events; the yearly and overall estimates merge them.
    """
    tables = Tables(spark, folder)
    monthly_sketches = (
        tables["document_status_history"]
        .groupBy("document_id", expr(month_start("status_date")).alias("month"))
        .count()
        .join(_join_documents_to_links(tables), "document_id")
        .groupBy("legal_entity_id", "month")
        .agg(
            F.sum("count").alias("events"),
            hll_sketch_agg("document_id", SKETCH_BITS).alias("documents"),
            hll_sketch_agg("counterparty_id", SKETCH_BITS).alias("counterparties"),
        )
    )
    period_expr = "explode(array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'ALL')) AS period"
    return (
        monthly_sketches.selectExpr("*", period_expr)
        .groupBy("legal_entity_id", "period")
        .agg(
            *to_columns(
                "sum(events) AS event_count",
                "hll_sketch_estimate(hll_union_agg(documents)) AS document_estimate",
                "hll_sketch_estimate(hll_union_agg(counterparties)) AS counterparty_estimate",
            )
        )
    )


def approx_signing_times(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 hours from first send to signature per document type and delivery channel."""
    tables = Tables(spark, folder)
    hours_expr = f"{seconds_between('sent_at', 'signed_at')} / 3600"
    return (
        get_first_sent_events(tables["document_status_history"])
        .filter("signed_at IS NOT NULL")
        .join(tables["contract_documents"], "document_id")
        .groupBy("document_type_code", "delivery_channel_code")
        .agg(
            *to_columns(
                "count(*) AS document_count",
                f"percentile_approx({hours_expr}, array(0.5, 0.9, 0.99)) AS hours",
            )
        )
        .selectExpr(
            "* EXCEPT (hours)",
            "hours[0] AS p50_hours",
            "hours[1] AS p90_hours",
            "hours[2] AS p99_hours",
        )
    )


def _join_documents_to_links(tables: Tables) -> DataFrame:
    return tables["contract_documents"].join(tables["contract_links"], "contract_id")
