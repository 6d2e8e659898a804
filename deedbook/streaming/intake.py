"""Streaming jobs that stage uploads and validate load batches."""

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from deedbook.functions.sql import to_columns
from deedbook.model.codes import ENTREPRENEUR
from deedbook.operators.groups import build_range_filter
from deedbook.operators.lineage import materialize, materialize_and_measure, union_all
from deedbook.operators.validation import (
    BATCH_STATUS_SQL,
    ROW_COUNTERS,
    validate_rows,
    count_by_status,
)
from deedbook.plans.intake.uploads import stage_new_uploads, build_staging_changes
from deedbook.session import DEFAULT_AS_OF
from deedbook.sources.arrivals import read_file_arrivals
from deedbook.sources.folders import Folder
from deedbook.sources.keyed_tables import KeyedTable
from deedbook.sources.upload_folders import files_to_uploads, with_content
from deedbook.sources.warehouse import Change, Merge, Warehouse
from deedbook.streaming.runner import Pace, read_stream, run_stream


def stream_ingest_workbooks(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    pace: Pace = Pace(),
) -> DataFrame:
    """Stage each upload exactly once, even if duplicated or late, and return totals per day and outcome."""
    warehouse = Warehouse(spark, folder, output)
    uploads = read_stream(spark, "form_uploads", folder, pace)
    run_stream(
        "ingest_workbooks",
        uploads,
        warehouse,
        lambda batch_df: build_staging_changes(warehouse, batch_df, as_of),
        pace,
    )
    upload_date = col("uploaded_at").cast("date").alias("upload_date")
    return (
        warehouse["upload_outcomes"]
        .groupBy(upload_date, "outcome")
        .agg(
            *to_columns(
                "count(*) AS upload_count",
                "sum(byte_count) AS byte_count",
                f"count_if(counterparty_type = '{ENTREPRENEUR}') AS entrepreneur_count",
            )
        )
    )


def stream_ingest_workbook_files(
    spark: SparkSession,
    folder: str,
    workbooks: str,
    username: str,
    sheet_name: str | None = None,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    settle_seconds: float = 60,
    pace: Pace = Pace(),
) -> DataFrame:
    """Watch the ``workbooks`` folder and stage each new file on behalf of a user, recording one outcome per file.

    A file is read only after it has been unmodified for ``settle_seconds``, to avoid partial writes. Files that are
    redelivered, or already staged by ``ingest_workbook_files``, are deduplicated against an index and not opened.
    """
    if pace.files_per_batch:
        raise ValueError(
            "A watched folder is cut into micro-batches by time, not by a number of files."
        )
    warehouse = Warehouse(spark, folder, output)
    upload_index = KeyedTable(warehouse, "known_uploads")
    key_expr = "string(upload_id) AS upload_key"
    warehouse.commit(
        *upload_index.fill(
            lambda: warehouse["upload_outcomes"].selectExpr(key_expr),
            ["upload_outcomes"],
        )
    )

    def build_changes(files: DataFrame) -> list[Change]:
        uploads = files_to_uploads(files, username, sheet_name).selectExpr(
            "*", key_expr
        )
        new_uploads, new_count = materialize_and_measure(
            uploads.join(upload_index.lookup(uploads), "upload_key", "left_anti"),
            "count(*)",
        )
        if not new_count:
            return []
        staging_changes = stage_new_uploads(
            warehouse, with_content(new_uploads.drop("upload_key"), workbooks), as_of
        )
        return [
            *staging_changes,
            upload_index.merge(new_uploads),
            upload_index.kept_current(),
        ]

    # Include the folder's hash in the name so that each watched folder tracks its own offsets.
    stream_name = f"ingest_workbook_files-{hashlib.sha256(Folder(spark, workbooks).uri.encode()).hexdigest()[:16]}"
    run_stream(
        stream_name,
        read_file_arrivals(spark, workbooks, settle_seconds),
        warehouse,
        build_changes,
        pace,
    )
    return warehouse["upload_outcomes"].drop("uploaded_at", "byte_count")


def stream_validate_batches(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update ``batch_verdicts`` as staged rows arrive.

    A later row with a duplicate tax number invalidates the earlier one. Counts are therefore also stored per load
    batch and tax number, and verdicts are updated by the delta between the old and new counts, so no row is reread.
    Existing tax numbers are looked up in an index, which is rebuilt at startup only if the counterparties have changed.
    """
    warehouse = Warehouse(spark, folder, output)
    key_columns = ["load_batch_id", "inn"]
    tax_number_index = KeyedTable(warehouse, "known_tax_numbers")
    warehouse.commit(
        *tax_number_index.fill(
            lambda: warehouse["counterparties"].select("inn").distinct(),
            ["counterparties"],
        )
    )

    def build_changes(rows: DataFrame) -> list[Change]:
        batch_id_filter = build_range_filter(rows, "load_batch_id")
        # Rows without a tax number are always invalid, so they can be counted under a single key.
        validated = validate_rows(rows, tax_number_index.lookup(rows)).fillna(
            {"inn": ""}
        )
        old_counts = warehouse["inn_tallies"].filter(batch_id_filter)
        old_counts = old_counts.selectExpr(
            *key_columns, *(f"{name} AS old_{name}" for name in ROW_COUNTERS)
        )
        counts = (
            count_by_status(validated, *key_columns)
            .join(old_counts, key_columns, "left")
            .fillna(0)
        )
        counts = counts.withColumns(
            {
                "total_rows": expr("total_rows + old_total_rows"),
                "valid_rows": expr("IF(old_total_rows > 0, 0, valid_rows)"),
                "warning_rows": expr("IF(old_total_rows > 0, 0, warning_rows)"),
                "invalid_rows": expr(
                    "IF(old_total_rows > 0, total_rows + old_total_rows, invalid_rows)"
                ),
            }
        )
        counts = materialize(counts)
        deltas = counts.selectExpr(
            "load_batch_id",
            *(f"{name} - old_{name} AS {name}" for name in ROW_COUNTERS),
        )
        affected_batch_ids = counts.select("load_batch_id").distinct()
        verdicts = (
            union_all(
                [
                    deltas,
                    warehouse["batch_verdicts"]
                    .filter(batch_id_filter)
                    .join(affected_batch_ids, "load_batch_id", "left_semi"),
                ]
            )
            .groupBy("load_batch_id")
            .agg(*to_columns(*(f"sum({name}) AS {name}" for name in ROW_COUNTERS)))
            .selectExpr("*", f"{BATCH_STATUS_SQL} AS load_status")
        )
        return [Merge("inn_tallies", counts), Merge("batch_verdicts", verdicts)]

    run_stream(
        "validate_batches",
        read_stream(spark, "requisites_raw", folder, pace),
        warehouse,
        build_changes,
        pace,
    )
    return warehouse["batch_verdicts"]
