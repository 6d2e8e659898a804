"""Streaming results are unaffected by micro-batch boundaries, row order, duplicates and restarts."""

import os
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from deedbook.sources.warehouse import Tables, Warehouse
from deedbook.streaming import attempts, events, intake, numbers, requests
from deedbook.streaming.runner import Pace
from tests.support.clerk import ReferenceRequestProcessor, deduplicate, stage_upload
from tests.support.exports import (
    assert_matches_reference,
    assert_same_rows,
    by,
    collect_column,
    collect_validated_rows,
    run_statement,
    write_export,
    write_table,
)
from tests.support.rows import status_event

STREAMED_TABLES = {
    requests.stream_status_requests: "document_requests",
    numbers.stream_number_contracts: "document_requests",
    numbers.stream_number_documents: "document_requests",
    intake.stream_ingest_workbooks: "form_uploads",
    intake.stream_validate_batches: "requisites_raw",
    events.stream_current_status: "document_status_history",
    events.stream_unanswered_sends: "document_status_history",
    attempts.stream_generation_queue: "document_generation_log",
    attempts.stream_generation_errors: "document_generation_log",
}


def split_into_files(table, rows):
    """Split rows into three shuffled chunks: requests by ascending sequence range, other tables at random.

    For requests and uploads, the last chunk also replays the first as late duplicates.
    """
    rng = random.Random(1)
    rows = (
        deduplicate(rows, "request_seq")
        if table == "document_requests"
        else rng.sample(rows, len(rows))
    )
    chunk_size = len(rows) // 3
    chunks = [
        rows[:chunk_size],
        rows[chunk_size : 2 * chunk_size],
        rows[2 * chunk_size :],
    ]
    if table in ("document_requests", "form_uploads"):
        chunks[2] += chunks[0]
    return [rng.sample(chunk, len(chunk)) for chunk in chunks]


def run_interrupted(spark, job, tables, folder):
    """Fail after the first file is committed but before Spark checkpoints it, then restart with two more files."""
    table = STREAMED_TABLES[job]
    output_dir = str(folder / "out")
    input_dir = write_export(folder / "in", **tables | {table: None})
    for file_index, chunk in enumerate(split_into_files(table, tables[table])):
        path = folder / "in" / f"{table}.parquet" / f"{file_index}.parquet"
        write_table(path, table, chunk)
        os.utime(path, (1_700_000_000 + file_index,) * 2)
        if file_index == 0:
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                job(spark, input_dir, output_dir)
    return collect_validated_rows(
        job, job(spark, input_dir, output_dir, pace=Pace(files_per_batch=1))
    ), Tables(spark, output_dir)


@pytest.fixture(scope="module")
def runs(spark, awkward, tmp_path_factory):
    original_commit = Warehouse.commit

    def commit_then_fail_once(warehouse, *changes, marks=None):
        original_commit(warehouse, *changes, marks=marks)
        if "interrupted-" in warehouse.folder and 0 in (marks or {}).values():
            raise InterruptedError

    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(4) as pool:
        monkeypatch.setattr(Warehouse, "commit", commit_then_fail_once)
        yield {
            job: pool.submit(
                run_interrupted,
                spark,
                job,
                awkward.tables,
                tmp_path_factory.mktemp("interrupted-"),
            )
            for job in STREAMED_TABLES
        }


@pytest.mark.parametrize("job", list(STREAMED_TABLES)[4:], ids=lambda job: job.__name__)
def test_streaming_output_matches_reference_sql(runs, awkward, job):
    assert_same_rows(runs[job].result()[0], run_statement(awkward.folder, job.__name__))


def test_uploads_are_staged_exactly_once(runs, awkward):
    result, output_tables = runs[intake.stream_ingest_workbooks].result()
    totals, outcome_counts = {}, Counter()
    for upload in deduplicate(awkward.tables["form_uploads"], "upload_id"):
        form = stage_upload(upload, awkward.tables["app_users"])
        outcome_counts[form["outcome"] == "STAGED"] += 1
        totals.setdefault(
            (upload["uploaded_at"].date(), form["outcome"]), Counter()
        ).update(
            upload_count=1,
            byte_count=len(upload["content"]),
            entrepreneur_count=int(
                form["counterparty_type"] == "INDIVIDUAL_ENTREPRENEUR"
            ),
        )
    assert_same_rows(
        result,
        [
            dict(counts, upload_date=day, outcome=outcome)
            for (day, outcome), counts in totals.items()
        ],
    )
    batch_ids = collect_column(output_tables["load_batches"], "load_batch_id")
    assert (
        len(batch_ids)
        == len(set(batch_ids))
        == len(awkward.tables["load_batches"]) + outcome_counts[True]
    )
    assert output_tables["rejected_uploads"].count() == outcome_counts[False]


def test_status_requests_maintain_document_state_across_batches(runs, awkward):
    result, output_tables = runs[requests.stream_status_requests].result()
    reference = ReferenceRequestProcessor(awkward.tables)
    expected = []
    outcomes = reference.answer("STATUS")
    for document_number in {
        row["document_number"]
        for row in outcomes
        if row["outcome"] != "UNKNOWN_DOCUMENT"
    }:
        document_outcomes = [
            row for row in outcomes if row["document_number"] == document_number
        ]
        applied = [
            row["request_seq"]
            for row in document_outcomes
            if row["outcome"] == "APPLIED"
        ]
        counts = {
            "applied_count": len(applied),
            "rejected_count": len(document_outcomes) - len(applied),
        }
        row = (
            reference.by_number[document_number][0]
            | counts
            | {"last_applied_seq": max(applied, default=None)}
        )
        expected.append(
            row | {"current_status_code": row["current_status_code"] or "NO_STATUS"}
        )
    assert_matches_reference(result, expected)
    applied = sum(collect_column(expected, "applied_count"))
    history_ids = collect_column(
        output_tables["document_status_history"], "status_history_id"
    )
    assert (
        len(history_ids)
        == len(set(history_ids))
        == len(awkward.tables["document_status_history"]) + applied
    )
    assert output_tables["rejected_requests"].count() == len(outcomes) - applied
    assert_matches_reference(output_tables["contract_documents"], reference.documents)
    initial_documents = awkward.tables["contract_documents"]
    archived = sum(collect_column(reference.documents, "is_archived")) - sum(
        collect_column(initial_documents, "is_archived")
    )
    assert Counter(collect_column(output_tables["audit_log"], "operation")) == {
        "INSERT": applied,
        "UPDATE": archived,
    }
    assert sorted(collect_column(output_tables["audit_log"], "audit_id")) == list(
        range(1, applied + archived + 1)
    )


def test_contract_numbers_are_not_assigned_twice(runs, awkward):
    expected = [
        row
        for row in ReferenceRequestProcessor(awkward.tables).answer("CREATE")
        if row["document_type_code"] == "CONTRACT"
    ]
    assert_matches_reference(
        runs[numbers.stream_number_contracts].result()[0], expected
    )


def test_child_numbering_resolves_parents_across_batches(runs, awkward):
    resolved_by_seq = {
        row["request_seq"]: row
        for row in run_statement(awkward.folder, "resolve_document_requests")
    }
    type_by_seq = by(
        awkward.tables["document_requests"], "request_seq", "document_type_code"
    )
    expected = [
        dict(
            resolved_by_seq[seq],
            document_type_code=type_by_seq[seq],
            outcome=row["outcome"],
            document_number=document_number,
        )
        for row in ReferenceRequestProcessor(awkward.tables).answer("CREATE")
        for seq, document_number in [(row["request_seq"], row["document_number"])]
        if resolved_by_seq[seq]["outcome"] == "RESOLVED"
    ]
    assert_matches_reference(
        runs[numbers.stream_number_documents].result()[0], expected
    )


@pytest.mark.scenario
def test_running_stream_processes_new_files(spark, tmp_path):
    session = spark.newSession()
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")

    def publish_event_file(event_id, status):
        staging_path = tmp_path / f"{event_id}.parquet"
        write_table(
            staging_path, "document_status_history", [status_event(event_id, 1, status)]
        )
        staging_path.rename(
            input_dir / "document_status_history.parquet" / staging_path.name
        )

    (input_dir / "document_status_history.parquet").mkdir(parents=True)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            events.stream_current_status,
            session,
            str(input_dir),
            output_dir,
            Pace(interval="1 second"),
        )
        while not session.streams.active and not future.done():
            time.sleep(0.2)
        for query in session.streams.active:
            try:
                for event_id, status in enumerate(["SENT", "SIGNED"]):
                    publish_event_file(event_id, status)
                    # The first call may return based on a file listing that started before the file arrived.
                    query.processAllAvailable()
                    query.processAllAvailable()
            finally:
                query.stop()
    assert tuple(
        future.result().select("current_status_code", "event_count").first()
    ) == ("SIGNED", 2)
