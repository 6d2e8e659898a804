"""Tests that batch processing of document requests returns and persists the same results as sequential processing."""

import json
from collections import Counter
from datetime import date

import pytest

from deedbook.plans.documents import drafting, files, lifecycle
from deedbook.plans.registry.marts import mart_generation_queue
from deedbook.sources.warehouse import Tables
from tests.support.clerk import (
    NOW,
    ReferenceRequestProcessor,
    deduplicate,
    make_result_row,
)
from tests.support.exports import (
    assert_matches_reference,
    assert_same_rows,
    by,
    collect_column,
    collect_rows,
    run_statement,
    write_export,
)
from tests.support.office import read_docx

JOBS = [
    lifecycle.replay_document_requests,
    lifecycle.record_audit_trail,
    lifecycle.create_documents,
    drafting.upsert_contract_links,
    drafting.number_child_documents,
    drafting.number_contracts,
    lifecycle.update_document_statuses,
    lifecycle.register_generations,
    lifecycle.generate_documents,
    files.render_queued_documents,
]
ACCEPTED_OUTCOMES = {"CREATED", "APPLIED", "LOGGED", "SUCCESS", "ERROR"}


def get_appended_rows(export, job, table, key):
    """Return the rows a job appended, asserting that existing rows are unchanged apart from `is_archived`."""
    existing_keys = {row[key] for row in export.tables[table]}
    output_rows = collect_rows(export.written(job)[table])
    assert_same_rows(
        [row for row in output_rows if row[key] in existing_keys],
        export.tables[table],
        ignoring=["is_archived"],
    )
    return sorted(
        (row for row in output_rows if row[key] not in existing_keys),
        key=lambda row: row[key],
    )


def assert_ids_increase(outcomes, id_column, existing_rows):
    ids = [
        row[id_column]
        for row in sorted(outcomes, key=lambda row: row["request_seq"])
        if row["outcome"] in ACCEPTED_OUTCOMES
    ]
    assert ids == sorted(set(ids))
    assert ids[0] > max(row[id_column] for row in existing_rows)
    assert all(
        row[id_column] is None
        for row in outcomes
        if row["outcome"] not in ACCEPTED_OUTCOMES
    )


def test_edge_case_export_covers_every_outcome(awkward):
    covered_outcomes = {
        (row["request_kind"], row["outcome"])
        for row in ReferenceRequestProcessor(awkward.tables).answer()
    }
    assert Counter(kind for kind, _ in covered_outcomes) == {
        "CREATE": 12,
        "STATUS": 7,
        "REGISTER": 6,
        "RENDER": 6,
        "PRINT": 1,
    }


def test_create_documents_matches_reference(export):
    assert_matches_reference(
        export.result(lifecycle.create_documents),
        ReferenceRequestProcessor(export.tables).answer("CREATE"),
    )


def test_create_documents_persists_documents_with_links_parents_and_initial_events(
    export,
):
    job = lifecycle.create_documents
    expected = [
        row
        for row in ReferenceRequestProcessor(export.tables).answer("CREATE")
        if row["outcome"] == "CREATED"
    ]
    links = {
        link["contract_id"]: link
        for link in collect_rows(export.written(job)["contract_links"])
    }
    documents = get_appended_rows(export, job, "contract_documents", "document_id")
    documents = [row | links[row["contract_id"]] for row in documents]
    assert_matches_reference(
        documents,
        expected,
        ignoring=["contract_id", "comment", "created_at", "is_active"],
    )
    assert all(row["is_active"] and row["comment"] is not None for row in documents)

    events = get_appended_rows(
        export, job, "document_status_history", "status_history_id"
    )
    assert collect_column(events, "document_id") == collect_column(
        documents, "document_id"
    )
    assert {
        (e["status_code"], e["delivery_channel_code"], e["status_date"]) for e in events
    } == {("GENERATED", "INTERNAL", NOW)}
    assert None not in collect_column(events, "changed_by")


def test_contract_numbers_match_reference(export):
    expected = [
        row
        for row in ReferenceRequestProcessor(export.tables).answer("CREATE")
        if row["document_type_code"] == "CONTRACT"
    ]
    assert_matches_reference(export.result(drafting.number_contracts), expected)


def test_child_document_numbers_match_reference(export):
    numbering_outcomes = {
        "CREATED",
        "PARENT_NOT_FOUND",
        "NUMBER_IN_USE",
        "NUMBER_TOO_LONG",
    }
    outcomes = ReferenceRequestProcessor(export.tables).answer("CREATE")
    expected = [
        row
        for row in outcomes
        if row["outcome"] in numbering_outcomes
        and row["document_type_code"] != "CONTRACT"
    ]
    assert_matches_reference(export.result(drafting.number_child_documents), expected)


def test_contract_links_are_upserted(export):
    job = drafting.upsert_contract_links
    created_rows = [
        row
        for row in ReferenceRequestProcessor(export.tables).answer("CREATE")
        if row["outcome"] == "CREATED"
    ]
    accepted_counts = Counter(
        (row["legal_entity_id"], row["counterparty_id"]) for row in created_rows
    )
    expected = []
    for link in sorted(
        export.tables["contract_links"], key=lambda link: link["contract_id"]
    ):
        count = accepted_counts.pop(
            (link["legal_entity_id"], link["counterparty_id"]), 0
        )
        change = "REACTIVATED" if count and not link["is_active"] else "KEPT"
        is_active = link["is_active"] or count > 0
        expected.append(
            link
            | {"is_active": is_active, "change": change, "accepted_requests": count}
        )
    last_id = max(
        row["contract_id"]
        for row in export.tables["contract_links"] + export.tables["contract_documents"]
    )
    for contract_id, ((entity_id, counterparty_id), count) in enumerate(
        accepted_counts.items(), last_id + 1
    ):
        link = {
            "contract_id": contract_id,
            "legal_entity_id": entity_id,
            "counterparty_id": counterparty_id,
            "created_at": NOW,
        }
        expected.append(
            link | {"is_active": True, "change": "INSERTED", "accepted_requests": count}
        )
    assert_matches_reference(export.result(job), expected)
    assert_matches_reference(export.written(job)["contract_links"], expected)


def test_status_changes_match_reference(export):
    job = lifecycle.update_document_statuses
    reference = ReferenceRequestProcessor(export.tables)
    expected = reference.answer("STATUS")
    assert_matches_reference(
        export.result(job), expected, ignoring=["status_history_id"]
    )
    assert_ids_increase(
        export.result(job),
        "status_history_id",
        export.tables["document_status_history"],
    )

    events = get_appended_rows(
        export, job, "document_status_history", "status_history_id"
    )
    applied_changes = [
        (row["document_id"], row["new_status_code"])
        for row in expected
        if row["outcome"] == "APPLIED"
    ]
    assert [
        (event["document_id"], event["status_code"]) for event in events
    ] == applied_changes
    assert set(collect_column(events, "status_date")) == {NOW}
    assert_matches_reference(
        export.written(job)["contract_documents"], reference.documents
    )


def test_registrations_match_reference(export):
    job = lifecycle.register_generations
    outcomes = export.result(job)
    assert_matches_reference(
        outcomes,
        ReferenceRequestProcessor(export.tables).answer("REGISTER"),
        ignoring=["generation_id"],
    )
    assert_ids_increase(
        outcomes, "generation_id", export.tables["document_generation_log"]
    )
    logged_rows = [row for row in outcomes if row["outcome"] == "LOGGED"]
    attempts = get_appended_rows(
        export, job, "document_generation_log", "generation_id"
    )
    assert_matches_reference(
        attempts,
        [row | {"generated_at": NOW} for row in logged_rows],
        ignoring=["generated_by"],
    )


def test_render_requests_match_reference(export):
    job = lifecycle.generate_documents
    outcomes = export.result(job)
    assert_matches_reference(
        outcomes,
        ReferenceRequestProcessor(export.tables).answer("RENDER"),
        ignoring=["error_message"],
    )
    assert all(
        bool(row["error_message"]) == (row["outcome"] == "ERROR") for row in outcomes
    )
    expected_attempts = [
        row | {"generation_status_code": row["outcome"]}
        for row in outcomes
        if row["outcome"] in ACCEPTED_OUTCOMES
    ]
    attempts = get_appended_rows(
        export, job, "document_generation_log", "generation_id"
    )
    assert_matches_reference(
        attempts,
        expected_attempts,
        ignoring=["generation_id", "generated_by", "generated_at"],
    )


def test_queued_documents_are_rendered_and_only_failures_stay_queued(export):
    job = files.render_queued_documents
    reference = ReferenceRequestProcessor(export.tables)
    expected = []
    for document in [
        document for document in reference.registry() if document["queue_reason"]
    ]:
        template = reference.template_of(document)
        row = make_result_row(
            **(
                reference.fill(document, template)
                if template
                else {"outcome": "NO_ACTIVE_TEMPLATE"}
            )
        )
        expected.append(
            row
            | {
                "document_id": document["document_id"],
                "queue_reason": document["queue_reason"],
            }
        )
    assert_matches_reference(export.result(job), expected)
    assert len(expected) == len(run_statement(export.folder, "mart_generation_queue"))

    still_queued_df = mart_generation_queue(
        export.spark, str(export.output(job))
    ).select("document_id")
    assert_matches_reference(
        still_queued_df, [row for row in expected if row["outcome"] != "SUCCESS"]
    )


@pytest.mark.parametrize(
    "job", [lifecycle.generate_documents, files.render_queued_documents]
)
def test_saved_files_match_successfully_rendered_documents(export, job):
    overwritten_ids = collect_column(export.written(job)["file_clashes"], "document_id")
    rendered_rows = [
        row
        for row in export.result(job)
        if row["outcome"] == "SUCCESS" and row["document_id"] not in overwritten_ids
    ]
    text_by_path = {
        row["generated_file_path"]: row["body_text"] for row in rendered_rows
    }
    assert len(text_by_path) == len(set(collect_column(rendered_rows, "document_id")))
    saved_paths = [
        path
        for path in (export.output(job) / "generated_documents").rglob("*")
        if path.is_file()
    ]
    assert {str(path.relative_to(export.output(job))) for path in saved_paths} == set(
        text_by_path
    )
    for path in saved_paths:
        assert (
            read_docx(path.read_bytes())
            == text_by_path[str(path.relative_to(export.output(job)))]
        )
        assert "{{" not in read_docx(path.read_bytes(), "word/header1.xml")
        assert "{{" not in read_docx(path.read_bytes(), "word/footer1.xml")


def test_replay_of_all_request_kinds_matches_reference(export):
    job = lifecycle.replay_document_requests
    expected = ReferenceRequestProcessor(export.tables).answer()
    assert_matches_reference(export.result(job), expected)
    rejected_df = export.written(job)["rejected_requests"].selectExpr(
        "request_seq", "request_kind", "reason AS outcome"
    )
    assert_matches_reference(
        rejected_df,
        [row for row in expected if row["outcome"] not in ACCEPTED_OUTCOMES],
    )


def test_replaying_audit_trail_on_input_tables_reproduces_final_tables(export):
    def to_json_by_id(records):
        def to_iso_string(value):
            return (
                value.isoformat()
                if type(value) is date
                else value.isoformat(timespec="microseconds")
            )

        return {
            next(iter(row.values())): json.loads(json.dumps(row, default=to_iso_string))
            for row in collect_rows(records)
        }

    job = lifecycle.record_audit_trail
    requesters = by(export.tables["document_requests"], "request_seq", "username")
    audit_trail = sorted(export.result(job), key=lambda entry: entry["request_seq"])
    tables = {
        name: to_json_by_id(export.tables[name])
        for name in set(collect_column(audit_trail, "table_name"))
    }
    usernames = by(export.tables["app_users"], "user_id", "username")
    for entry in audit_trail:
        before = tables[entry["table_name"]].get(entry["record_id"])
        after = json.loads(entry["new_data"])
        assert after != before == json.loads(entry["old_data"] or "null")
        assert entry["operation"] == ("UPDATE" if before else "INSERT")
        assert (usernames[entry["changed_by"]], entry["changed_at"]) == (
            requesters[entry["request_seq"]],
            NOW,
        )
        tables[entry["table_name"]][entry["record_id"]] = after
    final_tables = export.written(lifecycle.replay_document_requests)
    assert len(tables) == 4 and tables == {
        name: to_json_by_id(final_tables[name]) for name in tables
    }
    accepted_rows = [
        row
        for row in ReferenceRequestProcessor(export.tables).answer()
        if row["outcome"] in ACCEPTED_OUTCOMES
    ]
    assert by(audit_trail, "request_seq", "document_number") == by(
        accepted_rows, "request_seq", "document_number"
    )
    assert sorted(collect_column(export.written(job)["audit_log"], "audit_id")) == list(
        range(1, len(audit_trail) + 1)
    )


def test_audit_trail_is_complete_after_another_job_applied_requests(export):
    job = lifecycle.replay_document_requests
    export.result(job)
    audit_trail_df = lifecycle.record_audit_trail(
        export.spark, export.folder, str(export.output(job))
    )
    assert_same_rows(audit_trail_df, export.result(lifecycle.record_audit_trail))


@pytest.mark.parametrize(
    "job",
    [
        lifecycle.create_documents,
        lifecycle.update_document_statuses,
        lifecycle.register_generations,
        lifecycle.generate_documents,
    ],
)
def test_each_job_audits_every_accepted_request(export, job):
    accepted_seqs = {
        row["request_seq"]
        for row in export.result(job)
        if row["outcome"] in ACCEPTED_OUTCOMES
    }
    assert (
        set(collect_column(export.written(job)["audit_log"], "request_seq"))
        == accepted_seqs
    )


@pytest.mark.parametrize(
    "job", [lifecycle.replay_document_requests, lifecycle.record_audit_trail]
)
def test_rerun_is_idempotent(export, job):
    first_result = export.result(job)
    assert_same_rows(export.run_again(job), first_result)
    assert len(list((export.output(job) / "_commits").glob("*.json"))) == 1


@pytest.mark.scenario
def test_incremental_runs_produce_same_tables_as_single_run(spark, awkward, tmp_path):
    job = lifecycle.replay_document_requests
    requests = deduplicate(awkward.tables["document_requests"], "request_seq")
    for run_name, batch in {
        "monday": requests[:300],
        "tuesday": requests[280:],
    }.items():
        input_dir = write_export(
            tmp_path / run_name, **awkward.tables | {"document_requests": batch}
        )
        outcomes_df = job(spark, input_dir, str(tmp_path / "out"))
    assert_same_rows(outcomes_df, awkward.result(job))
    log_tables = "document_status_history", "document_generation_log", "audit_log"
    for table in ("contract_links", "contract_documents", *log_tables):
        assert_same_rows(
            Tables(spark, str(tmp_path / "out"))[table], awkward.written(job)[table]
        )
