"""Test that bulk ingestion of uploads and batches matches the sequential reference implementation."""

from collections import Counter
from contextlib import suppress

import pytest

from deedbook.model.form import BANK_FIELDS, BANK_SLOTS, LABEL_TO_FIELD
from deedbook.plans import workflow
from deedbook.plans.counterparties.overview import import_lineage
from deedbook.plans.intake import imports, uploads
from deedbook.plans.quality.integrity import find_orphans
from tests.support import clerk, rows
from tests.support.clerk import (
    NOW,
    ReferenceRequestProcessor,
    deduplicate,
    make_result_row,
)
from tests.support.exports import (
    assert_matches_reference,
    assert_same_rows,
    collect_column,
    collect_rows,
    run_statement,
    write_export,
)
from tests.support.office import read_xlsx

JOBS = [
    workflow.run_forms_to_documents,
    imports.onboard_counterparties,
    imports.import_batches,
    imports.import_counterparty_records,
    imports.import_bank_accounts,
    uploads.read_workbook_cells,
    uploads.parse_forms,
    uploads.preview_form_fields,
    uploads.unknown_labels,
    uploads.ingest_workbooks,
]


@pytest.fixture(scope="module")
def files(export):
    return deduplicate(export.tables["form_uploads"], "upload_id")


@pytest.fixture(scope="module")
def forms(files):
    parsed = []
    for upload in files:
        with suppress(clerk.RejectedError):
            parsed.append(clerk.parse_form(upload))
    return parsed


@pytest.fixture(scope="module")
def staged(export, files):
    return [clerk.stage_upload(upload, export.tables["app_users"]) for upload in files]


@pytest.fixture(scope="module")
def batch_outcomes(export):
    batches = export.tables["load_batches"] + run_statement(
        export.folder, "validate_batches"
    )
    statuses = {batch["load_batch_id"]: batch["load_status"] for batch in batches}
    return clerk.import_in_order(
        statuses, export.tables["requisites_raw"], export.tables["counterparties"]
    )


@pytest.fixture(scope="module")
def imported(export, batch_outcomes):
    raw_rows = [
        row
        for row in export.tables["requisites_raw"]
        if batch_outcomes.get(row["load_batch_id"]) == "IMPORTED"
    ]
    return sorted(raw_rows, key=lambda row: (row["load_batch_id"], row["raw_id"]))


@pytest.fixture(scope="module")
def onboarded(export, staged, tmp_path_factory):
    """Return the expected validation and import results, treating each staged form as a separate batch."""
    raw_rows = [
        rows.raw_requisites(form["upload_id"], form["upload_id"], form)
        for form in staged
        if form["outcome"] == "STAGED"
    ]
    counterparties = export.tables["counterparties"]
    input_dir = write_export(
        tmp_path_factory.mktemp("staged"),
        requisites_raw=raw_rows,
        counterparties=counterparties,
    )
    counts = {
        row["raw_id"]: row for row in run_statement(input_dir, "classify_staged_rows")
    }
    statuses = {
        upload_id: "INVALID" if row["error_count"] else "VALIDATED"
        for upload_id, row in counts.items()
    }
    outcomes = clerk.import_in_order(statuses, raw_rows, counterparties)
    results = [
        make_result_row(**form | counts.get(form["upload_id"], {})) for form in staged
    ]
    for result in results:
        result["outcome"] = outcomes.get(result["upload_id"], result["outcome"])
        if result["outcome"] == "IMPORTED":
            result["is_ready_for_contract"] = bool(
                result["legal_address"] and result["mailing_address"]
            )
    return results


def to_stored_form(form):
    trimmed = {
        name: value.strip(" ") or None if isinstance(value, str) else value
        for name, value in form.items()
    }
    trimmed["legal_form"] = trimmed["legal_form"] or ""
    trimmed["bank_accounts"] = [
        {"account_order": slot}
        | {name: trimmed[f"{name}_{slot}"] for name in BANK_FIELDS}
        for slot in BANK_SLOTS
        if trimmed[f"account_number_{slot}"]
    ]
    is_company = form["counterparty_type"] == "LEGAL_ENTITY"
    return trimmed | (
        {"passport_data": None} if is_company else {"ogrn": trimmed["ogrnip"]}
    )


def test_workbook_cells_match_reference(export, files):
    expected = [
        {
            "upload_id": upload["upload_id"],
            "sheet": sheet,
            "row_index": row,
            "label": label,
            "value": value,
        }
        for upload in files
        for sheet, cells in (read_xlsx(upload["content"]) or {}).items()
        for row, label, value in clerk.extract_labelled_rows(cells)
    ]
    assert_same_rows(export.result(uploads.read_workbook_cells), expected)


def test_parsed_forms_and_field_preview_match_reference(export, forms):
    assert_same_rows(export.result(uploads.parse_forms), forms)
    expected = [
        {
            "upload_id": form["upload_id"],
            "field_name": name,
            "field_position": position,
            "value": value,
        }
        for form in forms
        for position, (name, value) in enumerate(form.items())
        if position
    ]
    assert_same_rows(export.result(uploads.preview_form_fields), expected)


def test_unknown_labels_match_reference(export, files, forms):
    cells = [
        (label, value, upload)
        for upload in files
        if upload["upload_id"] in collect_column(forms, "upload_id")
        for _, label, value in clerk.select_sheet(upload)[1]
    ]
    expected = []
    for unknown_label in {label for label, _, _ in cells} - set(LABEL_TO_FIELD):
        values, source_uploads = zip(
            *(
                (value, upload)
                for label, value, upload in cells
                if label == unknown_label
            )
        )
        stats = {
            "cell_count": len(values),
            "upload_count": len(deduplicate(source_uploads, "upload_id")),
        }
        stats |= {
            "lost_values": sum(map(bool, values)),
            "first_seen": min(collect_column(source_uploads, "uploaded_at")),
        }
        expected.append({"label": unknown_label} | stats)
    assert_same_rows(export.result(uploads.unknown_labels), expected)


def test_ingestion_stages_accepted_uploads_and_quarantines_rejected(export, staged):
    job = uploads.ingest_workbooks
    max_batch_id = max(
        collect_column(
            export.tables["load_batches"] + export.tables["requisites_raw"],
            "load_batch_id",
        )
    )
    accepted = [form for form in staged if form["outcome"] == "STAGED"]
    accepted = [
        form | {"load_batch_id": batch_id}
        for batch_id, form in enumerate(accepted, max_batch_id + 1)
    ]
    rejected = [form for form in staged if form["outcome"] != "STAGED"]
    assert_matches_reference(export.result(job), accepted + rejected)

    output_tables = export.written(job)
    is_new = f"load_batch_id > {max_batch_id}"
    batches_df = (
        output_tables["load_batches"]
        .filter(is_new)
        .select("load_batch_id", "uploaded_by", "load_status", "total_rows")
    )
    assert_matches_reference(
        batches_df,
        [form | {"load_status": "UPLOADED", "total_rows": 1} for form in accepted],
    )
    raw_rows = [
        form | {"row_number": 1, "processing_status": "RAW", "created_at": NOW}
        for form in accepted
    ]
    assert_matches_reference(
        output_tables["requisites_raw"].filter(is_new), raw_rows, ignoring=["raw_id"]
    )
    quarantined_df = output_tables["rejected_uploads"].selectExpr(
        "upload_id", "reason AS outcome"
    )
    assert_matches_reference(quarantined_df, rejected, may_be_empty=True)


def test_import_outcomes_match_reference(export, batch_outcomes, imported):
    expected = []
    for batch_id, outcome in batch_outcomes.items():
        records = [
            to_stored_form(row) for row in imported if row["load_batch_id"] == batch_id
        ]
        counts = {
            "imported_rows": len(records),
            "bank_accounts": sum(len(record["bank_accounts"]) for record in records),
        }
        counts["entrepreneur_details"] = sum(
            record["passport_data"] is not None for record in records
        )
        expected.append({"load_batch_id": batch_id, "outcome": outcome} | counts)
    assert_same_rows(export.result(imports.import_batches), expected)


def test_dry_runs_return_counterparties_and_accounts_with_new_ids(export, imported):
    counterparties = export.tables["counterparties"]
    first_id = max(collect_column(counterparties, "counterparty_id")) + 1
    records = [
        to_stored_form(row) | {"counterparty_id": new_id}
        for new_id, row in enumerate(imported, first_id)
    ]
    assert_matches_reference(
        export.result(imports.import_counterparty_records), records
    )

    accounts = export.result(imports.import_bank_accounts)
    expected = [
        record | account for record in records for account in record["bank_accounts"]
    ]
    assert_matches_reference(accounts, expected, ignoring=["bank_account_id"])
    existing_ids = [
        account["bank_account_id"]
        for row in counterparties
        for account in row["bank_accounts"] or []
        if account
    ]
    assert len(
        {
            id
            for id in collect_column(accounts, "bank_account_id")
            if id > max(existing_ids)
        }
    ) == len(accounts)


def test_import_persists_complete_records_and_is_idempotent(
    export, batch_outcomes, imported
):
    job = imports.import_batches
    output_tables = export.written(job)
    output_dir = str(export.output(job))
    assert output_tables["counterparties"].count() == len(
        export.tables["counterparties"]
    ) + len(imported)
    lineage_rows = [
        row
        for row in collect_rows(import_lineage(export.spark, output_dir))
        if row["imported_at"] == NOW
    ]
    assert sorted(collect_column(lineage_rows, "raw_id")) == sorted(
        collect_column(imported, "raw_id")
    )
    assert all(
        row["is_complete"] and row["signatory_count"] == 1 for row in lineage_rows
    )
    rejected = {
        batch_id: outcome
        for batch_id, outcome in batch_outcomes.items()
        if not outcome.endswith("IMPORTED")
    }
    assert (
        dict(
            output_tables["rejected_batches"]
            .select("load_batch_id", "reason")
            .collect()
        )
        == rejected
    )

    rerun_counts = Counter(collect_column(export.run_again(job), "outcome"))
    assert rerun_counts["IMPORTED"] == 0
    assert rerun_counts["IMP-ALREADY-IMPORTED"] == len(batch_outcomes) - len(rejected)


def test_onboarding_matches_reference(export, onboarded):
    assert_matches_reference(export.result(imports.onboard_counterparties), onboarded)


def test_end_to_end_workflow_matches_reference_and_is_idempotent(export, onboarded):
    job = workflow.run_forms_to_documents
    forms = [
        to_stored_form(form) for form in onboarded if form["outcome"] == "IMPORTED"
    ]
    new_records = [
        form | {"counterparty_id": -n, "signatory_id": -n, "is_active": True}
        for n, form in enumerate(forms, 1)
    ]
    updated_tables = {
        name: export.tables[name] + new_records
        for name in ("counterparties", "counterparty_signatories")
    }
    reference = ReferenceRequestProcessor(
        export.tables | updated_tables, after_stored=True
    )
    reference.answer()
    assert_matches_reference(export.result(job), reference.registry())
    assert_same_rows(
        find_orphans(export.spark, str(export.output(job))),
        run_statement(export.folder, "find_orphans"),
    )

    assert_matches_reference(export.run_again(job), reference.registry())
    assert len(list((export.output(job) / "_commits").glob("*.json"))) == 4
