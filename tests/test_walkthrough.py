"""Scenario tests with hard-coded expected values, covering the workflow from upload to archival."""

from datetime import date, timedelta

import pytest
from pyarrow.fs import LocalFileSystem

from deedbook.model.rules import ALL_RULES, ERROR
from deedbook.operators.validation import validate_rows, explode_findings
from deedbook.plans import workflow
from deedbook.plans.intake import imports, uploads, validation
from deedbook.plans.registry import marts
from deedbook.sources.upload_folders import list_path_pages
from deedbook.sources.warehouse import Merge, Tables, Warehouse
from tests.support import rows
from tests.support.exports import (
    by,
    collect_column,
    collect_rows,
    collect_validated_rows,
    write_export,
    write_table,
)
from tests.support.office import read_docx, xlsx

pytestmark = pytest.mark.scenario


def test_each_validation_rule_triggers_in_isolation(spark, tmp_path):
    """A row with a single invalid field produces only the finding for that field."""
    raw_rows, expected = [], {}
    for raw_id, rule in enumerate(ALL_RULES, 100):
        form = (
            rows.entrepreneur_form
            if rule.scope == "INDIVIDUAL_ENTREPRENEUR"
            else rows.company_form
        )(raw_id)
        form |= rows.bank_slot(2) | rows.bank_slot(3)
        field, code = rule.field_name, rule.error_code
        if "REQUIRED" in code or "MISSING" in code:
            form[field] = "  "
        elif "_NOT_" in code:
            form[field] = "1" * 9
        elif "INCOMPLETE" in code:
            form[f"bank_name_{field[-1]}"] = None
        elif "EXISTS" in code:
            form[field] = rows.counterparty()["inn"]
        elif "DUPLICATE" in code:
            raw_rows.append(rows.raw_requisites(-raw_id, raw_id, form))
            expected[-raw_id] = (field, code)
        else:
            form[field] += "#"
        raw_rows.append(rows.raw_requisites(raw_id, raw_id, form))
        expected[raw_id] = (field, code)
    raw_rows += [
        rows.raw_requisites(2, 2, rows.company_form(2)),
        rows.raw_requisites(3, 2, rows.entrepreneur_form(3)),
    ]
    tables = Tables(
        spark,
        write_export(
            tmp_path, requisites_raw=raw_rows, counterparties=[rows.counterparty()]
        ),
    )
    findings = collect_rows(
        explode_findings(
            validate_rows(tables["requisites_raw"], tables["counterparties"])
        )
    )
    assert len(findings) == len(expected)
    assert by(findings, "raw_id", "field_name", "error_code") == expected
    assert (len(ALL_RULES), sum(rule.severity == ERROR for rule in ALL_RULES)) == (
        42,
        36,
    )


def test_validating_selected_batches_replaces_only_their_findings(spark, tmp_path):
    raw_rows = [
        rows.raw_requisites(1, 1, rows.company_form(2, inn="123", kpp="ABC", ogrn="1")),
        rows.raw_requisites(
            2, 2, rows.company_form(3, email_address=None, full_name_gen=None)
        ),
        rows.raw_requisites(3, 3, rows.company_form(4, inn=None)),
    ]
    input_dir = write_export(
        tmp_path / "in",
        load_batches=map(rows.batch, [1, 2, 3]),
        requisites_raw=raw_rows,
    )
    output_dir = str(tmp_path / "out")
    first_run_df = validation.validate_batches(
        spark, input_dir, output_dir, batch_ids=[1, 2, 99]
    )
    assert by(
        first_run_df, "load_batch_id", "load_status", "error_count", "warning_count"
    ) == {
        1: ("INVALID", 3, 0),
        2: ("VALIDATED", 0, 2),
    }

    warehouse = Warehouse(spark, input_dir, output_dir)
    corrected_df = (
        warehouse["requisites_raw"]
        .filter("raw_id = 1")
        .replace({"123": "0" * 10, "ABC": "0" * 9})
    )
    warehouse.commit(Merge("requisites_raw", corrected_df))
    validation.validate_batches(spark, input_dir, output_dir, batch_ids=[1])
    output_tables = Tables(spark, output_dir)
    assert sorted(
        map(
            tuple,
            output_tables["validation_findings"]
            .select("raw_id", "error_code")
            .collect(),
        )
    ) == [
        (1, "INVALID_OGRN_FORMAT"),
        (2, "EMAIL_MISSING"),
        (2, "SIGNATORY_GENITIVE_MISSING"),
    ]
    assert by(output_tables["requisites_raw"], "raw_id", "processing_status") == {
        1: "INVALID",
        2: "VALID_WITH_WARNINGS",
        3: "RAW",
    }
    assert by(
        output_tables["load_batches"],
        "load_batch_id",
        "load_status",
        "valid_rows",
        "warning_rows",
    ) == {
        1: ("INVALID", 0, 0),
        2: ("VALIDATED", 0, 1),
        3: ("UPLOADED", None, None),
    }
    assert by(output_tables["rejected_batches"], "load_batch_id", "reason") == {
        99: "IMP-BATCH-NOT-FOUND"
    }

    outcomes = by(
        imports.import_batches(spark, input_dir, output_dir, batch_ids=[1, 2, 99]),
        "load_batch_id",
        "outcome",
    )
    assert outcomes == {
        1: "IMP-NOT-VALIDATED",
        2: "IMPORTED",
        99: "IMP-BATCH-NOT-FOUND",
    }


def test_directory_ingestion_records_one_outcome_per_file(spark, tmp_path):
    upload_dir = tmp_path / "входящие формы" / "_май"
    (upload_dir / "empty folder").mkdir(parents=True)
    valid_files = ["Карточка №1.xlsx", "_b.xlsx", ".c.xlsx", "d.gz"]
    unreadable_files = ["broken.XLSX", "empty.xlsx", "../notes.txt"]
    for name in valid_files:
        (upload_dir / name).write_bytes(
            xlsx({"Лист2": rows.form_sheet(rows.entrepreneur_form(7))})
        )
    for name, content in zip(
        unreadable_files, ["deliberately no workbook", "", "no workbook either"]
    ):
        (upload_dir / name).write_text(content)
    input_dir = write_export(tmp_path / "in", app_users=[rows.user()])
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        outcomes_df = uploads.ingest_workbook_files(
            spark, input_dir, str(upload_dir.parent), "anna", output=output_dir
        )
        assert sorted(
            outcomes_df.select("outcome", "inn", "load_batch_id").collect()
        ) == [
            *(("STAGED", "000000000007", batch_id) for batch_id in (1, 2, 3, 4)),
            *[("UNREADABLE", None, None)] * 3,
        ]
    assert sorted(
        collect_column(Tables(spark, output_dir)["load_batches"], "source_file_name")
    ) == sorted(valid_files)
    assert Tables(spark, output_dir)["rejected_uploads"].count() == 3


def test_large_directory_listing_is_paginated(tmp_path):
    for i in range(1000):
        (tmp_path / f"{i}.xlsx").touch()

    class NoBulkListingFileSystem(LocalFileSystem):
        get_file_info = None

    pages = list(
        list_path_pages(NoBulkListingFileSystem(), str(tmp_path), page_size=300)
    )
    assert [len(page) for page in pages] == [300, 300, 300, 100]
    assert {path for page in pages for path in page} == set(
        map(str, tmp_path.iterdir())
    )


def test_revalidation_preserves_imported_batch_status_counters_and_warnings(
    spark, tmp_path
):
    raw_rows = [
        rows.raw_requisites(1, 1, rows.company_form(2, email_address=None)),
        rows.raw_requisites(2, 2, rows.company_form(2, kpp=None)),
    ]
    input_dir = write_export(
        tmp_path / "in", load_batches=map(rows.batch, [1, 2]), requisites_raw=raw_rows
    )
    output_dir = str(tmp_path / "out")
    imports.import_batches(spark, input_dir, output_dir)
    validated_df = validation.validate_batches(
        spark, input_dir, output_dir, batch_ids=[1, 2]
    )
    assert collect_column(validated_df, "load_batch_id") == [2]
    assert by(
        Tables(spark, output_dir)["requisites_raw"], "raw_id", "processing_status"
    ) == {1: "IMPORTED", 2: "INVALID"}
    summary_cols = ("load_status", "valid_rows", "warning_rows", "invalid_rows")
    assert by(
        validation.batch_summary(spark, output_dir), "load_batch_id", *summary_cols
    )[1] == ("IMPORTED", 0, 1, 0)
    assert by(
        validation.recent_batches(spark, output_dir), "load_batch_id", *summary_cols
    )[1] == ("IMPORTED", None, None, None)
    findings = collect_validated_rows(
        validation.stored_findings, validation.stored_findings(spark, output_dir)
    )
    assert by(
        findings, "error_code", "load_batch_id", "load_status", "sort_position"
    ) == {
        "EMAIL_MISSING": (1, "IMPORTED", 1),
        "KPP_REQUIRED_FOR_LEGAL_ENTITY": (2, "INVALID", 1),
        "COUNTERPARTY_ALREADY_EXISTS": (2, "INVALID", 2),
    }
    assert collect_column(
        validation.stored_findings(spark, output_dir, batch_ids=[1]), "error_code"
    ) == ["EMAIL_MISSING"]


def test_marts_report_status_generation_queue_and_completeness(spark, tmp_path):
    earlier = rows.NOON - timedelta(hours=1)
    entrepreneur = rows.entrepreneur_form(3, ogrn="3" * 15, kpp="1" * 9)
    input_tables = rows.minimal_tables(
        counterparties=[
            rows.counterparty(1, bank_accounts=[rows.account(n, n) for n in (1, 2, 3)]),
            rows.counterparty(2, mailing_address=" ", bank_accounts=None),
            rows.counterparty(3, **entrepreneur),
        ],
        counterparty_signatories=[
            rows.signatory(n, counterparty_id)
            for n, counterparty_id in enumerate([1, 1, 2, 3])
        ],
        contract_documents=[
            *map(rows.document, [1, 3, 4]),
            rows.document(2, document_type_code="ANNEX"),
        ],
        document_status_history=[
            rows.status_event(1, 1, "SENT"),
            rows.status_event(2, 1, "NEEDS_CORRECTION"),
            rows.status_event(3, 1, "SIGNED", earlier),
        ],
        document_generation_log=[
            rows.generation_attempt(1, 2, "SUCCESS"),
            rows.generation_attempt(2, 2, "ERROR"),
            rows.generation_attempt(3, 3, "SUCCESS"),
            rows.generation_attempt(4, 3, "ERROR", earlier),
            rows.generation_attempt(5, 4, "SKIPPED"),
        ],
    )
    session = spark.newSession()
    input_dir = write_export(tmp_path, **input_tables)
    for mart in (
        marts.mart_contract_status,
        marts.mart_generation_queue,
        marts.mart_counterparty_completeness,
    ):
        mart(session, input_dir)
    assert by(
        session.table("contract_status"),
        "document_id",
        "requires_action",
        "is_generated",
    ) == {
        1: (True, False),
        **dict.fromkeys([2, 3, 4], (False, True)),
    }
    assert by(
        session.table("document_generation_queue"), "document_id", "queue_reason"
    ) == {
        1: "NOT_GENERATED",
        2: "RETRY_REQUIRED",
    }
    completeness_cols = (
        "is_ready_for_contract",
        "missing_required_fields",
        "bank_account_count",
        "active_signatory_count",
    )
    assert by(
        session.table("counterparty_completeness"),
        "counterparty_id",
        *completeness_cols,
    ) == {
        1: (True, [], 3, 2),
        2: (False, ["mailing_address", "bank_account"], 0, 1),
        3: (False, [], 1, 1),
    }
    registry_rows = collect_validated_rows(
        marts.named_registry, marts.named_registry(session, input_dir)
    )
    queue_rows = collect_validated_rows(
        marts.named_generation_queue, marts.named_generation_queue(session, input_dir)
    )
    display_name_cols = (
        "document_type_name",
        "current_status_name",
        "delivery_channel_name",
        "generation_status_name",
    )
    assert by(registry_rows, "document_id", *display_name_cols) == {
        1: ("Договор", "Требует правок", "Электронный документооборот", None),
        2: (None, None, None, "Ошибка"),
        3: ("Договор", None, None, "Успешно"),
        4: ("Договор", None, None, "Пропущено"),
    }
    assert by(
        queue_rows,
        "document_id",
        "document_type_code",
        "document_type_name",
        "last_generation_status_name",
    ) == {
        1: ("CONTRACT", "Договор", None),
        2: ("ANNEX", None, "Ошибка"),
    }


def test_end_to_end_workflow_resumes_after_failure(spark, tmp_path):
    common_fields = {
        "document_date": date(2026, 5, 29),
        "counterparty_inn": "0000000002",
    }
    requests = rows.sequence_requests(
        rows.change("АБВ-260529-3", "SENT"),
        rows.create(**common_fields),
        rows.create(**common_fields),
        rows.create("ADDITIONAL_AGREEMENT", "АБВ-260529-3", **common_fields),
        rows.create("NEW_EDITION", "АБВ-260529-3-ДС-1", **common_fields),
        rows.create("NEW_EDITION", "АБВ-260529-3-ДС-1", **common_fields),
        rows.render("АБВ-260529-3"),
        *(
            rows.change("АБВ-260529-3", status)
            for status in ["SENT", "SENT", "ARCHIVED", "SIGNED", "ARCHIVED"]
        ),
    )
    input_tables = rows.minimal_tables(
        form_uploads=[rows.upload(1, rows.company_form(2, short_name="ТЛК"))],
        contract_documents=[
            rows.document(
                n, f"АБВ-260529-{n}", document_date=common_fields["document_date"]
            )
            for n in (1, 4)
        ],
        document_requests=requests,
    )
    input_dir = write_export(tmp_path / "in", **input_tables)
    output_dir = tmp_path / "out put"

    requests_file = tmp_path / "in" / "document_requests.parquet"
    requests_file.write_text("deliberately corrupted")
    with pytest.raises(Exception, match="document_requests"):
        workflow.run_forms_to_documents(spark, input_dir, str(output_dir))
    write_table(requests_file, "document_requests", requests)
    registry_df = workflow.run_forms_to_documents(spark, input_dir, str(output_dir))

    assert by(
        registry_df.filter("is_new"),
        "document_number",
        "current_status_code",
        "is_archived",
        "queue_reason",
    ) == {
        "АБВ-260529-3": ("ARCHIVED", True, None),
        "АБВ-260529-5": ("GENERATED", False, "NOT_GENERATED"),
        "АБВ-260529-3-ДС-1": ("GENERATED", False, "NOT_GENERATED"),
        "АБВ-260529-3-ДС-1-РЕД": ("GENERATED", False, "NOT_GENERATED"),
    }
    output_tables = Tables(spark, str(output_dir))
    assert collect_column(
        output_tables["request_outcomes"].orderBy("request_seq"), "outcome"
    ) == [
        *[
            "UNKNOWN_DOCUMENT",
            "CREATED",
            "CREATED",
            "CREATED",
            "CREATED",
            "NUMBER_IN_USE",
            "SUCCESS",
        ],
        *["APPLIED", "SAME_STATUS", "APPLIED", "DOCUMENT_ARCHIVED", "SAME_STATUS"],
    ]
    assert (
        output_tables["load_batches"].count(),
        output_tables["counterparties"].count(),
    ) == (1, 2)
    document_path = (
        output_dir / "generated_documents/АБВ/Договоры/Договор АБВ-260529-3 (ТЛК).docx"
    )
    assert read_docx(document_path.read_bytes()) == "№ АБВ-260529-3 с Общество «Ёлка 2»"
