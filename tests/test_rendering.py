"""Tests for render jobs sharing an output directory: run order, storage outages and file path collisions."""

import pytest
from pyspark.errors import PythonException

from deedbook.plans.documents.files import render_queued_documents
from deedbook.plans.documents.lifecycle import (
    generate_documents,
    generate_pdf_documents,
)
from deedbook.plans.workflow import run_forms_to_documents
from deedbook.sources.warehouse import Tables
from tests.support import rows
from tests.support.exports import (
    by,
    collect_column,
    collect_validated_rows,
    write_export,
)
from tests.support.office import read_docx, read_pdf

pytestmark = pytest.mark.scenario

CONTRACTS_DIR = "out/generated_documents/АБВ/Договоры"


def setup_export(tmp_path, document_numbers, *requests):
    documents = [
        rows.document(document_id, number)
        for document_id, number in enumerate(document_numbers, 1)
    ]
    input_tables = rows.minimal_tables(
        contract_documents=documents,
        document_requests=rows.sequence_requests(*requests),
    )
    return write_export(tmp_path / "in", **input_tables), str(tmp_path / "out")


@pytest.mark.parametrize(
    "first", [generate_documents, generate_pdf_documents, run_forms_to_documents]
)
def test_pdf_and_docx_outcomes_are_independent_of_job_order(spark, tmp_path, first):
    requests = [
        *(rows.render("А", file_format) for file_format in ("pdf", None, "DOCX")),
        rows.render("?", "PDF"),
    ]
    input_dir, output_dir = setup_export(tmp_path, ["А"], *requests)
    pdf_path, docx_path = (
        tmp_path / CONTRACTS_DIR / f"Договор А (Ёлка 1).{extension}"
        for extension in ("pdf", "docx")
    )
    pdf_path.parent.mkdir(parents=True)
    pdf_path.write_text("an older file")
    first(spark, input_dir, output_dir)
    pdf_results = collect_validated_rows(
        generate_pdf_documents, generate_pdf_documents(spark, input_dir, output_dir)
    )
    assert by(pdf_results, "request_seq", "outcome") == {
        1: "SUCCESS",
        2: "SUCCESS",
        4: "UNKNOWN_DOCUMENT",
    }
    docx_outcomes = by(
        generate_documents(spark, input_dir, output_dir), "request_seq", "outcome"
    )
    assert docx_outcomes == dict.fromkeys([1, 2, 4], "UNSUPPORTED_FORMAT") | {
        3: "SUCCESS"
    }
    assert read_pdf(pdf_path.read_bytes())[0][:3] == [
        "АБВ",
        "",
        "№ А с Общество «Ёлка 1»",
    ]
    assert sorted(pdf_path.parent.iterdir()) == [docx_path, pdf_path]
    log_df = Tables(spark, output_dir)["document_generation_log"].select(
        "generated_file_name", "generated_by"
    )
    assert sorted(log_df.collect()) == [
        (docx_path.name, 1),
        (pdf_path.name, 1),
        (pdf_path.name, 1),
    ]


def test_storage_outage_fails_job_and_rerun_renders_file(spark, tmp_path):
    input_dir, output_dir = setup_export(tmp_path, ["А"], rows.render("А"))
    blocking_file = tmp_path / "out" / "generated_documents"
    blocking_file.parent.mkdir()
    blocking_file.write_text("a file where the folder belongs")
    with pytest.raises(PythonException, match="Not a directory"):
        generate_documents(spark, input_dir, output_dir)
    blocking_file.unlink()
    assert collect_column(
        generate_documents(spark, input_dir, output_dir), "outcome"
    ) == ["SUCCESS"]
    assert len(list((tmp_path / CONTRACTS_DIR).iterdir())) == 1


@pytest.mark.parametrize("job", [generate_documents, render_queued_documents])
def test_path_collision_saves_last_document_and_is_recorded(spark, tmp_path, job):
    document_numbers = ["А/1", "А_1", "А:1", "Б"]
    input_dir, output_dir = setup_export(
        tmp_path, document_numbers, *map(rows.render, reversed(document_numbers))
    )
    assert (
        collect_column(job(spark, input_dir, output_dir), "outcome") == ["SUCCESS"] * 4
    )
    assert read_docx(
        (tmp_path / CONTRACTS_DIR / "Договор А_1 (Ёлка 1).docx").read_bytes()
    ).startswith("№ А:1")
    assert by(
        Tables(spark, output_dir)["file_clashes"], "document_id", "saved_document_id"
    ) == {1: 3, 2: 3}


@pytest.mark.parametrize(
    "first, second, requested, clashes",
    [
        (generate_documents, render_queued_documents, "А_1", [(2, 1)]),
        (render_queued_documents, generate_documents, "А/1", [(1, 2), (2, 1)]),
    ],
)
def test_overwriting_file_from_previous_run_records_collision(
    spark, tmp_path, first, second, requested, clashes
):
    input_dir, output_dir = setup_export(
        tmp_path, ["А/1", "А_1", "Б"], *map(rows.render, [requested, requested, "Б"])
    )
    first(spark, input_dir, output_dir)
    second(spark, input_dir, output_dir)
    assert read_docx(
        (tmp_path / CONTRACTS_DIR / "Договор А_1 (Ёлка 1).docx").read_bytes()
    ).startswith("№ А/1")
    collisions_df = Tables(spark, output_dir)["file_clashes"].select(
        "document_id", "saved_document_id"
    )
    assert sorted(collisions_df.collect()) == clashes


def test_invalid_file_name_fails_only_affected_document(spark, tmp_path):
    outcomes_df = render_queued_documents(spark, *setup_export(tmp_path, ["А", "Б\0"]))
    assert by(outcomes_df, "document_id", "body_text") == {
        1: "№ А с Общество «Ёлка 1»",
        2: None,
    }
    assert [path.name for path in (tmp_path / CONTRACTS_DIR).iterdir()] == [
        "Договор А (Ёлка 1).docx"
    ]
