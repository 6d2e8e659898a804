"""Tests for scalar functions, search, and file format edge cases."""

import io
import zipfile
from itertools import islice

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from deedbook.functions import check_digits
from deedbook.functions.naming import sanitize_path_part
from deedbook.functions.text import clean_value, normalize_label, normalize_search_text
from deedbook.model import codes, form
from deedbook.operators import forms
from deedbook.operators.presentation import localize
from deedbook.operators.search import search
from deedbook.plans.intake.uploads import ingest_workbooks
from deedbook.sources.docx import Template
from deedbook.sources.office import open_package, stream_xml
from deedbook.sources.pdf import render_text_pdf
from deedbook.sources.warehouse import Tables
from tests.support import literals, rows
from tests.support.exports import collect_column, write_export
from tests.support.office import (
    RawXml,
    docx,
    build_package,
    read_docx,
    read_pdf,
    with_huge_part,
    xlsx,
)


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            normalize_label,
            {
                None: "",
                " Расчётный\xa0\n счёт:: ": "расчетный счет",
                "ИНН :": "инн ",
                ":": "",
            },
        ),
        (normalize_search_text, {None: "", " УЧЁТ \t Лес\n": "учет лес"}),
        (
            clean_value,
            {
                None: None,
                "": None,
                "N/A": None,
                " N/A": "N/A",
                "\xa0 ": "",
                "\t0 1\u3000\n": "0 1",
            },
        ),
        (
            sanitize_path_part,
            {
                None: "",
                " . ": "Без названия",
                "..": "Без названия",
                'a/b\\"c" \n d.': "a_b__c_ d",
            },
        ),
        (
            lambda _: expr(check_digits.has_invalid_inn_checksum("text")),
            {
                "0000000018": False,
                "0000000017": True,
                "000000000184": False,
                "000000000185": True,
                "17": False,
            },
        ),
    ],
)
def test_scalar_functions(spark, function, cases):
    df = spark.createDataFrame(pa.table({"text": list(cases)}))
    assert dict(df.select("text", function(col("text"))).collect()) == cases


def test_search_matches_literal_terms_across_columns(spark):
    df = spark.createDataFrame(
        pa.table({"id": [1, 2], "name": ["Учёт 100%", "a.c"], "city": ["Тверь", None]})
    )
    queries = ["тверь\xa0УЧЕТ", "100%тверь", "%", "a_c", "'", "", ""]
    matches = (
        search(df, queries, ["name", "city", "no_such_column"])
        .select("search_text", "id")
        .collect()
    )
    assert sorted(map(tuple, matches)) == [
        ("", 1),
        ("", 2),
        ("%", 1),
        ("тверь\xa0УЧЕТ", 1),
    ]
    assert search(df, ["anything"], ["no_such_column"]).count() == 2


def test_localize_preserves_unknown_codes(spark):
    batches_df = spark.createDataFrame(pa.table({"load_status": ["INVALID", "LOST"]}))
    assert collect_column(localize(batches_df, {"load_status": "Итог"}), "Итог") == [
        "Есть ошибки",
        "LOST",
    ]


def test_extracts_values_from_all_xlsx_cell_types(spark, tmp_path):
    cases = [
        ('t="s"><v>1</v>', "007"),
        ('t="inlineStr"><is><r><t>0</t></r><r><t>8</t></r></is>', "08"),
        ('t="str"><f>A1</f><v>stored</v>', "stored"),
        ("><v>7.0</v>", "7"),
        ("><v>4.070281E19</v>", "40702810000000000000"),
        ("><v>0.10</v>", "0.1"),
        ('t="b"><v>1</v>', "True"),
        ('t="e"><v>#N/A</v>', None),
        ('s="3">', None),
    ]
    sheet_xml = "".join(
        f'<row><c t="s"><v>0</v></c><c {cell}</c></row>' for cell, _ in cases
    )
    sheet_xml += (
        '<row r="40"><c r="A40" t="s"><v>0</v></c><c r="AB40"><v>1</v></c></row>'
    )
    shared_strings = [
        "<t>Поле</t><rPh><t>hint</t></rPh>",
        "<r><rPr/><t>00</t></r><r><t>7</t></r>",
    ]
    input_dir = write_export(
        tmp_path,
        form_uploads=[
            rows.upload(1, xlsx({"Лист": RawXml(sheet_xml)}, shared_strings))
        ],
    )
    cells_df = forms.extract_workbook_cells(
        Tables(spark, input_dir)["form_uploads"]
    ).filter("label = 'поле'")
    expected = {row_index: value for row_index, (_, value) in enumerate(cases, 1)} | {
        40: None
    }
    assert dict(cells_df.select("row_index", "value").collect()) == expected


def test_field_precedence_for_duplicate_and_alias_labels(spark, tmp_path):
    sheet = [
        ("ИНН", "1"),
        ("инн:", None),
        ("БИК", "2"),
        ("БИК банка", None),
        ("Email", "b"),
        ("E-mail", "a"),
    ]
    content = xlsx(
        {"Лист": [*sheet, ("Форма организации", "Муниципальное предприятие")]}
    )
    uploads_df = Tables(
        spark, write_export(tmp_path, form_uploads=[rows.upload(1, content)])
    )["form_uploads"]
    (record,) = (
        forms.parse_form_records(uploads_df)
        .select("inn", "bik_1", "email_address", "counterparty_type")
        .collect()
    )
    assert tuple(record) == (None, None, "a", "INDIVIDUAL_ENTREPRENEUR")


@settings(deadline=None, suppress_health_check=[HealthCheck.too_slow], database=None)
@given(st.lists(st.integers(0, 40), max_size=8), st.text("{}a &<>\"'\t\n\rя😀"))
def test_template_renders_placeholders_split_across_runs(split_points, value):
    text = "{ {{a}}{{  b }} и {{ none }}{{ a }} }}"
    bounds = [0, *sorted(split_points), len(text)]
    runs = [text[start:end] for start, end in zip(bounds, bounds[1:])]
    template = Template(docx(runs, header=runs, footer=runs))
    fields = {"a": value, "b": "{{ a }}"}
    expected = "{ " + value + "{{ a }} и " + value + " }}"
    assert template.text(fields) == expected
    for part in ("document", "header1", "footer1"):
        assert read_docx(template.docx(fields), f"word/{part}.xml") == expected


def test_template_preserves_tables_and_tabs_and_sanitizes_control_characters():
    cell_xml = "<w:p><w:pPr><w:tabs><w:tab/></w:tabs></w:pPr><w:r><w:t>ИНН</w:t><w:tab/><w:t>{{ a }}</w:t></w:r></w:p>"
    template = Template(
        docx("до", RawXml(f"<w:tbl><w:tr><w:tc>{cell_xml}</w:tc></w:tr></w:tbl>"), "")
    )
    assert template.text({"a": "1\x07"}) == "до\nИНН\t1\x07\n"
    assert read_docx(template.docx({"a": "1\x07"})) == "до\nИНН\t1\ufffd\n"


def test_multipage_pdf_preserves_text_and_repeats_header_and_footer():
    words = [f"{chr(0x400 + i % 250)}({i})😀" for i in range(1500)]
    pages = read_pdf(render_text_pdf(" ".join(words), "верх", "низ"))
    assert len(pages) > 2 and {(page[0], page[-1]) for page in pages} == {
        ("верх", "низ")
    }
    assert " ".join(line for page in pages for line in page[1:-1]).split() == words


def test_oversized_pdf_header_repeats_on_every_page():
    header = [f"верх {line}" for line in range(70)]
    pages = read_pdf(
        render_text_pdf("\n".join(map(str, range(100))), "\n".join(header), "низ")
    )
    assert len(pages) > 1 and all(
        page[:70] == header and page[-1] == "низ" for page in pages
    )


@pytest.mark.scenario
def test_handles_large_embedded_images_and_row_indexes(spark, tmp_path):
    large_image_xlsx = with_huge_part(
        rows.upload(1, rows.company_form())["content"], "xl/media/scan.bmp"
    )
    large_row_index_xlsx = xlsx(
        {"Лист": RawXml('<row r="2000000"><c><v>1</v></c><c><v>2</v></c></row>')}
    )
    uploads = [rows.upload(1, large_image_xlsx), rows.upload(2, large_row_index_xlsx)]
    input_dir = write_export(tmp_path, **rows.minimal_tables(form_uploads=uploads))
    assert collect_column(ingest_workbooks(spark, input_dir), "outcome") == [
        "STAGED",
        "STAGED",
    ]
    rendered_docx = Template(
        with_huge_part(docx("№ {{ a }}"), "word/media/logo.bmp")
    ).docx({"a": "1"})
    assert read_docx(rendered_docx) == "№ 1"
    assert (
        zipfile.ZipFile(io.BytesIO(rendered_docx))
        .getinfo("word/media/logo.bmp")
        .file_size
        == 300 << 20
    )


def test_stream_xml_parses_incrementally_and_clears_elements():
    # The XML is deliberately truncated, so only a streaming parser can yield the first rows.
    content = build_package({"part": "<rows>" + "<row><c/></row>" * 50_000})
    first, second = islice(stream_xml(open_package(content), "part", "row"), 2)
    assert (len(first), len(second)) == (0, 1)


def test_model_constants_match_business_spec():
    assert {
        name: (limit, "; ".join(labels))
        for name, (limit, labels) in form.FORM_FIELDS.items()
    } == literals.FORM_SPEC
    assert list(form.MISSING_VALUE_MARKERS) == literals.MISSING_VALUE_MARKERS
    for name in ("FILING", "OTHER_FILING", "NUMBER_SUFFIXES"):
        assert getattr(codes, name) == getattr(literals, name)
    for name in ("DOCUMENT_STATUSES", "DELIVERY_CHANNELS", "GENERATION_STATUSES"):
        assert list(getattr(codes, name)) == getattr(literals, name)
