"""Tests that Python workers process workbooks in small chunks without losing data."""

import random

from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from deedbook.sources import workbooks
from deedbook.sources.office import open_package, stream_xml
from deedbook.sources.warehouse import Tables
from tests.support import rows
from tests.support.exports import by, write_export
from tests.support.memory import measure_peak_bytes
from tests.support.office import build_package, xlsx


def create_uploads_df(spark, folder, contents):
    uploads = [
        rows.upload(upload_id, b"") | {"content": content}
        for upload_id, content in enumerate(contents)
    ]
    return Tables(spark, write_export(folder, form_uploads=uploads))["form_uploads"]


def test_output_batch_size_does_not_grow_with_input_batch_size(spark, tmp_path):
    content = xlsx({"Лист": [("Адрес", "я" * 100_000)]})
    sheets_type = to_arrow_type(DataType.fromDDL(workbooks._SHEETS_SCHEMA))

    def get_max_batch_size(count):
        slices = workbooks._slice_uploads(
            create_uploads_df(spark, tmp_path / str(count), [content] * count)
        ).toArrow()
        assert max(map(len, slices["_slice"].to_pylist())) < len(content)
        batches = list(
            workbooks._parse_batches(sheets_type, slices.combine_chunks().to_batches())
        )
        assert [
            upload_id
            for batch in batches
            for upload_id in batch["upload_id"].to_pylist()
        ] == list(range(count))
        return max(map(len, batches))

    assert get_max_batch_size(205) == get_max_batch_size(25) < 25


def test_files_of_any_size_are_reassembled_across_batches(spark, tmp_path):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    values = [rng.randbytes(size).hex() for size in (1, 700, 20_000)]
    # ZIP archives are read from the end, so they can be left-padded to any size.
    files = [
        xlsx({"Лист": [("ИНН", value)]}).rjust(2**15 + delta)
        for value, delta in zip(values, (-1, 0, 1))
    ]
    # Synthetic corrupt files: null, empty and truncated.
    unreadable = [None, b"", files[2][:-100]]
    sheets = by(
        workbooks.read_sheets(create_uploads_df(session, tmp_path, unreadable + files)),
        "upload_id",
        "sheets",
    )
    assert [sheets[i] and sheets[i][0]["cells"][0]["value"] for i in range(6)] == [
        None
    ] * 3 + values


def read_numbered_rows(content, count):
    for number, row in zip(
        range(count), stream_xml(open_package(content), "part", "row"), strict=True
    ):
        assert row.findtext("c") == str(number)


def test_peak_memory_does_not_grow_with_sheet_row_count():
    def measure_peak_memory(count):
        rows_xml = "".join(f"<row><c>{number}</c></row>" for number in range(count))
        return measure_peak_bytes(
            read_numbered_rows,
            build_package({"part": f"<sheet><rows>{rows_xml}</rows></sheet>"}),
            count,
        )

    assert max(
        measure_peak_memory(100), measure_peak_memory(100_000)
    ) < 1.5 * measure_peak_memory(10_000)
