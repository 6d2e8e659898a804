"""Parse uploaded XLSX workbooks on the executors.

Python only unzips each file and extracts the text of its first two columns. Cleaning, pivoting and field mapping
are done with Spark expressions in ``deedbook.operators.forms``.
"""

from collections.abc import Iterator
from functools import partial
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from deedbook.sources.office import (
    find_main_part,
    open_package,
    read_xml,
    read_relationships,
    stream_xml,
)

_SHEETS_SCHEMA = """array<struct<name string, has_value_column boolean,
    cells array<struct<row_index int, label string, value string>>>>"""
_FORM_COLUMNS = {"A": 1, "B": 2}
_ROW_INDEX_RANGE = range(-(2**31), 2**31)

# A worker holds two 10,000-row Arrow batches at once. Files are split into slices to keep each batch at about 10 MB.
_SLICE_BYTES = 1024
# Parsed sheets can be arbitrarily larger than their compressed size, so the buffer is flushed once it reaches this
# many characters. The object overhead of each row or sheet is estimated as a fixed number of characters.
_HELD_CHARACTERS = 1_000_000
_OBJECT_CHARACTERS = 100


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition an uploads scan only if it has too few splits. Workbooks compress well, so one split can take minutes."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def read_sheets(uploads: DataFrame) -> DataFrame:
    """Replace each upload's ``content`` with its ``sheets`` in tab order, or null if it is not a readable workbook."""
    sheets_type = DataType.fromDDL(_SHEETS_SCHEMA)
    schema = StructType(
        [*uploads.drop("content").schema, StructField("sheets", sheets_type)]
    )
    return _slice_uploads(uploads).mapInArrow(
        partial(_parse_batches, to_arrow_type(sheets_type)), schema
    )


def _slice_uploads(uploads: DataFrame) -> DataFrame:
    """Split each upload into one or more consecutive rows, each with a ``_slice`` of the file and an ``_is_last`` flag."""
    offsets_expr = f"sequence(1, greatest(length(file), 1), {_SLICE_BYTES})"
    struct_expr = f"struct(substr(file, start, {_SLICE_BYTES}) AS _slice, length(file) - start < {_SLICE_BYTES} AS _is_last)"
    # Bind the content to a lambda variable, because a binary column is copied in full on every reference.
    slices_expr = f"flatten(transform(array(coalesce(content, X'')), file -> transform({offsets_expr}, start -> {struct_expr})))"
    return uploads.selectExpr("* EXCEPT (content)", f"inline({slices_expr})")


def _parse_batches(
    sheets_type: pa.DataType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield small batches of uploads with their parsed ``sheets``. A file's slices may span several input batches."""
    content = bytearray()
    for batch in batches:
        uploads = batch.drop_columns(["_slice", "_is_last"])
        workbooks = {}
        buffered_chars = 0
        for row_index, (file_slice, is_last) in enumerate(
            zip(batch["_slice"], batch["_is_last"].to_pylist())
        ):
            content += file_slice.as_py()
            if is_last:
                workbooks[row_index] = _try_parse_sheets(bytes(content))
                buffered_chars += _estimate_size(workbooks[row_index] or [])
                content.clear()
            if workbooks and (
                buffered_chars >= _HELD_CHARACTERS or row_index + 1 == len(batch)
            ):
                sheets = pa.array(list(workbooks.values()), sheets_type)
                yield uploads.take(list(workbooks)).append_column("sheets", sheets)
                workbooks, buffered_chars = {}, 0


def _estimate_size(sheets: list[tuple]) -> int:
    row_lengths = (
        len(label) + len(value or "")
        for _, _, cells in sheets
        for _, label, value in cells
    )
    return _OBJECT_CHARACTERS * len(sheets) + sum(
        _OBJECT_CHARACTERS + length for length in row_lengths
    )


def _try_parse_sheets(content: bytes) -> list[tuple] | None:
    """Parse a workbook, or return None. Corrupt archives raise many kinds of errors, and none should fail the job."""
    try:
        return _parse_sheets(content)
    except MemoryError:
        raise
    except Exception:
        return None


def _parse_sheets(content: bytes) -> list[tuple]:
    with open_package(content) as package:
        workbook_part = find_main_part(package, "xl/workbook.xml")
        workbook = read_xml(package, workbook_part)
        relationships = read_relationships(package, workbook_part)
        # Strict and Transitional OOXML use different XML namespaces.
        ns = workbook.tag.removesuffix("workbook")
        strings_part = dict(relationships.values()).get("sharedStrings")
        shared_strings = (
            [
                _read_string_item(item, ns)
                for item in stream_xml(package, strings_part, f"{ns}si")
            ]
            if strings_part
            else []
        )
        sheets = []
        for sheet in workbook.find(f"{ns}sheets"):
            relationship_id = next(
                value for name, value in sheet.items() if name.endswith("}id")
            )
            rows = stream_xml(package, relationships[relationship_id][1], f"{ns}row")
            sheets.append(
                (
                    sheet.attrib["name"],
                    *_read_first_two_columns(rows, shared_strings, ns),
                )
            )
        return sheets


def _read_first_two_columns(
    rows: Iterator[Element], shared_strings: list[str], ns: str
) -> tuple[bool, list[tuple]]:
    """Return whether any column after A has a value, and the rows that have a label."""
    labeled_rows = {}
    row_index = 0
    has_value_column = False
    for row in rows:
        row_index = int(row.get("r", row_index + 1))
        column_index = 0
        text_by_column = {}
        if row_index not in _ROW_INDEX_RANGE:
            raise ValueError(f"no sheet has a row {row_index}")
        for cell in row:
            column_letters = cell.get("r", "").rstrip("0123456789")
            column_index = (
                _FORM_COLUMNS.get(column_letters, 3)
                if column_letters
                else column_index + 1
            )
            if text := _read_cell_text(cell, shared_strings, ns):
                text_by_column[column_index] = text
                has_value_column |= column_index > 1
        if 1 in text_by_column:
            labeled_rows[row_index] = (
                row_index,
                text_by_column[1],
                text_by_column.get(2),
            )
    return has_value_column, sorted(labeled_rows.values())


def _read_cell_text(cell: Element, shared_strings: list[str], ns: str) -> str | None:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(f"{ns}v")
    if not raw_value:
        inline_string = cell.find(f"{ns}is")
        return None if inline_string is None else _read_string_item(inline_string, ns)
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "n":
        number = float(raw_value)
        return str(int(number)) if number.is_integer() else repr(number)
    return str(raw_value == "1") if cell_type == "b" else raw_value


def _read_string_item(item: Element, ns: str) -> str:
    """Return the text of a plain or rich-text string, excluding phonetic hints."""
    return item.findtext(f"{ns}t", "") + "".join(
        [run.findtext(f"{ns}t", "") for run in item.findall(f"{ns}r")]
    )
