"""Parse uploaded workbooks into records of form fields.

A sheet's cells are kept in a single row, so pivoting labels into columns needs no shuffle. The only shuffle
deduplicates redelivered uploads and runs last, once the files have been reduced to records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, transform

from deedbook.functions.sql import first_matching_code, quoted
from deedbook.functions.text import clean_value, normalize_label
from deedbook.model.codes import COMPANY, ENTREPRENEUR
from deedbook.model.form import LABEL_TO_FIELD, FORM_FIELDS
from deedbook.model.tables import LENGTH_LIMITS
from deedbook.operators.parties import with_user_id
from deedbook.sources.workbooks import read_sheets

RECORD_COLUMNS = ("source_sheet_name", "counterparty_type", *FORM_FIELDS)

# Russian abbreviation for "sole proprietor". Matches anywhere in the legal form or sheet name, even inside a word.
_ENTREPRENEUR_HINT = "ип"

_SHEET_PROBLEMS = {
    "UNREADABLE": "sheets IS NULL",
    "SHEET_NOT_FOUND": "sheet IS NULL",
    "TOO_FEW_COLUMNS": "NOT sheet.has_value_column",
}


def extract_workbook_cells(uploads_df: DataFrame) -> DataFrame:
    """Return the labelled rows from every sheet of each readable upload."""
    sheets_df = read_sheets(uploads_df.select("upload_id", "content")).selectExpr(
        "upload_id", "inline(sheets)"
    )
    cleaned_df = sheets_df.select(
        "upload_id",
        col("name").alias("sheet"),
        _clean_cells(col("cells")).alias("cells"),
    )
    return cleaned_df.dropDuplicates(["upload_id", "sheet"]).selectExpr(
        "upload_id", "sheet", "inline(cells)"
    )


def extract_form_cells(uploads_df: DataFrame) -> DataFrame:
    """Return the labelled rows from the selected sheet of each upload with a readable form."""
    forms_df = _select_sheets(
        uploads_df.select("upload_id", "uploaded_at", "sheet_name", "content")
    )
    valid_df = forms_df.filter("problem IS NULL").dropDuplicates(["upload_id"])
    return valid_df.selectExpr("upload_id", "uploaded_at", "inline(cells)")


def parse_form_records(uploads_df: DataFrame) -> DataFrame:
    """Return one row per upload with the ``RECORD_COLUMNS`` and a ``problem`` code if it cannot be parsed."""
    return infer_counterparty_type(
        map_form_fields(_select_sheets(uploads_df))
    ).dropDuplicates(["upload_id"])


def map_form_fields(forms_df: DataFrame) -> DataFrame:
    """Pivot the ``cells`` array of each row into one column per form field.

    If a label is repeated, its last cell is used. If a field has several labels, the first one present is used even
    when its value is empty, which is why the cell structs are coalesced rather than their values.
    """
    labels = list(LABEL_TO_FIELD)
    reversed_df = forms_df.selectExpr("* EXCEPT (cells)", "reverse(cells) AS cells")
    by_label_df = reversed_df.selectExpr(
        "* EXCEPT (cells)",
        f"""transform(array({", ".join(map(quoted, labels))}),
            label -> get(cells, int(array_position(cells.label, label)) - 1)) AS by_label""",
    )
    field_exprs = [
        f"coalesce({', '.join(f'by_label[{labels.index(label)}]' for label in field.labels)}).value AS {name}"
        for name, field in FORM_FIELDS.items()
    ]
    return by_label_df.selectExpr("* EXCEPT (by_label)", *field_exprs)


def infer_counterparty_type(records_df: DataFrame) -> DataFrame:
    """Infer ``counterparty_type`` from the legal form and sheet name, since the form has no field for it."""
    is_entrepreneur = f"contains(lower(concat_ws(' ', legal_form, source_sheet_name)), '{_ENTREPRENEUR_HINT}')"
    return records_df.selectExpr(
        "*",
        f"IF({is_entrepreneur}, '{ENTREPRENEUR}', '{COMPANY}') AS counterparty_type",
    )


def preview_records(records_df: DataFrame) -> DataFrame:
    """Unpivot each record into one row per field, including empty fields."""
    stack_args = ", ".join(
        f"'{name}', {position}, {name}"
        for position, name in enumerate(RECORD_COLUMNS, 1)
    )
    stack_sql = f"stack({len(RECORD_COLUMNS)}, {stack_args}) AS (field_name, field_position, value)"
    return records_df.selectExpr("upload_id", stack_sql)


def validate_uploads(uploads_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Parse uploads into records and add an ``outcome``: STAGED, or the first rejection reason."""
    records_df = with_user_id(
        parse_form_records(
            uploads_df.selectExpr("*", "bigint(length(content)) AS byte_count")
        ),
        users_df,
    )
    length_limits = LENGTH_LIMITS["load_batches"] | LENGTH_LIMITS["requisites_raw"]
    is_too_long = " OR ".join(
        f"length({column}) > {limit}" for column, limit in length_limits.items()
    )
    outcome_sql = first_matching_code(
        {"UNKNOWN_USER": "user_id IS NULL", "VALUE_TOO_LONG": is_too_long}, "STAGED"
    )
    return records_df.selectExpr(
        "* EXCEPT (problem, user_id)",
        "user_id AS uploaded_by",
        f"coalesce(problem, {outcome_sql}) AS outcome",
        f"bigint({' + '.join(f'int({name} IS NOT NULL)' for name in FORM_FIELDS)}) AS filled_fields",
    )


def _select_sheets(uploads_df: DataFrame) -> DataFrame:
    selected_df = read_sheets(uploads_df).selectExpr(
        "*",
        "get(filter(sheets, sheet -> sheet_name IS NULL OR sheet.name = sheet_name), 0) AS sheet",
    )
    derived_columns = {
        "problem": expr(first_matching_code(_SHEET_PROBLEMS, None)),
        "source_sheet_name": col("sheet.name"),
        "cells": _clean_cells(col("sheet.cells")),
    }
    return selected_df.withColumns(derived_columns).drop("sheets", "sheet")


def _clean_cells(cells: Column) -> Column:
    def clean_cell(cell: Column) -> Column:
        label = normalize_label(clean_value(cell["label"]))
        return struct(
            cell["row_index"].alias("row_index"),
            label.alias("label"),
            clean_value(cell["value"]).alias("value"),
        )

    return F.filter(transform(cells, clean_cell), lambda cell: cell["label"] != "")
