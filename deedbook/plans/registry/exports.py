"""Export the marts as sorted report files with Russian labels and headers.

Each job writes ``parquet``, ``csv`` or ``json`` to the new folder ``output`` and returns the mart columns used
by the report, along with each row's sort position.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from deedbook.operators import marts
from deedbook.operators.lineage import materialize_and_measure
from deedbook.operators.presentation import (
    COUNTERPARTY_HEADERS,
    PROGRESS_SHEET_COLUMNS,
    RENDER_WORKLIST_COLUMNS,
    lay_out,
    localize,
    with_code_names,
)
from deedbook.operators.sequences import descending, number_rows
from deedbook.plans.registry.marts import with_missing_fields_as_text
from deedbook.sources.folders import resolve_output_folder
from deedbook.sources.reports import write_report
from deedbook.sources.warehouse import Tables

_DOCUMENT_COLUMNS = (
    "document_id",
    "document_type_code",
    "document_number",
    "counterparty_short_name",
    "counterparty_full_name",
    "legal_entity_short_name",
)


def export_completeness_report(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export each counterparty's missing fields and contract readiness, newest counterparties first."""
    tables = Tables(spark, folder)
    df = with_missing_fields_as_text(marts.counterparty_completeness(tables)).select(
        *COUNTERPARTY_HEADERS
    )
    return _export(
        tables, df, partial(localize, headers=COUNTERPARTY_HEADERS), output, file_format
    )


def export_registry_report(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export each document's progress and who needs to act next, newest documents first."""
    tables = Tables(spark, folder)
    df = marts.get_document_states(tables).select(
        *_DOCUMENT_COLUMNS,
        *(
            "document_date",
            "current_status_code",
            "last_status_date",
            "requires_action",
        ),
        *("generation_status_code", "generated_file_path"),
    )
    return _export(
        tables, df, partial(lay_out, layout=PROGRESS_SHEET_COLUMNS), output, file_format
    )


def export_queue_report(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export the next step for each document queued for rendering, newest documents first."""
    tables = Tables(spark, folder)
    df = marts.generation_queue(tables).select(
        *_DOCUMENT_COLUMNS,
        *(
            "has_active_template",
            "queue_reason",
            "template_name",
            "last_generated_at",
            "last_generation_error",
        ),
    )
    return _export(
        tables,
        df,
        partial(lay_out, layout=RENDER_WORKLIST_COLUMNS),
        output,
        file_format,
    )


def _export(
    tables: Tables,
    df: DataFrame,
    format_report: Callable[[DataFrame], DataFrame],
    output: str | None,
    file_format: str,
) -> DataFrame:
    sort_key = df.columns[0]
    df, row_count = materialize_and_measure(df, "count(*)")
    sorted_df = with_code_names(df, tables).orderBy(desc(sort_key))
    write_report(
        format_report(sorted_df),
        resolve_output_folder(tables.spark, output),
        file_format,
    )
    ranked_df = number_rows(
        localize(df), "sort_position", [descending(sort_key)], largest=row_count
    )
    return ranked_df.select("sort_position", *df.columns)
