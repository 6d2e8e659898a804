"""Inspect and stage uploaded workbooks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deedbook.functions.sql import to_columns, is_in, null_unless, timestamp_literal
from deedbook.model.form import LABEL_TO_FIELD, FORM_FIELDS
from deedbook.operators import forms
from deedbook.operators.groups import skew_join
from deedbook.operators.lineage import materialize, materialize_and_measure
from deedbook.operators.sequences import build_ordered_groups, running_total
from deedbook.session import DEFAULT_AS_OF, run_concurrently
from deedbook.sources.last_ids import last_id_watermark, marked_last_ids
from deedbook.sources.upload_folders import list_uploads, with_content
from deedbook.sources.warehouse import Append, Change, Replace, Tables, Warehouse
from deedbook.sources.workbooks import repartition_if_needed


def read_workbook_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labelled rows from all sheets of all uploads, with normalized labels and cleaned values."""
    return forms.extract_workbook_cells(
        get_repartitioned_uploads(Tables(spark, folder))
    )


def parse_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Return one form record per upload whose selected sheet is readable. Values are not truncated or validated."""
    uploads = get_repartitioned_uploads(Tables(spark, folder)).select(
        "upload_id", "sheet_name", "content"
    )
    return (
        forms.parse_form_records(uploads)
        .filter("problem IS NULL")
        .selectExpr("upload_id", *forms.RECORD_COLUMNS)
    )


def preview_form_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parsed values of each form, one row per field, for review before staging."""
    return forms.preview_records(parse_forms(spark, folder))


def unknown_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return unmapped labels and the number of values lost under each, as candidates for the label mapping."""
    cells = forms.extract_form_cells(get_repartitioned_uploads(Tables(spark, folder)))
    return (
        cells.filter(f"NOT {is_in('label', LABEL_TO_FIELD)}")
        .groupBy("label")
        .agg(
            *to_columns(
                "count(*) AS cell_count",
                "count(DISTINCT upload_id) AS upload_count",
                "count_if(value <> '') AS lost_values",
                "min(uploaded_at) AS first_seen",
            )
        )
    )


def repeated_uploads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each upload's SHA-256 to ``source_manifest``, linking duplicates to the first identical upload."""
    warehouse = Warehouse(spark, folder, output)
    checksums = warehouse["form_uploads"].selectExpr(
        "upload_id",
        "uploaded_at",
        "sha2(content, 256) AS checksum",
        "bigint(length(content)) AS byte_count",
    )
    checksums = materialize(checksums.distinct())
    checksum_stats = checksums.groupBy("checksum").agg(
        *to_columns(
            "min(struct(uploaded_at, upload_id)).upload_id AS first_upload_id",
            "count(*) AS copy_count",
        )
    )
    manifest = skew_join(checksums, checksum_stats, "checksum").selectExpr(
        "upload_id",
        "checksum",
        "byte_count",
        "first_upload_id",
        "copy_count",
        "upload_id <> first_upload_id AS is_repeat",
    )
    warehouse.commit(Replace("source_manifest", manifest))
    return warehouse["source_manifest"]


def ingest_workbooks(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Stage the workbooks in ``form_uploads`` and return each upload's outcome."""
    warehouse = Warehouse(spark, folder, output)
    warehouse.commit(
        *build_staging_changes(warehouse, warehouse["form_uploads"], as_of)
    )
    return warehouse["upload_outcomes"].drop("uploaded_at", "byte_count")


def ingest_workbook_files(
    spark: SparkSession,
    folder: str,
    workbooks: str,
    username: str,
    sheet_name: str | None = None,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Stage the files under the ``workbooks`` folder as ``username``. Each gets one outcome, regardless of content."""
    warehouse = Warehouse(spark, folder, output)
    pending = warehouse.unseen(
        list_uploads(spark, workbooks, username, sheet_name), "upload_outcomes"
    )
    warehouse.commit(
        *stage_new_uploads(warehouse, with_content(pending, workbooks), as_of)
    )
    return warehouse["upload_outcomes"].drop("uploaded_at", "byte_count")


def get_repartitioned_uploads(tables: Tables) -> DataFrame:
    """Return the uploads table, repartitioned if needed so that workbook parsing uses all cores."""
    return repartition_if_needed(tables["form_uploads"])


def build_staging_changes(
    warehouse: Warehouse, uploads: DataFrame, as_of: datetime
) -> list[Change]:
    """Build the changes that stage each valid upload as a batch with one raw row and quarantine the rest.

    Uploads processed by an earlier commit are skipped, so staging is idempotent.
    """
    return stage_new_uploads(
        warehouse,
        warehouse.unseen(repartition_if_needed(uploads), "upload_outcomes"),
        as_of,
    )


def stage_new_uploads(
    warehouse: Warehouse, uploads: DataFrame, as_of: datetime
) -> list[Change]:
    """Build the same changes as ``build_staging_changes``, assuming that none of the uploads has an outcome yet."""
    is_staged = "outcome = 'STAGED'"
    as_of_sql = timestamp_literal(as_of)
    validation_query = forms.validate_uploads(uploads, warehouse["app_users"])
    (validated, upload_count, staged_count), last_ids = run_concurrently(
        warehouse.spark,
        lambda: materialize_and_measure(
            validation_query, "count(*)", f"count_if({is_staged})"
        ),
        lambda: marked_last_ids(warehouse, "load_batches", "requisites_raw"),
    )
    if not upload_count:
        return []
    # Number the uploads once, after dropping the form fields that only the raw rows need.
    summary_columns = (
        "source_sheet_name",
        "counterparty_type",
        "inn",
        "full_name",
        "filled_fields",
        "uploaded_by",
    )
    raw_only_fields = [name for name in FORM_FIELDS if name not in summary_columns]
    ordered = build_ordered_groups(
        validated.drop(*raw_only_fields), [], ["upload_id"], upload_count
    )
    numbered = materialize(
        ordered.scan(position=running_total(f"int({is_staged})")).rows
    ).selectExpr(
        "*",
        f"{last_ids['load_batches']} + position AS load_batch_id",
        f"{last_ids['requisites_raw']} + position AS raw_id",
    )
    staged = numbered.filter(is_staged)
    batches = staged.selectExpr(
        "*",
        "'UPLOADED' AS load_status",
        "1 AS total_rows",
        "0 AS valid_rows",
        "0 AS warning_rows",
        "0 AS invalid_rows",
    )
    raw_rows = validated.select("upload_id", *raw_only_fields).join(staged, "upload_id")
    raw_rows = raw_rows.selectExpr(
        "*",
        "1 AS row_number",
        "'RAW' AS processing_status",
        f"{as_of_sql} AS created_at",
    )
    rejected = numbered.filter(f"NOT {is_staged}").selectExpr(
        "*", "outcome AS reason", f"{as_of_sql} AS rejected_at"
    )
    outcomes = numbered.selectExpr(
        "upload_id",
        "outcome",
        "uploaded_at",
        "byte_count",
        *null_unless(is_staged, *summary_columns, "load_batch_id"),
    )
    return [
        Append("load_batches", batches),
        Append("requisites_raw", raw_rows),
        Append("rejected_uploads", rejected),
        Append("upload_outcomes", outcomes),
        *(
            last_id_watermark(warehouse, table, last_id + staged_count)
            for table, last_id in last_ids.items()
        ),
    ]
