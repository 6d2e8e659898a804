"""Validate staged forms against the data quality rules."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode, expr, lit

from deedbook.functions.sql import to_columns, lookup, null_unless, timestamp_literal
from deedbook.model import rules
from deedbook.model.codes import LOAD_STATUSES
from deedbook.operators import validation
from deedbook.operators.groups import disable_broadcast, skew_join
from deedbook.operators.lineage import materialize, materialize_and_measure
from deedbook.operators.presentation import CORRECTION_LIST_COLUMNS, lay_out
from deedbook.operators.sequences import descending, number_rows
from deedbook.operators.validation import FINDING_COLUMNS, ROW_COUNTERS
from deedbook.session import DEFAULT_AS_OF
from deedbook.sources.folders import resolve_output_folder
from deedbook.sources.reports import write_report
from deedbook.sources.warehouse import Change, Merge, Replace, Tables, Warehouse

_FINDING_ORDER = ["severity <> 'ERROR'", "field_name", "raw_id", "error_code"]
_STATUS_COUNTERS = ("valid_rows", "warning_rows", "invalid_rows")


def check_identity_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing, malformed or misplaced types, names and registration numbers in staged forms."""
    return _collect_findings(
        Tables(spark, folder)["requisites_raw"], rules.IDENTITY_RULES
    )


def check_signatory_contact_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing signatory or passport details and suspect contact details in staged forms."""
    return _collect_findings(
        Tables(spark, folder)["requisites_raw"], rules.SIGNATORY_CONTACT_RULES
    )


def check_bank_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing, incomplete or malformed bank details in staged forms."""
    return _collect_findings(Tables(spark, folder)["requisites_raw"], rules.BANK_RULES)


def check_inn_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged tax numbers (INNs) that belong to an existing counterparty or are duplicated within their batch."""
    tables = Tables(spark, folder)
    return _collect_findings(
        validation.with_inn_flags(tables["requisites_raw"], tables["counterparties"]),
        rules.INN_RULES,
    )


def classify_staged_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Assign each staged form a processing status and write it to ``invalid_rows`` or ``importable_rows``."""
    warehouse = Warehouse(spark, folder, output)
    classified = validation.validate_rows(
        warehouse["requisites_raw"], warehouse["counterparties"]
    ).selectExpr(
        "raw_id",
        "load_batch_id",
        "processing_status",
        "error_count",
        "warning_count",
        f"array_join(sort_array(array_distinct({validation.build_rule_hits_sql()}.error_code)), ',') AS error_codes",
    )
    classified = materialize(classified)
    warehouse.commit(
        Replace("invalid_rows", classified.filter("processing_status = 'INVALID'")),
        Replace("importable_rows", classified.filter("processing_status <> 'INVALID'")),
    )
    return classified


def validate_batches(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batch_ids: Sequence[int] | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Validate the selected batches (all by default), skipping imported ones, and return their statuses and counters.

    Their findings are replaced and their rows and counters updated; other batches are unchanged. A requested id
    with no matching batch is recorded in ``rejected_batches``.
    """
    warehouse = Warehouse(spark, folder, output)
    batches, missing_batches = select_batches(warehouse, batch_ids)
    batches = validation.filter_open_batches(batches)
    validated_rows = materialize(validate_batch_rows(warehouse, batches))
    validated_batches = validation.roll_up_batches(batches, validated_rows)
    changes = [
        replace_findings(warehouse, batches, validated_rows, as_of),
        Merge("raw_row_states", validated_rows),
        Merge("load_batches", validated_batches),
    ]
    if batch_ids is not None:
        changes.append(
            Merge("rejected_batches", build_rejected_batches(missing_batches, as_of))
        )
    warehouse.commit(*changes)
    return validated_batches.select(
        "load_batch_id", "load_status", *ROW_COUNTERS, "error_count", "warning_count"
    )


def findings_report(
    spark: SparkSession, folder: str, batch_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return each open batch's findings with batch totals, ranked by severity (errors first) and then by field."""
    tables = Tables(spark, folder)
    batches = validation.filter_open_batches(select_batches(tables, batch_ids)[0])
    findings = validation.explode_findings(validate_batch_rows(tables, batches)).select(
        *FINDING_COLUMNS, "error_message"
    )
    findings, count = materialize_and_measure(findings, "count(*)")
    totals = findings.groupBy("load_batch_id").agg(
        *to_columns(
            "count_if(severity = 'ERROR') AS batch_errors",
            "count_if(severity = 'WARNING') AS batch_warnings",
        )
    )
    ranked = number_rows(
        findings, "sort_position", _FINDING_ORDER, ["load_batch_id"], count
    )
    return skew_join(ranked, totals, "load_batch_id").select(
        *FINDING_COLUMNS,
        "sort_position",
        "batch_errors",
        "batch_warnings",
        "error_message",
    )


def stored_findings(
    spark: SparkSession, folder: str, batch_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the stored findings for the selected batches (all by default), ranked as in ``findings_report``.

    Validation is not rerun, so an imported batch shows the warnings it had at import time.
    """
    tables = Tables(spark, folder)
    batches = select_batches(tables, batch_ids)[0].select(
        "load_batch_id", "load_status"
    )
    findings = skew_join(
        tables["validation_findings"],
        disable_broadcast(batches),
        "load_batch_id",
        "inner",
    )
    findings, count = materialize_and_measure(findings, "count(*)")
    return number_rows(
        findings, "sort_position", _FINDING_ORDER, ["load_batch_id"], count
    ).select(
        *(
            "raw_id",
            "field_name",
            "error_code",
            "load_batch_id",
            "load_status",
            "row_number",
            "severity",
        ),
        *("sort_position", "error_message", "created_at"),
    )


def export_findings_report(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    file_format: str = "parquet",
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write a Russian-language correction report for the submitters of open batches to the new folder ``output``.

    Returns the findings that the report is built from.
    """
    tables = Tables(spark, folder)
    batches = validation.filter_open_batches(tables["load_batches"])
    findings = validation.explode_findings(
        validate_batch_rows(tables, batches)
    ).selectExpr(
        *(
            "load_batch_id",
            "row_number",
            "field_name",
            "severity",
            "error_code",
            "error_message",
        ),
        f"{timestamp_literal(as_of)} AS created_at",
    )
    findings = materialize(findings)
    with_file_names = skew_join(
        findings, batches.select("load_batch_id", "source_file_name"), "load_batch_id"
    )
    sorted_findings = with_file_names.orderBy(
        "load_batch_id", "row_number", "severity", "field_name", "error_code"
    )
    write_report(
        lay_out(sorted_findings, CORRECTION_LIST_COLUMNS),
        resolve_output_folder(spark, output),
        file_format,
    )
    return findings


def batch_summary(
    spark: SparkSession, folder: str, batch_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return status, counters and timestamps for the selected batches (all by default), revalidating open ones."""
    tables = Tables(spark, folder)
    return _summarize_batches(tables, select_batches(tables, batch_ids)[0])


def recent_batches(spark: SparkSession, folder: str, count: int = 7) -> DataFrame:
    """Summarize the latest batches, with a status label. Their ids are pushed down to the raw row scan."""
    tables = Tables(spark, folder)
    latest_ids = (
        tables["load_batches"]
        .select("load_batch_id")
        .orderBy(desc("load_batch_id"))
        .take(count)
    )
    summaries = _summarize_batches(
        tables, select_batches(tables, [batch_id for (batch_id,) in latest_ids])[0]
    )
    return number_rows(
        summaries, "sort_position", [descending("load_batch_id")], largest=count
    ).selectExpr(
        "load_batch_id",
        "sort_position",
        "source_file_name",
        "load_status",
        f"{lookup('load_status', LOAD_STATUSES)} AS status_label",
        "total_rows",
        *null_unless("load_status <> 'IMPORTED'", *_STATUS_COUNTERS),
        "uploaded_at",
        "imported_at",
    )


def select_batches(
    tables: Tables, batch_ids: Sequence[int] | None
) -> tuple[DataFrame, DataFrame]:
    """Return the batches matching ``batch_ids`` (all if None), and a not-found outcome for each unmatched id."""
    batches = tables["load_batches"]
    id_column = explode(lit(sorted(set(batch_ids or ()))).cast("array<bigint>"))
    requested = tables.spark.range(1).select(
        id_column.alias("load_batch_id"), lit("IMP-BATCH-NOT-FOUND").alias("outcome")
    )
    if batch_ids is None:
        return batches, requested.limit(0)
    batches = batches.filter(col("load_batch_id").isin(list(batch_ids)))
    return batches, requested.join(batches, "load_batch_id", "left_anti")


def validate_batch_rows(
    tables: Mapping[str, DataFrame], batches: DataFrame
) -> DataFrame:
    """Return the validation result for each raw row of the batches. Form columns are pruned before the first shuffle."""
    validated_rows = validation.validate_rows(
        tables["requisites_raw"], tables["counterparties"], batches
    )
    return validated_rows.selectExpr(
        "raw_id",
        "load_batch_id",
        "row_number",
        "inn",
        "inn_is_stored",
        "legal_form",
        "rule_hits",
        "error_count",
        "warning_count",
        "processing_status",
        "processed_counterparty_id",
    )


def replace_findings(
    warehouse: Warehouse, batches: DataFrame, validated_rows: DataFrame, as_of: datetime
) -> Change:
    """Build the merge that replaces the batches' stored findings with those of the validated rows."""
    findings = validation.explode_findings(validated_rows).withColumn(
        "created_at", expr(timestamp_literal(as_of))
    )
    existing_findings = validation.filter_by_batches(
        disable_broadcast(batches), warehouse["validation_findings"]
    )
    return Merge("validation_findings", findings, removed=existing_findings)


def build_rejected_batches(batches: DataFrame, as_of: datetime) -> DataFrame:
    """Convert batches with an ``outcome`` into ``rejected_batches`` rows."""
    return batches.selectExpr(
        "load_batch_id",
        "outcome AS reason",
        f"{timestamp_literal(as_of)} AS rejected_at",
    )


def _collect_findings(raw_rows: DataFrame, rule_set: Sequence[rules.Rule]) -> DataFrame:
    return validation.explode_findings(
        validation.apply_rules(raw_rows, rule_set), rule_set
    ).select(*FINDING_COLUMNS)


def _summarize_batches(tables: Tables, batches: DataFrame) -> DataFrame:
    """Revalidate and summarize the batches.

    Imported batches keep their stored status and counters, since all their rows would now be flagged as existing
    counterparties.
    """
    preserved_columns = ("load_status", *_STATUS_COUNTERS)
    with_stored_values = batches.selectExpr(
        "*", f"struct({', '.join(preserved_columns)}) AS stored"
    )
    validated_batches = validation.roll_up_batches(
        with_stored_values, validate_batch_rows(tables, batches)
    )
    overrides = {
        name: expr(f"IF(stored.load_status = 'IMPORTED', stored.{name}, {name})")
        for name in preserved_columns
    }
    return validated_batches.withColumns(overrides).select(
        "load_batch_id",
        "source_file_name",
        "load_status",
        *ROW_COUNTERS,
        "uploaded_at",
        "imported_at",
    )
