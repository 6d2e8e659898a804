"""Resubmitted counterparty forms: field-level diffs, upserts and version history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deedbook.functions.sql import blank_to_null, first_matching_code, timestamp_literal
from deedbook.model.form import UPDATABLE_FIELDS
from deedbook.operators.groups import first_per_group, skew_join
from deedbook.operators.ids import assign_ids
from deedbook.operators.importing import build_new_counterparties
from deedbook.operators.lineage import materialize, materialize_and_measure, union_all
from deedbook.operators.sequences import collapse_runs
from deedbook.operators.validation import filter_error_free_rows
from deedbook.session import DEFAULT_AS_OF, run_concurrently
from deedbook.sources.last_ids import greatest_ids, get_last_used_ids
from deedbook.sources.warehouse import Append, Merge, Replace, Tables, Warehouse

_TRIMMED_FIELD_EXPRS = [
    f"{blank_to_null(field)} AS {field}" for field in UPDATABLE_FIELDS
]
_DETAILS_STRUCT_SQL = f"struct({', '.join(UPDATABLE_FIELDS)})"


def resubmission_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return a field-level diff of each unimported form against the existing counterparty with the same INN."""
    tables = Tables(spark, folder)
    forms = tables["requisites_raw"].filter("processing_status <> 'IMPORTED'")
    forms = forms.selectExpr(
        "raw_id", "inn", f"struct({', '.join(_TRIMMED_FIELD_EXPRS)}) AS new"
    )
    existing = _deduplicate_by_inn(tables).selectExpr(
        "counterparty_id", "inn", f"struct({', '.join(_TRIMMED_FIELD_EXPRS)}) AS old"
    )
    stack_args = ", ".join(
        f"'{field}', old.{field}, new.{field}" for field in UPDATABLE_FIELDS
    )
    change_expr = first_matching_code(
        {"ADDED": "old_value IS NULL", "REMOVED": "new_value IS NULL"}, "CHANGED"
    )
    return (
        skew_join(forms, existing, "inn", "inner")
        .selectExpr(
            "*",
            f"stack({len(UPDATABLE_FIELDS)}, {stack_args}) AS (field_name, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
        .selectExpr(
            "raw_id",
            "field_name",
            "counterparty_id",
            "old_value",
            "new_value",
            f"{change_expr} AS change",
        )
    )


def upsert_counterparties(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert the latest valid form per INN into the counterparties, and return each counterparty with its ``change``.

    Unlike the import, this accepts rows individually and updates existing counterparties. New counterparties also
    get their signatory and bank accounts. Every insert and update is recorded in ``audit_log`` with the old and new
    values.
    """
    warehouse = Warehouse(spark, folder, output)
    existing = _deduplicate_by_inn(warehouse)
    candidates = filter_error_free_rows(warehouse["requisites_raw"])
    candidates = candidates.filter(
        "processing_status <> 'IMPORTED' AND legal_form IS NOT NULL"
    )
    latest_forms = (
        first_per_group(candidates, ["inn"], "created_at DESC, raw_id DESC")
        .join(
            existing.selectExpr(
                "inn", "counterparty_id AS stored_id", f"{_DETAILS_STRUCT_SQL} AS old"
            ),
            "inn",
            "left",
        )
        .selectExpr("*", f"struct({', '.join(_TRIMMED_FIELD_EXPRS)}) AS new")
    )
    (latest_forms, row_count), last_counterparty_ids, last_related_ids = (
        run_concurrently(
            spark,
            lambda: materialize_and_measure(latest_forms, "count(*)"),
            lambda: greatest_ids(warehouse, "counterparties"),
            lambda: get_last_used_ids(
                warehouse, "counterparty_signatories", "bank_accounts", "audit_log"
            ),
        )
    )
    unmatched = latest_forms.filter("old IS NULL")
    matched = latest_forms.filter("old IS NOT NULL")
    inserted = materialize(
        build_new_counterparties(
            unmatched, last_counterparty_ids | last_related_ids, ["raw_id"], row_count
        )
    )
    change_expr = "IF(old = new, 'KEPT', 'UPDATED') AS change"
    merged = union_all(
        [
            inserted.selectExpr(
                "inn",
                "counterparty_id",
                "raw_id",
                f"{_DETAILS_STRUCT_SQL} AS new",
                "'INSERTED' AS change",
            ),
            matched.selectExpr(
                "inn",
                "stored_id AS counterparty_id",
                "raw_id",
                "old",
                "new",
                change_expr,
            ),
        ]
    )
    updates = merged.filter("change = 'UPDATED'").select("counterparty_id", "new.*")
    audit_rows = merged.filter("change <> 'KEPT'").selectExpr(
        "'counterparties' AS table_name",
        "counterparty_id AS record_id",
        "IF(old IS NULL, 'INSERT', 'UPDATE') AS operation",
        *(
            f"to_json({side}, map('ignoreNullFields', 'false')) AS {side}_data"
            for side in ("old", "new")
        ),
        "raw_id AS source_raw_id",
        f"{timestamp_literal(as_of)} AS changed_at",
    )
    warehouse.commit(
        Append("counterparties", inserted),
        Merge(
            "counterparties",
            warehouse["counterparties"]
            .drop(*UPDATABLE_FIELDS)
            .join(updates, "counterparty_id"),
        ),
        Append("counterparty_signatories", inserted),
        Append(
            "audit_log",
            assign_ids(
                audit_rows,
                "audit_id",
                last_related_ids["audit_log"],
                ["source_raw_id"],
                row_count,
            ),
        ),
    )
    untouched = existing.join(latest_forms, "inn", "left_anti").selectExpr(
        "*", f"{_DETAILS_STRUCT_SQL} AS new", "'KEPT' AS change"
    )
    all_counterparties = union_all([merged, untouched])
    return all_counterparties.selectExpr(
        "inn", "counterparty_id", "new.*", "change", "raw_id AS source_raw_id"
    )


def counterparty_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return an SCD Type 2 history of counterparty details from all valid forms, for point-in-time lookups."""
    warehouse = Warehouse(spark, folder, output)
    forms = filter_error_free_rows(warehouse["requisites_raw"]).selectExpr(
        "inn", "created_at", "raw_id", *_TRIMMED_FIELD_EXPRS
    )
    forms, row_count = materialize_and_measure(forms, "count(*)")
    versions = collapse_runs(
        forms, "inn", "created_at", "raw_id", UPDATABLE_FIELDS, row_count
    ).selectExpr(
        "inn",
        "run_number AS version",
        *UPDATABLE_FIELDS,
        "valid_from",
        "valid_to",
        "first_row_id AS source_raw_id",
        "row_count AS form_count",
    )
    warehouse.commit(Replace("counterparty_history", versions))
    return warehouse["counterparty_history"]


def _deduplicate_by_inn(tables: Tables) -> DataFrame:
    return first_per_group(tables["counterparties"], ["inn"], "counterparty_id")
