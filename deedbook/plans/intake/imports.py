"""Import staged batches into the core tables, and run the end-to-end intake from upload to counterparty."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from deedbook.functions.sql import timestamp_literal
from deedbook.model.form import BANK_FIELDS
from deedbook.operators import importing, validation
from deedbook.operators.importing import IMPORT_TARGETS, IMPORTED_FIELDS
from deedbook.operators.lineage import materialize, materialize_and_measure, union_all
from deedbook.operators.marts import counterparty_completeness
from deedbook.plans.intake.uploads import build_staging_changes
from deedbook.plans.intake.validation import (
    validate_batch_rows,
    select_batches,
    build_rejected_batches,
    replace_findings,
)
from deedbook.session import DEFAULT_AS_OF, submit_in_background
from deedbook.sources.last_ids import greatest_ids, last_id_watermark, marked_last_ids
from deedbook.sources.warehouse import Append, Change, Merge, Tables, Warehouse

_IS_IMPORTED = "outcome = 'IMPORTED'"


class _ImportPlan(NamedTuple):
    """Batches with their counters and outcomes, their validated rows, and the counterparties and accounts to insert."""

    batches: DataFrame
    checked: DataFrame
    records: DataFrame
    last_account_id: int | None = None


def import_batches(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batch_ids: Sequence[int] | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Validate and import the selected batches (all by default), and return each one's outcome and insert counts.

    Each imported row becomes a counterparty with its entrepreneur details, bank accounts and one active signatory.
    """
    warehouse = Warehouse(spark, folder, output)
    batches, missing_batches = select_batches(warehouse, batch_ids)
    plan = _plan_import(warehouse, validation.filter_open_batches(batches))
    warehouse.commit(*_build_import_changes(warehouse, plan, as_of, missing_batches))
    already_imported = batches.filter("load_status = 'IMPORTED'").selectExpr(
        "load_batch_id", "'IMP-ALREADY-IMPORTED' AS outcome"
    )
    return importing.count_imports(
        union_all([plan.batches, already_imported, missing_batches]), plan.records
    )


def import_counterparty_records(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the import and return the counterparties it would create, each with its details and signatory.

    Ids continue from the maximum stored id. The real import starts higher if a dangling foreign key exceeds that id.
    """
    return _dry_run_import(Tables(spark, folder)).selectExpr(
        "raw_id", "counterparty_id", *IMPORTED_FIELDS
    )


def import_bank_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the import and return the bank accounts it would create from each form's three bank slots."""
    accounts = _dry_run_import(Tables(spark, folder)).selectExpr(
        "raw_id", "inn", "inline(bank_accounts)"
    )
    return accounts.select(
        "raw_id", "account_order", "inn", *BANK_FIELDS, "bank_account_id"
    )


def onboard_counterparties(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Stage, validate and import all uploads, and return each one's outcome and counterparty contract readiness."""
    warehouse = Warehouse(spark, folder, output)
    onboard_uploads(warehouse, warehouse["form_uploads"], as_of)
    readiness = counterparty_completeness(warehouse).select(
        "counterparty_id", "is_ready_for_contract"
    )
    import_outcomes = warehouse["onboarding_outcomes"].withColumnRenamed(
        "outcome", "import_outcome"
    )
    return (
        warehouse["upload_outcomes"]
        .join(
            import_outcomes.join(readiness, "counterparty_id", "left"),
            "load_batch_id",
            "left",
        )
        .selectExpr(
            "upload_id",
            "coalesce(import_outcome, outcome) AS outcome",
            "inn",
            "error_count",
            "warning_count",
            "is_ready_for_contract",
        )
    )


def onboard_uploads(warehouse: Warehouse, uploads: DataFrame, as_of: datetime) -> None:
    """Stage the uploads in one commit, then validate and import their batches in another.

    ``upload_outcomes`` and ``onboarding_outcomes`` link each upload to its batch and counterparty. A restarted run
    also uses them to find the uploads and batches that are still pending.
    """
    warehouse.commit(*build_staging_changes(warehouse, uploads, as_of))
    pending = warehouse.unseen(
        warehouse["upload_outcomes"].filter("outcome = 'STAGED'"), "onboarding_outcomes"
    )
    (min_batch_id,) = pending.selectExpr("min(load_batch_id)").first()
    if min_batch_id is None:
        return
    recent_batches = _filter_from_id(warehouse["load_batches"], min_batch_id)
    plan = _plan_import(
        warehouse, recent_batches.join(pending, "load_batch_id", "left_semi")
    )
    outcomes = plan.batches.join(
        plan.records.select("load_batch_id", "counterparty_id"), "load_batch_id", "left"
    )
    warehouse.commit(
        *_build_import_changes(warehouse, plan, as_of),
        Append("onboarding_outcomes", outcomes),
    )


def _plan_import(
    tables: Tables, batches: DataFrame, dry_run: bool = False
) -> _ImportPlan:
    find_last_ids = greatest_ids if dry_run else marked_last_ids
    last_ids = submit_in_background(
        tables.spark, lambda: find_last_ids(tables, *IMPORT_TARGETS)
    )
    validated_rows = materialize(validate_batch_rows(tables, batches))
    outcomes = importing.resolve_import_outcomes(
        validation.roll_up_batches(batches, validated_rows), validated_rows
    )
    outcomes, min_batch_id, row_count = materialize_and_measure(
        outcomes,
        "coalesce(min(load_batch_id), 0)",
        f"coalesce(sum(IF({_IS_IMPORTED}, total_rows, 0)), 0)",
    )
    forms = validation.filter_by_batches(
        outcomes.filter(_IS_IMPORTED),
        _filter_from_id(tables["requisites_raw"], min_batch_id),
    )
    records = importing.build_new_counterparties(
        forms, last_ids.result(), ["load_batch_id", "raw_id"], row_count
    )
    if dry_run:
        return _ImportPlan(outcomes, validated_rows, records)
    records, account_count = materialize_and_measure(
        records, "coalesce(sum(size(bank_accounts)), 0)"
    )
    return _ImportPlan(
        outcomes,
        validated_rows,
        records,
        last_ids.result()["bank_accounts"] + account_count,
    )


def _dry_run_import(tables: Tables) -> DataFrame:
    return _plan_import(
        tables, validation.filter_open_batches(tables["load_batches"]), dry_run=True
    ).records


def _filter_from_id(df: DataFrame, min_batch_id: int) -> DataFrame:
    """Add a batch id lower bound so predicate pushdown can skip older staged data. Job results are unaffected."""
    return df.filter(f"load_batch_id >= {min_batch_id}")


def _build_import_changes(
    warehouse: Warehouse, plan: _ImportPlan, as_of: datetime, *extra_rejected: DataFrame
) -> list[Change]:
    rejected_batches = plan.batches.filter(f"NOT {_IS_IMPORTED}")
    imported_rows = plan.records.selectExpr(
        "raw_id",
        "'IMPORTED' AS processing_status",
        "counterparty_id AS processed_counterparty_id",
    )
    batches = plan.batches.selectExpr(
        "* EXCEPT (load_status, imported_at)",
        f"IF({_IS_IMPORTED}, 'IMPORTED', load_status) AS load_status",
        f"IF({_IS_IMPORTED}, {timestamp_literal(as_of)}, imported_at) AS imported_at",
    )
    return [
        Append("counterparties", plan.records),
        Append("counterparty_signatories", plan.records),
        # Spark cannot read the max of an array column from Parquet footers, so without this watermark the next
        # import would scan all counterparties for the last account id.
        last_id_watermark(warehouse, "bank_accounts", plan.last_account_id),
        Merge(
            "raw_row_states",
            union_all(
                [
                    imported_rows,
                    validation.filter_by_batches(rejected_batches, plan.checked),
                ]
            ),
        ),
        Merge("load_batches", batches),
        replace_findings(warehouse, plan.batches, plan.checked, as_of),
        Merge(
            "rejected_batches",
            build_rejected_batches(
                union_all([rejected_batches, *extra_rejected]), as_of
            ),
            removed=validation.filter_by_batches(
                plan.batches, warehouse["rejected_batches"]
            ),
        ),
    ]
