"""Determine which validated batches to import and transform their rows into counterparties."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.functions.sql import (
    blank_to_null,
    to_columns,
    is_not_blank,
    first_matching_code,
)
from deedbook.model.codes import ENTREPRENEUR
from deedbook.model.form import BANK_FIELDS, BANK_SLOTS, SIGNATORY_FIELDS
from deedbook.operators.claims import find_superseded_batches
from deedbook.operators.groups import disable_broadcast, skew_join
from deedbook.operators.sequences import build_ordered_groups, running_total

# Text fields imported from a form: the counterparty's fields, followed by its signatory's.
IMPORTED_FIELDS = (
    "full_name",
    "short_name",
    "legal_form",
    "counterparty_type",
    "inn",
    "kpp",
    "ogrn",
    "legal_address",
    "mailing_address",
    "phone_number",
    "email_address",
    "passport_data",
    *SIGNATORY_FIELDS,
)

# Tables for which an import generates surrogate keys.
IMPORT_TARGETS = ("counterparties", "counterparty_signatories", "bank_accounts")

_IS_ENTREPRENEUR = f"counterparty_type = '{ENTREPRENEUR}'"
_ACCOUNT_COUNT_SQL = " + ".join(
    f"int({is_not_blank(f'account_number_{slot}')})" for slot in BANK_SLOTS
)

_REJECTION_CONDITIONS = {
    "IMP-NOT-VALIDATED": "load_status <> 'VALIDATED'",
    "IMP-EXISTS-IN-CORE": "stored_inn_rows > 0",
    "IMP-NO-VALID-ROWS": "total_rows = 0",
    # No data quality rule requires the legal form, but a counterparty cannot be stored without one.
    "IMP-CONSTRAINT": "formless_rows > 0",
}


def resolve_import_outcomes(
    batches_df: DataFrame, checked_rows_df: DataFrame
) -> DataFrame:
    """Add an import ``outcome`` to newly validated batches, as if they were imported sequentially by ascending id.

    Each batch is imported atomically, and no tax number (INN) is imported twice. A rejected batch does not reserve
    its INNs, so a later batch that shares one may still be imported.
    """
    prechecked_df = batches_df.selectExpr(
        "*", f"{first_matching_code(_REJECTION_CONDITIONS, 'IMPORTED')} AS outcome"
    )
    # A conflict with a just-imported INN takes precedence over a constraint violation, so include those batches too.
    candidates_df = prechecked_df.filter("outcome IN ('IMPORTED', 'IMP-CONSTRAINT')")
    candidates_df = candidates_df.selectExpr(
        "load_batch_id", "outcome = 'IMPORTED' AS can_win"
    )
    claims_df = skew_join(
        checked_rows_df.select("load_batch_id", "inn"),
        disable_broadcast(candidates_df),
        "load_batch_id",
        "inner",
    )
    superseded_df = find_superseded_batches(claims_df).selectExpr(
        "load_batch_id", "true AS is_beaten"
    )
    outcomes_df = prechecked_df.join(superseded_df, "load_batch_id", "left")
    return outcomes_df.withColumn(
        "outcome", F.expr("IF(is_beaten, 'IMP-EXISTS-IN-CORE', outcome)")
    ).drop("is_beaten")


def build_new_counterparties(
    staged_df: DataFrame,
    last_ids: Mapping[str, int],
    order_by: Sequence[str],
    max_rows: int | None = None,
) -> DataFrame:
    """Convert valid staged rows to the core format: trimmed values, a signatory and an array of bank accounts.

    Ids continue from ``last_ids`` in ``order_by`` order; ``max_rows`` is an upper bound on the row count, if known.
    Each account keeps its form slot as ``account_order``, so gaps are possible, e.g. accounts 1 and 3 without 2.
    """
    numbered = build_ordered_groups(staged_df, [], order_by, max_rows)
    numbered = numbered.scan(
        position=running_total(), accounts=running_total(_ACCOUNT_COUNT_SQL)
    ).rows
    account_id_offset = (
        f"{last_ids['bank_accounts']} + accounts - ({_ACCOUNT_COUNT_SQL})"
    )
    field_exprs = {field: blank_to_null(field) for field in IMPORTED_FIELDS} | {
        "legal_form": "trim(legal_form)",
        "ogrn": blank_to_null(f"IF({_IS_ENTREPRENEUR}, ogrnip, ogrn)"),
        "passport_data": f"IF({_IS_ENTREPRENEUR}, trim(passport_data), NULL)",
    }
    slot_structs = ", ".join(
        f"struct({', '.join(f'trim({name}_{slot}) AS {name}' for name in BANK_FIELDS)}, {slot}S AS account_order)"
        for slot in BANK_SLOTS
    )
    account_fields = ", ".join(
        f"slot.{name} AS {name}" for name in [*BANK_FIELDS, "account_order"]
    )
    return numbered.selectExpr(
        "raw_id",
        "load_batch_id",
        f"{last_ids['counterparties']} + position AS counterparty_id",
        *(f"{expr} AS {field}" for field, expr in field_exprs.items()),
        f"{last_ids['counterparty_signatories']} + position AS signatory_id",
        "true AS is_active",
        f"""transform(filter(array({slot_structs}), slot -> slot.account_number <> ''),
            (slot, index) -> struct({account_id_offset} + index + 1 AS bank_account_id, {account_fields})) AS bank_accounts""",
    )


def count_imports(outcomes_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return each batch's outcome and its counts of imported counterparties, entrepreneur details and bank accounts."""
    counts_df = records_df.groupBy("load_batch_id").agg(
        *to_columns(
            "count(*) AS imported_rows",
            "count(passport_data) AS entrepreneur_details",
            "sum(size(bank_accounts)) AS bank_accounts",
        )
    )
    return (
        outcomes_df.select("load_batch_id", "outcome")
        .join(counts_df, "load_batch_id", "left")
        .fillna(0)
    )
