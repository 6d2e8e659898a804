"""Database-style integrity checks. Parquet enforces no constraints, so violations are reported without failing a job."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from deedbook.functions.sql import is_digit_string, to_columns, is_in, quoted
from deedbook.model.codes import COUNTERPARTY_TYPES, LOAD_STATUSES, PROCESSING_STATUSES
from deedbook.model.form import BANK_FIELDS
from deedbook.model.rules import BANK_DIGITS, Rule
from deedbook.model.tables import LENGTH_LIMITS, ForeignKey, id_column
from deedbook.operators.lineage import union_all
from deedbook.operators.validation import ROW_COUNTERS, apply_rules, explode_findings


def _build_check_rule(column: str, condition: str) -> Rule:
    """Build a CHECK constraint rule. As in SQL, it passes when the condition evaluates to null."""
    return Rule(
        column,
        "CHECK",
        f"{column} has a value that is not allowed.",
        f"NOT ({condition})",
    )


def _build_code_rule(column: str, codes: Sequence[str] | Mapping[str, str]) -> Rule:
    return _build_check_rule(column, f"{column} IS NULL OR {is_in(column, codes)}")


def _build_length_rules(table: str, column_prefix: str = "") -> list[Rule]:
    return [
        Rule(
            column,
            "LENGTH",
            f"{column} is longer than {limit} characters.",
            f"length({column_prefix}{column}) > {limit}",
        )
        for column, limit in LENGTH_LIMITS[table].items()
    ]


def _wrap_for_any_account(rule: Rule) -> Rule:
    return rule._replace(
        condition=f"exists(bank_accounts, account -> {rule.condition})"
    )


_ACCOUNT_CONSTRAINTS = [
    *_build_length_rules("bank_accounts", "account."),
    *(
        _build_check_rule(name, is_digit_string(f"account.{name}", length))
        for name, length in BANK_DIGITS.items()
    ),
    _build_check_rule("account_order", "account.account_order > 0"),
    *(
        Rule(name, "NOT_NULL", f"{name} is null.", f"account.{name} IS NULL")
        for name in ("bank_account_id", *BANK_FIELDS, "account_order")
    ),
]

CONSTRAINTS = {
    "counterparties": [
        *_build_length_rules("counterparties"),
        _build_code_rule("counterparty_type", COUNTERPARTY_TYPES),
        _build_check_rule("inn", is_digit_string("inn", 10, 12)),
        _build_check_rule("kpp", is_digit_string("kpp", 9)),
        _build_check_rule("ogrn", is_digit_string("ogrn", 13, 15)),
        *map(_wrap_for_any_account, _ACCOUNT_CONSTRAINTS),
    ],
    "load_batches": [
        *_build_length_rules("load_batches"),
        _build_code_rule("load_status", LOAD_STATUSES),
        *(_build_check_rule(counter, f"{counter} >= 0") for counter in ROW_COUNTERS),
    ],
    "requisites_raw": [
        *_build_length_rules("requisites_raw"),
        _build_code_rule("counterparty_type", COUNTERPARTY_TYPES),
        _build_code_rule("processing_status", PROCESSING_STATUSES),
        _build_check_rule("row_number", "row_number > 0"),
    ],
}


def find_constraint_violations(df: DataFrame, table: str) -> DataFrame:
    """Return one row per input row, column and violated constraint. Account violations use the counterparty's id."""
    rules = CONSTRAINTS[table]
    return explode_findings(apply_rules(df, rules), rules).selectExpr(
        f"{quoted(table)} AS table_name",
        f"{id_column(table)} AS row_id",
        "field_name AS column_name",
        "error_code AS rule",
    )


def orphans(tables: Mapping[str, DataFrame], foreign_key: ForeignKey) -> DataFrame:
    """Return the rows whose non-null foreign key has no match in the referenced table."""
    referencing_df = tables[foreign_key.table].selectExpr(
        f"{id_column(foreign_key.table)} AS row_id",
        f"{foreign_key.column} AS missing_id",
    )
    targets_df = tables[foreign_key.target].selectExpr(
        f"{id_column(foreign_key.target)} AS missing_id"
    )
    orphans_df = referencing_df.filter("missing_id IS NOT NULL").join(
        targets_df, "missing_id", "left_anti"
    )
    return orphans_df.selectExpr(
        f"{quoted(foreign_key.table)} AS table_name",
        f"{quoted(foreign_key.column)} AS column_name",
        "row_id",
        "missing_id",
    )


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each duplicate key, concatenated with ``|``, and its row count. Keys that contain a null are ignored."""
    duplicates_df = (
        df.dropna(subset=list(key_columns))
        .groupBy(*key_columns)
        .count()
        .filter("count > 1")
    )
    return duplicates_df.select(
        concat_ws("|", *key_columns).alias("key_value"), col("count").alias("row_count")
    )


def measure_grain(df: DataFrame, grain_key: str) -> DataFrame:
    """Return a single row with the row count and distinct key count, which differ if a join fanned out."""
    return df.agg(
        *to_columns(
            "count(*) AS row_count",
            f"count(DISTINCT {grain_key}) AS distinct_grain_count",
        )
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table, including empty ones."""
    return union_all(
        df.selectExpr(f"{quoted(name)} AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )
