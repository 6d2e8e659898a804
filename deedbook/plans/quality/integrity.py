"""Constraint, foreign key, unique key and row count checks across staging, core and the marts."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.model.tables import (
    CORE_TABLES,
    FOREIGN_KEYS,
    NESTED_TABLES,
    STAGING_TABLES,
)
from deedbook.operators import integrity, marts
from deedbook.operators.lineage import union_all
from deedbook.sources.warehouse import Tables

# Business keys: name -> (table, key columns, filter for the rows that must be unique).
UNIQUE_KEYS = {
    "inn": ("counterparties", ["inn"], "true"),
    "document_number": ("contract_documents", ["document_number"], "true"),
    "username": ("app_users", ["username"], "true"),
    "contract_pair": ("contract_links", ["legal_entity_id", "counterparty_id"], "true"),
    "account_order": ("bank_accounts", ["counterparty_id", "account_order"], "true"),
    "entity_short_name": ("legal_entities", ["short_name"], "true"),
    "template_path": ("document_templates", ["template_path"], "true"),
    "active_template": (
        "document_templates",
        ["legal_entity_id", "document_type_code"],
        "is_active",
    ),
    "active_signatory": ("legal_entity_signatories", ["legal_entity_id"], "is_active"),
}

# Mart -> (builder function, source table, grain key). Each source row appears in the mart at most once.
_MART_GRAINS = {
    "mart_contract_status": (
        marts.contract_status,
        "contract_documents",
        "document_id",
    ),
    "mart_generation_queue": (
        marts.generation_queue,
        "contract_documents",
        "document_id",
    ),
    "mart_counterparty_completeness": (
        marts.counterparty_completeness,
        "counterparties",
        "counterparty_id",
    ),
}


def find_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows whose foreign key has no matching parent row. The result is empty for consistent tables."""
    tables = Tables(spark, folder)
    return union_all(
        integrity.orphans(tables, foreign_key) for foreign_key in FOREIGN_KEYS
    )


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counterparty, account and staging rows that violate a length, format or not-null constraint."""
    tables = Tables(spark, folder)
    return union_all(
        integrity.find_constraint_violations(tables[table], table)
        for table in integrity.CONSTRAINTS
    )


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate business keys, including multiple active templates or legal entity signatories."""
    tables = Tables(spark, folder)
    return union_all(
        integrity.find_duplicate_keys(
            tables[table].filter(condition), key_columns
        ).selectExpr(f"'{name}' AS key_name", "*")
        for name, (table, key_columns, condition) in UNIQUE_KEYS.items()
    )


def check_mart_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Check each mart's grain for join fan-out and count the source rows it excludes."""
    tables = Tables(spark, folder)
    return union_all(
        integrity.measure_grain(build_mart(tables), grain_key)
        .withColumn("source_rows", tables[source_table].selectExpr("count(*)").scalar())
        .selectExpr(
            f"'{mart}' AS mart",
            "row_count",
            "distinct_grain_count",
            "row_count = distinct_grain_count AS grain_holds",
            "source_rows",
            "source_rows - distinct_grain_count AS left_out",
        )
        for mart, (build_mart, source_table, grain_key) in _MART_GRAINS.items()
    )


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in every staging and core table, for reconciling a load with its source."""
    tables = Tables(spark, folder)
    return integrity.count_table_rows(
        {name: tables[name] for name in [*STAGING_TABLES, *CORE_TABLES, *NESTED_TABLES]}
    )
