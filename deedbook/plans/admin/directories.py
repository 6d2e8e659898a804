"""Sorted listings of users, legal entities, signatories and templates."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.functions.sql import is_in
from deedbook.model.codes import USER_ROLES
from deedbook.operators.presentation import with_code_names
from deedbook.operators.sequences import nulls_last, number_rows
from deedbook.sources.warehouse import Tables


def active_users(spark: SparkSession, folder: str) -> DataFrame:
    """List active users by full name. Unknown role codes are replaced with an empty string."""
    users = Tables(spark, folder)["app_users"].filter("is_active")
    return number_rows(
        users, "sort_position", ["full_name", "username", "user_id"]
    ).selectExpr(
        "user_id",
        "sort_position",
        "username",
        "full_name",
        f"IF({is_in('role_code', USER_ROLES)}, role_code, '') AS role_code",
    )


def user_directory(spark: SparkSession, folder: str) -> DataFrame:
    """List all users, active or not, with the display name of their role."""
    tables = Tables(spark, folder)
    return with_code_names(tables["app_users"], tables)


def entity_directory(spark: SparkSession, folder: str) -> DataFrame:
    """List legal entities by short name."""
    entities = Tables(spark, folder)["legal_entities"].select(
        "legal_entity_id", "short_name", "full_name"
    )
    return number_rows(entities, "sort_position", ["short_name", "legal_entity_id"])


def signatory_directory(spark: SparkSession, folder: str) -> DataFrame:
    """List the current and former signatories of each legal entity, active ones first."""
    signatories = _with_entity_name(Tables(spark, folder), "legal_entity_signatories")
    order = [
        "legal_entity_id",
        "NOT is_active <=> true",
        *nulls_last("signatory_id"),
        "list_position",
    ]
    return number_rows(signatories, "sort_position", order).selectExpr(
        "sort_position",
        "legal_entity_id",
        "legal_entity_short_name",
        "signatory_id",
        "position_nom",
        "full_name_nom",
        "initials_lastname",
        "legal_basis_gen",
        "is_active",
    )


def template_directory(spark: SparkSession, folder: str) -> DataFrame:
    """List all template versions by legal entity and document type."""
    templates = _with_entity_name(Tables(spark, folder), "document_templates")
    order = nulls_last(
        "legal_entity_short_name",
        "document_type_code",
        "template_version",
        "template_id",
    )
    return number_rows(
        templates, "sort_position", [*order, "legal_entity_id", "list_position"]
    ).selectExpr(
        "sort_position",
        "template_id",
        "legal_entity_short_name",
        "document_type_code",
        "template_name",
        "template_path",
        "template_version",
        "is_active",
    )


def _with_entity_name(tables: Tables, table_name: str) -> DataFrame:
    entity_names = tables["legal_entities"].selectExpr(
        "legal_entity_id", "short_name AS legal_entity_short_name"
    )
    return tables[table_name].join(entity_names, "legal_entity_id")
