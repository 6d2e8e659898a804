"""Detection of potential duplicate counterparties whose tax numbers (INNs) differ."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.functions.sql import is_not_blank
from deedbook.operators.graphs import connected_components
from deedbook.operators.groups import skew_join
from deedbook.operators.similarity import find_similar_pairs
from deedbook.sources.warehouse import Tables

# The last ten digits identify a phone number regardless of how its country or trunk prefix is written.
_PHONE_DIGITS = 10


def linked_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Group counterparties that share a bank account, email address or phone number, directly or transitively.

    Each counterparty is linked only to the lowest id that shares the contact, so the number of edges per contact is
    linear rather than quadratic.
    """
    counterparties = Tables(spark, folder)["counterparties"]
    contacts = _extract_contacts(counterparties)
    id_bounds = contacts.groupBy("contact").agg(
        F.min("node").alias("neighbour"), F.max("node").alias("last")
    )
    edges = skew_join(
        contacts, id_bounds.filter("neighbour < last"), "contact", "inner"
    )
    members = connected_components(edges).selectExpr(
        "node AS counterparty_id", "component AS group_id"
    )
    grouped = counterparties.join(members, "counterparty_id", "left").selectExpr(
        "counterparty_id", "coalesce(group_id, counterparty_id) AS group_id"
    )
    return skew_join(
        grouped, members.groupBy("group_id").count(), "group_id"
    ).selectExpr("counterparty_id", "group_id", "coalesce(count, 0) + 1 AS group_size")


def similar_counterparty_names(
    spark: SparkSession, folder: str, threshold: float = 0.8
) -> DataFrame:
    """Return all pairs of same-type counterparties whose short names meet the trigram similarity ``threshold``."""
    counterparties = Tables(spark, folder)["counterparties"]
    names = counterparties.selectExpr(
        "counterparty_id AS id", "counterparty_type AS kind", "short_name AS name"
    )
    return find_similar_pairs(names, threshold)


def _extract_contacts(counterparties: DataFrame) -> DataFrame:
    """Return one row per counterparty (``node``) and valid contact, skipping blanks and all-zero placeholder phones."""
    phone_expr = f"right(regexp_replace(phone_number, '[^0-9]', ''), {_PHONE_DIGITS})"
    is_valid_account = (
        f"{is_not_blank('account.account_number')} AND {is_not_blank('account.bik')}"
    )
    accounts_expr = f"""transform(filter(coalesce(bank_accounts, array()), account -> {is_valid_account}),
        account -> array('account', account.account_number, account.bik))"""
    email_and_phone_expr = f"""array(
        IF(contains(email_address, '@'), array('email', lower(trim(email_address))), NULL),
        IF(length(phone) = {_PHONE_DIGITS} AND phone <> repeat('0', {_PHONE_DIGITS}), array('phone', phone), NULL))"""
    return (
        counterparties.selectExpr("*", f"{phone_expr} AS phone")
        .selectExpr(
            "counterparty_id AS node",
            f"explode(concat({accounts_expr}, {email_and_phone_expr})) AS contact",
        )
        .filter("contact IS NOT NULL")
    )
