"""Counterparty summary and import lineage reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from deedbook.functions.sql import to_columns
from deedbook.model.codes import ENTREPRENEUR
from deedbook.operators import marts
from deedbook.operators.groups import skew_join
from deedbook.sources.warehouse import Tables


def counterparty_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return each counterparty's contract readiness and its counts of active links, documents and queued renders."""
    tables = Tables(spark, folder)
    active_links = (
        tables["contract_links"].filter("is_active").groupBy("counterparty_id")
    )
    document_stats = marts.get_document_states(tables).groupBy("counterparty_id")
    document_stats = document_stats.agg(
        *to_columns(
            "count(*) AS document_count",
            "count_if(current_status_code = 'SIGNED') AS signed_count",
            "count_if(requires_action) AS action_count",
            f"count_if({marts.IS_QUEUED}) AS queued_count",
            "max(last_status_date) AS last_status_date",
        )
    )
    return (
        marts.counterparty_completeness(tables)
        .select("counterparty_id", "inn", "is_ready_for_contract")
        .join(
            active_links.agg(count("*").alias("active_link_count")),
            "counterparty_id",
            "left",
        )
        .join(document_stats, "counterparty_id", "left")
        .fillna(0)
    )


def import_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each imported form to its source file and counterparty, and check that the dependent rows exist."""
    tables = Tables(spark, folder)
    signatory_counts = (
        tables["counterparty_signatories"].groupBy("counterparty_id").count()
    )
    counterparties = tables["counterparties"].join(
        signatory_counts, "counterparty_id", "left"
    )
    counterparties = counterparties.selectExpr(
        "counterparty_id AS processed_counterparty_id",
        "true AS is_found",
        "inn AS stored_inn",
        "count AS signatories",
        "bigint(array_size(bank_accounts)) AS accounts",
        "passport_data IS NOT NULL AS has_passport",
    )
    imported_forms = tables["requisites_raw"].filter("processing_status = 'IMPORTED'")
    imported_forms = imported_forms.join(
        tables["load_batches"], "load_batch_id", "left"
    )
    return skew_join(
        imported_forms, counterparties, "processed_counterparty_id"
    ).selectExpr(
        "raw_id",
        "load_batch_id",
        "source_file_name",
        "imported_at",
        "processed_counterparty_id AS counterparty_id",
        "coalesce(is_found, false) AS counterparty_found",
        "coalesce(stored_inn = trim(inn), false) AS inn_matches",
        "coalesce(signatories, 0) AS signatory_count",
        "coalesce(accounts, 0) AS bank_account_count",
        "coalesce(has_passport, false) AS has_details",
        f"""inn_matches AND signatory_count > 0 AND bank_account_count > 0
            AND (has_details OR NOT counterparty_type <=> '{ENTREPRENEUR}') AS is_complete""",
    )
