"""Document creation steps as standalone jobs, for inspecting what a full run would do and why."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deedbook.functions.sql import null_unless
from deedbook.operators import creation, number_book, numbering
from deedbook.operators.lineage import materialize_and_measure
from deedbook.operators.marts import get_documents_with_parties
from deedbook.operators.sequences import descending, number_rows
from deedbook.plans.documents.requests import get_requests_by_kind
from deedbook.session import DEFAULT_AS_OF, submit_in_background
from deedbook.sources.last_ids import get_last_used_ids
from deedbook.sources.warehouse import Merge, Tables, Warehouse


def resolve_document_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each CREATE request and look up its parties, user and current signatories."""
    resolved = _resolve_creation_requests(Tables(spark, folder), DEFAULT_AS_OF)
    return resolved.selectExpr(
        "request_seq",
        "outcome",
        *null_unless("outcome = 'RESOLVED'", *creation.RESOLVED_IDS),
    )


def number_contracts(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Number each requested contract with the next available serial for its legal entity and date."""
    tables = Tables(spark, folder)
    resolved = _resolve_creation_requests(tables, as_of).filter(
        "outcome = 'RESOLVED' AND document_type_code = 'CONTRACT'"
    )
    resolved, row_count = materialize_and_measure(
        number_book.with_series(resolved), "count(*)"
    )
    numbered = numbering.number_contracts(
        resolved, row_count, *number_book.pages_for(resolved, tables)
    )
    return numbered.select(
        "request_seq", "legal_entity_id", "document_date", "serial", "document_number"
    )


def number_child_documents(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the number or rejection reason for each requested addendum, edition or protocol.

    The parent may be an existing document or one created in the same run.
    """
    tables = Tables(spark, folder)
    resolved = _resolve_creation_requests(tables, as_of).filter("outcome = 'RESOLVED'")
    resolved, row_count = materialize_and_measure(
        number_book.with_series(resolved), "count(*)"
    )
    child_requests = resolved.filter("document_type_code <> 'CONTRACT'").select(
        "request_seq"
    )
    numbered = numbering.number_documents(
        resolved, row_count, *number_book.pages_for(resolved, tables)
    )
    return child_requests.join(numbered, "request_seq", "left").selectExpr(
        "request_seq",
        "coalesce(outcome, 'PARENT_NOT_FOUND') AS outcome",
        *null_unless("outcome = 'CREATED'", "document_number"),
        "IF(outcome = 'CREATED', parent_seq IS NOT NULL, NULL) AS parent_is_new",
    )


def used_serial_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the used serials that new documents must skip, as contiguous ranges per series.

    A series is the document number up to its last hyphen. A number without a serial suffix counts as serial 1 of its
    own series.
    """
    serials = number_book.build_numbering_state(Tables(spark, folder)).serials
    return number_book.merge_serial_ranges(
        *materialize_and_measure(serials, "count(*)")
    )


def upsert_contract_links(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert a link for the party pair of each valid CREATE request, and return every link with its ``change``."""
    warehouse = Warehouse(spark, folder, output)
    existing_links = warehouse["contract_links"]
    last_ids_future = submit_in_background(
        spark,
        lambda: get_last_used_ids(warehouse, "contract_links", "contract_documents"),
    )
    requests = get_requests_by_kind(warehouse["document_requests"], "CREATE")
    outcomes, _ = creation.process_creation_requests(warehouse, requests, as_of)
    upserts = creation.build_link_upserts(
        creation.with_new_ids(outcomes, last_ids_future.result()), as_of
    ).drop("request_seq")
    warehouse.commit(Merge("contract_links", upserts.filter("change <> 'KEPT'")))
    untouched_links = existing_links.join(upserts, "contract_id", "left_anti")
    return upserts.unionByName(
        untouched_links.selectExpr("*", "'KEPT' AS change", "0L AS accepted_requests")
    )


def parent_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the unarchived documents of each party pair that requests a child document, newest first."""
    tables = Tables(spark, folder)
    party_keys = ["legal_entity_short_name", "counterparty_inn"]
    detail_columns = ["document_number", "document_type_code", "document_date"]
    child_requests = tables["document_requests"].filter(
        "request_kind = 'CREATE' AND document_type_code <> 'CONTRACT'"
    )
    documents = (
        get_documents_with_parties(tables)
        .filter("NOT is_archived")
        .withColumnRenamed("inn", "counterparty_inn")
    )
    candidates = documents.select("document_id", *party_keys, *detail_columns).join(
        child_requests.select(party_keys).distinct(), party_keys, "left_semi"
    )
    candidates, row_count = materialize_and_measure(candidates, "count(*)")
    newest_first = [descending("unix_date(document_date)"), descending("document_id")]
    ranked = number_rows(
        candidates, "sort_position", newest_first, party_keys, row_count
    )
    return ranked.select("document_id", *party_keys, "sort_position", *detail_columns)


def _resolve_creation_requests(tables: Tables, as_of: datetime) -> DataFrame:
    return creation.resolve_requests(
        tables, get_requests_by_kind(tables["document_requests"], "CREATE"), as_of
    )
