"""Turn creation requests into numbered documents and contract links between their parties."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.functions.naming import planned_file_name
from deedbook.functions.sql import (
    is_blank,
    to_columns,
    is_not_blank,
    first_matching_code,
    is_in,
    null_unless,
    quoted,
    timestamp_literal,
)
from deedbook.model.codes import DOCUMENT_TYPES
from deedbook.operators.groups import first_per_group, skew_join
from deedbook.operators.lineage import materialize, materialize_and_measure
from deedbook.operators.number_book import PARTY_KEY, pages_for, with_series
from deedbook.operators.numbering import number_documents
from deedbook.operators.parties import deduplicate_entities_by_name, with_user_id
from deedbook.operators.sequences import build_ordered_groups, running_total

DEFAULT_COMMENT = "Создан по заявке"

RESOLVED_IDS = (
    *PARTY_KEY,
    "user_id",
    "legal_entity_signatory_id",
    "counterparty_signatory_id",
)

_REJECTION_CONDITIONS = {
    "UNKNOWN_ENTITY": "legal_entity_id IS NULL",
    "UNKNOWN_COUNTERPARTY": "counterparty_id IS NULL",
    "UNKNOWN_TYPE": f"NOT {is_in('document_type_code', DOCUMENT_TYPES)}",
    "UNKNOWN_USER": "user_id IS NULL",
    "NO_ENTITY_SIGNATORY": "has_own_signatory IS NOT TRUE",
    "NO_COUNTERPARTY_SIGNATORY": "counterparty_signatory_id IS NULL",
    "PARENT_NOT_ALLOWED": f"document_type_code = 'CONTRACT' AND {is_not_blank('parent_document_number')}",
    "PARENT_REQUIRED": f"document_type_code <> 'CONTRACT' AND {is_blank('parent_document_number')}",
}


def signing_counterparties(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one counterparty per ``counterparty_inn``, with its names and active signatory."""
    active_signatories = (
        tables["counterparty_signatories"]
        .filter("is_active")
        .groupBy("counterparty_id")
    )
    return (
        first_per_group(tables["counterparties"], ["inn"], "counterparty_id")
        .selectExpr(
            "inn AS counterparty_inn",
            "counterparty_id",
            "short_name AS counterparty_short_name",
            "full_name AS counterparty_full_name",
        )
        .join(
            active_signatories.agg(
                F.max("signatory_id").alias("counterparty_signatory_id")
            ),
            "counterparty_id",
            "left",
        )
    )


def resolve_requests(
    tables: Mapping[str, DataFrame],
    requests_df: DataFrame,
    as_of: datetime,
    counterparties_df: DataFrame | None = None,
) -> DataFrame:
    """Add the ``RESOLVED_IDS`` and an ``outcome`` to creation requests: RESOLVED, or the first rejection reason.

    Each party's signatory is its active signatory with the highest id. A missing document date defaults to the run date.
    ``counterparties_df`` is an optional precomputed result of ``signing_counterparties``.
    """
    entities_df = deduplicate_entities_by_name(tables["legal_entities"]).selectExpr(
        "short_name AS legal_entity_short_name",
        "legal_entity_id",
        "array_contains(signatories.is_active, true) AS has_own_signatory",
        "array_max(filter(signatories, signatory -> signatory.is_active).signatory_id) AS legal_entity_signatory_id",
    )
    enriched_df = skew_join(
        with_user_id(requests_df, tables["app_users"]),
        entities_df,
        "legal_entity_short_name",
    )
    enriched_df = skew_join(
        enriched_df,
        counterparties_df or signing_counterparties(tables),
        "counterparty_inn",
    )
    return enriched_df.selectExpr(
        "* EXCEPT (has_own_signatory, document_date)",
        f"coalesce(document_date, CAST({timestamp_literal(as_of)} AS date)) AS document_date",
        f"{first_matching_code(_REJECTION_CONDITIONS, 'RESOLVED')} AS outcome",
    )


def process_creation_requests(
    tables: Mapping[str, DataFrame], requests_df: DataFrame, as_of: datetime
) -> tuple[DataFrame, int]:
    """Return the resolved requests with their final ``outcome``, as if applied sequentially, and the request count.

    A CREATED request has a ``document_number``, a ``planned_file_name`` and a 1-based ``creation_rank``. It references
    an existing parent by ``parent_document_id`` and a new one by ``parent_seq``. The first CREATED request of each
    party pair also carries the pair's existing ``link`` and a ``link_rank``, the running count of new links.
    """
    resolved_df, request_count = materialize_and_measure(
        resolve_requests(tables, requests_df, as_of), "count(*)"
    )
    valid_df = with_series(resolved_df.filter("outcome = 'RESOLVED'"))
    numbered_df = number_documents(
        valid_df, request_count, *pages_for(valid_df, tables)
    )
    outcomes_df = (
        resolved_df.selectExpr(
            "* EXCEPT (outcome)",
            "IF(outcome = 'RESOLVED', 'PARENT_NOT_FOUND', outcome) AS rejection",
        )
        .join(numbered_df.drop(*PARTY_KEY), "request_seq", "left")
        .join(
            _get_first_request_per_pair(
                numbered_df.filter("outcome = 'CREATED'"), tables["contract_links"]
            ),
            "request_seq",
            "left",
        )
        .selectExpr(
            "* EXCEPT (outcome, rejection, document_number)",
            "coalesce(outcome, rejection) AS outcome",
            *null_unless("outcome = 'CREATED'", "document_number"),
        )
    )
    ranked = build_ordered_groups(
        outcomes_df, [], ["request_seq"], request_count, is_costly=True
    ).scan(
        creation_rank=running_total("int(outcome = 'CREATED')"),
        link_rank=running_total("int(link IS NOT NULL AND link.contract_id IS NULL)"),
    )
    return (
        materialize(ranked.rows.withColumn("planned_file_name", planned_file_name())),
        request_count,
    )


def with_new_ids(outcomes_df: DataFrame, last_ids: Mapping[str, int]) -> DataFrame:
    """Add a ``document_id`` to each CREATED request and a ``link_id`` to each request that carries a ``link``."""
    link_id_sql = (
        f"coalesce(link.contract_id, {last_ids['contract_links']} + link_rank)"
    )
    return outcomes_df.selectExpr(
        "*",
        f"IF(outcome = 'CREATED', {last_ids['contract_documents']} + creation_rank, NULL) AS document_id",
        f"IF(link IS NULL, NULL, {link_id_sql}) AS link_id",
    )


def build_link_upserts(created_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the link to upsert for each party pair with a new document, with its ``change`` type and first request.

    An existing link keeps its id and becomes active. New links get ids in the order of their first request.
    """
    change_sql = first_matching_code(
        {"INSERTED": "link.contract_id IS NULL", "REACTIVATED": "NOT link.is_active"},
        "KEPT",
    )
    return created_df.filter("link IS NOT NULL").selectExpr(
        *PARTY_KEY,
        "link_id AS contract_id",
        f"coalesce(link.created_at, {timestamp_literal(as_of)}) AS created_at",
        "true AS is_active",
        f"{change_sql} AS change",
        "link.accepted_requests",
        "request_seq",
    )


def build_new_documents(created_df: DataFrame) -> DataFrame:
    """The rows that created requests add to ``contract_documents``, each with its request as ``created_seq``."""
    links_df = created_df.filter("link IS NOT NULL").selectExpr(
        *PARTY_KEY, "link_id AS contract_id"
    )
    new_parents_df = created_df.selectExpr(
        "request_seq AS parent_key", "document_id AS new_parent_id"
    )
    # Most documents have no new parent. Join those to themselves to avoid skew on a null join key.
    keyed_df = skew_join(created_df, links_df, PARTY_KEY, "inner").selectExpr(
        "*", "coalesce(parent_seq, request_seq) AS parent_key"
    )
    joined_df = keyed_df.join(new_parents_df, "parent_key")
    return joined_df.selectExpr(
        "document_id",
        "contract_id",
        "document_type_code",
        "document_number",
        "document_date",
        "IF(parent_seq IS NULL, parent_document_id, new_parent_id) AS parent_document_id",
        "counterparty_signatory_id",
        "legal_entity_signatory_id",
        "true AS is_actual",
        "false AS is_archived",
        f"coalesce(comment, {quoted(DEFAULT_COMMENT)}) AS comment",
        "request_seq AS created_seq",
    )


def _get_first_request_per_pair(
    created_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Return each party pair's first request with its existing ``link``, whose stored fields are null if none exists."""
    pairs_df = created_df.groupBy(PARTY_KEY).agg(
        *to_columns("min(request_seq) AS request_seq", "count(*) AS accepted_requests")
    )
    matched_df = first_per_group(
        pairs_df.join(links_df, PARTY_KEY, "left"), PARTY_KEY, "contract_id"
    )
    return matched_df.selectExpr(
        "request_seq",
        "struct(contract_id, created_at, is_active, accepted_requests) AS link",
    )
