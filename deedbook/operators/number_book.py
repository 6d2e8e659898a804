"""Numbering state derived from existing documents, in a form that can be persisted and updated incrementally.

The used serials of each series are stored as ranges, so a million consecutive addenda take one row. The state also
holds two kinds of counter: contracts per legal entity and day, and addenda per potential parent.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from deedbook.functions.sql import to_columns, lookup, matches
from deedbook.model.codes import NUMBER_SUFFIXES
from deedbook.operators.groups import skew_join
from deedbook.operators.lineage import materialize_and_measure, union_all
from deedbook.operators.sequences import build_ordered_groups, running_total

PARTY_KEY = ["legal_entity_id", "counterparty_id"]
PARENT = ["parent_document_number", *PARTY_KEY]

IS_CONTRACT = "document_type_code = 'CONTRACT'"
IS_ADDENDUM = "document_type_code = 'ADDITIONAL_AGREEMENT'"

_ENTITY_DAY_SQL = "concat(legal_entity_id, ' ', document_date)"
_CONTRACT_DATE_SQL = f"IF({IS_CONTRACT}, string(document_date), NULL)"


class NumberingState(NamedTuple):
    """The full numbering state, or the subset relevant to a batch of requests.

    ``serials`` holds disjoint ranges from ``first_serial`` to ``last_serial`` per ``series``. ``days`` holds the
    ``contract_count`` per ``entity_day``. ``parents`` holds the ``addendum_count`` per document number and party
    pair, plus the ``parent_document_id`` if that document is stored.
    """

    serials: DataFrame
    days: DataFrame
    parents: DataFrame


def with_series(requests_df: DataFrame) -> DataFrame:
    """Add the number ``series`` to each resolved request, plus the ``entity_day`` key for contracts."""
    contract_series = "concat(legal_entity_short_name, '-', date_format(document_date, 'yyMMdd'), '-')"
    child_series = f"concat(parent_document_number, {lookup('document_type_code', NUMBER_SUFFIXES)})"
    series = f"IF({IS_CONTRACT}, {contract_series}, {child_series})"
    entity_day = f"IF({IS_CONTRACT}, {_ENTITY_DAY_SQL}, NULL)"
    return requests_df.selectExpr(
        "*", f"{series} AS series", f"{entity_day} AS entity_day"
    )


def build_numbering_state(tables: Mapping[str, DataFrame]) -> NumberingState:
    """Build the numbering state from all stored documents, with one unmerged range per serial."""
    index_df = _build_document_index(tables["contract_documents"])
    return _build_state_from_index(_with_party_ids(index_df, tables), tables)._replace(
        serials=_serials(index_df)
    )


def pages_for(
    requests_df: DataFrame, tables: Mapping[str, DataFrame]
) -> tuple[NumberingState, int]:
    """Return the subset of the numbering state that the requests need, and an upper bound on its range count.

    The requests must already have a ``series``. Documents are filtered first, so a small batch avoids a full shuffle.
    """
    lookup_keys_df = explode_by_role(
        requests_df,
        {
            "PARENT": "parent_document_number",
            "USED": "series",
            "COUNTS": _CONTRACT_DATE_SQL,
        },
    )
    index_df = skew_join(
        _build_document_index(tables["contract_documents"]),
        lookup_keys_df.distinct(),
        ["role", "lookup"],
        "left_semi",
    )
    index_df, max_ranges = materialize_and_measure(
        _with_party_ids(index_df, tables), "count_if(role = 'USED')"
    )
    return _build_state_from_index(index_df, tables), max_ranges


def update_numbering_state(
    state: NumberingState, created_df: DataFrame, max_rows: int
) -> NumberingState:
    """Merge newly created documents into the state, flagging new and updated counters with ``is_changed``.

    ``max_rows`` is an upper bound on the combined number of requests and ranges.
    """
    serials_df = merge_serial_ranges(
        state.serials.unionByName(_serials(_build_document_index(created_df))), max_rows
    )
    contracts_df = created_df.filter(IS_CONTRACT).selectExpr(
        f"{_ENTITY_DAY_SQL} AS entity_day", "1L AS contract_count"
    )
    addenda_df = created_df.filter(IS_ADDENDUM).selectExpr(
        *PARENT, "1L AS addendum_count"
    )
    new_parents_df = created_df.selectExpr(
        "document_number AS parent_document_number", *PARTY_KEY, "0L AS addendum_count"
    )
    parent_agg_exprs = (
        "min(parent_document_id) AS parent_document_id",
        "sum(addendum_count) AS addendum_count",
    )
    return NumberingState(
        serials_df,
        _merge_counters(
            state.days,
            contracts_df,
            ["entity_day"],
            "sum(contract_count) AS contract_count",
        ),
        _merge_counters(
            state.parents, addenda_df.union(new_parents_df), PARENT, *parent_agg_exprs
        ),
    )


def merge_serial_ranges(serials_df: DataFrame, max_ranges: int) -> DataFrame:
    """Merge adjacent serial ranges within each series. ``max_ranges`` is an upper bound on the input row count."""
    ordered_ranges = build_ordered_groups(
        serials_df, ["series"], ["first_serial"], max_ranges, is_costly=True
    )
    cumulative_df = ordered_ranges.scan(
        used=running_total("last_serial - first_serial + 1")
    ).rows
    # Gaps and islands: ranges are contiguous if and only if they have the same number of free serials below them.
    islands = cumulative_df.groupBy("series", expr("last_serial - used AS free"))
    return islands.agg(
        *to_columns(
            "min(first_serial) AS first_serial", "max(last_serial) AS last_serial"
        )
    ).drop("free")


def explode_by_role(
    df: DataFrame, lookup_exprs: Mapping[str, str], *columns: str
) -> DataFrame:
    """Explode each row into one row per ``role`` with a non-null ``lookup`` key, keeping the given columns."""
    role_structs = ", ".join(
        f"struct('{role}' AS role, {key_expr} AS lookup)"
        for role, key_expr in lookup_exprs.items()
    )
    return df.selectExpr(*columns, f"inline(array({role_structs}))").filter(
        "lookup IS NOT NULL"
    )


def _build_document_index(documents_df: DataFrame) -> DataFrame:
    """Build an index with one row per document and role in which it can affect a new number.

    PARENT rows are keyed by document number. USED rows are keyed by series and mark a ``serial`` as taken,
    regardless of the document's type, link or date. Contracts also get a COUNTS row, keyed by date.
    """
    is_serial = matches("tail", "[1-9][0-9]{0,17}")
    series = f"left(document_number, length(document_number) - IF({is_serial}, length(tail), 0))"
    lookup_exprs = {
        "PARENT": "document_number",
        "USED": f"IF(tail <> '', {series}, NULL)",
        "COUNTS": _CONTRACT_DATE_SQL,
    }
    with_suffix_df = documents_df.selectExpr(
        "*", "substring_index(document_number, '-', -1) AS tail"
    )
    passthrough_columns = [
        name
        for name in ("document_id", "contract_id", "document_date")
        if name in documents_df.columns
    ]
    return explode_by_role(
        with_suffix_df,
        lookup_exprs,
        *passthrough_columns,
        f"IF({is_serial}, bigint(tail), 1) AS serial",
    )


def _with_party_ids(index_df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    return skew_join(
        index_df,
        tables["contract_links"].select("contract_id", *PARTY_KEY),
        "contract_id",
    )


def _serials(index_df: DataFrame) -> DataFrame:
    used_serials_df = (
        index_df.filter("role = 'USED'").select("lookup", "serial").distinct()
    )
    return used_serials_df.selectExpr(
        "lookup AS series", "serial AS first_serial", "serial AS last_serial"
    )


def _build_state_from_index(
    index_df: DataFrame, tables: Mapping[str, DataFrame]
) -> NumberingState:
    linked_df = index_df.filter("legal_entity_id IS NOT NULL")
    contracts_by_day = linked_df.filter("role = 'COUNTS'").groupBy(
        expr(f"{_ENTITY_DAY_SQL} AS entity_day")
    )
    candidate_parents_df = linked_df.filter("role = 'PARENT'").selectExpr(
        "lookup AS parent_document_number",
        *PARTY_KEY,
        "document_id AS parent_document_id",
    )
    addenda_df = skew_join(
        tables["contract_documents"].filter(IS_ADDENDUM),
        candidate_parents_df,
        "parent_document_id",
        "left_semi",
    )
    parents_df = (
        candidate_parents_df.groupBy(PARENT)
        .agg(F.min("parent_document_id").alias("parent_document_id"))
        .join(
            addenda_df.groupBy("parent_document_id").count(),
            "parent_document_id",
            "left",
        )
        .selectExpr(
            *PARENT, "parent_document_id", "coalesce(count, 0) AS addendum_count"
        )
    )
    return NumberingState(
        _serials(index_df),
        contracts_by_day.agg(expr("count(*) AS contract_count")),
        parents_df,
    )


def _merge_counters(
    counters_df: DataFrame,
    increments_df: DataFrame,
    key_columns: list[str],
    *agg_exprs: str,
) -> DataFrame:
    grouped = union_all(
        [counters_df, increments_df.selectExpr("*", "true AS is_added")]
    ).groupBy(key_columns)
    return grouped.agg(*to_columns(*agg_exprs, "count(is_added) > 0 AS is_changed"))
