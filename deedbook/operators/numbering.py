"""Assign document numbers in bulk, with the same result as creating the documents sequentially.

A number is a *series* prefix followed by a serial. Contracts have one series per legal entity and day, addenda one
per parent. A counter's ``start`` is the number of such documents that already exist, and used serials are skipped.
Each request is a *claim* for one serial in its series, and the claim with rank n (its ``turn``) gets the n-th free
serial above ``start``: with 1 and 4 stored, ``start`` is 2 and the next two serials are 3 and 5. Two ordered scans
compute these without probing individual serials. A document type limited to one per parent is modeled as a series
whose only serial is 1, which is omitted from the number.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deedbook.functions.sql import first_matching_code
from deedbook.model.tables import MAX_NUMBER_LENGTH
from deedbook.operators.groups import first_per_group, skew_join
from deedbook.operators.lineage import materialize, materialize_and_measure, union_all
from deedbook.operators.number_book import (
    IS_ADDENDUM,
    IS_CONTRACT,
    PARTY_KEY,
    PARENT,
    NumberingState,
    explode_by_role,
)
from deedbook.operators.sequences import (
    number_rows,
    build_ordered_groups,
    previous_non_null,
    running_total,
)

_COUNTER_KEY = ["series", "start", "is_pending"]

_HAS_SERIAL = "endswith(series, '-')"
_OUTCOME_SQL = first_matching_code(
    {
        "NUMBER_TOO_LONG": f"""document_type_code <> 'CONTRACT' AND length(document_number) > {MAX_NUMBER_LENGTH}
            AND ({_HAS_SERIAL} OR serial = turn)""",
        "NUMBER_IN_USE": f"NOT {_HAS_SERIAL} AND serial > 1",
    },
    "CREATED",
)


def number_contracts(
    requests_df: DataFrame, max_requests: int, state: NumberingState, max_ranges: int
) -> DataFrame:
    """Assign a ``serial`` and ``document_number`` to contract requests only. Arguments match ``number_documents``."""
    return _allocate_serials(
        _build_contract_claims(requests_df, state.days),
        state.serials,
        max_requests + max_ranges,
    )[0]


def number_documents(
    requests_df: DataFrame, max_requests: int, state: NumberingState, max_ranges: int
) -> DataFrame:
    """Assign an ``outcome`` and ``document_number`` to each resolved request, dropping those with a missing parent.

    The requests must already have a ``series``. ``max_requests`` and ``max_ranges`` are upper bounds on the number of
    requests and of serial ranges in ``state``. A stored parent is identified by ``parent_document_id``, and a parent
    created by an earlier request in the same batch by ``parent_seq``.
    """
    claims_df = union_all(
        [
            _build_contract_claims(requests_df, state.days),
            _build_child_claims(requests_df, state.parents),
        ]
    )
    allocated_df, pending_count = _allocate_serials(
        claims_df, state.serials, max_requests + max_ranges
    )
    numbered_df = allocated_df.filter("NOT is_pending").selectExpr(
        "*", "bigint(NULL) AS parent_seq"
    )
    if pending_count:
        resolved_df = _resolve_pending_claims(
            allocated_df.filter("is_pending"), pending_count, numbered_df, max_requests
        )
        numbered_df = union_all([numbered_df, resolved_df])
    return numbered_df.select(
        "request_seq",
        "outcome",
        "document_number",
        "parent_document_id",
        "parent_seq",
        *PARTY_KEY,
    )


def _resolve_pending_claims(
    pending_df: DataFrame,
    pending_count: int,
    finalized_df: DataFrame,
    max_requests: int,
) -> DataFrame:
    """Number the claims whose parent is not in the state, keeping those whose parent an earlier request creates.

    Uses fixed-point iteration rather than resolving the hierarchy level by level. Each pass numbers all claims, per
    party pair, as if their parents existed. Claims whose parent is created later or never are dropped, and their
    siblings are re-ranked. Dropping a claim can only delay the creation of a number, so no valid claim is lost, and
    the result is exact once a pass drops nothing. The maximum number length bounds the iteration count.
    """
    candidate_numbers_df = pending_df.select(
        "series", "turn", "document_number", "outcome"
    )
    while True:
        claims_df = pending_df.select("request_seq", "series", *PARENT)
        ranked_df = number_rows(
            claims_df, "turn", ["request_seq"], ["series", *PARTY_KEY], pending_count
        )
        numbered_df = ranked_df.join(candidate_numbers_df, ["series", "turn"])
        # Emit each claim keyed by its parent's number, and again by its own number so its children can match it.
        created_number = "IF(outcome = 'CREATED', document_number, NULL)"
        hierarchy = union_all(
            [
                explode_by_role(
                    numbered_df,
                    {"CHILD": "parent_document_number", "PARENT": created_number},
                    "*",
                ),
                explode_by_role(
                    finalized_df, {"PARENT": created_number}, "request_seq", *PARTY_KEY
                ),
            ]
        )
        hierarchy = build_ordered_groups(
            hierarchy,
            ["lookup", *PARTY_KEY],
            ["request_seq"],
            max_requests + pending_count,
            is_costly=True,
        )
        hierarchy = hierarchy.scan(
            parent_seq=previous_non_null("IF(role = 'PARENT', request_seq, NULL)")
        ).rows
        matched_df = hierarchy.filter("role = 'CHILD' AND parent_seq IS NOT NULL")
        pending_df, remaining_count = materialize_and_measure(matched_df, "count(*)")
        if remaining_count in (0, pending_count):
            return pending_df
        pending_count = remaining_count


def _build_contract_claims(
    requests_df: DataFrame, daily_counts_df: DataFrame
) -> DataFrame:
    return skew_join(
        requests_df.filter(IS_CONTRACT), daily_counts_df, "entity_day"
    ).selectExpr(
        "request_seq",
        *PARTY_KEY,
        "document_type_code",
        "document_date",
        "series",
        "coalesce(contract_count, 0) AS start",
        "false AS is_pending",
    )


def _build_child_claims(requests_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    return skew_join(
        requests_df.filter(f"NOT {IS_CONTRACT}"), parents_df, PARENT
    ).selectExpr(
        "request_seq",
        *PARENT,
        "document_type_code",
        "parent_document_id",
        "series",
        f"IF({IS_ADDENDUM}, coalesce(addendum_count, 0), 0) AS start",
        "addendum_count IS NULL AS is_pending",
    )


def _allocate_serials(
    claims_df: DataFrame, used_ranges_df: DataFrame, max_rows: int
) -> tuple[DataFrame, int]:
    """Assign each claim a rank, serial, number and outcome, and count the claims whose parent is not in the state.

    Two counters can share a series: dates a century apart format identically, and stored numbers may be duplicated.
    The counters are independent until one reaches a serial that the other has allocated, and then behave as a single
    counter. Allocations before the first collision in such a series are kept, and the rest are reallocated recursively.
    """
    allocated_df = _allocate_serials_per_counter(claims_df, used_ranges_df, max_rows)
    # Each counter allocates a serial at most once, so these window partitions are tiny.
    colliding_start = "lag(start) OVER (PARTITION BY concat(series, ' ', serial), is_pending ORDER BY request_seq)"
    allocated_df, pending_count, collision_count = materialize_and_measure(
        allocated_df.selectExpr("*", f"{colliding_start} AS rival_start"),
        "count_if(is_pending)",
        "count(rival_start)",
    )
    if not collision_count:
        return allocated_df, pending_count

    first_collisions_df = first_per_group(
        allocated_df.filter("rival_start IS NOT NULL"), ["series"], "request_seq"
    )
    first_collisions_df = first_collisions_df.selectExpr(
        "series", "request_seq AS collision_seq", "array(start, rival_start) AS starts"
    )
    flagged_df = skew_join(allocated_df, first_collisions_df, "series")
    needs_reallocation = (
        "coalesce(NOT is_pending AND request_seq >= collision_seq, false)"
    )
    valid_df = flagged_df.filter(f"NOT {needs_reallocation}").select(
        allocated_df.columns
    )
    retry_df = flagged_df.filter(needs_reallocation).withColumn(
        "start", expr("IF(array_contains(starts, start), starts[0], start)")
    )
    allocated_ranges_df = valid_df.filter("NOT is_pending").selectExpr(
        "series", "serial AS first_serial", "serial AS last_serial"
    )
    used_ranges_df = materialize(
        used_ranges_df.unionByName(allocated_ranges_df).join(
            first_collisions_df, "series", "left_semi"
        )
    )
    reallocated_df, _ = _allocate_serials(
        retry_df.select(claims_df.columns), used_ranges_df, max_rows
    )
    return valid_df.unionByName(reallocated_df), pending_count


def _allocate_serials_per_counter(
    claims_df: DataFrame, used_ranges_df: DataFrame, max_rows: int
) -> DataFrame:
    """Allocate serials per counter by interleaving its claims with the used ranges above ``start`` and skipping those."""
    ranges_above_start_df = skew_join(
        used_ranges_df, claims_df.select(_COUNTER_KEY).distinct(), "series", "inner"
    ).filter("last_serial > start")
    skip_ranges_df = ranges_above_start_df.selectExpr(
        *_COUNTER_KEY,
        "last_serial",
        "last_serial - greatest(first_serial - 1, start) AS width",
    )
    order_by = ["last_serial", "request_seq"]
    range_width = "coalesce(width, 0)"
    ordered_groups = build_ordered_groups(
        union_all([claims_df, skip_ranges_df]),
        _COUNTER_KEY,
        order_by,
        max_rows,
        is_costly=True,
    )
    ranked_groups = ordered_groups.scan(
        turn=running_total("int(width IS NULL)"), blocked=running_total(range_width)
    )
    # A used range with k free serials below it sorts immediately after the claim with rank k.
    sort_key = "coalesce(last_serial - start - blocked, turn)"
    interleaved_groups = ranked_groups.reordered([sort_key, "last_serial"]).scan(
        skipped=running_total(range_width)
    )
    document_number = f"IF({_HAS_SERIAL}, concat(series, serial), series)"
    return (
        interleaved_groups.rows.filter("width IS NULL")
        .selectExpr(*claims_df.columns, "turn", "start + turn + skipped AS serial")
        .selectExpr(
            "*", f"{document_number} AS document_number", f"{_OUTCOME_SQL} AS outcome"
        )
    )
