"""Resolve tax number (INN) conflicts between batches, where each batch acquires all of its INNs or none.

A batch's outcome depends on the earlier batches that share an INN with it, and theirs on still earlier ones. The
conflicting claims are ordered by batch and encoded as a Boolean circuit with two gates per claim:

- ``beaten``: the batch is superseded so far if it was at its previous claim, or if this claim's INN is taken.
- ``taken``: the INN is taken from here on if it already was, or if the batch is eligible (``can_win``) and is not
  superseded as of its last claim.

Every gate has two inputs, so skew from a very large batch or an INN claimed by a third of all batches is distributed
across tasks like any other rows.
"""

from pyspark.sql import DataFrame

from deedbook.functions.sql import to_columns
from deedbook.operators.circuits import FALSE_TERMINAL, evaluate_circuit
from deedbook.operators.groups import skew_join
from deedbook.operators.lineage import materialize_and_measure
from deedbook.operators.sequences import (
    next_non_null,
    build_ordered_groups,
    previous_non_null,
    running_total,
)


def find_superseded_batches(claims: DataFrame) -> DataFrame:
    """Return the batches that claim an ``inn`` already acquired by an earlier batch.

    A batch acquires its INNs if it ``can_win`` and is not itself superseded. Claims must be unique per batch and INN.
    """
    conflicts, conflict_count = materialize_and_measure(
        _filter_conflicting_claims(claims), "count(*)"
    )
    if not conflict_count:
        return conflicts.select("load_batch_id")
    return (
        evaluate_circuit(_build_gates(conflicts, conflict_count))
        .filter("value")
        .selectExpr("label AS load_batch_id")
    )


def _filter_conflicting_claims(claims: DataFrame) -> DataFrame:
    """Keep each INN's claims from its first eligible batch onward, provided a later batch also claims that INN."""
    batch_ranges = claims.groupBy("inn").agg(
        *to_columns(
            "min(load_batch_id) FILTER (WHERE can_win) AS first_batch",
            "max(load_batch_id) AS last_batch",
        )
    )
    conflicts = skew_join(
        claims, batch_ranges.filter("last_batch > first_batch"), "inn", "inner"
    )
    return conflicts.filter("load_batch_id >= first_batch").select(claims.columns)


def _build_gates(claims: DataFrame, claim_count: int) -> DataFrame:
    """Build the gates for the claims. Each batch gets a contiguous ID range, ``beaten`` gates before ``taken``."""
    batch_end_expr = "IF(next_batch = load_batch_id, NULL, place)"
    ordered_claims = (
        build_ordered_groups(claims, [], ["load_batch_id", "inn"], claim_count)
        .scan(place=running_total(), next_batch=next_non_null("load_batch_id"))
        .scan(
            end_before=previous_non_null(batch_end_expr),
            end_after=next_non_null(batch_end_expr),
        )
    )
    with_gate_ids = ordered_claims.rows.selectExpr(
        *claims.columns,
        "coalesce(end_before, 0) + place AS beaten",
        f"coalesce({batch_end_expr}, end_after) + place AS taken",
        f"coalesce({batch_end_expr}, end_after) + coalesce(end_before, 0) AS verdict",
        "place = coalesce(end_before, 0) + 1 AS is_first",
    )
    inn_groups = build_ordered_groups(
        with_gate_ids, ["inn"], ["load_batch_id"], claim_count, is_costly=True
    )
    with_prev_taken = inn_groups.scan(
        taken_before=previous_non_null("IF(can_win, taken, NULL)")
    ).rows
    prev_taken_expr = f"coalesce(taken_before, {FALSE_TERMINAL})"
    prev_beaten_expr = f"IF(is_first, {FALSE_TERMINAL}, beaten - 1)"
    gates_expr = f"""stack(2,
        beaten, IF(beaten = verdict, load_batch_id, NULL), array({prev_taken_expr}, 0, 1, {prev_beaten_expr}, 2, 1),
        IF(can_win, taken, NULL), NULL, array({prev_taken_expr}, 0, 1, verdict, 1, 2)) AS (gate, label, diagram)"""
    return with_prev_taken.selectExpr(gates_expr).filter("gate IS NOT NULL")
