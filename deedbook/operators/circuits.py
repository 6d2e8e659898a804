"""Evaluate a long sequence of dependent Boolean decisions with a parallel prefix computation.

The decisions are the *gates* of a Boolean circuit. Gates are partitioned into consecutive blocks, which are summarized
in parallel: each gate reduces to a value or to a small formula over gates that precede its block. Only the *boundary*,
the unresolved gates that those formulas reference, moves to the next level, where one task composes the summaries of
many blocks. Once a level is fully resolved, its values are propagated back down.

The number of levels is logarithmic in the sequence length, provided few gates of any connected circuit are referenced
across each block boundary. No known algorithm achieves this for all circuits. If the formulas grow too large, each
level still resolves at least one block and every gate whose inputs are known, so the result is always exact.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from deedbook.functions.diagrams import substitute
from deedbook.operators.graphs import connected_components
from deedbook.operators.groups import skew_join
from deedbook.operators.lineage import materialize, materialize_and_measure
from deedbook.operators.sequences import number_rows
from deedbook.session import task_rows

# Constant-false gate that decision diagrams reference in place of a missing input.
FALSE_TERMINAL = 0

_SUMMARY_SCHEMA = (
    "gate bigint, label bigint, block bigint, value boolean, diagram array<bigint>"
)


def evaluate_circuit(gates: DataFrame) -> DataFrame:
    """Evaluate the circuit and return the ``label`` and ``value`` of every labeled gate.

    Each row has a ``gate`` ID, starting at 1 with few gaps, and a decision ``diagram`` that references only lower IDs.
    """
    block_size = task_rows(gates.sparkSession)
    levels = []
    blocks = gates.selectExpr(
        "*",
        f"(gate - 1) DIV {block_size} AS block",
        f"map({FALSE_TERMINAL}L, false) AS known",
    )
    while True:
        summaries, gate_count, unresolved_count = materialize_and_measure(
            _summarize_gates(blocks), "count(*)", "count(diagram)"
        )
        if not unresolved_count:
            break
        levels.append(summaries)
        boundary = _filter_unresolved(summaries).join(
            _get_dependency_edges(summaries).select("gate").distinct(),
            "gate",
            "left_semi",
        )
        boundary, boundary_size = materialize_and_measure(
            _with_known_inputs(boundary, summaries), "count(*)"
        )
        is_stalled = boundary_size > max(gate_count / 2, block_size)
        boundary = (
            _with_circuit_id(boundary)
            if is_stalled
            else boundary.withColumn("circuit", lit(0))
        )
        numbered = number_rows(
            boundary, "place", ["circuit", "gate"], largest=boundary_size
        )
        blocks = numbered.withColumn("block", expr(f"(place - 1) DIV {block_size}"))
    for level in reversed(levels):
        resolved = level.filter("value IS NOT NULL")
        pending = _filter_unresolved(
            level.filter("label IS NOT NULL") if level is levels[0] else level
        )
        summaries = resolved.union(
            materialize(
                _summarize_gates(_with_known_inputs(pending, resolved.union(summaries)))
            )
        )
    return summaries.filter("label IS NOT NULL").select("label", "value")


def _filter_unresolved(gates: DataFrame) -> DataFrame:
    return gates.filter("value IS NULL")


def _get_dependency_edges(gates: DataFrame) -> DataFrame:
    """Return one edge from each unresolved gate (``reader``) to each input ``gate`` that its diagram references."""
    inputs_expr = "array_distinct(filter(diagram, (number, index) -> index % 3 = 0))"
    return _filter_unresolved(gates).selectExpr(
        "gate AS reader", f"explode({inputs_expr}) AS gate"
    )


def _with_known_inputs(gates: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add a ``known`` column that maps each gate's inputs to their values, for inputs resolved in ``summaries``."""
    resolved = summaries.filter("value IS NOT NULL").select("gate", "value")
    grouped_inputs = skew_join(
        _get_dependency_edges(gates), resolved, "gate", "inner"
    ).groupBy("reader")
    known_inputs = grouped_inputs.agg(
        expr("map_from_entries(collect_list(struct(gate, value))) AS known")
    )
    return gates.join(known_inputs.withColumnRenamed("reader", "gate"), "gate", "left")


def _with_circuit_id(gates: DataFrame) -> DataFrame:
    """Add each gate's connected component ID as ``circuit``. Interleaved circuits only shrink once sorted by it."""
    edges = skew_join(
        _get_dependency_edges(gates), gates.select("gate"), "gate", "left_semi"
    )
    components = connected_components(
        edges.toDF("node", "neighbour")
    ).withColumnRenamed("node", "gate")
    return materialize(
        gates.join(components, "gate", "left").withColumn(
            "circuit", coalesce("component", "gate")
        )
    )


def _summarize_gates(gates: DataFrame) -> DataFrame:
    blocks = gates.select("gate", "label", "block", "diagram", "known").groupBy("block")
    return blocks.applyInArrow(_summarize_block, _SUMMARY_SCHEMA)


def _summarize_block(block: pa.Table) -> pa.Table:
    block, definitions, values, diagrams = block.sort_by("gate"), {}, [], []
    for gate, diagram, known_inputs in zip(
        *(block[name].to_pylist() for name in ("gate", "diagram", "known"))
    ):
        definitions.update(known_inputs or ())
        definitions[gate] = summary = substitute(diagram, definitions)
        values.append(summary if isinstance(summary, bool) else None)
        diagrams.append(None if isinstance(summary, bool) else summary)
    result = block.select(["gate", "label", "block"]).append_column(
        "value", pa.array(values, pa.bool_())
    )
    return result.append_column("diagram", pa.array(diagrams, pa.list_(pa.int64())))
