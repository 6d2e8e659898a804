"""Test that tax ID (INN) conflicts between batches resolve as in a sequential import, with bounded passes and rows."""

import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedbook.functions.diagrams import MAX_TESTS, substitute
from deedbook.operators.claims import find_superseded_batches
from deedbook.session import TASK_ROWS_SETTING
from tests.support.exports import collect_column
from tests.support.scans import intermediate_tables


def settle(spark, inns_by_batch, task_rows, is_eligible=lambda batch: True):
    """Assert that superseded batches match a sequential reference; return gate counts per pass, largest first."""
    session = spark.newSession()
    imported_inns = set()
    expected = []
    session.conf.set(TASK_ROWS_SETTING, str(task_rows))
    for batch, inns in sorted(inns_by_batch.items()):
        if imported_inns & inns:
            expected.append(batch)
        elif is_eligible(batch):
            imported_inns |= inns
    claims = [
        (batch, inn, is_eligible(batch))
        for batch in inns_by_batch
        for inn in inns_by_batch[batch]
    ]
    claims = session.createDataFrame(
        pa.table(list(zip(*claims)), ["load_batch_id", "inn", "can_win"])
    )
    with intermediate_tables(session) as table_stats:
        assert (
            sorted(collect_column(find_superseded_batches(claims), "load_batch_id"))
            == expected
        )
    return sorted(
        (table.rows for table in table_stats if table.columns[-1] == "diagram"),
        reverse=True,
    )


def ladder(length, width=3, name=""):
    return {
        batch: {f"{name} {batch + offset}" for offset in range(width)}
        for batch in range(length)
    }


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 99),
            st.integers(0, 99),
            st.lists(st.booleans(), min_size=4, max_size=4),
        )
    )
)
def test_composed_diagrams_match_gate_evaluation_for_all_inputs(gate_specs):
    diagrams = {
        gate: [
            left % gate,
            *truth_table[:2],
            left % gate,
            *truth_table[2:],
            right % gate,
            2,
            3,
        ]
        for gate, (left, right, truth_table) in enumerate(gate_specs, 4)
    }
    composed_diagrams = {}
    for gate, diagram in diagrams.items():
        composed_diagrams[gate] = substitute(diagram, composed_diagrams)
    for inputs in product([False, True], repeat=4):
        values = list(inputs)
        for gate, (left, right, truth_table) in enumerate(gate_specs, 4):
            values.append(truth_table[values[left % gate] + 2 * values[right % gate]])
            composed = composed_diagrams[gate]
            assignment = dict(enumerate(inputs))
            assert values[gate] is (
                composed
                if isinstance(composed, bool)
                else substitute(composed, assignment)
            )


def test_substitute_keeps_gate_reference_when_size_limit_would_be_exceeded():
    composed_diagrams = {1000: [0, 0, 1]}
    for gate in range(1001, 1300):
        parity = [gate - 1000, 0, 1, gate - 1000, 1, 0, gate - 1, 2, 3]
        composed_diagrams[gate] = substitute(parity, composed_diagrams)
    assert max(map(len, composed_diagrams.values())) <= 3 * MAX_TESTS
    values = dict.fromkeys(range(300), True)
    for gate, composed in composed_diagrams.items():
        values[gate] = substitute(composed, values)
        assert values[gate] is (gate % 2 == 0)


@pytest.mark.scenario
@pytest.mark.parametrize("task_rows", [25, 150, 100_000])
def test_conflict_resolution_matches_sequential_import_across_topologies(
    spark, task_rows
):
    rng = random.Random(0)
    inns_by_batch = {
        batch: {f"chain {batch}", f"chain {batch + 1}"} for batch in range(150)
    }
    inns_by_batch |= {
        batch: {f"ladder {batch + offset}" for offset in range(3)}
        for batch in range(500, 530)
    }
    inns_by_batch |= {batch: {"dummy"} for batch in range(1000, 1500)}
    inns_by_batch |= {
        batch: {str(rng.randrange(90)) for _ in range(3)} for batch in range(2000, 2060)
    }
    inns_by_batch |= {3001: {"wide 00"}, 3002: {f"wide {n:02}" for n in range(99)}}
    inns_by_batch |= {3003: {f"wide {n:02}" for n in range(1, 70)}} | {
        3010 + n: {f"wide {n:02}"} for n in range(99)
    }
    settle(spark, inns_by_batch, task_rows, lambda batch: batch % 25 > 0)


@pytest.mark.scenario
@pytest.mark.parametrize("width", [2, 3], ids=["chain", "ladder"])
def test_16x_input_adds_at_most_one_level_and_propagates_only_boundary_gates(
    spark, width
):
    small_counts, large_counts = (
        settle(spark, ladder(length, width), task_rows=100) for length in (100, 1600)
    )
    # Every level except the last needs one bottom-up pass and one top-down pass.
    assert len(small_counts) == 3 and len(large_counts) <= 5
    assert (
        large_counts[0] <= 2 * width * 1600
        and sum(large_counts[2:]) < large_counts[0] / 5
    )


@pytest.mark.scenario
def test_wide_batch_overlap_needs_no_extra_passes(spark):
    assert len(settle(spark, ladder(400, width=12), task_rows=1000)) == 3


@pytest.mark.scenario
def test_interleaved_conflict_components_resolve_in_bounded_passes(spark):
    inns_by_batch = {
        60 * step + n: inns
        for n in range(60)
        for step, inns in ladder(60, name=str(n)).items()
    }
    assert len(settle(spark, inns_by_batch, task_rows=100)) <= 9
