"""Test that loading the consistent core retains all valid rows and quarantines invalid rows intact."""

import pytest

from deedbook.model.tables import QUARANTINE_TABLE_NAMES, id_column
from deedbook.plans.quality.cleaning import load_consistent_core
from deedbook.sources.last_ids import get_last_used_ids
from deedbook.sources.warehouse import Tables
from tests.support import rows
from tests.support.exports import (
    assert_matches_reference,
    assert_same_rows,
    by,
    run_statement,
    write_export,
)

JOBS = [load_consistent_core]


def test_valid_and_quarantined_rows_reconcile_with_input(export):
    output_tables = export.written(load_consistent_core)
    counts = by(
        output_tables["core_reconciliation"],
        "table_name",
        "input_rows",
        "kept_rows",
        "quarantined_rows",
    )
    for table, quarantine_table in QUARANTINE_TABLE_NAMES.items():
        violations = {
            row["row_id"]: row
            for row in export.result(load_consistent_core)
            if row["table_name"] == table
        }
        input_rows, key = export.tables[table], id_column(table)
        valid_rows = [row for row in input_rows if row[key] not in violations]
        invalid_rows = [
            row | violations[row[key]] for row in input_rows if row[key] in violations
        ]
        assert_matches_reference(output_tables[table], valid_rows, may_be_empty=True)
        assert_matches_reference(
            output_tables[quarantine_table], invalid_rows, may_be_empty=True
        )
        assert counts[table] == (len(input_rows), len(valid_rows), len(invalid_rows))


def test_rerun_quarantines_no_additional_rows(sample):
    first_result = sample.result(load_consistent_core)
    assert_same_rows(sample.run_again(load_consistent_core), first_result)
    assert (
        sample.written(load_consistent_core)["core_reconciliation"]
        .filter("quarantined_rows > 0")
        .isEmpty()
    )


@pytest.mark.scenario
def test_quarantined_rows_report_first_violation_and_minimum_cascade_depth(
    spark, tmp_path
):
    counterparties = [
        rows.counterparty(1),
        rows.counterparty(2, kpp="1"),
        rows.counterparty(3, inn=f"{2:010}"),
    ]
    counterparties += [
        rows.counterparty(
            4, inn=f"{1:010}", bank_accounts=[rows.account(4), rows.account(5)]
        )
    ]
    chain = [
        rows.document(n, parent_document_id=n - 1, contract_id=2 if n == 130 else 1)
        for n in range(100, 150)
    ]
    parents = {1: 1, 2: 3, 3: 2, 11: 10, 12: 11, 13: 12}
    cycles = [
        rows.document(child, parent_document_id=parent)
        for child, parent in parents.items()
    ]
    cycles += [
        rows.document(
            10,
            "АБВ-250602-1",
            parent_document_id=12,
            document_type_code="annex",
            contract_id=99,
        )
    ]
    tables = rows.minimal_tables(
        counterparties=counterparties,
        contract_links=[rows.link(1), rows.link(2, counterparty_id=2), rows.link(3)],
        contract_documents=chain + cycles,
        document_status_history=[
            rows.status_event(1, 2, "SENT", changed_by=None),
            rows.status_event(2, 149, "SENT"),
        ],
    )
    input_dir = write_export(tmp_path / "in", **tables)
    output_dir = str(tmp_path / "out")
    result_df = load_consistent_core(spark, input_dir, output_dir)
    assert_same_rows(result_df, run_statement(input_dir, "load_consistent_core"))
    assert {row[:2]: row[2:] for row in result_df.collect()} == {
        ("counterparties", 2): ("CONSTRAINT", 0),
        ("counterparties", 3): ("DUPLICATE", 0),
        ("counterparties", 4): ("CONSTRAINT", 0),
        ("contract_links", 2): ("DEPENDENT", 1),
        ("contract_links", 3): ("DUPLICATE", 0),
        ("contract_documents", 10): ("UNKNOWN_CODE", 0),
        **{("contract_documents", n): ("DEPENDENT", n - 10) for n in (11, 12, 13)},
        ("contract_documents", 100): ("ORPHAN", 0),
        **{
            ("contract_documents", n): ("DEPENDENT", n - 100 if n < 130 else n - 128)
            for n in range(101, 150)
        },
        ("document_status_history", 2): ("DEPENDENT", 22),
    }
    assert get_last_used_ids(Tables(spark, output_dir), "contract_documents") == {
        "contract_documents": 149
    }


@pytest.mark.scenario
def test_empty_export_has_no_violations(spark, tmp_path):
    assert load_consistent_core(spark, write_export(tmp_path)).isEmpty()
