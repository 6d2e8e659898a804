"""Test the data marts exposed to SQL users: fast deployed snapshots, or live views that reflect every commit."""

import re

import pytest

from deedbook.operators import marts
from deedbook.plans.admin.seeds import edit_dictionary
from deedbook.plans.documents.lifecycle import (
    create_documents,
    replay_document_requests,
)
from deedbook.plans.registry.exports import export_registry_report
from deedbook.plans.registry.marts import named_registry
from deedbook.sources.warehouse import Tables
from tests.support import rows
from tests.support.exports import by, collect_column, write_export

pytestmark = pytest.mark.scenario

DOCUMENTS = [
    rows.document(1),
    rows.document(2),
    rows.document(3, document_type_code="ANNEX"),
]


def test_dictionary_upsert_preserves_ids_and_propagates_names_to_reports(
    spark, tmp_path
):
    input_dir = write_export(
        tmp_path / "in", **rows.minimal_tables(contract_documents=DOCUMENTS)
    )
    output_dir = str(tmp_path / "out")
    codes = ["ANNEX", "CONTRACT", "ACT", "ANNEX"]
    for expected_change in ("INSERTED", "UPDATED"):
        upserted_df = edit_dictionary(
            spark,
            input_dir,
            "document_types",
            codes,
            ["?", "Основной", "Акт", "Приложение"],
            output_dir,
        )
        assert by(
            upserted_df.filter("change <> 'KEPT'"), "code", "id", "name", "change"
        ) == {
            "CONTRACT": (1, "Основной", "UPDATED"),
            "ACT": (6, "Акт", expected_change),
            "ANNEX": (7, "Приложение", expected_change),
        }
    tables = Tables(spark, output_dir)
    assert [name for name in tables if tables.changed_in(name)] == [
        "document_types"
    ] and upserted_df.count() == 7
    type_names = by(
        named_registry(spark, output_dir), "document_id", "document_type_name"
    )
    assert type_names == {1: "Основной", 2: "Основной", 3: "Приложение"}
    export_registry_report(spark, output_dir, str(tmp_path / "report"))
    assert "Приложение № АБВ-250602-3" in collect_column(
        spark.read.parquet(str(tmp_path / "report")), "Документ"
    )
    with pytest.raises(ValueError, match="no code list colours"):
        edit_dictionary(spark, input_dir, "colours", ["RED"], ["Красный"], output_dir)
