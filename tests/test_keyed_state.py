"""Tests that micro-batch reads scale with the batch size, not with the size of the stored tables."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from deedbook.model.tables import ForeignKey
from deedbook.operators.number_book import with_series
from deedbook.plans.intake.imports import import_batches
from deedbook.session import TASK_ROWS_SETTING
from deedbook.sources.keyed_tables import MAX_PUSHED_KEYS, KeyedTable
from deedbook.sources.last_ids import (
    build_footer_max_queries,
    greatest_ids,
    get_last_used_ids,
    marked_last_ids,
)
from deedbook.sources.warehouse import Append, Tables, Warehouse, declared_schema
from deedbook.streaming.intake import stream_validate_batches
from deedbook.streaming.numbers import WarehouseNumberRegistry, stream_number_contracts
from deedbook.streaming.requests import stream_status_requests
from tests.support import rows
from tests.support.exports import by, collect_column, write_export, write_table
from tests.support.scans import (
    get_executed_plan,
    count_scanned_rows,
    collect_scan_metrics,
)

pytestmark = pytest.mark.scenario


def session_with_bucket_size(spark, bucket_size):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, str(bucket_size))
    return session


def keys(spark, column, *values):
    return spark.createDataFrame([(value,) for value in values], f"{column} string")


def test_document_state_lookup_prunes_partitions(spark, tmp_path):
    session = session_with_bucket_size(spark, 100)
    output_dir = str(tmp_path / "out")
    requests = rows.sequence_requests(
        *(rows.change(f"АБВ-250602-{n}", "ARCHIVED") for n in range(1, 2000, 7))
    )
    input_tables = rows.minimal_tables(
        contract_documents=map(rows.document, range(1, 2001)),
        document_requests=requests,
    )
    stream_status_requests(
        session, write_export(tmp_path / "in", **input_tables), output_dir
    )
    state_table = KeyedTable(
        Warehouse(session, output_dir, output_dir), "document_standings"
    )
    matched_df = state_table.lookup(
        keys(session, "document_number", "АБВ-250602-8", "АБВ-250602-9", None)
    )
    assert by(matched_df, "document_id", "current_status_code") == {
        8: "ARCHIVED",
        9: "NO_STATUS",
    }
    scans = collect_scan_metrics(matched_df, "document_standings")
    assert len(scans) == 3 and all(
        "bucket" in scan.partition_filters and scan.files <= 2 for scan in scans
    )
    assert sum(scan.rows for scan in scans) < 300


def test_bloom_filters_skip_row_groups_without_matching_tax_numbers(spark, tmp_path):
    warehouse = Warehouse(spark, write_export(tmp_path / "in"), str(tmp_path / "out"))
    tax_index = KeyedTable(warehouse, "known_tax_numbers")

    def make_tax_numbers(start, step):
        return spark.range(start, 200_000, step).selectExpr("lpad(id, 10, '0') AS inn")

    warehouse.commit(*tax_index.fill(lambda: make_tax_numbers(0, 2)))
    # The new keys span the stored min/max range of the only partition, so only a Bloom filter can skip data.
    new_keys_df = make_tax_numbers(1, 1000)
    assert count_scanned_rows(tax_index.lookup(new_keys_df), "known_tax_numbers") == 0
    matched_df = tax_index.lookup(new_keys_df.union(keys(spark, "inn", "0000077776")))
    assert (
        collect_column(matched_df, "inn") == ["0000077776"]
        and count_scanned_rows(matched_df, "known_tax_numbers") <= 10_000
    )
    assert tax_index.lookup(make_tax_numbers(0, 25)).count() == 4000 > MAX_PUSHED_KEYS
    assert tax_index.lookup(new_keys_df.limit(0)).isEmpty()


def test_lookup_upsert_and_delete_handle_special_characters_in_keys(spark, tmp_path):
    session = session_with_bucket_size(spark, 2)
    special_keys = ["", "it's", "back\\slash", "${env:HOME}", "{x}", "ё\n😀", "a%b"]
    warehouse = Warehouse(session, write_export(tmp_path / "in"), str(tmp_path / "out"))
    counters = KeyedTable(warehouse, "contract_counters")
    days_df = keys(session, "entity_day", *special_keys)
    warehouse.commit(
        *counters.fill(lambda: days_df.selectExpr("*", "1 AS contract_count"))
    )
    upserts_df = keys(session, "entity_day", "it's", "new").selectExpr(
        "*", "2 AS contract_count"
    )
    warehouse.commit(
        counters.merge(upserts_df, removed=keys(session, "entity_day", "a%b"))
    )
    matched_df = counters.lookup(
        keys(session, "entity_day", *special_keys, "new", "unknown")
    )
    assert dict(matched_df.collect()) == dict.fromkeys(special_keys[:-1], 1) | {
        "it's": 2,
        "new": 2,
    }


def test_tax_number_index_is_rebuilt_only_when_counterparties_change(spark, tmp_path):
    input_dir = write_export(
        tmp_path / "in", **rows.minimal_tables(requisites_raw=None)
    )
    output_dir = str(tmp_path / "out")
    index_locations = []
    for batch_id in (1, 2, 3):
        if batch_id == 3:
            write_table(
                f"{input_dir}/counterparties.parquet",
                "counterparties",
                map(rows.counterparty, [1, 5]),
            )
        form = rows.raw_requisites(batch_id, batch_id, rows.company_form(5))
        write_table(
            f"{input_dir}/requisites_raw.parquet/{batch_id}.parquet",
            "requisites_raw",
            [form],
        )
        warning_counts = by(
            stream_validate_batches(spark, input_dir, output_dir),
            "load_batch_id",
            "warning_rows",
        )
        index_locations.append(Tables(spark, output_dir).location("known_tax_numbers"))
    assert warning_counts == {1: 0, 2: 0, 3: 1}
    assert index_locations[0] == index_locations[1] != index_locations[2]


def test_number_registry_fills_gaps_merges_ranges_and_reads_only_requested_series(
    spark, tmp_path
):
    session = session_with_bucket_size(spark, 100)
    parent_number = "АБВ-250602-1"
    output_dir = str(tmp_path / "out")
    addendum = {"document_type_code": "ADDITIONAL_AGREEMENT", "parent_document_id": 1}
    documents = [rows.document(1), rows.document(4), rows.document(5)]
    documents += [
        rows.document(10 + n, f"{parent_number}-ДС-{n}", **addendum)
        for n in [*range(1, 501), *range(505, 508)]
    ]
    documents += [
        rows.document(1000 + n, f"ДР{n}-1", document_date=date.fromordinal(730_000 + n))
        for n in range(1500)
    ]
    input_dir = write_export(
        tmp_path / "in", **rows.minimal_tables(contract_documents=documents)
    )
    parties = {"legal_entity_id": 1, "counterparty_id": 1}
    requests = rows.create(**parties), rows.create(
        "ADDITIONAL_AGREEMENT", parent_number, **parties
    )
    for start in (1, 3):
        requests_df = session.createDataFrame(
            rows.sequence_requests(*requests, start=start)
        )
        warehouse = Warehouse(session, input_dir, output_dir)
        registry = WarehouseNumberRegistry(warehouse)
        warehouse.commit(*registry.opening_changes())
        warehouse.commit(*registry.draw(requests_df))
    assert warehouse.version == 3
    numbers = collect_column(
        warehouse["numbered_documents"].orderBy("request_seq"), "document_number"
    )
    assert numbers == [
        "АБВ-250602-6",
        f"{parent_number}-ДС-504",
        "АБВ-250602-7",
        f"{parent_number}-ДС-508",
    ]

    state = registry.pages_for(with_series(requests_df))
    assert [row[1:] for row in sorted(state.serials.collect())] == [
        (1, 1),
        (4, 7),
        (1, 500),
        (504, 508),
    ]
    assert (
        collect_column(state.days, "contract_count"),
        collect_column(state.parents, "addendum_count"),
    ) == ([5], [505])
    for state_df, table in zip(
        state, ["serial_ranges", "contract_counters", "addendum_counters"]
    ):
        # At most two keys are looked up, in buckets of about a hundred rows.
        assert (
            0
            < count_scanned_rows(state_df.select("*"), table)
            < 300
            <= warehouse[table].count() / 5
        )


def test_number_registry_merges_newer_export_with_allocated_numbers(spark, tmp_path):
    input_dir = write_export(
        tmp_path / "in", **rows.minimal_tables(document_requests=None)
    )
    for start, exported_ids in {1: [], 3: [1, 5]}.items():
        requests = rows.sequence_requests(rows.create(), rows.create(), start=start)
        write_table(
            f"{input_dir}/contract_documents.parquet",
            "contract_documents",
            map(rows.document, exported_ids),
        )
        write_table(
            f"{input_dir}/document_requests.parquet/{start}.parquet",
            "document_requests",
            requests,
        )
        numbered_df = stream_number_contracts(
            spark, input_dir, str(tmp_path / "out")
        ).orderBy("request_seq")
    assert collect_column(numbered_df, "document_number") == [
        f"АБВ-250602-{serial}" for serial in (1, 2, 4, 6)
    ]


def test_max_ids_are_read_from_parquet_footers(spark, tmp_path):
    history = [
        rows.status_event(7, 1, "SENT"),
        rows.status_event(3, 40, "SENT", changed_by=None),
    ]
    documents = [rows.document(1, parent_document_id=50), rows.document(2)]
    input_tables = rows.minimal_tables(
        document_status_history=history, contract_documents=documents
    )
    input_dir = write_export(tmp_path / "in", **input_tables)
    warehouse = Warehouse(spark, input_dir, str(tmp_path / "out"))
    history_table = "document_status_history"
    warehouse.commit(
        Append(
            history_table, spark.sql("SELECT 9 AS status_history_id, 1 AS document_id")
        )
    )
    warehouse.commit(Append(history_table, warehouse[history_table].limit(0)))
    queries = build_footer_max_queries(
        warehouse, ForeignKey(history_table, "status_history_id", history_table)
    )
    assert [query.first().id for query in queries] == [7, 9]
    assert all(
        "PushedAggregation: [MAX(status_history_id)]" in get_executed_plan(query)
        for query in queries
    )
    assert "parquet" in spark.conf.get("spark.sql.sources.useV1SourceList")

    table_names = [
        history_table,
        "contract_documents",
        "bank_accounts",
        "document_generation_log",
        "audit_log",
    ]
    assert list(greatest_ids(warehouse, *table_names).values()) == [9, 2, 1, 0, 0]
    assert list(get_last_used_ids(warehouse, *table_names).values()) == [9, 50, 1, 0, 0]


def test_imports_reuse_account_id_high_water_mark_until_another_job_changes_counterparties(
    spark, tmp_path
):
    raw_rows = [
        rows.raw_requisites(n, n, rows.company_form(10 + n) | rows.bank_slot(2))
        for n in (1, 2, 3)
    ]
    input_tables = rows.minimal_tables(
        load_batches=map(rows.batch, [1, 2, 3]), requisites_raw=raw_rows
    )
    input_dir = write_export(tmp_path / "in", **input_tables)
    output_dir = str(tmp_path / "out")

    class MetadataOnlyTables(Tables):
        __getitem__ = None

    for batch_id, last_id in [(1, 3), (2, 5)]:
        import_batches(spark, input_dir, output_dir, batch_ids=[batch_id])
        assert marked_last_ids(
            MetadataOnlyTables(spark, output_dir), "bank_accounts"
        ) == {"bank_accounts": last_id}
    counterparty = rows.counterparty(50, bank_accounts=[rows.account(70)])
    counterparty_df = spark.createDataFrame(
        [counterparty], declared_schema("counterparties")
    )
    Warehouse(spark, input_dir, output_dir).commit(
        Append("counterparties", counterparty_df)
    )
    import_batches(spark, input_dir, output_dir)
    assert sorted(
        collect_column(Tables(spark, output_dir)["bank_accounts"], "bank_account_id")
    ) == [1, 2, 3, 4, 5, 70, 71, 72]


def test_last_used_ids_fall_back_to_scan_without_parquet_statistics(spark, tmp_path):
    path = f"{write_export(tmp_path, app_users=[rows.user(5), rows.user(8)])}/app_users.parquet"
    pq.write_table(pq.read_table(path), path, write_statistics=False)
    assert get_last_used_ids(Tables(spark, str(tmp_path)), "app_users") == {
        "app_users": 8
    }


def test_table_with_oversized_buckets_is_repartitioned_without_data_loss(
    spark, tmp_path
):
    session = session_with_bucket_size(spark, 100)
    warehouse = Warehouse(session, write_export(tmp_path / "in"), str(tmp_path / "out"))
    tax_index = KeyedTable(warehouse, "known_tax_numbers")

    def make_tax_numbers(start=0, end=50):
        return session.range(start, end).selectExpr("string(id) AS inn")

    warehouse.commit(*tax_index.fill(make_tax_numbers))
    warehouse.commit(
        tax_index.merge(make_tax_numbers(50, 300), removed=make_tax_numbers(0, 10))
    )
    assert tax_index.fill(make_tax_numbers) == []
    warehouse.commit(tax_index.merge(make_tax_numbers(300, 1000)))
    warehouse.commit(*tax_index.fill(make_tax_numbers))
    stored_df = warehouse["known_tax_numbers"]
    assert sorted(map(int, collect_column(stored_df, "inn"))) == list(range(10, 1000))
    assert (
        len(set(collect_column(stored_df, "bucket"))) == 10
        and tax_index.fill(make_tax_numbers) == []
    )
    matched_df = tax_index.lookup(keys(session, "inn", "5", "777"))
    assert (
        collect_column(matched_df, "inn") == ["777"]
        and count_scanned_rows(matched_df, "known_tax_numbers") < 300
    )
