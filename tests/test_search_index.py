"""Tests that trigram index searches return the same results as a full scan while reading few rows."""

import random
import re

import pytest

from deedbook.model.tables import EXPORTED_TABLES, SEARCH_INDEXES
from deedbook.operators import marts, trigrams
from deedbook.operators.search import search
from deedbook.plans.registry import searches
from deedbook.sources.increments import read_changes_since
from deedbook.sources.search_indexes import SearchIndex
from deedbook.sources.warehouse import (
    APPEND_FOLDING,
    Append,
    Merge,
    Tables,
    Warehouse,
    declared_schema,
)
from tests.support import rows
from tests.support.exports import (
    assert_same_rows,
    collect_column,
    collect_rows,
    run_statement,
    write_export,
    write_table,
)
from tests.support.scans import get_executed_plan, count_scanned_rows

pytestmark = pytest.mark.scenario


def test_indexed_searches_match_full_scan(spark, sample, tmp_path):
    searches.index_searches(spark, sample.folder, str(tmp_path))
    queries = [
        "УЧЕТ signed",
        "ё 7",
        "ИП 96",
        "-дс- .pdf",
        "retry",
        "влн not_generated",
        "100%",
    ]
    for name in ("registry", "generation_queue", "documents", "ready_counterparties"):
        job = getattr(searches, f"search_{name}")
        assert_same_rows(
            job(spark, str(tmp_path), queries), job(spark, sample.folder, queries)
        )


def test_index_matches_terms_of_any_length_and_position(spark):
    rng = random.Random(0)
    alphabet = "абЁе%_.Σσİ😀  \n"
    values = [
        None,
        "",
        *("".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(300)),
    ]
    records = [
        (n * 7 - 500, rng.choice(values), rng.choice(values)) for n in range(400)
    ] + [(2**62, None, None)]
    df = spark.createDataFrame(records, "id long, a string, b string")
    paged_df = trigrams.with_page(df)
    postings_df = trigrams.build_postings(paged_df, ["a", "b"])
    terms = [
        term
        for length in range(1, 6)
        for value in values[2:12]
        if (term := value[-length:].strip())
    ]
    for queries in (
        [""],
        ["😀"],
        ["ё.", "σ"],
        ["нет такого", "а б"],
        *(terms[start::4] for start in range(4)),
    ):
        candidates_df = trigrams.find_candidate_rows(paged_df, postings_df, queries)
        assert_same_rows(
            search(candidates_df, queries, ["a", "b"]), search(df, queries, ["a", "b"])
        )


def test_rare_term_scans_few_rows_and_stale_index_returns_current_results(
    spark, tmp_path
):
    input_tables = rows.minimal_tables(
        contract_documents=map(rows.document, range(10_000, 40_000))
    )
    input_dir = write_export(tmp_path / "in", **input_tables)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        searches.index_searches(spark, input_dir, output_dir)
    warehouse = Warehouse(spark, input_dir, output_dir)
    assert warehouse.version == 1
    candidates_df = searches.get_search_candidates(
        warehouse, "search_registry", ["-12345", "-38765"]
    )
    assert (
        count_scanned_rows(candidates_df, "search_registry_rows") < 5000
        and candidates_df.count() == 2
    )
    postings_table = "search_registry_postings"
    assert (
        count_scanned_rows(
            warehouse[postings_table].filter("startswith(trigram, '87')"),
            postings_table,
        )
        < 3000
    )

    renumbered_df = (
        warehouse["contract_documents"]
        .filter("document_id = 10000")
        .replace("АБВ-250602-10000", "Н-12345")
    )
    warehouse.commit(Merge("contract_documents", renumbered_df))
    assert sorted(
        collect_column(
            searches.search_registry(spark, output_dir, ["-12345"]), "document_id"
        )
    ) == [10_000, 12_345]
    unaffected_df = searches.get_search_candidates(
        Tables(spark, output_dir), "search_ready_counterparties", ["елка"]
    )
    assert count_scanned_rows(unaffected_df, "search_ready_counterparties_rows") == 1


def make_named_table(spark, name, *records):
    return name, spark.createDataFrame(list(records), declared_schema(name))


def test_index_tracks_all_source_tables_and_refresh_matches_full_rebuild(
    spark, tmp_path
):
    input_tables = rows.minimal_tables(
        legal_entities=[rows.entity(1), rows.entity(2, "ГДЕ")],
        counterparties=map(rows.counterparty, range(1, 41)),
        counterparty_signatories=[rows.signatory(n, n) for n in range(2, 41)],
        contract_links=[rows.link(n, 2 if n == 7 else 1, n) for n in range(1, 41)],
        contract_documents=[
            rows.document(n, contract_id=n % 40 + 1) for n in range(400)
        ],
        document_status_history=[
            rows.status_event(n, n, "SENT") for n in range(0, 400, 10)
        ],
    )
    input_dir = write_export(tmp_path / "in", **input_tables)
    output_dir = str(tmp_path / "out")
    searches.index_searches(spark, input_dir, output_dir)
    warehouse = Warehouse(spark, input_dir, output_dir)
    index_locations = {name: warehouse.location(name) for name in SEARCH_INDEXES}
    deleted_df = warehouse["contract_documents"].filter("document_id = 30")
    counterparties = rows.counterparty(3, short_name="Новая"), rows.counterparty(
        4, kpp=""
    )
    warehouse.commit(
        Merge(*make_named_table(spark, "legal_entities", rows.entity(2, "НОВАЯ"))),
        Merge(*make_named_table(spark, "counterparties", *counterparties)),
        Append(
            *make_named_table(spark, "counterparty_signatories", rows.signatory(1, 1))
        ),
        Merge(*make_named_table(spark, "contract_links", rows.link(5, 1, 9))),
        Merge(
            *make_named_table(
                spark,
                "contract_documents",
                rows.document(8, "Новая-8"),
                rows.document(9000),
            ),
            removed=deleted_df,
        ),
        Append(
            *make_named_table(
                spark, "document_status_history", rows.status_event(500, 20, "SIGNED")
            )
        ),
        Append(
            *make_named_table(
                spark,
                "document_generation_log",
                rows.generation_attempt(1, 11, "SUCCESS"),
            )
        ),
    )
    snapshot_dir = write_export(
        tmp_path / "now",
        **{name: collect_rows(warehouse[name]) for name in EXPORTED_TABLES},
    )
    queries = [
        "новая",
        "sent",
        "signed",
        "-11",
        "0000000001",
        "0000000004",
        "0000000009",
    ]
    jobs = (
        searches.search_registry,
        searches.search_generation_queue,
        searches.search_ready_counterparties,
    )
    full_scan_results = {
        job: collect_rows(job(spark, snapshot_dir, queries)) for job in jobs
    }
    for job in jobs:
        assert_same_rows(job(spark, output_dir, queries), full_scan_results[job])

    assert_same_rows(
        searches.index_searches(spark, input_dir, output_dir),
        run_statement(snapshot_dir, "index_searches"),
    )
    assert_same_rows(
        searches.search_registry(spark, output_dir, queries),
        full_scan_results[searches.search_registry],
    )
    searches.index_searches(spark, snapshot_dir, str(tmp_path / "anew"))
    refreshed_tables = Tables(spark, output_dir)
    rebuilt_tables = Tables(spark, str(tmp_path / "anew"))
    for name, location in index_locations.items():
        assert refreshed_tables.location(name) == location
        refreshed_df = (
            trigrams.merge_postings(refreshed_tables[name])
            if name.endswith("postings")
            else refreshed_tables[name]
        )
        assert_same_rows(refreshed_df, rebuilt_tables[name])


def test_new_status_refreshes_incrementally_and_large_or_untracked_changes_rebuild(
    spark, tmp_path
):
    input_tables = rows.minimal_tables(
        contract_documents=map(rows.document, range(5000))
    )
    warehouse = Warehouse(
        spark, write_export(tmp_path / "in", **input_tables), str(tmp_path / "out")
    )
    source_sql = (
        f"SELECT document_id, current_status_code FROM ({marts.DOCUMENT_STATES})"
    )
    history_table = "document_status_history"

    def load_index():
        return SearchIndex(
            warehouse, "search_documents", source_sql, lambda _: ["current_status_code"]
        )

    def find_signed_ids():
        return collect_column(
            search(
                load_index().rows_for(["signed"]), ["signed"], ["current_status_code"]
            ),
            "document_id",
        )

    def refresh_and_count_rows(table_suffix):
        warehouse.commit(*load_index().changes())
        return [
            spark.read.parquet(data_dir).count()
            for data_dir in warehouse.folders(f"search_documents_{table_suffix}")
        ]

    assert refresh_and_count_rows("rows") == [5000]
    warehouse.commit(
        Append(
            *make_named_table(
                spark, history_table, rows.status_event(1, 4000, "SIGNED")
            )
        )
    )
    assert load_index().rows_for(["signed"]).count() == 1
    assert (refresh_and_count_rows("rows"), refresh_and_count_rows("postings")) == (
        [5000, 1],
        [0, len("signed")],
    )

    # The merge's data directory does not record the event's previous document_id, which forces a rebuild.
    warehouse.commit(
        Merge(
            *make_named_table(spark, history_table, rows.status_event(1, 7, "SIGNED"))
        )
    )
    assert find_signed_ids() == [7] and refresh_and_count_rows("rows") == [5000]
    warehouse.commit(
        Append(
            *make_named_table(
                spark,
                history_table,
                *(rows.status_event(n, n, "SENT") for n in range(2000, 5000)),
            )
        )
    )
    assert refresh_and_count_rows("rows") == [5000] and find_signed_ids() == [7]


def test_changes_are_readable_after_append_compaction_but_not_after_full_rewrite(
    spark, tmp_path
):
    history_table = "document_status_history"
    output_dir = str(tmp_path / "out")
    input_dir = write_export(
        tmp_path / "in", document_status_history=[rows.status_event(100, 100, "SENT")]
    )
    warehouse = Warehouse(spark, input_dir, output_dir)
    initial_layouts = {name: warehouse.layout(name) for name in warehouse}
    for n in range(APPEND_FOLDING):
        previous_layout = warehouse.layout(history_table)
        warehouse.commit(
            Append(
                *make_named_table(spark, history_table, rows.status_event(n, n, "SENT"))
            )
        )
    for baseline_layout in (initial_layouts[history_table], previous_layout):
        changes_df = read_changes_since(
            warehouse, history_table, "document_id", baseline_layout
        )
        assert sorted(collect_column(changes_df, "document_id")) == list(
            range(APPEND_FOLDING)
        )
    warehouse.compact(history_table)
    write_table(
        tmp_path / "in" / "contract_links.parquet", "contract_links", [rows.link()]
    )
    warehouse = Warehouse(spark, input_dir, output_dir)
    assert (
        read_changes_since(
            warehouse, history_table, "document_id", initial_layouts[history_table]
        )
        is None
    )
    assert (
        read_changes_since(
            warehouse,
            "contract_links",
            "contract_id",
            initial_layouts["contract_links"],
        )
        is None
    )
    assert read_changes_since(
        warehouse,
        "counterparties",
        "counterparty_id",
        initial_layouts["counterparties"],
    ).isEmpty()


def test_postings_are_built_in_segments_and_counted_without_being_shuffled(
    spark, tmp_path
):
    num_rows = 64 * 1000
    paged_df = trigrams.with_page(
        spark.range(num_rows).selectExpr("id", "'аааа' AS text")
    )
    postings_df = trigrams.build_postings(paged_df, ["text"])
    assert (
        "partitioning(trigram" not in get_executed_plan(postings_df)
        and postings_df.rdd.getNumPartitions() > 1
    )
    assert sorted(map(tuple, postings_df.collect())) == [
        (trigram, page, -1)
        for trigram in ("а  ", "аа ", "ааа")
        for page in range(num_rows // 64)
    ]
    input_dir = write_export(
        tmp_path / "in", **rows.minimal_tables(contract_documents=[rows.document(1)])
    )
    index_sizes_df = searches.index_searches(spark, input_dir, str(tmp_path / "out"))
    assert not re.search(
        r"partitioning\(trigram#\d+, page", get_executed_plan(index_sizes_df)
    )


def test_refresh_computes_bitmap_deltas_without_shuffling_postings(spark, tmp_path):
    input_tables = rows.minimal_tables(
        contract_documents=[rows.document(n, "аб") for n in range(10)]
    )
    warehouse = Warehouse(
        spark, write_export(tmp_path / "in", **input_tables), str(tmp_path / "out")
    )
    source_sql = "SELECT document_id, document_number FROM $contract_documents"

    def get_index_changes():
        return SearchIndex(
            warehouse, "search_documents", source_sql, lambda _: ["document_number"]
        ).changes()

    warehouse.commit(*get_index_changes())
    warehouse.commit(
        Merge(*make_named_table(spark, "contract_documents", rows.document(3, "вб")))
    )
    (bitmap_deltas_df,) = (
        change.rows for change in get_index_changes() if isinstance(change, Append)
    )
    assert "partitioning(trigram" not in get_executed_plan(bitmap_deltas_df)
    assert sorted(map(tuple, bitmap_deltas_df.collect())) == [
        ("аб ", 0, 1 << 3),
        ("вб ", 0, 1 << 3),
    ]
