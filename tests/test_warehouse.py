"""Commits, shared folders, seeds and the tables that are kept up to date."""

import csv
import re
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from deedbook.cli import discover_jobs, main
from deedbook.model.codes import DICTIONARIES
from deedbook.model.rules import ALL_RULES
from deedbook.operators.lineage import materialize
from deedbook.operators.presentation import COUNTERPARTY_HEADERS
from deedbook.plans.admin import seeds
from deedbook.plans.analytics.history import monthly_status_snapshots
from deedbook.plans.counterparties.changes import upsert_counterparties
from deedbook.plans.documents.lifecycle import create_documents
from deedbook.plans.documents.requests import apply_requests
from deedbook.plans.intake.validation import (
    classify_staged_rows,
    export_findings_report,
    validate_batches,
)
from deedbook.plans.registry import exports, incremental
from deedbook.plans.registry.incremental import REGISTRY_TABLE, refresh_registry
from deedbook.session import submit_in_background
from deedbook.sources import folders, warehouse
from deedbook.sources.last_ids import last_id_watermark, marked_last_ids
from deedbook.sources.reports import read_report
from deedbook.sources.warehouse import Append, Merge, StaleTableError, Tables, Warehouse
from tests.support import rows
from tests.support.exports import (
    assert_matches_reference,
    assert_same_rows,
    collect_column,
    collect_rows,
    run_statement,
    write_export,
    write_table,
)
from tests.support.scans import intermediate_tables


@pytest.fixture
def office(spark, tmp_path):
    return Warehouse(
        spark,
        write_export(tmp_path / "in", **rows.minimal_tables()),
        str(tmp_path / "out"),
    )


def users(spark, **names):
    return spark.createDataFrame(
        pa.table({"username": list(names), "user_id": list(names.values())})
    )


def get_usernames(tables):
    return sorted(collect_column(tables["app_users"], "username"))


def create_candidates_df(spark, *offered):
    return spark.createDataFrame(
        pa.Table.from_pylist([row | {"position": n} for n, row in enumerate(offered)])
    )


def test_later_changes_win_also_after_folding_and_compaction(
    spark, office, tmp_path, monkeypatch
):
    monkeypatch.setattr(warehouse, "MERGE_FOLDING", 3)
    office.commit(Append("app_users", users(spark, boris=2, vera=3)))
    office.commit(
        Merge(
            "app_users",
            users(spark, ann=1, gleb=4),
            removed=users(spark, anna=1, boris=2),
        )
    )
    office.commit(Merge("app_users", users(spark, bob=2), removed=users(spark, vera=3)))
    assert get_usernames(office) == ["ann", "bob", "gleb"]
    office.commit(Merge("app_users", users(spark, anya=1)))
    assert get_usernames(Tables(spark, office.folder)) == ["anya", "bob", "gleb"]
    office.compact("app_users")
    assert get_usernames(office) == ["anya", "bob", "gleb"]
    assert get_usernames(Tables(spark, str(tmp_path / "in"))) == ["anna"]


def test_appended_folders_stay_few(spark, office, monkeypatch):
    monkeypatch.setattr(warehouse, "APPEND_FOLDING", 3)
    for user_id in range(2, 21):
        office.commit(Append("app_users", users(spark, someone=user_id)))
    assert sorted(collect_column(office["app_users"], "user_id")) == list(range(1, 21))
    # The export's folder, and one for each unit in the digits of 19 in base 3.
    assert (
        len({file.rpartition("/")[0] for file in office["app_users"].inputFiles()}) == 4
    )


def test_changed_rows_are_seldom_rewritten(spark, office, monkeypatch):
    monkeypatch.setattr(warehouse, "MERGE_FOLDING", 2)
    for user_id in range(2, 13):
        office.commit(
            Merge(
                "app_users",
                users(spark, someone=user_id),
                removed=users(spark, gone=user_id // 2),
            )
        )
    assert sorted(collect_column(office["app_users"], "user_id")) == list(range(7, 13))
    # The export's folder, and one each for the first eight changes, the next two and the last.
    assert [
        spark.read.parquet(folder).count() for folder in office.folders("app_users")
    ] == [1, 9, 3, 2]


def test_a_marked_id_counts_until_another_job_changes_its_tables(spark, office):
    office.commit(
        Append("app_users", users(spark, boris=2)),
        last_id_watermark(office, "app_users", 50),
    )
    office.commit(Append("contract_links", office["contract_links"].limit(0)))
    assert marked_last_ids(office, "app_users", "contract_links") == {
        "app_users": 50,
        "contract_links": 1,
    }
    office.commit(Append("app_users", users(spark, vera=70)))
    assert marked_last_ids(office, "app_users") == {"app_users": 70}


@pytest.mark.scenario
@pytest.mark.parametrize("newer", ["another folder", "in"])
def test_a_newer_export_is_taken_up_or_refused_aloud(spark, tmp_path, newer):
    def export(name, *batches):
        raw = [
            rows.raw_requisites(batch, batch, rows.company_form(batch))
            for batch in batches
        ]
        return write_export(
            tmp_path / name, load_batches=map(rows.batch, batches), requisites_raw=raw
        )

    folder = export("in", 1)
    reports = str(tmp_path / "reports")
    state = str(tmp_path / "state")
    classify_staged_rows(spark, folder, reports)
    validate_batches(spark, folder, state)
    folder = export(newer, 1, 2)
    assert sorted(
        collect_column(classify_staged_rows(spark, folder, reports), "raw_id")
    ) == [1, 2]
    with pytest.raises(StaleTableError, match="load_batches"):
        validate_batches(spark, folder, state)


def test_an_exported_table_may_be_partitioned(spark, office, tmp_path):
    office["app_users"].write.partitionBy("role_code").parquet(
        str(tmp_path / "split" / "app_users.parquet")
    )
    split = Warehouse(spark, str(tmp_path / "split"))
    split.commit(Append("app_users", users(spark, boris=2)))
    assert dict(split["app_users"].select("username", "role_code").collect()) == {
        "anna": "MANAGER",
        "boris": None,
    }


def test_a_failed_commit_shows_none_of_its_tables(spark, office):
    failing = office["contract_links"].withColumn(
        "contract_id", expr("1 DIV (contract_id - contract_id)")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        office.commit(
            Append("app_users", users(spark, boris=2)),
            Append("contract_links", failing),
        )
    assert get_usernames(office) == ["anna"]
    office.commit(Append("app_users", users(spark, vera=2)))
    assert get_usernames(Tables(spark, office.folder)) == ["anna", "vera"]


def test_a_second_writer_is_refused(spark, office, tmp_path):
    rival = Warehouse(spark, str(tmp_path / "in"), office.folder)
    office.commit(Append("app_users", users(spark, boris=2)))
    with pytest.raises(FileExistsError):
        rival.commit(Append("app_users", users(spark, vera=2)))
    assert get_usernames(Tables(spark, office.folder)) == ["anna", "boris"]


def test_a_missing_table_is_an_error_not_an_empty_result(spark, tmp_path):
    with pytest.raises(KeyError, match="app_users"):
        Tables(spark, str(tmp_path))["app_users"]


def test_intermediate_results_lie_in_the_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_a_scratch_scope_removes_its_own_results_and_no_others(spark):
    kept = materialize(spark.range(3))
    with folders.scratch_scope(spark):
        inside = (
            submit_in_background(spark, lambda: materialize(spark.range(3)))
            .result()
            .inputFiles()
        )
    assert inside and not any(Path(urlparse(file).path).exists() for file in inside)
    assert kept.count() == 3


def test_a_cluster_must_name_its_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_seeding_users_and_companies_twice_adds_nothing(spark, office):
    person = {
        "full_name": "Кто-то",
        "role_code": "ADMIN",
        "email": "a@mail.example",
        "is_active": False,
    }
    offered_users = create_candidates_df(
        spark, person | {"username": "boris"}, person | {"username": "anna"}
    )
    company = {"full_name": "АО Новое", "full_name_nom": "Директоров"}
    offered_companies = create_candidates_df(
        spark, company | {"short_name": "АБВ"}, company | {"short_name": "НОВ"}
    )
    for _ in range(2):
        seeds.upsert_users(office, offered_users, rows.NOON)
        seeds.insert_missing_legal_entities(office, offered_companies)
    assert sorted(
        map(
            tuple,
            office["app_users"].select("user_id", "username", "role_code").collect(),
        )
    ) == [
        (1, "anna", "ADMIN"),
        (2, "boris", "ADMIN"),
    ]
    companies = office["legal_entities"].select(
        "legal_entity_id", "full_name", "signatories.full_name_nom"
    )
    assert sorted(map(tuple, companies.collect())) == [
        (1, "АО АБВ", ["Подписант 1"]),
        (2, "АО Новое", ["Директоров"]),
    ]


def test_seeding_templates_keeps_one_active_per_type_and_the_stored_file(spark, office):
    own = {"legal_entity_short_name": "АБВ", "template_version": "2"}
    offered = create_candidates_df(
        spark,
        rows.template(1, content=None, **own),
        rows.template(2, **own),
        rows.template(3, "NEW_EDITION", **own),
        rows.template(4, "NEW_EDITION", **own),
        rows.template(5, "ANNEX", **own),
    ).drop("template_id")
    for third in ("INSERTED", "UPDATED"):
        outcomes = collect_column(
            seeds.upsert_templates(office, offered).orderBy("template_path"), "outcome"
        )
        assert outcomes == [
            "UPDATED",
            "ACTIVE_CONFLICT",
            third,
            "ACTIVE_CONFLICT",
            "UNKNOWN_TYPE",
        ]
    expected = [
        rows.template(1, **own),
        rows.template(3, "NEW_EDITION", **own) | {"template_id": 2},
    ]
    assert_matches_reference(
        office["document_templates"],
        expected,
        ignoring=["legal_entity_id", "list_position"],
    )


def test_seeding_code_lists_twice_keeps_their_ids(sample):
    job = seeds.seed_dictionaries
    before = sample.written(job)
    assert "INSERTED" not in collect_column(sample.run_again(job), "change")
    for name in DICTIONARIES:
        assert_same_rows(sample.written(job)[name], before[name])
    assert tuple(before["document_statuses"].filter("id = 4").first()) == (
        4,
        "SIGNED",
        "Подписан",
        True,
    )


def test_merging_forms_is_audited_and_changes_nothing_the_second_time(sample):
    changed = [
        row for row in sample.result(upsert_counterparties) if row["change"] != "KEPT"
    ]
    again = sample.run_again(upsert_counterparties)
    assert_same_rows(
        again,
        [row | {"change": "KEPT"} for row in sample.result(upsert_counterparties)],
    )
    audit = sample.written(upsert_counterparties)["audit_log"].selectExpr(
        "record_id AS counterparty_id",
        "IF(old_data IS NULL, 'INSERTED', 'UPDATED') AS change",
        "get_json_object(new_data, '$.full_name') AS full_name",
    )
    assert_matches_reference(audit, changed)


def test_one_month_of_snapshots_is_replaced_alone(spark, tmp_path):
    def snapshots(name, status, **options):
        history = [
            rows.status_event(month, 1, status, datetime(2025, month, 9))
            for month in (1, 3)
        ]
        tables = rows.minimal_tables(
            contract_documents=[rows.document(1)], document_status_history=history
        )
        folder = write_export(tmp_path / name, **tables)
        result = monthly_status_snapshots(
            spark, folder, str(tmp_path / "out"), **options
        )
        return sorted(
            (row["month"].month, row["status_code"]) for row in collect_rows(result)
        )

    assert snapshots("first", "SENT") == [(1, "SENT"), (3, "SENT")]
    assert snapshots("corrected", "SIGNED", months=[date(2025, 3, 1)]) == [
        (1, "SENT"),
        (3, "SIGNED"),
    ]


@pytest.mark.scenario
def test_a_refreshed_registry_equals_a_rebuild_without_the_older_log_rows(
    spark, awkward, tmp_path
):
    logs = ("document_status_history", "document_generation_log")
    output = str(tmp_path / "out")
    older = write_export(
        tmp_path / "older",
        **awkward.tables | {log: awkward.tables[log][:100] for log in logs},
    )
    newer = write_export(
        tmp_path / "newer",
        **awkward.tables | {log: awkward.tables[log][100:] for log in logs},
    )
    assert refresh_registry(spark, older, output).isEmpty()
    assert not refresh_registry(spark, newer, output).isEmpty()
    assert refresh_registry(spark, newer, output).isEmpty()
    registry = Tables(spark, output)[REGISTRY_TABLE].drop(
        "status_history_id", "generation_id"
    )
    assert_same_rows(registry, run_statement(awkward.folder, "mart_contract_status"))


@pytest.mark.scenario
def test_a_refreshed_registry_follows_documents_that_get_no_log_row(spark, tmp_path):
    history = [rows.status_event(1, 4, "SENT"), rows.status_event(2, 1, "SIGNED")]
    output = str(tmp_path / "out")
    before = map(rows.document, [1, 2, 3])
    after = [rows.document(1, is_archived=True), *map(rows.document, [3, 4, 5])]
    for name, documents in {"before": before, "after": after}.items():
        office = rows.minimal_tables(
            contract_documents=documents, document_status_history=history
        )
        assert refresh_registry(
            spark, write_export(tmp_path / name, **office), output
        ).isEmpty()
    registry = Tables(spark, output)[REGISTRY_TABLE].drop(
        "status_history_id", "generation_id"
    )
    assert_same_rows(
        registry, run_statement(tmp_path / "after", "mart_contract_status")
    )


@pytest.mark.scenario
def test_a_refresh_fetches_and_writes_only_the_rows_that_differ(spark, tmp_path):
    documents = [*map(rows.document, range(1, 500)), rows.document(500, contract_id=2)]
    output = str(tmp_path / "out")
    office = rows.minimal_tables(
        contract_documents=documents, contract_links=[rows.link(), rows.link(2, 1, 2)]
    )
    office["counterparties"] += [rows.counterparty(2)]
    refresh_registry(spark, write_export(tmp_path / "before", **office), output)
    office["counterparties"][1]["short_name"], office["document_status_history"] = (
        "Сосна",
        [rows.status_event(1, 7, "SENT")],
    )
    with intermediate_tables(spark) as written:
        assert (
            refresh_registry(
                spark, write_export(tmp_path / "after", **office), output
            ).count()
            == 1
        )
    assert [table.rows for table in written] == [2, 2]
    registry = Tables(spark, output)[REGISTRY_TABLE].drop(
        "status_history_id", "generation_id"
    )
    assert_same_rows(
        registry, run_statement(tmp_path / "after", "mart_contract_status")
    )


def test_a_refresh_shuffles_no_details_of_the_parties_per_document(
    spark, tmp_path, monkeypatch, capsys
):
    session = spark.newSession()
    output = str(tmp_path / "out")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explained(merged):
        if merged.sparkSession is session:
            merged.explain("formatted")
        return materialize(merged)

    monkeypatch.setattr(incremental, "materialize", explained)
    for name, history in {
        "before": [],
        "after": [rows.status_event(1, 1, "SENT")],
    }.items():
        office = rows.minimal_tables(
            contract_documents=[rows.document(1)], document_status_history=history
        )
        assert refresh_registry(
            session, write_export(tmp_path / name, **office), output
        ).count() == len(history)
    shuffles = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    of_parties = [
        columns for columns in shuffles if "counterparty_full_name" in columns
    ]
    assert of_parties and not any("document_id" in columns for columns in of_parties)


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_an_exported_report_reads_back_unchanged_and_in_order(
    spark, tmp_path, file_format
):
    names = [None, "", ' "А", Б\\ ', "две\nстроки"]
    firms = [
        rows.counterparty(number, short_name=name)
        for number, name in enumerate(names, 1)
    ]
    folder = write_export(tmp_path / "in", **rows.minimal_tables(counterparties=firms))
    output = str(tmp_path / "out")
    report = exports.export_completeness_report(
        spark, folder, output, file_format
    ).orderBy("sort_position")
    expected = report.drop("sort_position").withColumnsRenamed(COUNTERPARTY_HEADERS)
    assert (
        read_report(spark, output, expected.schema, file_format).collect()
        == expected.collect()
    )


def test_classified_rows_are_stored_in_two_tables(sample):
    classified = run_statement(sample.folder, "classify_staged_rows")
    written = sample.written(classify_staged_rows)
    assert_same_rows(
        written["invalid_rows"], [row for row in classified if row["error_count"]]
    )
    assert_same_rows(
        written["importable_rows"],
        [row for row in classified if not row["error_count"]],
    )


def test_all_findings_of_open_batches_are_exported(sample):
    found = sample.result(export_findings_report)
    assert_matches_reference(
        found,
        run_statement(sample.folder, "findings_report"),
        ignoring=["error_message", "created_at"],
    )
    assert sample.spark.read.parquet(
        str(sample.output(export_findings_report))
    ).count() == len(found)


@pytest.mark.scenario
def test_each_report_file_has_its_captions_and_order(spark, tmp_path):
    office = rows.minimal_tables(
        load_batches=[rows.batch(7)],
        requisites_raw=[
            rows.raw_requisites(
                1, 7, rows.company_form(2, email_address=None, kpp=None)
            )
        ],
        contract_documents=[
            rows.document(1, "А"),
            rows.document(2, "Б", document_type_code="ANNEX"),
        ],
        document_status_history=[rows.status_event(1, 1, "NEEDS_CORRECTION")],
        document_generation_log=[
            rows.generation_attempt(1, 1, "ERROR", error_message="Нет места")
        ],
    )
    folder = write_export(tmp_path / "in", **office)
    noon = "2025-06-02 12:00:00.000000"

    def lines(job):
        job(spark, folder, str(tmp_path / job.__name__), "csv")
        files = [
            file.read_text().splitlines()
            for file in sorted((tmp_path / job.__name__).glob("*.csv"))
        ]
        return [files[0][0], *(line for file in files for line in file[1:])]

    assert lines(exports.export_registry_report) == [
        "Документ,С кем заключается,От чьего имени,От какого числа,На каком этапе,С какого времени,Ход за нами,"
        "Где взять готовый файл",
        r"ANNEX № Б,Ёлка 1,АБВ,2025-06-02,\N,\N,нет,\N",
        rf"Договор № А,Ёлка 1,АБВ,2025-06-02,Требует правок,{noon},да,\N",
    ]
    assert lines(exports.export_queue_report) == [
        "Документ,С кем заключается,От чьего имени,Следующий шаг,По какому бланку,Когда пробовали,Что помешало",
        r"ANNEX № Б,Ёлка 1,АБВ,Назначить бланк,\N,\N,\N",
        f"Договор № А,Ёлка 1,АБВ,Устранить сбой и повторить,Бланк,{noon},Нет места",
    ]
    captions, *corrections = csv.reader(lines(export_findings_report))
    assert captions == [
        "Присланный файл",
        "Анкета по счёту",
        "Пункт анкеты",
        "Что не так",
        "Что сделать",
    ]
    assert corrections == [
        [
            "form.xlsx (загрузка 7)",
            "1",
            "кпп",
            "Этот пункт остался пустым.",
            "Исправить и прислать заново",
        ],
        [
            "form.xlsx (загрузка 7)",
            "1",
            "e-mail",
            "Этот пункт остался пустым.",
            "Проверить, исправлять не обязательно",
        ],
    ]
    assert not any(re.search("[A-Za-z]", rule.error_message) for rule in ALL_RULES)
    assert lines(exports.export_completeness_report)[0] == (
        "ID,Тип,Форма,Сокр. наименование,Полное наименование,ИНН,Активных подписантов,Банковских счетов,Не хватает,"
        "Готов к договору"
    )


def test_the_command_line_runs_a_job_with_options(spark, office, tmp_path, capsys):
    main(
        [
            "search_ready_counterparties",
            str(tmp_path / "in"),
            "--texts",
            "ЕЛКА 1",
            "сосна",
            "--show",
            "5",
        ]
    )
    printed = capsys.readouterr().out
    assert "Ёлка 1" in printed and "сосна" not in printed
    assert {"run_forms_to_documents", "stream_current_status"} < set(discover_jobs())
