"""Physical plan checks for performance problems that would not show up as slow runs on small data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from deedbook.operators.groups import skew_join
from deedbook.operators.sequences import number_rows
from deedbook.operators.validation import roll_up_batches
from deedbook.plans.analytics.history import action_backlog
from deedbook.plans.documents import drafting, files, requests
from deedbook.plans.intake import uploads, validation
from deedbook.plans.registry import marts
from deedbook.session import DEFAULT_AS_OF
from deedbook.sources.warehouse import Tables, Warehouse
from tests.support import rows
from tests.support.exports import write_export
from tests.support.scans import intermediate_tables


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def unbroadcast(spark):
    """Return a session with automatic broadcast joins disabled and untruncated plan metadata."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


def test_field_rules_use_one_column_pruned_scan_and_no_shuffle(unbroadcast, sample):
    plan = get_executed_plan(validation.check_bank_fields(unbroadcast, sample.folder))
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan and "legal_address" not in plan


def test_validation_shuffles_rule_hits_but_not_form_fields(unbroadcast, sample, capsys):
    validation.batch_summary(unbroadcast, sample.folder).explain("formatted")
    shuffle_inputs = " ".join(
        re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    )
    assert "rule_hits" in shuffle_inputs and "email_address" not in shuffle_inputs


def test_validation_does_not_broadcast_full_key_sets_even_for_small_files(
    spark, sample, tmp_path
):
    for _ in range(2):
        validation.validate_batches(spark, sample.folder, str(tmp_path))
    output_tables = Tables(spark, str(tmp_path))
    input_tables = Tables(spark, sample.folder)
    for table in ("load_batches", "raw_row_states", "validation_findings"):
        assert "Broadcast" not in get_executed_plan(output_tables[table])
    plan = get_executed_plan(
        roll_up_batches(
            input_tables["load_batches"],
            validation.validate_batch_rows(input_tables, input_tables["load_batches"]),
        )
    )
    # Only the small set of tax numbers duplicated within a batch may be broadcast.
    assert all(
        "load_batch_id" in join and "inn" in join
        for join in re.findall("BroadcastHashJoin.*", plan)
    )


def test_recent_batches_pushes_down_batch_id_filter_to_every_raw_scan(
    unbroadcast, sample
):
    scans = re.findall(
        r"FileScan.*requisites_raw.*",
        get_executed_plan(validation.recent_batches(unbroadcast, sample.folder)),
    )
    assert scans and all("In(load_batch_id" in scan for scan in scans)


def test_forms_are_parsed_once(unbroadcast, sample):
    assert (
        get_executed_plan(
            uploads.preview_form_fields(unbroadcast, sample.folder)
        ).count("MapInArrow")
        == 1
    )


@pytest.mark.parametrize(
    "report",
    [
        marts.mart_contract_status,
        marts.mart_generation_queue,
        marts.mart_counterparty_completeness,
        files.document_context,
        drafting.resolve_document_requests,
    ],
)
def test_reports_avoid_forced_broadcasts_python_udfs_single_partitions_and_cross_joins(
    unbroadcast, sample, report
):
    plan = get_executed_plan(report(unbroadcast, sample.folder))
    assert not re.search("Broadcast|Python|Arrow|SinglePartition|Cartesian", plan)


def test_logs_are_reduced_before_shuffle_and_unused_columns_are_pruned(
    unbroadcast, sample
):
    plan = get_executed_plan(action_backlog(unbroadcast, sample.folder))
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 2
    assert not re.search("comment|generated_file_path|bank_accounts|templates", plan)


def test_history_is_filtered_to_requested_documents_before_ranking(unbroadcast, sample):
    tables = Tables(unbroadcast, sample.folder)
    plan = get_executed_plan(
        requests.get_requested_document_states(tables, tables["document_requests"])
    )
    assert re.search(
        r"WindowGroupLimit .* Partial\n(.*\n)*.*LeftSemi(.*\n)*.*document_status_history",
        plan,
    )


def test_unseen_pushes_down_range_filter_on_new_keys(unbroadcast, sample):
    new_keys_df = unbroadcast.range(500, 510).selectExpr("id AS request_seq")
    plan = get_executed_plan(
        Tables(unbroadcast, sample.folder).unseen(new_keys_df, "document_requests")
    )
    assert (
        "GreaterThanOrEqual(request_seq,500), LessThanOrEqual(request_seq,509)" in plan
    )


def test_range_boundaries_are_constant_folded(strained):
    assert (
        "json"
        not in get_executed_plan(
            number_rows(strained.range(500), "place", ["id"])
        ).lower()
    )


def test_block_counts_use_hash_aggregation(strained):
    plan = get_executed_plan(number_rows(strained.range(500), "place", ["id"]))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_log_ids_are_materialized_once_without_party_names(spark, tmp_path):
    request_rows = rows.sequence_requests(
        rows.create(),
        rows.change("АБВ-250602-1", "SENT"),
        rows.register("АБВ-250602-1"),
    )
    input_dir = write_export(
        tmp_path / "in", **rows.minimal_tables(document_requests=request_rows)
    )
    warehouse = Warehouse(spark, input_dir, str(tmp_path / "out"))
    with intermediate_tables(spark) as materialized_tables:
        requests.apply_requests(
            warehouse, warehouse["document_requests"], DEFAULT_AS_OF
        )
    (log_id_table,) = [
        table for table in materialized_tables if "status_history_id" in table.columns
    ]
    assert (
        log_id_table.rows == 3 and "counterparty_full_name" not in log_id_table.columns
    )


def test_skew_join_splits_hot_key_when_other_side_is_aggregated(unbroadcast):
    session = unbroadcast.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    facts_df = session.range(0, 60_000, 1, 6).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    lookup_df = session.range(60_000).groupBy(expr("id DIV 2").alias("key")).count()

    def uses_skew_optimization(joined_df):
        totals_df = (
            joined_df.groupBy("key")
            .agg(F.max("payload"), F.sum("count"))
            .filter("rand(0) < 0.001")
        )
        totals_df.collect()
        return "skew=true" in get_executed_plan(totals_df)

    assert not uses_skew_optimization(facts_df.join(lookup_df, "key", "left"))
    assert uses_skew_optimization(skew_join(facts_df, lookup_df, "key"))
