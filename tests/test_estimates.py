"""Test that estimates stay within their error bounds and models outperform simple baselines on held-out data."""

import math
import os
from datetime import date, datetime
from pathlib import Path

import pandas as pd
import pytest

from deedbook.plans.analytics.history import (
    approx_monthly_activity,
    approx_signing_times,
)
from deedbook.plans.forecasts.form_fields import suggest_form_fields
from deedbook.plans.forecasts.rework import predict_rework
from deedbook.plans.forecasts.signing import predict_signing_days
from deedbook.plans.quality.staging import approx_staging_profile
from tests.conftest import Export
from tests.support import rows
from tests.support.exports import (
    assert_matches_reference,
    run_sql,
    run_statement,
    write_export,
)

JOBS = [approx_staging_profile, approx_monthly_activity, approx_signing_times]
MODELS = [predict_rework, predict_signing_days, suggest_form_fields]


@pytest.fixture(scope="module")
def larger(spark, tmp_path_factory):
    export = Export(
        spark,
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.01",
        tmp_path_factory.mktemp("models"),
    )
    export.start(*MODELS)
    yield export
    export.close()


def assert_counts_are_close(estimated, exact, join_keys, *metrics):
    assert_matches_reference(
        estimated, exact, ignoring=[f"{metric}_estimate" for metric in metrics]
    )
    joined_df = pd.DataFrame(estimated).merge(pd.DataFrame(exact), on=join_keys)
    for metric in metrics:
        exact_counts = joined_df[f"{metric}_count"]
        assert (
            (joined_df[f"{metric}_estimate"] - exact_counts).abs()
            <= (0.05 * exact_counts).clip(lower=2)
        ).all()


def roc_auc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_approx_staging_profile_is_within_tolerance(export):
    exact = run_statement(export.folder, "exact_staging_profile")
    assert_counts_are_close(
        export.result(approx_staging_profile), exact, ["field_name"], "distinct"
    )


def test_approx_monthly_activity_is_within_tolerance(export):
    exact = run_statement(export.folder, "exact_monthly_activity")
    join_keys = ["legal_entity_id", "period"]
    assert_counts_are_close(
        export.result(approx_monthly_activity),
        exact,
        join_keys,
        "document",
        "counterparty",
    )


def test_approx_signing_time_percentiles_are_within_tolerance(export):
    durations = {}
    for row in run_statement(export.folder, "signing_durations"):
        if row["signed_at"]:
            hours = (row["signed_at"] - row["sent_at"]).total_seconds() / 3600
            durations.setdefault(
                (row["document_type_code"], row["delivery_channel_code"]), []
            ).append(hours)
    assert len(export.result(approx_signing_times)) == len(durations)
    for row in export.result(approx_signing_times):
        hours = sorted(
            durations[row["document_type_code"], row["delivery_channel_code"]]
        )
        assert row["document_count"] == len(hours)
        for percentile in (50, 90, 99):
            low = (percentile - 1) * len(hours) // 100
            high = math.ceil((percentile + 1) * len(hours) / 100) + 1
            assert (
                hours[max(low, 1) - 1]
                <= row[f"p{percentile}_hours"]
                <= hours[min(high, len(hours)) - 1]
            )


def test_rework_model_has_higher_auc_than_document_type_baseline(larger):
    documents = run_sql(
        larger.folder,
        """SELECT document_id, document_type_code, document_date, document_id IN (
            SELECT document_id FROM document_status_history WHERE status_code IN ('REJECTED', 'NEEDS_CORRECTION')
        ) AS is_reworked
        FROM contract_documents JOIN contract_links USING (contract_id) JOIN counterparties USING (counterparty_id)""",
    )
    train_df = pd.DataFrame(
        row for row in documents if row["document_date"] < date(2025, 1, 1)
    )
    holdout_rows = [
        row for row in documents if row["document_date"] >= date(2025, 1, 1)
    ]
    assert_matches_reference(
        larger.result(predict_rework), holdout_rows, ignoring=["risk"]
    )
    scored_df = pd.DataFrame(larger.result(predict_rework)).merge(
        pd.DataFrame(holdout_rows)
    )
    baseline = scored_df.document_type_code.map(
        train_df.groupby("document_type_code").is_reworked.mean()
    )
    assert scored_df.risk.between(0, 1).all()
    assert roc_auc(scored_df.is_reworked, scored_df.risk) > roc_auc(
        scored_df.is_reworked, baseline
    )


def test_signing_model_has_lower_mae_than_channel_median_baseline(larger):
    sent_df = pd.DataFrame(run_statement(larger.folder, "signing_durations"))
    sent_df["days"] = (sent_df.signed_at - sent_df.sent_at).dt.total_seconds() / 86400
    medians = (
        sent_df[sent_df.signed_at < datetime(2025, 1, 1)]
        .groupby("delivery_channel_code")
        .days.median()
    )
    scored_df = pd.DataFrame(larger.result(predict_signing_days)).merge(sent_df)
    assert (scored_df.sent_at >= datetime(2025, 1, 1)).all() and (
        scored_df.predicted_days >= 0
    ).all()
    assert list(scored_df.actual_days) == pytest.approx(
        list(scored_df.days), nan_ok=True
    )
    baseline_mae = (
        (scored_df.delivery_channel_code.map(medians) - scored_df.days).abs().mean()
    )
    assert (scored_df.predicted_days - scored_df.days).abs().mean() < baseline_mae


def test_form_field_classifier_meets_accuracy_threshold(larger):
    labelled_df = pd.DataFrame(larger.result(suggest_form_fields)).dropna(
        subset="known_kind"
    )
    assert (labelled_df.known_kind == labelled_df.suggested_kind).mean() > 0.95


@pytest.mark.parametrize("job", MODELS)
def test_predictions_are_independent_of_partitioning(spark, larger, job):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rerun_rows = job(session, larger.folder).collect()
    assert {tuple(row) for row in rerun_rows} == {
        tuple(row.values()) for row in larger.result(job)
    }


@pytest.mark.scenario
def test_models_return_defaults_without_training_data(spark, tmp_path):
    tables = rows.minimal_tables(
        contract_documents=[rows.document(1)],
        document_status_history=[rows.status_event(1, 1, "SENT")],
        form_uploads=[rows.upload(1, {"inn": "1"}, uploaded_at=datetime(2025, 12, 1))],
    )
    input_dir = write_export(tmp_path, **tables)
    assert tuple(predict_rework(spark, input_dir).first()) == (1, False, 0.5)
    assert tuple(predict_signing_days(spark, input_dir).first()) == (1, None, 0.0)
    assert tuple(suggest_form_fields(spark, input_dir).first()) == (
        1,
        1,
        "инн",
        "inn",
        None,
    )
