"""Predict how long a sent document takes to be signed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from deedbook.functions.sql import to_columns, seconds_between, timestamp_literal
from deedbook.operators.lineage import materialize
from deedbook.operators.statuses import get_first_sent_events
from deedbook.sources.folders import resolve_output_folder
from deedbook.sources.warehouse import Tables

# Model features, ordered from most to least predictive.
FEATURES = ("delivery_channel_code", "counterparty_type", "document_type_code")
MIN_EXAMPLES = 30

# Durations are binned into log-scale histogram buckets, each 0.5% wide.
_BUCKETS_PER_LOG_UNIT = 200


def predict_signing_days(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Return the predicted and actual days to signature for each document first sent at or after the cutoff."""
    tables = Tables(spark, folder)
    parties = tables["contract_links"].join(tables["counterparties"], "counterparty_id")
    sent_documents = tables["contract_documents"].join(parties, "contract_id")
    sent_documents = sent_documents.join(
        get_first_sent_events(tables["document_status_history"]), "document_id"
    ).selectExpr(
        "document_id",
        *FEATURES,
        "sent_at",
        "signed_at",
        f"{seconds_between('sent_at', 'signed_at')} / 86400 AS actual_days",
    )
    sent_documents = materialize(sent_documents)
    model_folder = resolve_output_folder(spark, output)
    train_signing_model(
        sent_documents.filter(f"signed_at < {timestamp_literal(cutoff)}")
    ).write.parquet(model_folder)
    scored = score_signing_days(
        sent_documents.filter(f"sent_at >= {timestamp_literal(cutoff)}"), model_folder
    )
    return scored.select("document_id", "actual_days", "predicted_days")


def train_signing_model(signed_documents: DataFrame) -> DataFrame:
    """Compute the median ``actual_days`` for each group in the feature rollup that has enough examples.

    Signing times are long-tailed, and the median minimizes absolute error. It is computed from a histogram, so a
    group's individual durations are never collected.
    """
    bucket = expr(
        f"bigint(log1p(actual_days * 86400) * {_BUCKETS_PER_LOG_UNIT} + 0.5)"
    ).alias("bucket")
    histogram_rollup = (
        signed_documents.groupBy(*FEATURES, bucket).count().rollup(*FEATURES)
    )
    return histogram_rollup.agg(
        *to_columns(
            f"{len(FEATURES)} - bit_count(grouping_id()) AS features_used",
            "sum(count) AS examples",
            f"expm1(percentile(bucket, 0.5, count) / {_BUCKETS_PER_LOG_UNIT}) / 86400 AS median_days",
        )
    ).filter(f"examples >= {MIN_EXAMPLES} OR features_used <= 1")


def score_signing_days(sent_documents: DataFrame, model_folder: str) -> DataFrame:
    """Add ``predicted_days``, the median of the most specific matching group in the saved model."""
    model = sent_documents.sparkSession.read.parquet(model_folder)
    global_median = model.filter("features_used = 0").select("median_days").scalar()
    scored = sent_documents.withColumn(
        "predicted_days", coalesce(global_median, lit(0.0))
    )
    for feature_count in range(1, len(FEATURES) + 1):
        join_keys = list(FEATURES[:feature_count])
        scored = scored.join(
            model.filter(f"features_used = {feature_count}").select(
                *join_keys, "median_days"
            ),
            join_keys,
            "left",
        )
        scored = scored.withColumn(
            "predicted_days", coalesce("median_days", "predicted_days")
        ).drop("median_days")
    return scored
