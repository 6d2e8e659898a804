"""Predict which new documents will be rejected or returned for correction."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, explode, expr, lit

from deedbook.functions.sql import is_in
from deedbook.model.codes import COUNTERPARTY_TYPES, DOCUMENT_TYPES, REWORK_STATUSES
from deedbook.operators.lineage import materialize_and_measure, union_all
from deedbook.sources.folders import resolve_output_folder
from deedbook.sources.warehouse import Tables

# Features available at document creation. Their combined cardinality grows with the number of our own legal
# entities, not with the number of documents.
FEATURES = {
    "type": f"IF({is_in('document_type_code', DOCUMENT_TYPES)}, document_type_code, 'OTHER')",
    "party_type": f"IF({is_in('counterparty_type', COUNTERPARTY_TYPES)}, counterparty_type, 'OTHER')",
    "company": "string(legal_entity_id)",
    "has_parent": "string(parent_document_id IS NOT NULL)",
}

# L2 regularization: shrinks the coefficients of rare companies and types towards zero. Weakens as the data grows.
_SHRINKAGE = 5


def predict_rework(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: date = date(2025, 1, 1),
) -> DataFrame:
    """Return the predicted rework ``risk`` and actual outcome for each document dated on or after the cutoff."""
    tables = Tables(spark, folder)
    reworked = tables["document_status_history"].filter(
        is_in("status_code", REWORK_STATUSES)
    )
    reworked = (
        reworked.select("document_id").distinct().selectExpr("*", "true AS is_reworked")
    )
    parties = tables["contract_links"].join(tables["counterparties"], "counterparty_id")
    documents = (
        tables["contract_documents"]
        .join(parties, "contract_id")
        .join(reworked, "document_id", "left")
    )
    documents = documents.fillna({"is_reworked": False})
    is_before_cutoff = col("document_date") < cutoff
    model_folder = resolve_output_folder(spark, output)
    train_rework_model(documents.filter(is_before_cutoff)).save(model_folder)
    return score_rework(documents.filter(~is_before_cutoff), model_folder).select(
        "document_id", "is_reworked", "risk"
    )


def train_rework_model(documents: DataFrame) -> PipelineModel:
    """Fit a logistic regression in one pass over the documents.

    Documents with the same features and label are aggregated into one weighted row, so the optimizer iterates over a
    small table. A pseudocount of 0.5 per label keeps the fit defined when one class is absent from the data.
    """
    examples = (
        _with_features(documents)
        .groupBy(*FEATURES, col("is_reworked").cast("double").alias("label"))
        .count()
    )
    prior = documents.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "0.5D AS count"
    )
    # A single sorted partition fixes the floating-point summation order, making the model deterministic.
    examples = (
        union_all([examples, prior])
        .repartition(1)
        .sortWithinPartitions(*FEATURES, "label")
    )
    examples, total_weight = materialize_and_measure(examples, "sum(count)")
    regression = LogisticRegression(
        weightCol="count",
        regParam=_SHRINKAGE / total_weight,
        standardization=False,
        tol=1e-5,
    )
    vocabulary = sorted(
        token
        for (token,) in _with_feature_tokens(examples)
        .select(explode("traits"))
        .distinct()
        .collect()
    )
    one_hot = CountVectorizerModel.from_vocabulary(vocabulary, "traits", "features")
    return Pipeline(stages=[one_hot, regression]).fit(_with_feature_tokens(examples))


def score_rework(documents: DataFrame, model_folder: str) -> DataFrame:
    """Add ``risk``, each document's rework probability according to the saved model."""
    scored = PipelineModel.load(model_folder).transform(
        _with_feature_tokens(_with_features(documents))
    )
    return scored.withColumn("risk", vector_to_array(col("probability"))[1])


def _with_features(documents: DataFrame) -> DataFrame:
    return documents.withColumns(
        {name: expr(feature_sql) for name, feature_sql in FEATURES.items()}
    )


def _with_feature_tokens(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "traits", array([concat_ws("=", lit(name), name) for name in FEATURES])
    )
