"""Predict a cell's form field from its value alone, to recover cells with unrecognized labels."""

import re
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from deedbook.functions.sql import lookup, timestamp_literal
from deedbook.model.form import LABEL_TO_FIELD
from deedbook.operators.forms import extract_form_cells
from deedbook.operators.lineage import materialize_and_measure
from deedbook.plans.intake.uploads import get_repartitioned_uploads
from deedbook.sources.folders import resolve_output_folder
from deedbook.sources.warehouse import Tables

# All bank slots hold the same kinds of value, as do the legal and mailing addresses, so they share classes.
_SLOT_OR_ADDRESS_TYPE = re.compile(r"_\d$|^(legal|mailing)_(?=address)")
KIND_BY_LABEL = {
    label: _SLOT_OR_ADDRESS_TYPE.sub("", name) for label, name in LABEL_TO_FIELD.items()
}

# The word shape collapses each run of uppercase letters, lowercase letters or digits to one character: "ООО «Лес»" becomes "A «Aa»".
_VALUE_SHAPE_SQL = r"regexp_replace(regexp_replace(regexp_replace(value, r'\p{Lu}+', 'A'), r'\p{Ll}+', 'a'), '[0-9]+', '9')"
# Length and prefix distinguish numeric fields; word suffixes distinguish Russian grammatical cases.
_FEATURE_TOKENS_SQL = r"""concat(
    array('shape ' || shape, 'size ' || shape || length(value), 'head ' || shape || left(value, 3)),
    transform(words, word -> 'word ' || word),
    transform(words, word -> 'ending ' || right(word, 2)))"""


def suggest_form_fields(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: datetime = datetime(2025, 12, 1),
) -> DataFrame:
    """Return ``suggested_kind`` and the label's ``known_kind`` for non-empty cells uploaded at or after the cutoff."""
    cells = extract_form_cells(get_repartitioned_uploads(Tables(spark, folder))).filter(
        "value <> ''"
    )
    cells = cells.selectExpr(
        "*",
        f"{lookup('label', KIND_BY_LABEL)} AS known_kind",
        f"uploaded_at < {timestamp_literal(cutoff)} AS is_past",
    )
    cells, training_kinds = materialize_and_measure(
        cells, "concat_ws(' ', collect_set(IF(is_past, known_kind, NULL)))"
    )
    recent_cells = cells.filter("NOT is_past")
    if training_kinds:
        model_folder = resolve_output_folder(spark, output)
        train_field_model(
            cells.filter("is_past AND known_kind IS NOT NULL"),
            sorted(training_kinds.split()),
        ).save(model_folder)
        recent_cells = predict_field_kinds(recent_cells, model_folder)
    else:
        recent_cells = recent_cells.selectExpr("*", "string(NULL) AS suggested_kind")
    return recent_cells.select(
        "upload_id", "row_index", "label", "known_kind", "suggested_kind"
    )


def train_field_model(cells: DataFrame, kinds: list[str]) -> PipelineModel:
    """Fit a naive Bayes classifier, in a single aggregation, to cells with a ``value`` and a ``known_kind``.

    Every entry of ``kinds`` must occur in the training data.
    """
    examples = _hash_features(cells).withColumn(
        "kind_index", array_position(lit(kinds), col("known_kind")) - 1
    )
    classifier = NaiveBayes(labelCol="kind_index", smoothing=0.001).fit(examples)
    return PipelineModel(
        [
            classifier,
            IndexToString(
                inputCol="prediction", outputCol="suggested_kind", labels=kinds
            ),
        ]
    )


def predict_field_kinds(cells: DataFrame, model_folder: str) -> DataFrame:
    """Add ``suggested_kind``, predicted from each cell's ``value`` by the saved model."""
    return (
        PipelineModel.load(model_folder)
        .transform(_hash_features(cells))
        .select(*cells.columns, "suggested_kind")
    )


def _hash_features(cells: DataFrame) -> DataFrame:
    parsed = cells.selectExpr(
        "*",
        f"{_VALUE_SHAPE_SQL} AS shape",
        r"regexp_extract_all(lower(value), r'\p{L}+', 0) AS words",
    )
    tokenized = parsed.selectExpr("*", f"{_FEATURE_TOKENS_SQL} AS traits")
    return HashingTF(
        numFeatures=1 << 14, inputCol="traits", outputCol="features"
    ).transform(tokenized)
