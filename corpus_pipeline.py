"""Five-stage pipeline from raw documents to training tokens. Each stage consumes the previous stage's output.

A stage takes the Spark session, the documents and the directory containing the other tables. All stages except the
last preserve the input columns. IDs may be null or duplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length

from deedbook.llm.bpe import encode_and_decode, load_vocabulary
from deedbook.llm.corpus import read_table_repartitioned, read_table, get_tokenizer_path
from deedbook.llm.decontamination import drop_contaminated, split_question_answer
from deedbook.llm.jobs import BYTE_TOKENIZER
from deedbook.llm.near_duplicates import drop_near_duplicates
from deedbook.llm.quality import filter_quality
from deedbook.llm.repeats import remove_repeats
from deedbook.operators.lineage import IterationCheckpoint


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, short, repetitive or outliers for their source."""
    return filter_quality(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row in each cluster of exact and near duplicates. Texts without words are never duplicates."""
    return drop_near_duplicates(docs)


def trim_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages found in an earlier document, drop documents that lose all words, and recompute ``n_chars``.

    Null and empty texts pass through unchanged.
    """
    trimmed_df = remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return trimmed_df
    return trimmed_df.withColumn(
        "n_chars", char_length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(
        docs, split_question_answer(read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and round-trip check. Null text is treated as empty."""
    vocabulary = load_vocabulary(get_tokenizer_path(BYTE_TOKENIZER))
    decoded_df = encode_and_decode(docs.select("doc_id", "text"), vocabulary)
    round_trip_expr = "decoded_text = coalesce(text, '') AS round_trips"
    return decoded_df.selectExpr(
        "doc_id", "token_ids", "bigint(size(token_ids)) AS n_tokens", round_trip_expr
    )


STAGES = [
    ("quality_rules", keep_quality),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("substring_dedup", trim_repeats),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage's result is written to Parquet and read back for the next stage. If ``output`` is set, all results are
    kept there. Otherwise they are checkpointed in the cluster's shared directory, where each is deleted once the next
    is written and the last is kept until the session ends.
    """
    docs = read_table_repartitioned(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint(docs)
    for name, stage in STAGES:
        if output:
            stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}.parquet")
            docs = read_table(spark, output, name)
        else:
            checkpoint.advance(stage(spark, docs, sf_dir))
            docs = checkpoint.rows
    return docs
