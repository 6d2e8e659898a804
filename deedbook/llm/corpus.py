"""Helpers for reading corpus tables and for keying and filtering their rows without shuffling the text."""

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    concat_ws,
    expr,
    isnull,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)

from deedbook.operators.lineage import materialize_and_measure
from deedbook.sources.folders import Folder

_SMALL_FILE_BYTES = 64 << 20
# 8 MB at 16 bytes per key.
_MAX_BROADCAST_KEYS = 500_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a folder on any file system that Spark supports."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def read_table_repartitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning it if a few small files would leave cores idle."""
    df = read_table(spark, folder, name)
    parallelism = spark.sparkContext.defaultParallelism
    num_files = len(df.inputFiles())
    if (
        2 * num_files <= parallelism
        and Folder(spark, folder).stamp(f"{name}.parquet")[0]
        < num_files * _SMALL_FILE_BYTES
    ):
        return df.repartition(parallelism)
    return df


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_key(*other_columns: str) -> Column:
    """Return a 16-byte SHA-256 prefix of ``text`` and the given columns. Null and empty texts hash differently."""
    metadata_json = to_json(struct(isnull("text"), *other_columns))
    return substring(unhex(sha2(concat_ws("", metadata_json, "text"), 256)), 1, 16)


def without(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``key`` against the single-column ``excluded_keys``, preserving all columns of ``docs``.

    The keys are counted first and broadcast if there are few enough, which avoids shuffling the text.
    """
    key_col = temp_column_name()
    keys_df, num_keys = materialize_and_measure(
        excluded_keys.toDF(key_col).distinct(), "count(*)"
    )
    keys_df = broadcast(keys_df) if num_keys <= _MAX_BROADCAST_KEYS else keys_df
    return (
        docs.withColumn(key_col, key).join(keys_df, key_col, "left_anti").drop(key_col)
    )


def bloom_semi_join(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is in ``keys_df``, plus some false positives, without shuffling ``df``.

    Uses a Bloom filter of at most 8 MB regardless of the number of keys. The false positive rate is under 1% for two
    million keys and rises as the filter fills.
    """
    word_col = temp_column_name()
    bits_col = temp_column_name()
    hash_sql = f"xxhash64({key})"
    word_index = expr(f"shiftrightunsigned({hash_sql}, 18) % {_MAX_BROADCAST_KEYS}")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    probed_df = df.withColumn(word_col, word_index).join(
        broadcast(bloom_filter), word_col
    )
    return probed_df.filter(col(bits_col).bitwiseAND(mask) == mask).drop(
        word_col, bits_col
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"
