"""Deduplication and join helpers for skewed data, where one key may hold a large share of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64


def first_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: str
) -> DataFrame:
    """Return the first row of each group, sorted by the SQL expression ``order_by``.

    Spark plans this pattern as a partial ``WindowGroupLimit``: each map task emits one row per group, so a large
    group is reduced before the shuffle. Unlike ``max_by`` over a struct, it allows column pruning.
    """
    ranked_df = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by}) AS _place",
    )
    return ranked_df.filter("_place = 1").drop("_place")


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate that ``column`` is between its minimum and maximum in ``df``. Triggers a Spark action.

    Applied before a join with a few recent rows, it leaves the result unchanged but lets the scan skip older files.
    """
    min_value, max_value = df.select(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    data_type = df.schema[column].dataType
    return col(column).between(
        lit(min_value).cast(data_type), lit(max_value).cast(data_type)
    )


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split skewed partitions on the left side.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream step relies on
    the join's partitioning. A side that was just grouped by the join key, as most lookups are, silently disables
    this optimization. Adding the key's hash to the join keys forces a dedicated shuffle.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*join_keys)
    joined_df = left.withColumn("_hash", key_hash).join(
        right.withColumn("_hash", key_hash), ["_hash", *join_keys], how
    )
    return joined_df.drop("_hash")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join of ``df``. Use it when both sides are narrow and grow at a similar rate.

    Spark estimates a side's size from its share of the compressed files, so it can mistake millions of ids for a
    small table and collect them on the driver to broadcast. AQE still splits skewed partitions.
    """
    return df.hint("merge")
