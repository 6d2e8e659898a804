"""Mergeable quantile sketches for non-negative values, stored as DataFrames of bucket counts.

Implements DDSketch (Masson, Rim and Lee, 2019): values are counted in logarithmic buckets, which bounds the relative
error of every quantile. Merging sums the counts, so the result is independent of partitioning and merge order, and a
skewed group is spread over one shuffle key per bucket.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, ln, when

# At this relative error, values from 1e-9 to 1e9 map to about 4,000 buckets.
RELATIVE_ERROR = 0.005

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Sketch a non-null column per group as ``bucket`` and ``count`` rows. Zero maps to the null bucket."""
    return df.groupBy(
        *by, ceil(ln(value_col) / math.log(_GAMMA)).alias("bucket")
    ).count()


def merge(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge sketches into one per group. The result is identical to sketching their combined values."""
    return sketches.groupBy(*by, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, by: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each sketch's total ``count`` and one column per named quantile.

    A quantile is the smallest value whose cumulative fraction is at least the given probability.
    """
    group_window = Window.partitionBy(*by)
    cdf = F.sum("count").over(group_window.orderBy("bucket")) / F.sum("count").over(
        group_window
    )
    bucket_value = coalesce(
        F.pow(lit(_GAMMA), "bucket") * (1 - RELATIVE_ERROR), lit(0.0)
    )
    quantile_cols = (
        F.min(when(col("reached") >= p, bucket_value)).alias(name)
        for name, p in probabilities.items()
    )
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*by)
        .agg(F.sum("count").alias("count"), *quantile_cols)
    )
