"""Truncate lineage by materializing DataFrames to the cluster's shared storage.

A result that is reused by several steps or across iterations is written once as Parquet. It survives executor loss,
readers benefit from column pruning, and Spark plans downstream joins using its actual size.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from deedbook.sources.folders import ScratchFolder, new_scratch_path, get_shared_root


def materialize(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Eagerly write the rows to Parquet and read them back, in ``session`` if given or else in their own session."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return (session or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, *aggregates: str, session: SparkSession | None = None
) -> tuple:
    """Return the materialized DataFrame followed by the value of each SQL aggregate, computed in the same pass."""
    observation = Observation()
    metrics = [
        expr(aggregate).alias(f"metric_{index}")
        for index, aggregate in enumerate(aggregates)
    ]
    materialized_df = materialize(rows.observe(observation, *metrics), session)
    metric_values = observation.get
    return materialized_df, *(
        metric_values[f"metric_{index}"] for index in range(len(aggregates))
    )


def materialize_sorted(rows: DataFrame, *sort_columns: str) -> DataFrame:
    """Materialize the rows sorted by ``sort_columns``, so that range scans on them can skip files."""
    return materialize(rows.orderBy(*sort_columns))


class IterationCheckpoint:
    """Checkpoint for a large DataFrame that is rewritten on every iteration. Only the latest version is kept on disk."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows, self._scratch = rows, None

    def advance(self, rows: DataFrame) -> None:
        """Write the next version, which may be derived from ``self.rows``, then delete the previous one."""
        spark = rows.sparkSession
        scratch = ScratchFolder(spark, get_shared_root(spark))
        rows.write.parquet(f"{scratch}/rows")
        if self._scratch:
            self._scratch.remove()
        self.rows, self._scratch = (
            spark.read.schema(rows.schema).parquet(f"{scratch}/rows"),
            scratch,
        )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
