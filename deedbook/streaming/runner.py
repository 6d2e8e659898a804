"""Read an exported table as a stream and apply each micro-batch to a warehouse exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from deedbook.operators.lineage import materialize_and_measure
from deedbook.sources.folders import scratch_scope
from deedbook.sources.warehouse import Change, Warehouse, declared_schema


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger interval. By default, the job processes all available files in one batch and stops."""

    files_per_batch: int | None = None
    interval: str | None = None


def read_stream(
    spark: SparkSession, table: str, folder: str, trigger_config: Pace
) -> DataFrame:
    """Read an exported table as a file stream, oldest file first."""
    reader = spark.readStream.schema(declared_schema(table))
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    # Use a glob pattern, which can also match a single file; a plain path must be a directory.
    return reader.parquet(f"{folder}/{table}.{{parquet}}")


def run_stream(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    build_changes: Callable[[DataFrame], Sequence[Change]],
    trigger_config: Pace,
) -> None:
    """Run the stream and commit the changes for each micro-batch. Streaming aggregations emit only updated groups.

    Spark replays the last micro-batch after a failure. The batch ID is committed together with the changes,
    so a replayed batch is detected and not applied twice.
    """
    checkpoint_path = f"{warehouse.folder}/_streams/{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            # Materialize even batches that will be skipped: a stateful stream saves its state only if the batch is computed.
            materialized_df, row_count = materialize_and_measure(
                batch_df, "count(*)", session=warehouse.spark
            )
            if row_count and batch_id > warehouse.marks.get(checkpoint_path, -1):
                warehouse.commit(
                    *build_changes(materialized_df), marks={checkpoint_path: batch_id}
                )

    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    query = writer.foreachBatch(process_batch).trigger(**trigger_options).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
