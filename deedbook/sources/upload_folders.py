"""Read a folder of uploaded files as ``form_uploads`` rows.

Spark's built-in file source skips empty files and names that start with a dot or an underscore. Every upload must
get an outcome, so folders are listed and files are read on the executors instead. The task that lists a folder only
emits pages of paths; fetching the metadata of each file is distributed across all tasks.
"""

import os
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from deedbook.operators.lineage import materialize_and_measure, union_all
from deedbook.session import get_shuffle_partitions
from deedbook.sources.folders import Folder


def list_uploads(
    spark: SparkSession, folder: str, username: str, sheet_name: str | None = None
) -> DataFrame:
    """Recursively list a folder's files as one user's uploads, with a ``path`` column instead of ``content``."""
    root_uri = Folder(spark, folder).uri

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = FileSystem.from_uri(root_uri)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            yield from (
                pa.record_batch([page], ["path"])
                for page in list_path_pages(fs, path or root_path)
            )

    def fetch_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = FileSystem.from_uri(root_uri)
        for batch in batches:
            entries = (
                e
                for e in fs.get_file_info(batch["path"].to_pylist())
                if e.type != FileType.NotFound
            )
            if rows := [
                (e.path, e.type == FileType.Directory, (e.mtime_ns or 0) // 1000)
                for e in entries
            ]:
                yield pa.record_batch(
                    list(zip(*rows)), ["path", "is_folder", "modified"]
                )

    files_by_depth = []
    folders = spark.range(1, numPartitions=1).selectExpr("string(NULL) AS path")
    folder_count = 1
    while folder_count:
        paths = folders.mapInArrow(list_entries, "path string").repartition(
            get_shuffle_partitions(spark), "path"
        )
        entries = paths.mapInArrow(
            fetch_metadata, "path string, is_folder boolean, modified bigint"
        )
        entries, folder_count = materialize_and_measure(entries, "count_if(is_folder)")
        files_by_depth.append(entries.filter("NOT is_folder"))
        folders = (
            entries.filter("is_folder")
            .select("path")
            .repartition(get_shuffle_partitions(spark), "path")
        )
    return files_to_uploads(union_all(files_by_depth), username, sheet_name)


def files_to_uploads(
    files: DataFrame, username: str, sheet_name: str | None = None
) -> DataFrame:
    """Convert files, identified by ``path`` and ``modified`` (Unix microseconds), to one user's uploads.

    The upload ID is a hash of both columns, so it is stable across runs and each file is staged once. It is negative
    to avoid collisions with IDs from the uploads table.
    """
    return files.select(
        expr("xxhash64(path, modified) | shiftleft(1L, 63) AS upload_id"),
        expr("substring_index(path, '/', -1) AS source_file_name"),
        lit(username).cast("string").alias("username"),
        expr("CAST(timestamp_micros(modified) AS timestamp_ntz) AS uploaded_at"),
        lit(sheet_name).cast("string").alias("sheet_name"),
        "path",
    )


def list_path_pages(
    fs: FileSystem, folder: str, page_size: int = 10_000
) -> Iterator[tuple[str, ...]]:
    """Yield the paths of a folder's direct children, one page at a time.

    Local and mounted folders are listed lazily, in constant memory. For other storage, PyArrow loads the full listing.
    """
    if isinstance(fs, LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from batched((entry.path for entry in entries), page_size)
    else:
        yield from batched(
            (entry.path for entry in fs.get_file_info(FileSelector(folder))), page_size
        )


def with_content(uploads: DataFrame, folder: str) -> DataFrame:
    """Replace the ``path`` of each upload listed under ``folder`` with the file's ``content``."""
    root_uri = Folder(uploads.sparkSession, folder).uri

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = FileSystem.from_uri(root_uri)
        for batch in batches:
            for row_index, path in enumerate(batch["path"].to_pylist()):
                with fs.open_input_stream(path, compression=None) as file:
                    yield batch.slice(row_index, 1).append_column(
                        "content", pa.array([file.read()], pa.binary())
                    )

    repartitioned = uploads.repartition(
        get_shuffle_partitions(uploads.sparkSession), "path"
    )
    return repartitioned.mapInArrow(
        read_files, repartitioned.selectExpr("*", "binary(NULL) AS content").schema
    ).drop("path")
