"""A streaming data source that lists files arriving under a folder, regardless of name or size.

Spark's built-in file source lists the folder on the driver and tracks every file it has seen. This source uses a
timestamp as its offset: tasks list the folder and emit, in batches, the files that arrived between two offsets. Neither
driver memory nor the checkpoint grows with the folder, and tasks also use constant memory for a mounted folder.

Delivery is at-least-once. A file is emitted again if it is touched or if a subfolder containing it changes.
"""

import os
import time
import zlib
from collections.abc import Iterator
from contextlib import suppress
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from deedbook.session import activated, get_shuffle_partitions, clone_session
from deedbook.sources.folders import Folder

# Each task lists all names, which is cheap, and stats only its own files. More tasks would only repeat the listing.
MAX_PARTITIONS = 16

# Without this, a run that recovers an unfinished micro-batch stops after it and leaves newer files for the next run.
_AVAILABLE_NOW_CONF = {"spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true"}


class ListingPartition(NamedTuple):
    """One hash partition of the files that arrived in the interval ``[since, until)``, in Unix microseconds."""

    since: int
    until: int
    number: int = 0
    out_of: int = 1

    def owns(self, path: str) -> bool:
        """Return whether the path hashes to this partition."""
        return zlib.crc32(os.fsencode(path)) % self.out_of == self.number


class FileArrivalSource(DataSource):
    """Streams the ``path`` and ``modified`` time of arriving files. Options: ``path``, ``settle`` and ``shares``."""

    @classmethod
    def name(cls) -> str:
        return "arriving_files"

    def schema(self) -> str:
        return "path string, modified bigint"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _FileArrivalReader(
            self.options["path"],
            float(self.options["settle"]),
            int(self.options["shares"]),
        )


class _FileArrivalReader(DataSourceStreamReader):
    def __init__(self, root: str, settle_seconds: float, shares: int) -> None:
        self._root = root
        self._settle_seconds = settle_seconds
        self._shares = shares

    def initialOffset(self) -> dict:
        return {"until": 0}

    def latestOffset(self) -> dict:
        return {"until": int((time.time() - self._settle_seconds) * 1e6)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition((start["until"], end["until"], index, self._shares))
            for index in range(self._shares)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return list_arrival_batches(
            *FileSystem.from_uri(self._root), ListingPartition(*partition.value)
        )


def read_file_arrivals(
    spark: SparkSession, folder: str, settle_seconds: float
) -> DataFrame:
    """Stream the files under the folder, emitting each one after it has been unchanged for ``settle_seconds``.

    The delay must also cover any lag of the storage clock behind the driver's and, on an object store, the time an
    upload takes to become visible. The caller's session is not modified.
    """
    session = clone_session(spark, _AVAILABLE_NOW_CONF)
    options = {
        "settle": settle_seconds,
        "shares": min(get_shuffle_partitions(spark), MAX_PARTITIONS),
    }
    with activated(session):
        session.dataSource.register(FileArrivalSource)
        return (
            session.readStream.format(FileArrivalSource.name())
            .options(**options)
            .load(Folder(spark, folder).uri)
        )


def list_arrival_batches(
    fs: FileSystem, folder: str, partition: ListingPartition, page_size: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Recursively list the partition's files, yielding record batches of their ``path`` and ``modified`` time."""
    arrivals = (
        _scan_local_folder(folder, partition)
        if isinstance(fs, LocalFileSystem)
        else _stored(fs, folder, partition)
    )
    for page in batched(arrivals, page_size):
        yield pa.record_batch(list(zip(*page)), ["path", "modified"])


def _scan_local_folder(
    folder: str, partition: ListingPartition
) -> Iterator[tuple[str, int]]:
    with os.scandir(folder) as entries:
        for entry in entries:
            with suppress(FileNotFoundError):
                if entry.is_dir():
                    # Rescan a changed folder in full: it may have been moved here, which preserves its files' timestamps.
                    since = (
                        0
                        if _get_arrival_time(entry) >= partition.since
                        else partition.since
                    )
                    yield from _scan_local_folder(
                        entry.path, partition._replace(since=since)
                    )
                elif (
                    partition.owns(entry.path)
                    and entry.is_file()
                    and partition.since <= _get_arrival_time(entry) < partition.until
                ):
                    yield entry.path, entry.stat().st_mtime_ns // 1000


def _get_arrival_time(entry: os.DirEntry) -> int:
    """Return the entry's ctime in microseconds. Moving or copying a file can preserve its mtime, but never its ctime."""
    return (
        max(entry.stat().st_ctime_ns, entry.stat(follow_symlinks=False).st_ctime_ns)
        // 1000
    )


def _stored(
    fs: FileSystem, folder: str, partition: ListingPartition
) -> Iterator[tuple[str, int]]:
    """List arrivals on remote storage. Its listings include timestamps, so work is partitioned by top-level entry."""
    for top_entry in fs.get_file_info(FileSelector(folder)):
        if partition.owns(top_entry.path):
            for entry in (
                [top_entry]
                if top_entry.is_file
                else fs.get_file_info(FileSelector(top_entry.path, recursive=True))
            ):
                if (
                    entry.is_file
                    and partition.since
                    <= (modified := (entry.mtime_ns or 0) // 1000)
                    < partition.until
                ):
                    yield entry.path, modified
