"""Folders on shared cluster storage, accessed through Spark's Hadoop file system configuration."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

from pyspark.sql import SparkSession

_SCOPE_PROPERTY = "deedbook.scratch"


class Folder:
    """A folder on any file system that Spark can read."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def uri(self) -> str:
        """The location as an escaped URI, with ``s3a:`` mapped to ``s3:`` for clients other than Spark."""
        return re.sub("^s3a:", "s3:", self._path.toUri().toASCIIString())

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with the given name."""
        return self._files.exists(self._child(name))

    def stamp(self, name: str) -> list[int]:
        """Return an entry's size, file count and modification time, as a fingerprint for detecting rewrites."""
        summary = self._files.getContentSummary(self._child(name))
        status = self._files.getFileStatus(self._child(name))
        return [
            summary.getLength(),
            summary.getFileCount(),
            status.getModificationTime(),
        ]

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. An existing file is never overwritten."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self}/{name} was written by another job")

    def _child(self, name: str):
        return self._new_path(self._path, name)


def get_shared_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="deedbook-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_folder: str | None) -> str:
    """Return the given output folder, defaulting to a unique path under the shared root."""
    return (
        str(output_folder).rstrip("/")
        if output_folder
        else f"{get_shared_root(spark)}/deedbook-output/{uuid.uuid4().hex}"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared root for an intermediate result.

    The path is deleted when the enclosing ``scratch_scope`` exits, or otherwise when the application ends.
    """
    scope_path = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    return f"{scope_path or _get_session_scratch(spark, get_shared_root(spark))}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate results this thread wrote in the block, so long-running jobs do not leak storage."""
    sc = spark.sparkContext
    scratch_folder = ScratchFolder(spark, get_shared_root(spark))
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    sc.setLocalProperty(_SCOPE_PROPERTY, str(scratch_folder))
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        scratch_folder.remove()


class ScratchFolder(Folder):
    """A temporary folder with a random name. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/deedbook-scratch/{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately instead of at application exit."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


@lru_cache(maxsize=16)
def _get_session_scratch(spark: SparkSession, parent: str) -> str:
    return str(ScratchFolder(spark, parent))
