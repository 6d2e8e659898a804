"""Sink that renders templates and writes one file per document on the executors."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import suppress
from functools import lru_cache, partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema

from deedbook.operators.lineage import union_all
from deedbook.session import get_shuffle_partitions
from deedbook.sources.docx import Template
from deedbook.sources.folders import Folder
from deedbook.sources.pdf import render_text_pdf

TEMPLATE_KEY = ["legal_entity_id", "document_type_code"]
WRITE_ORDER = [*TEMPLATE_KEY, "document_id"]

# File name length limit on common file systems.
MAX_FILE_NAME_BYTES = 255

# Fields use several times more memory as Python objects than in Arrow, and rendered text can be a thousand times larger
# still, so both input and output are processed in small batches.
_OUTPUT_BATCH_SIZE = 256
# There is one folder per counterparty, so each task caches only the most recently used folders.
_FOLDER_CACHE_SIZE = 1024


def render_files(documents: DataFrame, templates: DataFrame, folder: str) -> DataFrame:
    """Render each document from its template and write the file to its path under ``folder``.

    ``documents`` must contain ``document_id``, the ``TEMPLATE_KEY`` columns, a ``fields`` struct of strings, and a
    ``generated_file_path`` whose extension determines the format. ``templates`` has one ``content`` value per
    template key. The result has all document columns except ``fields``, plus either ``body_text`` or a per-document
    ``error_message``. Storage errors are raised instead, so that Spark retries the task.

    Documents are partitioned by path rather than by template to avoid skew: one template may cover a third of them.
    Each partition receives every template it needs once, as a row sorted just before the documents that use it.
    Templates are therefore neither broadcast nor duplicated per document, and a task holds one at a time.

    Files are written lazily, so the caller must materialize the result. Task retries are idempotent.
    """
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    root = Folder(documents.sparkSession, folder).uri
    output_schema = documents.selectExpr(
        "* EXCEPT (fields)", "'' AS body_text", "'' AS error_message"
    ).schema.toNullable()
    assigned_documents = documents.withColumn(
        "task", expr(f"pmod(hash(generated_file_path), {num_partitions})")
    )
    required_templates = assigned_documents.select("task", *TEMPLATE_KEY).distinct()
    required_templates = required_templates.join(
        templates.select(*TEMPLATE_KEY, "content"), TEMPLATE_KEY, "left"
    )
    return (
        union_all([required_templates, assigned_documents])
        .repartitionById(num_partitions, "task")
        .sortWithinPartitions(WRITE_ORDER)
        .mapInArrow(
            partial(_render_batches, root, to_arrow_schema(output_schema)),
            output_schema,
        )
    )


def _render_batches(
    root: str, results: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch.slice(start, _OUTPUT_BATCH_SIZE)
        for batch in batches
        for start in range(0, len(batch), _OUTPUT_BATCH_SIZE)
    )
    rows = (row for batch_slice in slices for row in batch_slice.to_pylist())
    for chunk in batched(
        _render_rows(rows, _AtomicFileWriter(root)), _OUTPUT_BATCH_SIZE
    ):
        yield pa.RecordBatch.from_pylist(chunk, results)


class _AtomicFileWriter:
    """Writes files atomically under a root folder, overwriting existing ones.

    Temporary files are staged in a separate folder, so even a killed task leaves no partial file among the documents.
    """

    def __init__(self, root: str) -> None:
        self._system, self._root = FileSystem.from_uri(root)
        self._drafts = posixpath.join(self._root, "_drafts")
        self._create_folder = lru_cache(_FOLDER_CACHE_SIZE)(self._system.create_dir)

    def save(self, path: str, content: bytes) -> None:
        target_path = posixpath.join(self._root, path)
        for folder in (self._drafts, posixpath.dirname(target_path)):
            self._create_folder(folder)
        temp_path = posixpath.join(self._drafts, uuid.uuid4().hex)
        try:
            with self._system.open_output_stream(temp_path) as file:
                file.write(content)
            self._system.move(temp_path, target_path)
        except OSError:
            with suppress(OSError):
                self._system.delete_file(temp_path)
            raise


def _render_rows(rows: Iterator[dict], writer: _AtomicFileWriter) -> Iterator[dict]:
    template = None
    for row in rows:
        if row["fields"] is None:
            template = _prepare(row["content"])
        else:
            body, error = _render_document(template, row, writer)
            yield row | {"body_text": body, "error_message": error}


def _prepare(content: bytes | None) -> Template | str:
    """Return the parsed template, or an error message if it is missing or invalid."""
    if content is None:
        return "The template has no file."
    try:
        return Template(content)
    except MemoryError:
        raise
    except Exception as error:
        return f"The template is no readable DOCX file: {error}"


def _render_document(
    template: Template | str, document: dict, writer: _AtomicFileWriter
) -> tuple[str | None, str | None]:
    fields = document["fields"]
    path = document["generated_file_path"]
    if isinstance(template, str):
        return None, template
    if any(len(segment.encode()) > MAX_FILE_NAME_BYTES for segment in path.split("/")):
        return (
            None,
            f"A name in the file's path is longer than {MAX_FILE_NAME_BYTES} bytes.",
        )
    if "\0" in path:
        return None, "The file's path holds a null character."
    body = template.text(fields)
    if path.endswith(".pdf"):
        writer.save(
            path,
            render_text_pdf(
                body, template.text(fields, "header"), template.text(fields, "footer")
            ),
        )
    else:
        writer.save(path, template.docx(fields))
    return body, None
