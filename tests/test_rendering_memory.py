"""Tests that worker memory usage stays bounded while rendering documents."""

import pyarrow as pa

from deedbook.sources import document_files
from tests.support.memory import measure_peak_bytes
from tests.support.office import docx

RESULT_SCHEMA = pa.RecordBatch.from_pylist([{"body_text": ""}]).schema


def render_numbered_documents(root, batch):
    result_batches = document_files._render_batches(root, RESULT_SCHEMA, [batch])
    texts = (
        text
        for result_batch in result_batches
        for text in result_batch["body_text"].to_pylist()
    )
    assert all(
        text == f"№ {number}"
        for number, text in zip(range(len(batch) - 1), texts, strict=True)
    )


def test_peak_memory_stays_bounded_as_document_and_directory_counts_grow(tmp_path):
    def measure_render_memory(num_documents):
        template = {
            "content": docx("№ {{ number }}"),
            "fields": None,
            "generated_file_path": None,
        }
        documents = [
            {"fields": {"number": str(n)}, "generated_file_path": f"{n:0200}/a.docx"}
            for n in range(num_documents)
        ]
        root = tmp_path / str(num_documents)
        batch = pa.RecordBatch.from_pylist([template, *documents])
        peak_bytes = measure_peak_bytes(render_numbered_documents, root.as_uri(), batch)
        assert len(list(root.glob("*/a.docx"))) == num_documents
        return peak_bytes

    assert measure_render_memory(6000) < 1.3 * measure_render_memory(1500)
