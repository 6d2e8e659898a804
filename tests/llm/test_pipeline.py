"""End-to-end tests for the corpus pipeline, from synthetic documents to tokens."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from deedbook.cli import get_module_jobs
from deedbook.llm import jobs
from deedbook.llm.corpus import get_tokenizer_path
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, mutate_text, create_df, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(900, 30)


def run_pipeline_on_rows(spark, folder, rows):
    documents = [
        (doc_id, text, None, "web", len(text) if text else None)
        for doc_id, text in rows
    ]
    corpora.with_clashing_columns(
        create_df(spark, documents, DOCUMENTS_SCHEMA)
    ).write.parquet(f"{folder}/documents.parquet")
    create_df(
        spark, [(1, BENCHMARK_ITEM), (None, None)], "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    result = corpus_pipeline.run_pipeline(spark, str(folder), f"{folder}/out").collect()
    return result, [
        pq.read_table(f"{folder}/out/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]


@pytest.mark.scenario
def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    shared_text = generate_text(800, 60)
    unique_text = generate_text(4, 40) + "\n"
    clean_docs = {
        1: generate_text(1, 200),
        2: f"{generate_text(2, 50)} {shared_text}",
        3: generate_text(3, 20_000),
        None: generate_text(5, 80),
    }
    rows = [
        *clean_docs.items(),
        (1, clean_docs[1]),
        (4, unique_text + shared_text),
        (10, clean_docs[1]),
        (11, mutate_text(clean_docs[1], 1, 1)),
    ]
    rows += [
        (12, shared_text),
        (13, f"{generate_text(13, 70)} {BENCHMARK_ITEM}"),
        (14, generate_text(14, 90).replace(" ", " | ")),
    ]
    result, stage_tables = run_pipeline_on_rows(
        spark, tmp_path, [*rows, *enumerate(EDGE_CASE_TEXTS, 20), (None, None)]
    )
    doc_ids_by_stage = [
        sorted(table["doc_id"].fill_null(0).to_pylist()) for table in stage_tables
    ]
    assert doc_ids_by_stage[0] == [0, 1, 1, 2, 3, 4, 10, 11, 12, 13]
    assert doc_ids_by_stage[1:] == [
        [0, 1, 2, 3, 4, 12, 13],
        [0, 1, 2, 3, 4, 13],
        [0, 1, 2, 3, 4],
    ]
    columns = pq.read_table(f"{tmp_path}/documents.parquet").column_names
    assert all(table.column_names == columns for table in stage_tables)
    assert all(
        row["n_chars"] == len(row["text"]) for row in stage_tables[-1].to_pylist()
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.BYTE_TOKENIZER))
    assert {
        row.doc_id: tokenizer.decode(row.token_ids) for row in result
    } == clean_docs | {4: unique_text}
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in result)


@pytest.mark.scenario
def test_empty_input_produces_empty_output(spark, tmp_path):
    result, stage_tables = run_pipeline_on_rows(spark, tmp_path, [])
    assert result == [] and not any(map(len, stage_tables))


@pytest.mark.scenario
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stages_pass_through_null_and_empty_texts(spark, name, stage):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None)]
    result = stage(
        spark,
        corpora.with_clashing_columns(create_df(spark, rows)),
        corpora.get_sample_folder(),
    ).collect()
    if name == "bpe_encoding":
        assert {row.doc_id: row.n_tokens > 0 for row in result} == {
            doc_id: bool(text) for doc_id, text in rows
        }
    else:
        assert corpora.to_multiset(row[:2] for row in result) == corpora.to_multiset(
            rows
        )


def test_cli_exposes_one_job_per_operator():
    assert len(get_module_jobs(jobs)) == 13
