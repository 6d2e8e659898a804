"""Tests for substring deduplication against a reference that indexes every window in a dict."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from deedbook.llm import jobs
from deedbook.llm.repeats import find_repeats, remove_repeats
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    mutate_text,
    create_df,
    generate_text,
    reference_span_dedup,
    split_words,
)

pytestmark = pytest.mark.scenario


def outcome(trimmed_df):
    return to_multiset(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in trimmed_df.collect()
    )


@pytest.mark.parametrize("crowded_above", [4096, 2])
def test_removes_all_repeats_regardless_of_skew_threshold(strained, crowded_above):
    passage = generate_text(1, 60)
    common_phrase = generate_text(2, 9)
    rng = random.Random(0)
    texts = [
        f"{generate_text(seed, seed)} {passage} {generate_text(-seed, 20)}"
        for seed in range(10, 20)
    ]
    texts += [
        f"{generate_text(seed, 15)} {common_phrase} {generate_text(seed % 3, 15)}"
        for seed in range(20, 50)
    ]
    texts += [mutate_text(passage, seed, 2) for seed in range(8)] + [passage] * 20
    texts += [" ".join(rng.choices("ab", k=rng.randint(10, 300))) for _ in range(40)]
    texts += [
        "la " * 500,
        "la " * 12,
        "la " * 13,
        generate_text(3, 60_000),
        mutate_text(generate_text(3, 60_000), 1, 900),
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = list(zip(rng.sample(range(-(2**62), 2**62, 2**50), len(texts)), texts))
    rows += [
        rows[0],
        (rows[1][0], passage),
        (None, passage),
        (None, generate_text(4, 30)),
        (5, generate_text(4, 30)),
        (None, None),
    ]
    trimmed_df = find_repeats(
        create_df(strained, rows), shard_bytes=50_000, crowded_above=crowded_above
    )
    assert outcome(trimmed_df) == to_multiset(reference_span_dedup(rows))


def test_handles_duplicate_rows_exceeding_shard_size(spark):
    rows = [(1, generate_text(1, 20)), (3, generate_text(1, 40)), (None, None)] + [
        (2, generate_text(1, 30))
    ] * 200
    docs_df = corpora.with_clashing_columns(create_df(spark, rows))
    trimmed_df = find_repeats(docs_df, shard_bytes=5000)
    assert outcome(trimmed_df) == to_multiset(reference_span_dedup(rows))
    assert trimmed_df.dtypes == find_repeats(docs_df).dtypes


def test_handles_window_shorter_than_anchor(spark):
    rows = [
        (seed, generate_text(seed % 7, 5) + " " + generate_text(seed, 4))
        for seed in range(30)
    ]
    assert outcome(find_repeats(create_df(spark, rows), window=3)) == to_multiset(
        reference_span_dedup(rows, 3)
    )


def test_does_not_match_across_document_boundaries(spark):
    words = generate_text(1, 14).split()
    halves = [" ".join(words[:7]), " ".join(words[7:])] * 30
    rows = list(enumerate([" ".join(words)] * 9 + halves))
    assert outcome(find_repeats(create_df(spark, rows))) == to_multiset(
        reference_span_dedup(rows)
    )


def test_reports_removed_spans_and_preserves_whitespace(spark):
    passage = " ".join(generate_text(1, 13).split())
    rows = [
        (1, f" first\t{passage}"),
        (2, f"a\tb\n{passage.replace(' ', '  ')} c\n\nd"),
    ]
    first, second = find_repeats(create_df(spark, rows)).orderBy("doc_id").collect()
    assert (first.text, first.removed_spans) == (rows[0][1], [])
    assert (second.text, second.removed_spans) == ("a\tb\nc\n\nd", [(2, 13)])


def test_preserves_other_columns_and_drops_fully_duplicated_rows(spark):
    docs_df = corpora.with_clashing_columns(
        create_df(
            spark,
            [(1, generate_text(1, 20)), (2, generate_text(1, 20)), (3, None), (4, "")],
        )
    )
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(deduplicated_df.collect()) == sorted(
        docs_df.filter("doc_id <> 2").collect()
    )
    assert remove_repeats(docs_df.limit(0)).collect() == []


def test_job_matches_reference_sql_and_shuffles_texts_once(spark):
    connection = duckdb.connect()
    connection.register(
        "documents", pq.read_table(f"{corpora.get_sample_folder()}/documents.parquet")
    )
    expected = connection.execute(
        Path(jobs.__file__).with_name("repeated_passages.sql").read_text()
    ).fetchall()
    result_df = jobs.repeated_passages(spark, corpora.get_sample_folder())
    assert to_multiset(result_df.collect()) == to_multiset(expected)
    assert any(n_removed for _, _, n_removed, _ in expected)
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 2)
