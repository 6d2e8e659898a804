"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import numpy as np
import pyarrow as pa
import pytest

from deedbook.llm import jobs
from deedbook.llm.near_duplicates import (
    Banding,
    _compute_band_hashes,
    choose_banding,
    drop_near_duplicates,
    similarity_join,
)
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    mutate_text,
    create_df,
    generate_text,
    reference_similarity_clusters,
)


@pytest.mark.parametrize(
    "threshold, recall",
    [(0.8, 0.999999), (0.5, 0.9), (0.95, 0.99), (0.01, 0.99), (1, 0.9)],
)
def test_banding_meets_target_recall_with_fewest_bands(threshold, recall):
    bands, rows = choose_banding(threshold, recall)
    assert (
        Banding(bands - 1, rows).recall(threshold)
        < recall
        <= Banding(bands, rows).recall(threshold)
    )


def test_band_collisions_match_theoretical_rate():
    # Two texts of 94 words that differ only in their last ten share 80 of 100 n-grams.
    texts = [
        f"{generate_text(seed, 84)} {generate_text(seed + seed_offset, 10)}"
        for seed in range(1, 1500)
        for seed_offset in (10_000, 20_000)
    ]
    buckets = np.array(
        _compute_band_hashes(5, Banding(35, 5), pa.array(texts)).to_pylist()
    )
    collisions = (buckets[0::2] == buckets[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(35 * 0.8**5, rel=0.03)
    assert collisions.var() == pytest.approx(35 * 0.8**5 * (1 - 0.8**5), rel=0.15)
    assert collisions.min() > 0


@pytest.mark.scenario
@pytest.mark.parametrize("block_bytes", [2 << 20, 5000])
def test_clusters_and_link_counts_match_brute_force(strained, block_bytes):
    words = generate_text(7, 400).split()
    texts = [mutate_text(generate_text(1, 150), seed, seed % 5) for seed in range(60)]
    texts += [" ".join(words[start : start + 94]) for start in range(0, 200, 10)]
    texts += [" ".join(words[start : start + 94]) for start in (201, 212)]
    texts += (
        [generate_text(seed, 30) for seed in range(100, 120)]
        + [generate_text(2, 40)] * 50
        + [generate_text(2, 40).replace(" ", "\t")]
    )
    texts += [
        generate_text(3, 30_000),
        mutate_text(generate_text(3, 30_000), 1, 300),
        "a b c",
        "a  b c",
        "a b",
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = [(2**40 - 7 * index, text) for index, text in enumerate(texts)]
    rows += [
        rows[3],
        (rows[4][0], generate_text(9, 20)),
        (None, generate_text(100, 30)),
        (None, "alone with no id"),
    ]
    joined_df = similarity_join(create_df(strained, rows), block_bytes=block_bytes)
    assert to_multiset(joined_df.drop("text_key").collect()) == to_multiset(
        reference_similarity_clusters(rows)
    )


@pytest.mark.scenario
def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    text = generate_text(1, 200)
    rows = [(5, text), (5, text), (6, text), (None, text), (7, mutate_text(text, 1, 1))]
    rows += [(7, generate_text(2, 9)), (8, None), (9, "")]
    docs_df = corpora.with_clashing_columns(create_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(row[:2] for row in deduplicated_df.collect()) == to_multiset(
        [rows[0], *rows[5:]]
    )


@pytest.mark.scenario
@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_similarity_join_handles_empty_input_and_null_text(spark, rows):
    assert to_multiset(
        similarity_join(create_df(spark, rows)).drop("text_key").collect()
    ) == to_multiset(reference_similarity_clusters(rows))


@pytest.mark.scenario
def test_job_matches_reference_on_sample_data(spark):
    expected = reference_similarity_clusters(
        corpora.read_sample_rows("documents", "doc_id", "text")
    )
    assert to_multiset(
        jobs.near_duplicate_classes(spark, corpora.get_sample_folder()).collect()
    ) == to_multiset(expected)
    assert any(n_links for _, _, n_links in expected)
