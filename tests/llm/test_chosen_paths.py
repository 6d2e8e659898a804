"""Tests for the Chosen Path similarity join, checked against a brute-force all-pairs comparison."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from deedbook.llm import chosen_paths, jobs
from deedbook.llm.chosen_paths import (
    MIN_DEPTH,
    MAX_DEPTH,
    find_components,
    deduplicate_by_component,
    plan_forest,
)
from deedbook.llm.shingles import Shingling, merge_linked
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    mutate_text,
    create_df,
    ngrams,
    generate_text,
    split_words,
)


def brute_force_dedup(rows):
    """Return each row's ID, shingle count, component ID and whether the row is kept."""
    lowercased_rows = [
        (doc_id, re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        for doc_id, text in rows
    ]
    shingle_counts = [
        (
            len(set(ngrams(words, min(3, len(words)))))
            if (words := split_words(text))
            else 0
        )
        for _, text in lowercased_rows
    ]
    clusters = corpora.reference_similarity_clusters(lowercased_rows, 3, 0.85)
    return [
        (doc_id, count, component_id, doc_id == component_id)
        for (doc_id, component_id, _), count in zip(clusters, shingle_counts)
    ]


@pytest.mark.parametrize(
    "threshold, recall", [(0.85, 0.99999), (0.8, 0.9), (0.5, 0.99), (1, 0.999)]
)
def test_forest_uses_minimum_trees_for_target_recall(threshold, recall):
    forest = plan_forest(threshold, recall)
    assert (
        forest._replace(trees=forest.trees - 1).recall(threshold)
        < recall
        <= forest.recall(threshold)
    )
    assert forest.recall(threshold / 3) < 0.01


def test_per_tree_collision_rate_matches_theory():
    # Two 39-word texts that differ in their last three words share 34 of 40 shingles.
    texts = [f"{generate_text(i // 2, 36)} a{i} b{i} c{i}" for i in range(800)]
    forest = plan_forest(0.85, 0.99999)._replace(trees=400)
    sketches = chosen_paths._compute_sketches(Shingling(3), forest, pa.array(texts))
    tokens = np.array(
        [list(signature) for signature in sketches.field("signature").to_pylist()],
        np.uint8,
    )
    paths = sketches.field("paths").flatten().to_numpy().view(np.uint64)
    row_indices = sketches.field("paths").value_parent_indices().to_numpy()
    for _ in range(MIN_DEPTH, MAX_DEPTH):
        paths, row_indices = forest.children(paths, row_indices, tokens)
    shared_leaf_count = sum(
        count == 2
        for count in Counter(zip(paths.tolist(), (row_indices // 2).tolist())).values()
    )
    assert (tokens[0::2] == tokens[1::2]).mean() == pytest.approx(0.85, abs=0.01)
    assert shared_leaf_count / (400 * forest.trees) == pytest.approx(1, abs=0.2)


def test_merging_similar_items_takes_linear_number_of_comparisons():
    values = np.append(np.zeros(5000), [1, 2, 3, 9, 10, 20])
    comparison_counts = []

    def are_linked(left, right):
        comparison_counts.append(len(left) * len(right))
        return np.abs(values[left, None] - values[right]) <= 1

    assert merge_linked(np.arange(len(values)), are_linked, 1).tolist() == [
        0
    ] * 5003 + [5003, 5003, 5005]
    assert sum(comparison_counts) < 8 * len(values)


@pytest.mark.scenario
@pytest.mark.parametrize("block_bytes", [4 << 20, 6000], ids=["in tasks", "in crowds"])
def test_components_match_brute_force(strained, block_bytes):
    chain_words = generate_text(7, 400).split()
    texts = [mutate_text(generate_text(1, 150), seed, seed % 7) for seed in range(400)]
    texts += [
        " ".join(chain_words[start : start + 39])
        for start in (*range(0, 200, 3), 202, 206)
    ]
    texts += [
        f"{generate_text(4, 100)} {generate_text(seed, 12)}" for seed in range(200, 280)
    ] + [f"{generate_text(4, 100)} {generate_text(200, 11)}"]
    texts += [generate_text(2, 40)] * 50 + [
        generate_text(2, 40).replace(" ", "\t").replace("a", "A"),
        generate_text(2, 40).upper(),
    ]
    texts += [generate_text(3, 30_000), mutate_text(generate_text(3, 30_000), 1, 300)]
    texts += ["a b", "A  b", "a", "a a a", "a a a a", *EDGE_CASE_TEXTS * 2]
    rows = [(2**40 - 7 * i, text) for i, text in enumerate(texts)]
    rows += [
        rows[3],
        (rows[4][0], generate_text(9, 20)),
        (None, generate_text(2, 40)),
        (None, "alone with no id"),
    ]
    components_df = find_components(
        create_df(strained, rows), 3, 0.85, block_bytes=block_bytes
    )
    assert to_multiset(components_df.drop("row_key").collect()) == to_multiset(
        brute_force_dedup(rows)
    )


@pytest.mark.scenario
def test_deduplication_keeps_first_rows_of_each_component_unchanged(spark):
    text = generate_text(1, 200)
    rows = [(5, text), (5, text), (7, generate_text(2, 9)), (8, None), (9, "")]
    rows += [(6, text), (None, text), (7, mutate_text(text, 1, 1))]
    docs_df = corpora.with_clashing_columns(create_df(spark, rows))
    deduplicated_df = deduplicate_by_component(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(row[:2] for row in deduplicated_df.collect()) == to_multiset(
        rows[:5]
    )


@pytest.mark.scenario
@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_handles_empty_input_and_blank_texts(spark, rows):
    assert to_multiset(
        find_components(create_df(spark, rows)).drop("row_key").collect()
    ) == to_multiset(brute_force_dedup(rows))


@pytest.mark.scenario
def test_job_matches_brute_force_on_sample_data(spark):
    expected = brute_force_dedup(
        corpora.read_sample_rows("documents", "doc_id", "text", scale="sf0.01")
    )
    assert to_multiset(
        jobs.near_duplicate_components(
            spark, corpora.get_sample_folder("sf0.01")
        ).collect()
    ) == to_multiset(expected)
    assert not all(is_kept for *_, is_kept in expected)


@pytest.mark.scenario
def test_job_matches_reference_sql(spark):
    actual = jobs.near_duplicate_components(
        spark, corpora.get_sample_folder()
    ).collect()
    assert to_multiset(actual) == to_multiset(
        corpora.run_reference_sql("near_duplicate_components", "documents")
    )
