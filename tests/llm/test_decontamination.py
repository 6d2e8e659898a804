"""Tests for Block-Max WAND, checked against exhaustive scoring, and for detection of synthetic benchmark items."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from deedbook.llm import bm25, jobs
from deedbook.llm.decontamination import (
    drop_contaminated,
    split_question_answer,
    with_benchmark_matches,
)
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    mutate_text,
    create_df,
    ngrams,
    generate_text,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


def reference_bm25_scores(entries, query):
    mean_length = sum(map(len, entries)) / len(entries)
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    for entry in entries:
        weights = {
            term: math.log(
                1 + (len(entries) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            * (
                2.2
                * term_freq
                / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / mean_length))
            )
            for term, term_freq in Counter(entry).items()
        }
        yield sum(weight for term, weight in weights.items() if term in query) / sum(
            weights.values()
        )


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6, 1.0])
def test_wand_retrieves_exactly_the_entries_above_the_threshold(threshold, monkeypatch):
    monkeypatch.setattr(bm25, "_BOUND_CELLS", 3000)
    rng = random.Random(1)
    entries, queries = (
        [
            rng.choices(
                range(150),
                [1 / (1 + rank) for rank in range(150)],
                k=rng.randint(1, max_length),
            )
            for _ in range(90)
        ]
        for max_length in (20, 60)
    )
    queries += entries[:5]
    lengths = np.array(list(map(len, entries)))
    doc_freqs = [sum(term in e for e in entries) for term in range(150)]
    stats = bm25.CollectionStats(np.array(doc_freqs), len(entries), lengths.mean())
    index = bm25.build_index(np.concatenate(entries), lengths, stats, threshold)
    query_ids = np.repeat(np.arange(len(queries)) * 2, list(map(len, queries)))
    hits = bm25.search(index, query_ids, np.concatenate(queries))
    actual = {(query_id, entry_id): score for query_id, entry_id, score in hits}
    expected = {
        (2 * i, entry_id): score
        for i, query in enumerate(queries)
        for entry_id, score in enumerate(reference_bm25_scores(entries, query))
        if score >= threshold - 1e-9
    }
    assert expected and actual == pytest.approx(expected)


@pytest.mark.scenario
@pytest.mark.parametrize("index_chars", [16 << 20, 2500])
def test_detects_items_regardless_of_position_and_formatting(spark, index_chars):
    items = [
        (
            item_id,
            generate_text(item_id, 10 + 2 * item_id),
            generate_text(100 + item_id, 1 + item_id),
        )
        for item_id in range(1, 20)
    ]
    items += [
        items[0],
        (20, generate_text(20, 300), generate_text(120, 200)),
        (21, generate_text(21, 12), generate_text(121, 90)),
    ]
    items += [
        (22, None, generate_text(22, 9)),
        (23, "Who wrote", "it?"),
        (24, None, None),
        (None, generate_text(25, 15), ""),
    ]
    items += [
        (26, "世界上最高的山是哪一座？", "珠穆朗玛峰"),
        (27, generate_text(27, 60), generate_text(127, 8)),
    ]
    item_texts = {
        item_id: f"{question or ''} {answer}" for item_id, question, answer in items
    }
    contaminated_cases = [
        (
            f"{generate_text(500 + offset, offset)} {item_texts[19]} {generate_text(700, 90)}",
            [19],
        )
        for offset in range(0, 200, 7)
    ]
    contaminated_cases += [
        (item_texts[1], [1]),
        (item_texts[2].upper().replace(" ", ",\n“"), [2]),
        (f"{generate_text(701, 50)} {mutate_text(item_texts[15], 1, 3)}", [15]),
        (
            f"{item_texts[3]} {generate_text(702, 30_000)} {item_texts[20]} {item_texts[3]}",
            [3, 20],
        ),
        (
            f"{generate_text(703, 99)} {generate_text(21, 12)} {generate_text(704, 99)}",
            [21],
        ),
        (f"{item_texts[None]} {item_texts[22]}", [None, 22]),
        (f"{generate_text(705, 70)} who wrote it {generate_text(706, 70)}", [23]),
        ("老师问世界上最高的山是哪一座珠穆朗玛峰学生答道", [26]),
        (
            f"{generate_text(707, 99)} {generate_text(127, 8)} {generate_text(708, 99)}",
            [27],
        ),
    ]
    clean_texts = [generate_text(seed, 400) for seed in range(800, 830)] + [
        " ".join(sorted(item_texts[9].split())),
        *EDGE_CASE_TEXTS,
    ]
    clean_texts += ["who wrote", "it wrote who", generate_text(106, 7)]
    cases = contaminated_cases + [(text, []) for text in clean_texts]
    docs_df = create_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    actual = with_benchmark_matches(
        docs_df, create_df(spark, items, ITEMS_SCHEMA), index_chars=index_chars
    ).collect()
    assert [[match.item_id for match in row.matches] for row in sorted(actual)] == [
        expected_ids for _, expected_ids in cases
    ]
    overlaps = {match.item_id: match[2:] for row in actual for match in row.matches}
    assert (overlaps[19], overlaps[20], overlaps[21], overlaps[22]) == (
        (1, 1),
        (1, 1),
        (1, 0),
        (0, 1),
    )


@pytest.mark.scenario
def test_partial_copies_match_brute_force_regardless_of_index_sharding(spark):
    rng, expected = random.Random(0), {}
    items = [
        [
            generate_text(seed + 99 * max_words, rng.randint(8, max_words)).split()
            for max_words in (40, 20)
        ]
        for seed in range(30)
    ]
    tokenized_docs = [
        [*item[0], *item[1]][rng.randrange(25) :][: rng.randrange(5, 45)]
        for item in items * 4
    ]
    tokenized_docs = [
        mutate_text(" ".join(words), 0, min(i % 3, len(words))).split()
        for i, words in enumerate(tokenized_docs)
    ]
    for doc_id, words in enumerate(tokenized_docs):
        scores, doc_ngrams = list(
            reference_bm25_scores([part for item in items for part in item], words)
        ), ngrams(words, 4)
        for item_id, (question, answer) in enumerate(items):
            match_starts = [
                start
                for start, ngram in enumerate(ngrams(question + answer, 4))
                if ngram in doc_ngrams
            ]
            matched_positions = {
                position
                for start in match_starts
                for position in range(start, start + 4)
            }
            question_match_count = sum(
                position < len(question) for position in matched_positions
            )
            score = max(scores[2 * item_id : 2 * item_id + 2])
            overlaps = question_match_count / len(question), (
                len(matched_positions) - question_match_count
            ) / len(answer)
            if score >= 0.45 and max(overlaps) >= 0.6 and len(matched_positions) >= 8:
                expected[doc_id, item_id] = (round(score, 6), *overlaps)
    docs_df = create_df(
        spark,
        [(doc_id, " ".join(words)) for doc_id, words in enumerate(tokenized_docs)],
    )
    items_df = create_df(
        spark,
        [(item_id, *map(" ".join, item)) for item_id, item in enumerate(items)],
        ITEMS_SCHEMA,
    )
    for index_chars in (16 << 20, 2000):
        actual = with_benchmark_matches(
            docs_df, items_df, index_chars=index_chars
        ).collect()
        assert {
            (row.doc_id, match.item_id): match[1:]
            for row in actual
            for match in row.matches
        } == expected
    assert 20 < len(expected) < 100


@pytest.mark.scenario
def test_splits_item_text_at_answer_label_or_last_third(spark):
    items_df = create_df(
        spark,
        [(1, "Why? Answer: so\nit is"), (2, "a b c d e f"), (3, None)],
        "item_id long, text string",
    )
    expected = [(1, "Why?", "Answer: so it is"), (2, "a b c d", "e f"), (3, None, None)]
    assert to_multiset(split_question_answer(items_df).collect()) == to_multiset(
        expected
    )


@pytest.mark.scenario
def test_drop_contaminated_preserves_clean_rows(spark):
    items_df = create_df(spark, [(1, generate_text(1, 20), "straße")], ITEMS_SCHEMA)
    rows = [
        (1, f"{generate_text(1, 20)} straße".upper()),
        (1, generate_text(2, 20)),
        (1, generate_text(2, 20)),
        (None, None),
    ]
    docs_df = corpora.with_clashing_columns(create_df(spark, rows))
    assert drop_contaminated(docs_df, items_df).collect() == docs_df.collect()[1:]
    assert drop_contaminated(docs_df, items_df.limit(0)).collect() == docs_df.collect()
    assert drop_contaminated(docs_df.limit(0), items_df).collect() == []
    assert with_benchmark_matches(docs_df, items_df).first().matches == [(1, 1, 1, 1)]


@pytest.mark.scenario
def test_job_matches_substring_search_on_sample_data(spark):
    items = [
        text.upper()
        for (text,) in corpora.read_sample_rows("benchmark", "text", scale="sf0.01")
    ]
    docs = corpora.read_sample_rows("documents", "doc_id", "text", scale="sf0.01")
    expected = {
        doc_id for doc_id, text in docs if any(map(text.upper().__contains__, items))
    }
    actual = jobs.benchmark_leaks(spark, corpora.get_sample_folder("sf0.01")).collect()
    assert len(actual) == len(docs)
    assert expected and {row.doc_id for row in actual if row.contaminated} == expected
