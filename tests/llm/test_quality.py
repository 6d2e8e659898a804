"""Tests for quality metrics against a pure-Python reference, and for per-group thresholds."""

import math
import random
import unicodedata
from collections import Counter

import pytest

from deedbook.llm import jobs, quantile_sketch
from deedbook.llm.quality import filter_quality, evaluate_quality
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_df,
    ngrams,
    generate_text,
    split_words,
)

pytestmark = pytest.mark.scenario

SCHEMA = "doc_id long, text string, lang string, source string"


def counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = ngrams(words, 8)
    window_counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if window_counts[window] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def generate_symbol_heavy_text(seed):
    return generate_text(seed, 80).replace(" ", "* ")


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    rng = random.Random(0)
    values = sorted([0.0] * 150 + [rng.lognormvariate(0, 5) for _ in range(850)])
    values_df = create_df(
        spark,
        [(0, index % 7, value) for index, value in enumerate(values)],
        "g int, part int, v double",
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.sketch(values_df, ["g", "part"], "v"), ["g"]
    )
    assert to_multiset(merged_df.collect()) == to_multiset(
        quantile_sketch.sketch(values_df, ["g"], "v").collect()
    )
    estimates = quantile_sketch.estimate_quantiles(
        merged_df, ["g"], low=0.1, quarter=0.25, half=0.5, top=1
    ).first()
    expected = 1000, 0, values[249], values[499], values[999]
    assert estimates[1:] == pytest.approx(expected, rel=quantile_sketch.RELATIVE_ERROR)


def test_counts_match_python_reference(strained):
    rng = random.Random(0)
    repeated_text = generate_text(1, 15)
    texts = [" ".join(rng.choices("ab", k=size)) for size in range(5, 70, 3)]
    texts += [
        f"{repeated_text} {generate_text(2, n_words)} {repeated_text}"
        for n_words in (69, 70)
    ] + [generate_text(3, 19), generate_text(3, 20), "x " * 9]
    texts += [
        "a\n a\na\r\na\n\n\n \n \n#*$%&|<>!",
        f"{generate_text(4, 40_000)} {generate_text(4, 100)}",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, None, None)
        for doc_id, text in [*enumerate(texts), (0, texts[0]), (None, texts[5])]
    ]
    results = evaluate_quality(create_df(strained, rows, SCHEMA)).collect()
    assert to_multiset(row[:7] for row in results) == to_multiset(
        counts(doc_id, text) for doc_id, text, _, _ in rows
    )
    assert all(row.kept is False for row in results if row.base_failed)


def test_outlier_thresholds_depend_on_source(spark):
    rows = [(seed, generate_text(seed, 80), "en", "books") for seed in range(200)]
    rows += [
        (seed, generate_symbol_heavy_text(seed), "en", None) for seed in range(200, 260)
    ]
    test_groups = [
        ("en", "books"),
        ("en", None),
        ("en", "too small a source"),
        (None, None),
    ]
    rows += [
        (-1 - index, generate_symbol_heavy_text(0), *group)
        for index, group in enumerate(test_groups)
    ]
    results = evaluate_quality(create_df(spark, rows, SCHEMA)).collect()
    assert {
        row.doc_id: row.failed_signals for row in results if not row.kept
    } == dict.fromkeys((-1, -3, -4), ["symbols_per_word"])


def test_filter_preserves_schema_and_valid_rows(spark):
    valid_rows = [
        (seed, generate_text(seed, 60), "en", "web") for seed in (1, 1, 2, 3, 4)
    ] + [(None, generate_text(5, 60), None, None)]
    invalid_rows = [
        (1, "too short", "en", "web"),
        (None, None, None, None),
        (9, generate_symbol_heavy_text(9), "en", "web"),
    ]
    docs_df = corpora.with_clashing_columns(
        create_df(spark, valid_rows + invalid_rows, SCHEMA)
    )
    filtered_df = filter_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(row[:4] for row in filtered_df.collect()) == to_multiset(
        valid_rows
    )
    assert filter_quality(docs_df.limit(0)).collect() == []


def test_filter_decisions_match_exact_quartiles_within_sketch_error(spark):
    def compute_signals(text):
        words = split_words(text)
        lines = [line for line in text.split("\n") if split_words(line)]
        characters = "".join(words)
        return (
            len(characters) / len(words),
            sum(char in "#*$%&|<>" for char in characters) / len(words),
            sum(unicodedata.category(char)[0] in "LM" for char in characters)
            / len(characters),
            1 - len(set(lines)) / len(lines),
            math.log(len(set(words)), len(words)),
        )

    docs = corpora.read_sample_rows(
        "documents", "doc_id", "text", "lang", "source", scale="sf0.01"
    )
    valid_docs = [
        (doc_id, compute_signals(text), group)
        for doc_id, text, *group in docs
        if not counts(doc_id, text)[-1]
    ]
    rules = [
        (0.6, "low high"),
        (0.04, "high"),
        (0.1, "low"),
        (0.15, "high"),
        (0.06, "low"),
    ]
    kept_by_id = dict(
        jobs.quality_verdicts(spark, corpora.get_sample_folder("sf0.01"))[
            "doc_id", "kept"
        ].collect()
    )
    n_borderline = 0
    for doc_id, values, group in valid_docs:
        peer_groups = [
            [
                peer_signals
                for _, peer_signals, peer_key in valid_docs
                if peer_key[:level] == group[:level]
            ]
            for level in (2, 1, 0)
        ]
        excesses = []
        for value, peer_values, (min_iqr, tails) in zip(
            values,
            zip(*next(peers for peers in peer_groups if len(peers) >= 50)),
            rules,
        ):
            q1, q3 = (
                sorted(peer_values)[math.ceil(len(peer_values) * quantile) - 1]
                for quantile in (0.25, 0.75)
            )
            deviation = max(
                {"low": q1 - value, "high": value - q3}[tail] for tail in tails.split()
            )
            excesses.append(
                (
                    deviation - 3 * max(q3 - q1, min_iqr),
                    7 * q3 * quantile_sketch.RELATIVE_ERROR,
                )
            )
        allowed_decisions = {
            all(excess <= sign * error for excess, error in excesses)
            for sign in (-1, 1)
        }
        assert kept_by_id[doc_id] in allowed_decisions
        n_borderline += len(allowed_decisions) - 1
    assert n_borderline < 10 < len(valid_docs) - sum(kept_by_id.values())


def test_filter_decisions_agree_with_held_out_labels(spark):
    labels = dict(
        corpora.read_sample_rows("labels", "doc_id", "quality", scale="sf0.01")
    )
    results = jobs.quality_verdicts(
        spark, corpora.get_sample_folder("sf0.01")
    ).collect()
    docs = corpora.read_sample_rows("documents", "doc_id", "text", scale="sf0.01")
    assert to_multiset(row[:7] for row in results) == to_multiset(
        counts(*row) for row in docs
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in results if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
