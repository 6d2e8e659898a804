"""Tests for token counting and BPE against the tokenizers library run on unchunked texts."""

import hashlib
import random
import struct
import sys
from array import array
from collections import defaultdict
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deedbook.llm import bpe, jobs
from deedbook.llm.corpus import get_tokenizer_path
from deedbook.llm.token_counts import count_tokens
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, to_multiset, create_df, generate_text
from tests.support.scans import intermediate_tables

# Fragments with context-dependent tokenization: contractions, special tokens, combining marks, whitespace runs.
EDGE_CASE_FRAGMENTS = [
    *"'s 't 're 'll ' '' s re <|endoftext|> <|startoftext|> <|endof text|> <|ENDOFTEXT|>".split(),
    *"İ ΟΔΟΣ ß 12 3.5 ... 中文 😀".split(),
    *[" ", "  ", "\n", "\t\n ", " ", "\u0085", "\x1c", "é", "̣̇", "ᄀ", "ᅡ", "̈́"],
    *["the", "aaaa", "Hello", "\x00", "՘", " ", "क़", "≠"],
]


@cache
def library(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def vocabulary():
    return bpe.load_vocabulary(get_tokenizer_path(jobs.BYTE_TOKENIZER))


@cache
def encoder():
    return bpe._CachingEncoder(vocabulary(), *bpe._character_classes())


def reference_token_ids(text, name=jobs.BYTE_TOKENIZER):
    return library(name).encode(text or "", add_special_tokens=False).ids


def generate_edge_case_texts(count, max_fragments):
    rng = random.Random(0)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, max_fragments)))
        for _ in range(count)
    ]


@pytest.mark.scenario
@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER])
def test_chunked_token_counts_match_unchunked_counts(strained, name):
    texts = (
        generate_edge_case_texts(300, 400)
        + generate_edge_case_texts(300, 30)
        + [generate_text(1, 3000)[:size] for size in range(90, 300, 5)]
    )
    texts += [
        "x" * 3000,
        f"a{' ' * 700}b",
        "e" + "̣́" * 300,
        "<|endoftext|>" * 60,
        "'re" * 200,
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (0, texts[1]), (None, texts[2])]
    docs_df = corpora.with_clashing_columns(create_df(strained, rows))
    results = count_tokens(
        docs_df, get_tokenizer_path(name), chunk_chars=100, overlap=50
    ).collect()
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(text, name)))
        for doc_id, text in rows
    ]
    assert to_multiset(row[:3] for row in results) == to_multiset(expected)
    assert sum(row.n_chunks > 3 for row in results) > 100


@pytest.mark.scenario
def test_widens_overlap_only_for_misaligned_chunk_boundaries(spark):
    rows = [
        (size, "word " * 190 + "x" * size + " word" * (1810 - size // 5))
        for size in (0, 200, 700)
    ]
    with intermediate_tables(spark) as written_tables:
        results = count_tokens(
            create_df(spark, rows),
            get_tokenizer_path(jobs.WORD_TOKENIZER),
            200,
            overlap=64,
        ).collect()
    expected = [
        (size, 10_000, len(reference_token_ids(text, jobs.WORD_TOKENIZER)))
        for size, text in rows
    ]
    assert sorted(results) == [
        (*row, n_chunks) for row, n_chunks in zip(expected, [50, 50, 6])
    ]
    assert sorted(
        table.rows for table in written_tables if "gained" in table.columns
    ) == [5, 6, 150]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=30
    ).map("".join)
)
def test_encoding_matches_reference_tokenizer(text):
    assert array("i", encoder().encode(text)).tolist() == reference_token_ids(text)


def test_character_classes_match_reference_across_unicode_planes():
    code_points = [
        code_point
        for code_point in range(0, sys.maxunicode, 37)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert array("i", encoder().encode(text)).tolist() == reference_token_ids(text)


def test_merge_skips_stale_entries_and_breaks_ties_left_to_right():
    def apply_merges(symbols, *merges):
        ranks = defaultdict(dict)
        for rank, (left, right, _) in enumerate(merges, 1):
            ranks[left][right] = rank
        return bpe.merge_symbols(
            symbols, ranks, [None, *(result for _, _, result in merges)]
        )

    assert apply_merges([1, 2, 3], (2, 3, 23), (1, 2, 12)) == [1, 23]
    assert apply_merges([1] * 5, (1, 1, 11), (11, 11, 1111)) == [1111, 1]
    assert apply_merges([]) == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(get_tokenizer_path(jobs.WORD_TOKENIZER))


@pytest.mark.scenario
def test_encode_decode_round_trip_preserves_text(spark):
    texts = [
        *generate_edge_case_texts(50, 60),
        "ab" * 50_000,
        generate_text(1, 50_000),
        *EDGE_CASE_TEXTS * 2,
    ]
    docs_df = corpora.with_clashing_columns(
        create_df(spark, [(None, text) for text in texts])
    ).selectExpr("*", "1 token_ids")
    decoded = bpe.decode_tokens(
        bpe.encode_texts(docs_df, vocabulary()), vocabulary()
    ).collect()
    assert [(row.token_ids, row.decoded_text) for row in decoded] == [
        (reference_token_ids(text), text or "") for text in texts
    ]


@pytest.mark.scenario
def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    rng = random.Random(0)
    id_sequences = [
        rng.choices([*range(90, 260), 50256, 50257, 99_999], k=12) for _ in range(300)
    ] + [[]]
    tokens_df = create_df(
        spark,
        [(ids,) for ids in [*id_sequences, None, [None, -1, 64]]],
        "token_ids array<int>",
    )
    expected = [
        library(jobs.BYTE_TOKENIZER).decode(ids, skip_special_tokens=False)
        for ids in id_sequences
    ]
    assert [
        row.decoded_text for row in bpe.decode_tokens(tokens_df, vocabulary()).collect()
    ] == [*expected, "", "a"]


@pytest.mark.scenario
def test_empty_input_produces_empty_output(spark):
    assert (
        count_tokens(
            create_df(spark, []), get_tokenizer_path(jobs.WORD_TOKENIZER)
        ).collect()
        == []
    )
    assert (
        bpe.decode_tokens(
            bpe.encode_texts(create_df(spark, []), vocabulary()), vocabulary()
        ).collect()
        == []
    )


@pytest.mark.scenario
def test_jobs_match_reference_on_sample_data(spark):
    expected_counts, expected_round_trips = [], []
    for doc_id, text in corpora.read_sample_rows("documents", "doc_id", "text"):
        n_tokens, ids = len(
            reference_token_ids(text, jobs.WORD_TOKENIZER)
        ), reference_token_ids(text)
        expected_counts.append((doc_id, len(text.encode()), n_tokens, n_tokens > 2048))
        checksums = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected_round_trips.append((doc_id, len(ids), *checksums))
    assert to_multiset(
        row[:4]
        for row in jobs.token_counts(spark, corpora.get_sample_folder()).collect()
    ) == to_multiset(expected_counts)
    assert to_multiset(
        jobs.token_round_trips(spark, corpora.get_sample_folder()).collect()
    ) == to_multiset(expected_round_trips)
