"""Compute exact token counts for documents of any length by aligning overlapping chunks.

Tokenizing a whole text runs in a single task and needs about 100 times its size in memory. Long texts are therefore
split into overlapping chunks, which are encoded with offsets across the cluster. A chunk may tokenize differently from
the full text near its edges, so adjacent chunks are merged at a *stable boundary*: a position in their overlap, away
from both edges, where both start a pre-token (a word, number or run of punctuation).

This merge is exact. The model never merges across pre-tokens, and the pre-tokenizer scans left to right without
lookbehind, so two scans that start a pre-token at the same position agree from there on. The first chunk starts aligned
with the full text, and each boundary carries that alignment to the next chunk. If an overlap has no stable boundary,
for example inside a very long word, only those two chunks are re-encoded with a wider overlap. A text is split again
into larger chunks only if it contains a word longer than a whole chunk.
"""

import json
import unicodedata
from bisect import bisect_left
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import char_length, coalesce, col, expr, lit, octet_length
from tokenizers import Encoding, Tokenizer

from deedbook.functions.sql import to_columns
from deedbook.llm.corpus import text_key
from deedbook.llm.words import offsets, map_text_batches, split_words
from deedbook.operators.groups import first_per_group
from deedbook.operators.lineage import materialize, materialize_and_measure, union_all

_CHUNK_KEYS = ["text_key", "place"]
_WIDENING_FACTOR = 8
_LOOKAHEAD_CHARS = 4
_VOCABULARY_BYTES = 16 << 20
_SUMMARY_SCHEMA = "struct<n_tokens: long, head: map<long, long>, tail: map<long, long>>"

# Normalizers and leading pre-tokenizers, in tokenizer JSON format, that treat whitespace only as a word separator.
_WORD_LEVEL_NORMALIZERS = [
    *({"type": name} for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_LEVEL_PRE_TOKENIZERS = [
    *({"type": name} for name in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")),
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 32768, overlap: int = 256
) -> DataFrame:
    """Count the tokens in each text using a ``tokenizers`` file, without adding special tokens.

    Returns one row per input row with ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``n_chunks`` (the number of
    chunks merged). A text of at most ``chunk_chars`` characters is a single chunk and is counted without a shuffle. The
    tokenizer's truncation and padding settings are ignored. Null texts are treated as empty, and ids may be null or
    duplicated. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < 2 * overlap <= chunk_chars:
        raise ValueError("The overlap must be positive and at most half a chunk.")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    rows = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    rows = rows.withColumn("n_bytes", octet_length("text").cast("long"))
    is_long = (col("n_bytes") > chunk_chars) & (char_length("text") > chunk_chars)
    token_count = map_text_batches(
        "text", "long", partial(_make_count_fn, definition), _VOCABULARY_BYTES
    )
    short_counts = rows.filter(~is_long).withColumns(
        {"n_tokens": token_count, "n_chunks": lit(1).cast("long")}
    )
    long_rows = materialize(rows.filter(is_long).withColumn("text_key", text_key()))
    counts_by_key = _count_long_texts(
        long_rows.select("text_key", "text"), definition, chunk_chars, overlap
    )
    long_counts = long_rows.drop("text").join(counts_by_key, "text_key", "left")
    return union_all(
        df.select("doc_id", "n_bytes", "n_tokens", "n_chunks")
        for df in (short_counts, long_counts)
    )


def _count_long_texts(
    texts: DataFrame, definition: Broadcast, chunk_chars: int, overlap: int
) -> DataFrame:
    def summarize(column: str, width: int) -> Column:
        return map_text_batches(
            column,
            _SUMMARY_SCHEMA,
            partial(_make_summarize_fn, definition, chunk_chars, width),
        )

    chunks = materialize(
        _split_into_chunks(texts, chunk_chars, overlap).withColumn(
            "own", summarize("chunk", overlap)
        )
    )
    next_chunks = chunks.selectExpr(
        "text_key", "place - 1 AS place", "chunk AS next_chunk", "own AS next"
    )
    chunk_pairs = chunks.join(next_chunks, _CHUNK_KEYS, "left")
    aligned_dfs = []
    while True:
        chunk_counts, num_failed = materialize_and_measure(
            _align_chunk_counts(chunk_pairs), "count_if(gained IS NULL)"
        )
        aligned_dfs.append(chunk_counts.filter("gained IS NOT NULL"))
        failed = chunk_counts.filter("gained IS NULL").select(_CHUNK_KEYS)
        if not num_failed or overlap == chunk_chars:
            break
        overlap = min(overlap * _WIDENING_FACTOR, chunk_chars)
        extended_chunk = expr(
            f"concat(left(chunk, {chunk_chars}), left(next_chunk, {overlap}))"
        )
        widened = (
            failed.join(chunks, _CHUNK_KEYS)
            .join(next_chunks, _CHUNK_KEYS)
            .withColumn("chunk", extended_chunk)
        )
        chunk_pairs = widened.withColumn("own", summarize("chunk", overlap)).withColumn(
            "next", summarize("next_chunk", overlap)
        )
    counts = (
        union_all(aligned_dfs)
        .groupBy("text_key")
        .agg(*to_columns("sum(gained) AS n_tokens", "count(*) AS n_chunks"))
    )
    if not num_failed:
        return counts
    unaligned = texts.join(failed, "text_key", "left_semi")
    recounted = _count_long_texts(
        unaligned,
        definition,
        chunk_chars * _WIDENING_FACTOR,
        chunk_chars * _WIDENING_FACTOR // 2,
    )
    return counts.join(failed, "text_key", "left_anti").union(recounted)


def _split_into_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split each distinct text into chunks that overlap by ``overlap`` characters, distributed across the cluster."""
    split_texts = texts.selectExpr(
        "text_key", f"regexp_extract_all(text, '(?s).{{1,{chunk_chars}}}+', 0) AS parts"
    )
    chunks_expr = f"transform(parts, (part, at) -> concat_ws('', part, left(get(parts, at + 1), {overlap})))"
    chunks = split_texts.selectExpr(
        "text_key", f"posexplode({chunks_expr}) AS (place, chunk)"
    )
    # Drop a trailing chunk that fits in the overlap, since the previous chunk already contains it.
    required_chunks = chunks.filter(f"place = 0 OR char_length(chunk) > {overlap}")
    return first_per_group(required_chunks, _CHUNK_KEYS, "place")


def _align_chunk_counts(chunk_pairs: DataFrame) -> DataFrame:
    """Return each chunk's contribution to the token count, or null if it cannot be aligned with the next chunk.

    ``head`` and ``tail`` map each boundary to the number of tokens before it.
    """
    return chunk_pairs.selectExpr(
        *_CHUNK_KEYS,
        "array_min(array_intersect(map_keys(own.tail), map_keys(next.head))) AS boundary",
        "IF(next IS NULL, own.n_tokens, own.tail[boundary] - next.head[boundary]) AS gained",
    )


def _load(definition: Broadcast) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _make_summarize_fn(
    definition: Broadcast, chunk_chars: int, overlap: int
) -> Callable:
    tokenizer = _load(definition)
    # A chunk edge can split a special token, whose halves would then be tokenized as ordinary words.
    margin = max(
        [
            _LOOKAHEAD_CHARS,
            *(
                len(token.content)
                for token in tokenizer.get_added_tokens_decoder().values()
            ),
        ]
    )

    def summarize(chunk: str) -> tuple:
        encoding = tokenizer.encode(chunk, add_special_tokens=False)
        head, tail = (
            _find_pre_token_boundaries(
                chunk, encoding, start, range(margin, overlap - margin)
            )
            for start in (0, chunk_chars)
        )
        return len(encoding), head, tail

    return lambda chunks: [summarize(chunk) for chunk in chunks.to_pylist()]


def _find_pre_token_boundaries(
    chunk: str, encoding: Encoding, overlap_start: int, search_range: range
) -> list[tuple[int, int]]:
    """Return (offset from ``overlap_start``, preceding token count) for each pre-token start in ``search_range``."""
    boundaries = []
    first_idx = bisect_left(
        range(len(encoding)),
        overlap_start + search_range.start,
        key=lambda i: encoding.token_to_chars(i)[0],
    )
    for token_idx in range(max(first_idx, 1), len(encoding)):
        start = encoding.token_to_chars(token_idx)[0]
        if start - overlap_start not in search_range:
            break
        is_word_start = encoding.token_to_word(token_idx) != encoding.token_to_word(
            token_idx - 1
        )
        # Normalization can reorder combining marks or split a character in two, making the offset unreliable.
        if (
            is_word_start
            and encoding.token_to_chars(token_idx - 1)[1] <= start
            and not unicodedata.combining(chunk[start])
        ):
            boundaries.append((start - overlap_start, token_idx))
    return boundaries


def _make_count_fn(definition: Broadcast) -> Callable:
    """Build a token counter for single-chunk texts.

    If the tokenizer encodes words independently, each distinct word in a batch is encoded only once.
    """
    tokenizer = _load(definition)

    def count_by_text(texts: pa.Array) -> np.ndarray:
        # Encode one text at a time, because the batch API starts one thread per CPU core in every task.
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(map(len, encodings), np.int64, len(texts))

    def count_by_word(texts: pa.Array) -> np.ndarray:
        words = split_words(texts)
        return np.diff(
            offsets(count_by_text(words.vocabulary)[words.ids])[words.bounds]
        )

    return (
        count_by_word
        if _encodes_words_independently(json.loads(definition.value))
        else count_by_text
    )


def _encodes_words_independently(definition: dict) -> bool:
    normalizer = definition["normalizer"] or {"normalizers": []}
    pre_tokenizer = definition["pre_tokenizer"] or {}
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(
            step in _WORD_LEVEL_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and first_step in _WORD_LEVEL_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            token["content"].split() == [token["content"]]
            for token in definition["added_tokens"]
        )
    )
