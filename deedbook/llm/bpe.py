"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Each word starts as a doubly linked list of bytes. A priority queue orders candidate merges of adjacent symbols by
rank, then position. A merge invalidates the entries for neighboring pairs; these stale entries stay in the queue and
are skipped when popped (lazy deletion). Encoding a word of ``n`` bytes is ``O(n log n)``. No shuffle is required.
"""

import json
import re
import sys
from array import array
from collections.abc import Callable, Iterator
from functools import cache, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from deedbook.llm.corpus import temp_column_name
from deedbook.llm.words import SLICE_BYTES, offsets, map_text_batches, slice_by_size

# Memory limit of the per-task word cache, and the overhead per cache entry excluding its characters and token IDs.
_CACHE_BYTES, _ENTRY_BYTES = 96 << 20, 130
_MERGED = -1


class Vocabulary(NamedTuple):
    """Lookup tables for encoding and decoding, parsed from a tokenizer file."""

    byte_ids: list[int]
    # ``ranks[left][right]`` is the 1-based merge rank, and ``results[rank]`` is the merged token's ID. ``ranks`` ends
    # with an empty dict, which handles lookups for symbols marked ``_MERGED``.
    ranks: list[dict[int, int]]
    results: list[int]
    added_tokens: dict[str, int]
    spellings: list[bytes]


def load_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level BPE file in the ``tokenizers`` format. Raise ``ValueError`` for any other tokenizer type."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    token_to_id = config["model"]["vocab"]
    byte_to_char = _bytes_to_unicode()
    ranks = [{} for _ in range(max(token_to_id.values()) + 2)]
    merged_ids = [_MERGED]
    for rank, merge in enumerate(config["model"]["merges"], 1):
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        ranks[token_to_id[left]][token_to_id[right]] = rank
        merged_ids.append(token_to_id[left + right])
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}
    token_bytes = [b""] * (max((token_to_id | added_tokens).values()) + 1)
    for token, token_id in (token_to_id | added_tokens).items():
        token_bytes[token_id] = (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
    return Vocabulary(
        [token_to_id[char] for char in byte_to_char],
        ranks,
        merged_ids,
        added_tokens,
        token_bytes,
    )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, output_col: str = "token_ids"
) -> DataFrame:
    """Encode each full text and add or replace ``output_col`` with its token IDs.

    No special tokens are inserted, but any that appear in the text map to their own IDs. Null and empty texts produce
    an empty list. Rows are encoded independently, other columns are preserved, and empty input produces empty output.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    return docs.withColumn(
        output_col,
        map_text_batches(
            "text",
            "array<int>",
            partial(_make_encode_fn, broadcast_vocab, _character_classes()),
        ),
    )


def decode_tokens(
    df: DataFrame,
    vocabulary: Vocabulary,
    input_col: str = "token_ids",
    output_col: str = "decoded_text",
) -> DataFrame:
    """Decode the token IDs in ``input_col``, including special tokens, and add or replace ``output_col`` with the text.

    A null list decodes to an empty string, null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD.
    Rows are decoded independently, other columns are preserved, and empty input produces empty output.
    """
    broadcast_token_bytes = df.sparkSession.sparkContext.broadcast(vocabulary.spellings)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = _make_decode_fn(broadcast_token_bytes.value)
        for id_lists in batches:
            lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            yield from (
                decode(id_lists[chunk])
                for chunk in slice_by_size(lengths, SLICE_BYTES // 4)
            )

    return df.withColumn(output_col, arrow_udf(decode_batches, "string")(input_col))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Fuse ``encode_texts`` and ``decode_tokens`` into one UDF, so each task uses one Python worker instead of two.

    If ``packed`` is true, ``token_ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    classes = _character_classes()
    output_cols = ["token_ids", "decoded_text"]
    struct_col = temp_column_name()

    def make_round_trip_fn() -> Callable:
        encode = _make_encode_fn(broadcast_vocab, classes)
        decode = _make_decode_fn(Vocabulary(*broadcast_vocab.value).spellings)

        def round_trip(texts: pa.Array) -> pa.Array:
            id_lists = encode(texts)
            return pa.StructArray.from_arrays(
                [_pack_token_ids(id_lists) if packed else id_lists, decode(id_lists)],
                output_cols,
            )

        return round_trip

    result_type = f"struct<token_ids: {'binary' if packed else 'array<int>'}, decoded_text: string>"
    result_df = docs.withColumn(
        struct_col, map_text_batches("text", result_type, make_round_trip_fn)
    )
    return result_df.withColumns(
        {name: col(struct_col)[name] for name in output_cols}
    ).drop(struct_col)


def merge_symbols(
    symbols: list[int], ranks: list[dict[int, int]], merged_ids: list[int]
) -> list[int]:
    """Apply a ``Vocabulary``'s merges to a word's symbols, lowest rank first, breaking ties by leftmost position."""
    # Append a sentinel that never merges. Through index -1, it also acts as the first symbol's predecessor.
    symbols = [*symbols, _MERGED]
    size = len(symbols)
    prev_pos = list(range(-1, size - 1))
    next_pos = list(range(1, size + 1))
    # Pack rank and position into one integer, which compares faster than a tuple.
    queue = [
        rank * size + pos
        for pos in range(size - 2)
        if (rank := ranks[symbols[pos]].get(symbols[pos + 1]))
    ]
    heapify(queue)
    while queue:
        rank, pos = divmod(heappop(queue), size)
        second_pos = next_pos[pos]
        if ranks[symbols[pos]].get(symbols[second_pos]) != rank:
            continue
        merged = merged_ids[rank]
        left = prev_pos[pos]
        right = next_pos[second_pos]
        symbols[pos], symbols[second_pos] = merged, _MERGED
        next_pos[pos], prev_pos[right] = right, pos
        if rank := ranks[symbols[left]].get(merged):
            heappush(queue, rank * size + left)
        if rank := ranks[merged].get(symbols[right]):
            heappush(queue, rank * size + pos)
    return [symbol for symbol in symbols if symbol != _MERGED]


class _CachingEncoder(dict):
    """Encodes text as packed 32-bit token IDs, using a memory-bounded word cache."""

    def __init__(
        self, vocabulary: Vocabulary, letter: str, number: str, space: str
    ) -> None:
        self._vocabulary, self._bytes = vocabulary, 0
        # A pre-token never spans a word and its trailing whitespace, so text can first be split cheaply there.
        self._words = re.compile(f"[{space}]*+[^{space}]+|[{space}]+").findall
        self._pre_tokens = re.compile(
            f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
            f"|[{space}]+(?![^{space}])|[{space}]+"
        ).findall
        longest_first = sorted(vocabulary.added_tokens, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

    def encode(self, text: str) -> bytes:
        parts = self._around_added(text)
        parts[0::2] = [
            b"".join(map(self.__getitem__, self._words(part))) for part in parts[0::2]
        ]
        parts[1::2] = [
            array("i", [self._vocabulary.added_tokens[token]]).tobytes()
            for token in parts[1::2]
        ]
        return b"".join(parts)

    def __missing__(self, word: str) -> bytes:
        pre_tokens = self._pre_tokens(word)
        if len(pre_tokens) > 1:
            packed = b"".join(map(self.__getitem__, pre_tokens))
        else:
            byte_ids, ranks, merged_ids, _, _ = self._vocabulary
            packed = array(
                "i",
                merge_symbols(
                    [byte_ids[byte] for byte in word.encode()], ranks, merged_ids
                ),
            ).tobytes()
        self[word] = packed
        self._bytes += _ENTRY_BYTES + 4 * len(word) + len(packed)
        if self._bytes > _CACHE_BYTES:
            self.clear()
            self._bytes = 0
        return packed


def _make_encode_fn(shared: Broadcast, classes: tuple[str, str, str]) -> Callable:
    encoder = _CachingEncoder(Vocabulary(*shared.value), *classes)

    def encode(texts: pa.Array) -> pa.Array:
        packed = [encoder.encode(text) for text in texts.to_pylist()]
        list_offsets = offsets(np.array([len(ids) // 4 for ids in packed]))
        return pa.ListArray.from_arrays(
            list_offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    return encode


def _make_decode_fn(token_bytes: list[bytes]) -> Callable:
    lookup_table = pa.array([*token_bytes, b""], pa.binary())
    unknown_id = len(token_bytes)

    def decode(id_lists: pa.Array) -> pa.Array:
        token_ids = id_lists.flatten().fill_null(-1).to_numpy()
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        pieces = lookup_table.take(
            np.where((0 <= token_ids) & (token_ids < unknown_id), token_ids, unknown_id)
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets(lengths), pieces), b"")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    return decode


def _pack_token_ids(id_lists: pa.Array) -> pa.Array:
    ids = id_lists.values.to_numpy().astype("<u4")
    return pa.array(
        [
            ids[start:end].tobytes()
            for start, end in pairwise(id_lists.offsets.to_pylist())
        ],
        pa.binary(),
    )


@cache
def _character_classes() -> tuple[str, ...]:
    """Return the character ranges for letters, numbers and whitespace, for use in Python regular expressions.

    The ranges are derived from the ``tokenizers`` library because it uses a different Unicode version than Python.
    """
    all_chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    splitters = (
        Split(Regex(f"{pattern}+"), "removed", invert=True)
        for pattern in (r"\p{L}", r"\p{N}", r"\s")
    )
    return tuple(
        "".join(
            f"{run[0]}-{run[-1]}" for run, _ in splitter.pre_tokenize_str(all_chars)
        )
        for splitter in splitters
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(substitutes)
        for byte in range(256)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
