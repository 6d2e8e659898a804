"""Tokenize texts into flat arrays of token IDs, so a task can process thousands of documents per NumPy call."""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Words are delimited by ASCII whitespace. These patterns behave the same in Python and Java.
SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 4 << 20

_UNSPACED_LETTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\pM*"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """A batch of tokenized texts. Text ``i`` is ``ids[bounds[i]:bounds[i + 1]]``, and IDs index the vocabulary."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each token position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def ngram_starts(self, n: int) -> np.ndarray:
        """Return the start positions of all n-grams that do not cross a text boundary."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - n + 1, 0))

    def ngram_ids(self, starts: np.ndarray, n: int) -> np.ndarray:
        """Dictionary-encode the n-grams at ``starts`` as zero-based IDs. Only identical n-grams share an ID."""
        ngrams = np.stack([self.ids[starts + offset] for offset in range(n)], axis=1)
        packed = pa.Array.from_buffers(
            pa.binary(n * ngrams.itemsize), len(ngrams), [None, pa.py_buffer(ngrams)]
        )
        return packed.dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token. Unlike token IDs, hashes are stable across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Decode each token span into a space-separated string."""
        tokens = self.vocabulary.take(self.ids[concat_ranges(starts, lengths)])
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets(lengths), tokens),
            pa.scalar(" ", tokens.type),
        )

    def numbered_as(self, vocabulary: pa.Array) -> "Words":
        """Re-encode the texts with another vocabulary, using -1 for out-of-vocabulary tokens."""
        id_mapping = (
            pc.index_in(self.vocabulary, vocabulary.cast(self.vocabulary.type))
            .fill_null(-1)
            .to_numpy()
        )
        return Words(id_mapping[self.ids], self.bounds, vocabulary)


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace without normalizing them. A null text has no tokens."""
    return _dictionary_encode(pc.ascii_split_whitespace(texts))


def split_terms(texts: pa.Array, rewrites: Mapping[str, str] | None = None) -> Words:
    """Tokenize texts into case-folded, NFKD-normalized alphanumeric terms.

    In scripts written without spaces, each letter is a term. ``rewrites`` maps regular expressions to replacements,
    which are applied within each word before punctuation is removed.
    """
    words = split_words(texts)
    normalized = pc.utf8_lower(
        pc.utf8_upper(pc.utf8_normalize(words.vocabulary, "NFKD"))
    )
    for pattern, replacement in {**(rewrites or {}), _UNSPACED_LETTER: r" \0 "}.items():
        normalized = pc.replace_substring_regex(normalized, pattern, replacement)
    terms = _dictionary_encode(
        pc.split_pattern_regex(
            pc.replace_substring(normalized, "ß", "ss"), r"[^\pL\pM\pN]+"
        )
    )
    counts = terms.counts[words.ids]
    return Words(
        terms.ids[concat_ranges(terms.bounds[words.ids], counts)],
        offsets(counts)[words.bounds],
        terms.vocabulary,
    )


def _dictionary_encode(token_lists: pa.Array) -> Words:
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    bounds = offsets(is_nonempty)[
        offsets(pc.list_value_length(token_lists).fill_null(0).to_numpy())
    ]
    return Words(encoded.indices.to_numpy(), bounds, encoded.dictionary)


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of the n-gram starting at each position, ignoring text boundaries."""
    hashes = np.zeros(max(len(word_hashes) - n + 1, 0), np.uint64)
    for offset in range(n):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(32))


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding the slice's last item, is below ``limit``."""
    starts, lengths = find_runs(offsets(sizes)[:-1] // limit)
    return map(slice, starts.tolist(), (starts + lengths).tolist())


def map_text_batches(
    column: str,
    result_type: str,
    transform_factory: Callable[[], Callable],
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a Python function to a text column as an Arrow UDF, in size-bounded slices of rows.

    ``transform_factory`` is called once per task. It returns a function that maps an Arrow array of texts, with nulls
    replaced by empty strings, to an Arrow array or a list of values of the SQL type ``result_type``.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = transform_factory()
        for batch in batches:
            texts = batch.fill_null("")
            for row_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), slice_bytes
            ):
                yield pa.array(transform(texts[row_slice]), arrow_type)

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return arrow_udf(transform_batches, spark_type).asNondeterministic()(column)
