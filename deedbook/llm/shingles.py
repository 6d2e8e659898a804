"""Build shingle sets for the texts in a single task and cluster them by exhaustive pairwise comparison."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deedbook.functions.union_find import union_classes
from deedbook.llm.words import Words, ngram_hashes, offsets, split_words

_MAX_MATRIX_CELLS = 1 << 22


class ShingleSets(NamedTuple):
    """Distinct (text, shingle) entries, sorted by text. The ids in ``shingles`` are exact but local to this task."""

    owners: np.ndarray
    shingles: np.ndarray
    hashes: np.ndarray
    sizes: np.ndarray

    def min_hashes(self, num_perm: int) -> np.ndarray:
        """Return one MinHash signature per text using ``num_perm`` fixed permutations, or zeros for an empty set."""
        hashes = self.hashes.astype(np.uint32)
        non_empty = np.flatnonzero(self.sizes)
        starts = offsets(self.sizes)[non_empty]
        permuted = np.empty_like(hashes)
        signatures = np.zeros((len(self.sizes), num_perm), np.uint64)
        # Multiplying by an odd number permutes the 32-bit hashes.
        for i, multiplier in enumerate(
            np.random.RandomState(0).randint(0, 1 << 32, num_perm, np.uint32) | 1
        ):
            signatures[non_empty, i] = np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts
            )
        return signatures

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count the shingles shared by each pair of ``left`` and ``right`` texts. Counts for self-pairs are not valid."""
        is_left = np.bincount(left, minlength=len(self.sizes)) > 0
        is_shared = (np.bincount(self.shingles) > 1) & (
            np.bincount(self.shingles, is_left[self.owners]) > 0
        )
        entry_mask = is_shared[self.shingles]
        rows = self.owners[entry_mask]
        columns = offsets(is_shared)[self.shingles[entry_mask]]
        counts = np.zeros((len(left), len(right)), np.int64)
        num_columns = int(is_shared.sum())
        batch_width = max(_MAX_MATRIX_CELLS // len(self.sizes), 1)
        for start in range(0, num_columns, batch_width):
            in_batch = (columns >= start) & (columns < start + batch_width)
            incidence = np.zeros(
                (len(self.sizes), min(batch_width, num_columns - start)), np.float32
            )
            incidence[rows[in_batch], columns[in_batch] - start] = 1
            counts += (incidence[left] @ incidence[right].T).astype(np.int64)
        return counts


class Shingling(NamedTuple):
    """Settings for shingles of ``n`` consecutive words. ``ignore_case`` applies to ASCII letters only."""

    n: int
    ignore_case: bool = False

    def sets(self, texts: pa.Array) -> ShingleSets:
        """Build each text's shingle set. A text with fewer than ``n`` words has one shingle, or none if it has no words."""
        words = split_words(pc.ascii_lower(texts) if self.ignore_case else texts)
        pad_counts = np.where(words.counts > 0, np.maximum(self.n - words.counts, 0), 0)
        padded = Words(
            np.insert(
                words.ids,
                np.repeat(words.bounds[1:], pad_counts),
                len(words.vocabulary),
            ),
            offsets(words.counts + pad_counts),
            pa.concat_arrays([words.vocabulary, pa.array([""], words.vocabulary.type)]),
        )
        starts = padded.ngram_starts(self.n)
        shingle_ids = padded.ngram_ids(starts, self.n)
        hashes = np.empty(len(shingle_ids), np.uint64)
        hashes[shingle_ids] = ngram_hashes(padded.hashes(), self.n)[starts]
        packed_keys = np.sort(padded.text_at(starts) << 32 | shingle_ids)
        text_indices, shingles = np.divmod(
            packed_keys[np.diff(packed_keys, prepend=-1) > 0], 1 << 32
        )
        return ShingleSets(
            text_indices,
            shingles,
            hashes[shingles],
            np.bincount(text_indices, minlength=len(texts)),
        )


def merge_linked(
    roots: np.ndarray, are_linked: Callable, pair_batch_size: int
) -> np.ndarray:
    """Merge clusters until no links remain between them, and return each item's root.

    A cluster is identified by its root, the lowest item in it. ``are_linked(left, right)`` takes two arrays of items
    and returns a boolean matrix of linked pairs. Items in the largest cluster are never compared with each other, so a
    group made up mostly of near duplicates needs only a few comparisons per item.
    """
    roots, pending = roots.copy(), np.arange(len(roots))
    while len(pending) > 1:
        outside_largest = pending[
            roots[pending] != np.bincount(roots[pending]).argmax()
        ]
        if not len(outside_largest):
            break
        batch = outside_largest[: max(pair_batch_size // len(pending), 1)]
        left, right = np.nonzero(are_linked(batch, pending))
        roots = union_classes(roots, batch[left], pending[right])
        pending = np.delete(pending, np.searchsorted(pending, batch))
    return roots
