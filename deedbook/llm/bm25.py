"""A BM25 inverted index that uses block-max WAND to find all entries (indexed documents) above a score threshold.

Each entry's term weights are normalized to sum to 1. A score is therefore the fraction of the entry's maximum BM25
score that a query matches, and a single threshold works for both short and long entries.

All posting lists are split into blocks at the same entry IDs (Dimopoulos, Nepomnyachiy and Suel, "Optimizing Top-k
Document Retrieval Strategies for Block-Max Indexes", 2013). This lets the block-max check be vectorized across many
queries, and a query's cursors scan only the blocks that pass it. An entry's most common terms, which occur in almost
every query and have low weight, are folded into the block's upper bound as a constant. A query therefore visits only
the blocks containing its rarer terms, regardless of the number of entries.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from deedbook.llm.words import offsets, slice_by_size, concat_ranges, find_runs

# Standard BM25 parameters: term frequency saturation and length normalization.
K1, B = 1.2, 0.75

BLOCK_ENTRIES = 4
# Maximum total weight of an entry's common terms, as a fraction of the threshold.
_COMMON_TERM_RATIO = 0.55
_BOUND_CELLS = 1 << 17
# Tolerances for floating-point error in weight sums, so an upper bound never falls below the actual score.
_ROUNDING, _PIVOT_SLACK = 1e-9, 1e-6


class InvertedIndex(NamedTuple):
    """Postings are sorted ``term << 32 | entry`` keys followed by a sentinel. ``block_bounds`` is indexed by term."""

    postings: np.ndarray
    weights: np.ndarray
    term_maxima: np.ndarray
    block_bounds: np.ndarray
    blocks: np.ndarray
    block_maxima: np.ndarray
    common_weights: np.ndarray
    threshold: float


class CollectionStats(NamedTuple):
    """Collection-wide statistics: document frequency per term (``holders``), entry count and mean entry length."""

    holders: np.ndarray
    entries: int
    mean_length: float


def build_index(
    terms: np.ndarray, lengths: np.ndarray, stats: CollectionStats, threshold: float
) -> InvertedIndex:
    """Build an index over one or more entries of a collection. The threshold must be positive.

    ``terms`` holds the concatenated term IDs of the entries. Scores do not depend on how the entries are sharded.
    """
    num_entries = len(lengths)
    doc_freqs = stats.holders
    vocabulary_size = len(stats.holders)
    keys = terms.astype(np.int64) << 32 | np.repeat(np.arange(num_entries), lengths)
    postings, term_freqs = np.unique(keys, return_counts=True)
    terms, entries = np.divmod(postings, 1 << 32)
    idf = np.log1p((stats.entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
    length_norm = K1 * (1 - B + B * lengths / stats.mean_length)
    weights = idf[terms] * term_freqs * (K1 + 1) / (term_freqs + length_norm[entries])
    weights /= np.bincount(entries, weights)[entries]
    term_maxima = np.zeros(vocabulary_size)
    np.maximum.at(term_maxima, terms, weights)
    doc_freq_order = np.lexsort((-doc_freqs[terms], entries))
    is_rare = np.empty(len(terms), bool)
    # Each entry's weights sum to 1, so subtracting the entry ID turns the global cumulative sum into a per-entry one.
    is_rare[doc_freq_order] = (
        weights[doc_freq_order].cumsum() - entries[doc_freq_order]
        > _COMMON_TERM_RATIO * threshold
    )
    common_weights = np.maximum.reduceat(
        np.bincount(entries, weights * ~is_rare),
        np.arange(0, num_entries, BLOCK_ENTRIES),
    )
    rare_terms = terms[is_rare]
    blocks = entries[is_rare] // BLOCK_ENTRIES
    run_starts, _ = find_runs(rare_terms, blocks)
    block_bounds = offsets(
        np.bincount(rare_terms[run_starts], minlength=vocabulary_size)
    )
    block_maxima = np.maximum.reduceat(weights[is_rare], run_starts)
    return InvertedIndex(
        np.append(postings, 1 << 62),
        weights,
        term_maxima,
        block_bounds,
        blocks[run_starts],
        block_maxima,
        common_weights,
        threshold,
    )


def search(
    index: InvertedIndex, queries: np.ndarray, terms: np.ndarray
) -> Iterator[tuple[int, int, float]]:
    """Yield each ``(query, entry, score)`` that meets the threshold. Query ``queries[i]`` contains ``terms[i]``."""
    threshold = index.threshold - _ROUNDING
    keys = np.sort(queries.astype(np.int64) << 32 | terms)
    keys = keys[np.diff(keys, prepend=-1) > 0]
    queries, terms = keys >> 32, keys & 0xFFFFFFFF
    query_offsets = offsets(np.bincount(queries))
    block_counts = np.diff(index.block_bounds)[terms]
    for query_batch in slice_by_size(
        np.diff(offsets(block_counts)[query_offsets]), _BOUND_CELLS
    ):
        term_slice = slice(
            query_offsets[query_batch.start], query_offsets[query_batch.stop]
        )
        block_indices = concat_ranges(
            index.block_bounds[terms[term_slice]], block_counts[term_slice]
        )
        query_blocks, inverse = np.unique_inverse(
            np.repeat(queries[term_slice], block_counts[term_slice]) << 32
            | index.blocks[block_indices]
        )
        upper_bounds = (
            np.bincount(inverse, index.block_maxima[block_indices])
            + index.common_weights[query_blocks & 0xFFFFFFFF]
        )
        candidate_queries, blocks = np.divmod(
            query_blocks[upper_bounds >= threshold], 1 << 32
        )
        cursor_counts = np.diff(query_offsets)[candidate_queries]
        for batch in slice_by_size(cursor_counts, _BOUND_CELLS):
            scan_ids = np.repeat(
                np.arange(batch.stop - batch.start), cursor_counts[batch]
            )
            hits = _wand(
                index,
                scan_ids,
                terms[
                    concat_ranges(
                        query_offsets[candidate_queries[batch]], cursor_counts[batch]
                    )
                ],
                blocks[batch],
                threshold,
            )
            yield from (
                (int(candidate_queries[batch.start + scan_id]), entry, score)
                for scan_id, entry, score in hits
            )


def _wand(
    index: InvertedIndex,
    scan_ids: np.ndarray,
    terms: np.ndarray,
    blocks: np.ndarray,
    threshold: float,
) -> Iterator[tuple[int, int, float]]:
    """Run many WAND scans in lockstep. Each scan covers one query and one block, with one cursor per query term."""
    targets = blocks * BLOCK_ENTRIES
    block_ends = (blocks + 1) * BLOCK_ENTRIES
    while len(scan_ids):
        positions = index.postings.searchsorted(terms << 32 | targets[scan_ids])
        entries = index.postings[positions] - (terms << 32)
        in_block = entries < block_ends[scan_ids]
        scan_ids = scan_ids[in_block]
        terms = terms[in_block]
        positions = positions[in_block]
        entries = entries[in_block]

        # The pivot is the first entry at which the cumulative sum of the cursors' max scores reaches the threshold.
        entry_order, (run_starts, counts) = np.argsort(
            scan_ids << 32 | entries
        ), find_runs(scan_ids)
        cumulative_bounds = np.append(0, index.term_maxima[terms[entry_order]].cumsum())
        active_scans = scan_ids[run_starts]
        pivot_ranks = np.maximum(
            cumulative_bounds.searchsorted(
                cumulative_bounds[run_starts] + threshold - _PIVOT_SLACK
            )
            - run_starts,
            1,
        )
        pivots = np.where(
            pivot_ranks <= counts,
            entries[entry_order[run_starts + np.minimum(pivot_ranks, counts) - 1]],
            block_ends[active_scans],
        )
        scores = np.add.reduceat(
            index.weights[positions] * (entries == targets[scan_ids]), run_starts
        )
        is_hit = scores >= threshold
        yield from zip(
            active_scans[is_hit].tolist(),
            targets[active_scans[is_hit]].tolist(),
            scores[is_hit].tolist(),
        )
        targets[active_scans] = np.maximum(pivots, targets[active_scans] + 1)
