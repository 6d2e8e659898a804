"""Near-duplicate removal using a Chosen Path similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). A text's *signature* has one
MinHash token for each of 128 hash functions, and two texts match on a token with probability equal to their Jaccard
similarity. Each tree node samples one or more hash functions and routes its texts to one child per token. The branching
factor is set so that a pair at the threshold shares one child in expectation, while less similar pairs separate
quickly. Small nodes are compared exhaustively, and enough independent trees are built to reach the target recall for
pairs at the threshold.

A tree node is identified by the hash of its path. Large nodes are split with a shuffle; nodes that fit in one task are
split locally. Candidate generation uses only signatures, and candidates are then verified on their full shingle sets.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from deedbook.functions.sql import to_columns
from deedbook.llm.corpus import text_key, without
from deedbook.llm.set_links import BLOCK_BYTES, SetLinker
from deedbook.llm.shingles import Shingling, merge_linked
from deedbook.llm.words import offsets, map_text_batches, concat_ranges, find_runs
from deedbook.operators.groups import skew_join
from deedbook.operators.lineage import materialize, materialize_and_measure, union_all

SIGNATURE_LENGTH = 128
MAX_LEAF_SIZE = 256
# Nodes near the root are large in any corpus, so each text's paths are expanded to this depth without a shuffle.
MIN_DEPTH = 3
# Capping the depth bounds the probability that a tree separates a similar pair.
MAX_DEPTH = 8

_PAIR_BATCH_SIZE = 1 << 14
_SKETCH_SCHEMA = "struct<n_shingles: long, signature: binary, paths: array<long>>"


class Forest(NamedTuple):
    """Forest parameters: tree count, branching factor, and the minimum matching tokens for a candidate pair."""

    trees: int
    branching: float
    least_agreement: int

    def recall(self, similarity: float) -> float:
        """Return a lower bound on the probability that a pair with this similarity becomes a candidate."""
        agreements = np.arange(self.least_agreement, SIGNATURE_LENGTH + 1)
        min_branches, extra_branch_prob = divmod(self.branching, 1)
        collision_prob = np.ones(len(agreements))
        for _ in range(MAX_DEPTH):
            miss_prob = 1 - collision_prob * agreements / SIGNATURE_LENGTH
            collision_prob = 1 - miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * miss_prob
            )
        return float(
            _agreement_probabilities(similarity)[agreements]
            @ (1 - (1 - collision_prob) ** self.trees)
        )

    def children(
        self, paths: np.ndarray, rows: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the child paths and their row indices, given that text ``tokens[rows[i]]`` is at ``paths[i]``."""
        min_branches, extra_branch_prob = divmod(self.branching, 1)
        branch_counts = int(min_branches) + (
            _splitmix64(paths) < extra_branch_prob * 2.0**64
        )
        branch_hashes = _splitmix64(
            np.repeat(paths, branch_counts)
            + concat_ranges(np.ones_like(branch_counts), branch_counts).astype(
                np.uint64
            )
        )
        rows = np.repeat(rows, branch_counts)
        return (
            _splitmix64(branch_hashes ^ tokens[rows, branch_hashes % SIGNATURE_LENGTH]),
            rows,
        )


def plan_forest(threshold: float, recall: float) -> Forest:
    """Return the smallest forest that reaches the target recall at the threshold.

    A quarter of the false negative budget is allocated to the signature filter.
    """
    if not (0.5 <= threshold <= 1 and 0 < recall <= 1 - 1e-12):
        raise ValueError(
            "The threshold must lie in [0.5, 1] and the recall in (0, 1 - 1e-12]."
        )
    min_agreement = int(
        np.searchsorted(_agreement_probabilities(threshold).cumsum(), (1 - recall) / 4)
    )
    forests = (
        Forest(num_trees, 1 / threshold, min_agreement) for num_trees in count(1)
    )
    return next(forest for forest in forests if forest.recall(threshold) >= recall)


def find_components(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99999,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find connected components of documents whose ``n``-word shingle sets have Jaccard similarity >= ``threshold``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
    component), ``kept`` (whether that is the row's own id) and ``row_key``. Every edge is verified on the full shingle
    sets. A pair exactly at the threshold is found with probability at least ``recall``, and more similar pairs with
    higher probability. Matching is case-insensitive for A to Z, and columns other than the id and text are ignored.

    A text with fewer than ``n`` words is a single shingle. Null texts and texts without words have no shingles and
    match nothing. Duplicate rows get the same result. A null id is matched like any other, but is kept only if its
    component has no non-null id. Empty input returns no rows.
    ``block_bytes`` is the number of bytes of text or signatures that one task compares at a time.
    """
    shingling = Shingling(n, ignore_case=True)
    forest = plan_forest(threshold, recall)
    sketch = map_text_batches(
        "text", _SKETCH_SCHEMA, lambda: partial(_compute_sketches, shingling, forest)
    )
    key_cols = text_key().alias("text_key"), text_key("doc_id").alias("row_key")
    sketches = materialize(
        docs.select("doc_id", *key_cols, sketch.alias("sketch"))
        .select("*", "sketch.*")
        .drop("sketch")
    )
    grouped_by_text = sketches.filter("n_shingles > 0").groupBy(
        "text_key", "signature", "paths"
    )
    distinct_texts = grouped_by_text.agg(F.min("doc_id").alias("first_id"))
    texts = materialize(
        distinct_texts.withColumn("node", monotonically_increasing_id())
    )

    linker = SetLinker(shingling, threshold, block_bytes)
    candidates = _generate_candidate_pairs(
        texts, forest, max(block_bytes // SIGNATURE_LENGTH, 2)
    )
    components = linker.classes(
        candidates, texts.select("node", "text_key"), docs.select(key_cols[0], "text")
    )
    text_roots = texts.join(components, "node", "left").selectExpr(
        "text_key", "first_id", "coalesce(component, node) AS root"
    )
    component_ids = skew_join(
        text_roots,
        text_roots.groupBy("root").agg(F.min("first_id").alias("lowest_id")),
        "root",
    )
    return skew_join(sketches, component_ids, "text_key").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(lowest_id, doc_id) AS component_id",
        "doc_id <=> component_id AS kept",
        "row_key",
    )


def deduplicate_by_component(docs: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` that ``find_components`` marks as kept, with all columns unchanged."""
    return without(
        docs,
        text_key("doc_id"),
        find_components(docs, **options).filter("NOT kept").select("row_key"),
    )


def _generate_candidate_pairs(
    texts: DataFrame, forest: Forest, max_texts_per_task: int
) -> DataFrame:
    """Return ``(node, neighbour)`` edges connecting all potentially similar texts that share a leaf."""
    signatures = texts.select("node", "signature")
    members = texts.selectExpr("node", "explode(paths) AS path")
    candidate_dfs = []
    for depth in range(MIN_DEPTH, MAX_DEPTH + 1):
        sizes = (
            members.groupBy("path")
            .agg(*to_columns("count(*) AS size", "min(node) AS neighbour"))
            .filter("size > 1")
        )
        sizes, num_large_nodes = materialize_and_measure(
            sizes, f"count_if(size > {max_texts_per_task})"
        )
        small_node_members = skew_join(
            members, sizes.filter(f"size <= {max_texts_per_task}"), "path", "left_semi"
        ).join(signatures, "node")
        partitioned = small_node_members.repartition("path").sortWithinPartitions(
            "path", "node"
        )
        candidate_dfs.append(
            partitioned.mapInArrow(
                partial(_search_nodes, forest, depth), "node long, neighbour long"
            )
        )
        if not num_large_nodes:
            break
        large_node_members = skew_join(
            members, sizes.filter(f"size > {max_texts_per_task}"), "path", "inner"
        )
        if depth == MAX_DEPTH:
            candidate_dfs.append(large_node_members.select("node", "neighbour"))
        else:
            to_expand = large_node_members.select("node", "path").join(
                signatures, "node"
            )
            members = materialize(
                to_expand.mapInArrow(
                    partial(_expand_paths, forest), "node long, path long"
                )
            )
    return union_all(candidate_dfs)


def _compute_sketches(
    shingling: Shingling, forest: Forest, texts: pa.Array
) -> pa.Array:
    """Compute each text's shingle count, signature (the low byte of each token) and paths at ``MIN_DEPTH``."""
    shingle_sets = shingling.sets(texts)
    tokens = _splitmix64(shingle_sets.min_hashes(SIGNATURE_LENGTH))
    nonempty_rows = np.flatnonzero(shingle_sets.sizes)
    roots = _splitmix64(~np.arange(forest.trees, dtype=np.uint64))
    paths = np.tile(roots, len(nonempty_rows))
    rows = np.repeat(nonempty_rows, forest.trees)
    for _ in range(MIN_DEPTH):
        paths, rows = forest.children(paths, rows, tokens)
    signatures = pa.array(map(bytes, tokens.astype(np.uint8)), pa.binary())
    path_lists = pa.ListArray.from_arrays(
        offsets(np.bincount(rows, minlength=len(texts))), paths.view(np.int64)
    )
    return pa.StructArray.from_arrays(
        [shingle_sets.sizes, signatures, path_lists],
        ["n_shingles", "signature", "paths"],
    )


def _expand_paths(
    forest: Forest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths, nodes, tokens = _unpack_batch(batch)
        paths, rows = forest.children(paths, np.arange(len(paths)), tokens)
        yield pa.record_batch({"node": nodes[rows], "path": paths.view(np.int64)})


def _search_nodes(
    forest: Forest, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare signatures within each leaf under the given tree nodes and link each text to its component's root."""
    for batch in _rebatch_by_path(batches):
        paths, nodes, tokens = _unpack_batch(batch)
        edges = [np.zeros((2, 0), np.int64)]
        for rows in _iter_leaves(forest, paths, np.arange(len(paths)), tokens, depth):
            roots = merge_linked(
                np.arange(len(rows)),
                partial(_signatures_match, forest, tokens[rows]),
                _PAIR_BATCH_SIZE,
            )
            edges.append(nodes[[rows, rows[roots]]])
        sources, neighbours = np.concatenate(edges, axis=1)
        yield pa.record_batch({"node": sources, "neighbour": neighbours}).filter(
            sources != neighbours
        )


def _rebatch_by_path(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by path so that no path spans two batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_path_start = np.searchsorted(
            combined["path"].to_numpy(), combined["path"][-1].as_py()
        )
        yield combined[:last_path_start]
        pending = [combined[last_path_start:]]
    yield from pending


def _iter_leaves(
    forest: Forest, paths: np.ndarray, rows: np.ndarray, tokens: np.ndarray, depth: int
) -> Iterator[np.ndarray]:
    """Yield the row indices of each leaf at or below ``paths`` that contains more than one text."""
    order = np.argsort(paths, kind="stable")
    paths, rows = paths[order], rows[order]
    for start, end in pairwise([*find_runs(paths)[0].tolist(), len(rows)]):
        if end - start > MAX_LEAF_SIZE and depth < MAX_DEPTH:
            yield from _iter_leaves(
                forest,
                *forest.children(paths[start:end], rows[start:end], tokens),
                tokens,
                depth + 1,
            )
        elif end - start > 1:
            yield rows[start:end]


def _signatures_match(
    forest: Forest, tokens: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return (tokens[left, None] == tokens[right]).sum(
        axis=2, dtype=np.uint8
    ) >= forest.least_agreement


def _unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokens = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8).reshape(
        -1, SIGNATURE_LENGTH
    )
    return batch["path"].to_numpy().view(np.uint64), batch["node"].to_numpy(), tokens


def _agreement_probabilities(similarity: float) -> np.ndarray:
    """Return the binomial probabilities that two signatures match on exactly 0, 1, ... tokens."""
    binomial_coeffs = [
        float(math.comb(SIGNATURE_LENGTH, k)) for k in range(SIGNATURE_LENGTH + 1)
    ]
    agreements = np.arange(SIGNATURE_LENGTH + 1)
    return (
        binomial_coeffs
        * similarity**agreements
        * (1 - similarity) ** (SIGNATURE_LENGTH - agreements)
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each unsigned 64-bit value."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
