"""Verify near-duplicate candidates on their full shingle sets without materializing all pairs in a group.

Each connected component of the candidate graph is a *candidate group*, identified by the ``area`` column. Each text is
shuffled once to its group, where all pairs are compared. Only enough edges to span each cluster are emitted, along with
link counts if requested.

Groups too large for one task are split by prefix filtering: two similar texts must share one of the rarest shingles of
each (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008). This loses no matches
and prunes texts that share only boilerplate. Each remaining group has a *core* of texts already known to be in the same
cluster, so only non-core texts are compared with the rest, one pair of blocks at a time.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from deedbook.functions.sql import to_columns
from deedbook.functions.union_find import union_classes
from deedbook.llm.corpus import bloom_semi_join
from deedbook.llm.shingles import ShingleSets, Shingling, merge_linked
from deedbook.llm.words import offsets, map_text_batches
from deedbook.operators.graphs import connected_components
from deedbook.operators.groups import first_per_group, skew_join
from deedbook.operators.lineage import materialize, materialize_and_measure, union_all

BLOCK_BYTES = 4 << 20
# Approximate cap on texts per block, which bounds the number of pairs even when texts are short.
_MAX_BLOCK_TEXTS = 1024
# The anchor texts of an oversized group take up about 1 / _ANCHOR_SHARE of a block.
_ANCHOR_SHARE = 16
_PAIR_BATCH_SIZE = 1 << 19
_TILE_KEYS = ["area", "low_block", "high_block"]


@dataclass(frozen=True)
class SetLinker:
    """Link texts whose shingle sets meet a Jaccard similarity threshold, using exact rational arithmetic.

    Both public methods take ``candidates`` as (``node``, ``neighbour``) edges and find every link within each connected
    component of that graph. ``keys`` maps each node to its ``text_key``. ``contents`` holds the ``text`` for each key
    and may contain duplicates.
    """

    shingling: Shingling
    threshold: float
    block_bytes: int = BLOCK_BYTES

    def classes(
        self, candidates: DataFrame, keys: DataFrame, contents: DataFrame
    ) -> DataFrame:
        """Return the ``component`` of each ``node`` that is directly or transitively linked to a lower node.

        An oversized group is first split into partitions, with a few anchor texts replicated to all of them. This
        merges near duplicates into one cluster, and the largest cluster becomes the core.
        """
        texts, num_oversized = self._gather(candidates, keys, contents)
        is_anchor = (
            f"node = area OR pmod(xxhash64(node, area), {_ANCHOR_SHARE} * parts) = 0"
        )
        part_expr = f"explode(IF({is_anchor}, sequence(0, parts - 1), array(pmod(xxhash64(node), parts)))) AS part"
        components = connected_components(
            self._span(texts.selectExpr("*", part_expr), ["area", "part"])
        )
        if not num_oversized:
            return components
        oversized = (
            texts.filter("parts > 1").drop("component").join(components, "node", "left")
        )
        oversized = oversized.withColumn("component", coalesce("component", "node"))
        unmerged_groups = (
            oversized.filter("component <> area").select("area").distinct()
        )
        oversized, count = materialize_and_measure(
            skew_join(oversized, unmerged_groups, "area", "left_semi"), "count(*)"
        )
        if not count:
            return components
        unresolved = oversized.drop("area").join(
            self._split_by_rare_shingles(self._hashed(oversized)), "node"
        )
        cores = unresolved.groupBy("area", "component").count().groupBy("area")
        cores = cores.agg(expr("max(struct(count, component)).component AS core"))
        tiles = self._tiles(
            skew_join(unresolved, cores, "area").selectExpr(
                "*", "component = core AS in_core"
            )
        )
        return connected_components(self._span(tiles, _TILE_KEYS).union(components))

    def link_counts(
        self, candidates: DataFrame, keys: DataFrame, contents: DataFrame
    ) -> DataFrame:
        """Return (``node``, ``neighbour``, ``links``) edges that span the clusters and sum to each node's link count.

        A link to a node is weighted by that node's ``copies`` in ``keys``. The core of an oversized group consists of
        texts so close to its consensus set that every pair must be linked, so those links are counted without
        pairwise comparison.
        """
        texts, num_oversized = self._gather(candidates, keys, contents)
        single_block = texts.filter("parts = 1").withColumns(
            dict.fromkeys(["block", "low_block", "high_block"], lit(0))
        )
        if not num_oversized:
            return self._count(single_block)
        hashed = self._hashed(oversized := texts.filter("parts > 1").drop("area"))
        members = materialize(hashed.join(self._split_by_rare_shingles(hashed), "node"))
        unresolved = materialize(oversized.join(self._near_consensus(members), "node"))
        cores = (
            unresolved.filter("in_core")
            .groupBy("area")
            .agg(*to_columns("min(node) AS neighbour", "sum(copies) AS rows"))
        )
        core_links = skew_join(unresolved.filter("in_core"), cores, "area")
        core_links = core_links.selectExpr(
            "node", "neighbour", "rows - copies AS links"
        )
        return union_all(
            [
                self._count(single_block),
                self._count(self._tiles(unresolved)),
                core_links,
            ]
        )

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def _gather(
        self, candidates: DataFrame, keys: DataFrame, contents: DataFrame
    ) -> tuple[DataFrame, int]:
        """Return candidate texts with their ``area`` and its number of ``parts``, plus the oversized group count."""
        members = materialize(_assign_neighbourhoods(candidates).join(keys, "node"))
        matched = skew_join(
            bloom_semi_join(contents, "text_key", members), members, "text_key", "inner"
        )
        deduplicated = first_per_group(matched, ["node"], "node")
        texts = materialize(
            deduplicated.selectExpr(
                "*", "octet_length(text) AS bytes", "node AS component"
            )
        )
        group_sizes = texts.groupBy("area").agg(self._blocks("parts"))
        group_sizes, num_oversized = materialize_and_measure(
            group_sizes, "count_if(parts > 1)"
        )
        return (
            skew_join(texts, group_sizes.filter("parts > 1"), "area").fillna(
                {"parts": 1}
            ),
            num_oversized,
        )

    def _blocks(self, alias: str, condition: str = "true") -> Column:
        weight = f"least(greatest(bytes, {self.block_bytes // _MAX_BLOCK_TEXTS}), {self.block_bytes})"
        return expr(
            f"ceil(sum(IF({condition}, {weight}, 0)) / {self.block_bytes}) AS {alias}"
        )

    def _hashed(self, texts: DataFrame) -> DataFrame:
        hashes = map_text_batches("text", "array<long>", lambda: self._hashes)
        return materialize(texts.select("node", "component", hashes.alias("hashes")))

    def _split_by_rare_shingles(self, hashed: DataFrame) -> DataFrame:
        """Assign each ``node`` to a smaller ``area`` by prefix filtering, preserving all links between components.

        Each text's shingles are ranked by descending document frequency. The overlap of two texts cannot exceed the
        rank of their rarest shared shingle, so shingles ranked below the minimum overlap for a link can be skipped.
        """
        (num, den), shingles = self._ratio, _explode_shingles(hashed)
        doc_freqs = shingles.groupBy("shingle").agg(
            *to_columns("count(*) AS holders", "min(size) AS smallest")
        )
        ranked = skew_join(
            shingles, doc_freqs.filter("holders > 1"), "shingle", "inner"
        ).selectExpr(
            "*",
            "bigint(row_number() OVER (PARTITION BY node ORDER BY holders DESC, shingle)) AS rank",
        )
        prefixes = ranked.filter(
            f"rank * {num + den} >= {num} * (size + greatest(smallest, size * {num} DIV {den}))"
        )
        prefixes = materialize(prefixes.select("node", "component", "shingle"))
        agg_exprs = to_columns(
            "min(node) AS neighbour", "min(component) < max(component) AS is_mixed"
        )
        cross_component = prefixes.groupBy("shingle").agg(*agg_exprs).filter("is_mixed")
        return _assign_neighbourhoods(
            skew_join(prefixes, cross_component, "shingle", "inner")
        )

    def _near_consensus(self, members: DataFrame) -> DataFrame:
        """Flag members as ``in_core`` if close to the consensus set, the shingles in over half of the group's texts.

        At threshold ``t``, two sets are linked if their symmetric difference is at most ``(1 - t) / (1 + t)`` of their
        summed sizes. By the triangle inequality, this holds if each differs from the consensus set by at most that
        fraction of its own size.
        """
        (num, den), shingles, key_cols = (
            self._ratio,
            _explode_shingles(members),
            ["area", "shingle"],
        )
        doc_freqs = skew_join(
            shingles.groupBy(key_cols).count(),
            members.groupBy("area").agg(expr("count(*) AS texts")),
            "area",
        )
        consensus = materialize(
            doc_freqs.filter("2 * count > texts").selectExpr(
                *key_cols, "true AS is_agreed"
            )
        )
        overlaps = skew_join(shingles, consensus, key_cols).groupBy(
            "node", "area", "size"
        )
        overlaps = overlaps.agg(F.count("is_agreed").alias("agreed"))
        is_near = f"(size + coalesce(count, 0) - 2 * agreed) * {den + num} <= {den - num} * size"
        with_consensus_size = skew_join(
            overlaps, consensus.groupBy("area").count(), "area"
        )
        return with_consensus_size.selectExpr("node", "area", f"{is_near} AS in_core")

    def _tiles(self, texts: DataFrame) -> DataFrame:
        """Replicate each text to every tile (pair of blocks) it is compared in. Core blocks have negative ids."""
        block_count_exprs = self._blocks("inside", "in_core"), self._blocks(
            "outside", "NOT in_core"
        )
        block_counts = (
            texts.groupBy("area").agg(*block_count_exprs).filter("outside > 0")
        )
        block_expr = "IF(in_core, -1 - pmod(xxhash64(node), inside), pmod(xxhash64(node), outside))"
        blocked = skew_join(texts, block_counts, "area", "inner").selectExpr(
            "*", f"{block_expr} AS block"
        )
        paired = blocked.selectExpr(
            "*", "explode(sequence(IF(in_core, 0, -inside), outside - 1)) AS partner"
        )
        return paired.selectExpr(
            "*",
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
        )

    def _span(self, texts: DataFrame, group_cols: list[str]) -> DataFrame:
        rows = texts.select(*group_cols, "component", "text")
        return self._compare(
            rows, group_cols, partial(_find_spanning_links, self.shingling, self._ratio)
        )

    def _count(self, tiles: DataFrame) -> DataFrame:
        rows = tiles.select(*_TILE_KEYS, "block", "node", "copies", "text")
        return self._compare(
            rows,
            _TILE_KEYS,
            partial(_count_links, self.shingling, self._ratio),
            ", links long",
        )

    def _compare(
        self,
        texts: DataFrame,
        group_cols: list[str],
        compare_fn: Callable,
        schema_suffix: str = "",
    ) -> DataFrame:
        return texts.groupBy(group_cols).applyInArrow(
            lambda rows: compare_fn(rows), f"node long, neighbour long{schema_suffix}"
        )

    def _hashes(self, texts: pa.Array) -> pa.Array:
        sets = self.shingling.sets(texts)
        return pa.ListArray.from_arrays(offsets(sets.sizes), sets.hashes.view(np.int64))


def _assign_neighbourhoods(candidates: DataFrame) -> DataFrame:
    """Return each ``node`` with a candidate link, using the lowest node in its connected component as ``area``."""
    non_roots = connected_components(
        candidates.select("node", "neighbour")
    ).withColumnRenamed("component", "area")
    return non_roots.union(non_roots.selectExpr("area AS node", "area").distinct())


def _explode_shingles(hashed: DataFrame) -> DataFrame:
    return hashed.selectExpr(
        "* EXCEPT (hashes)",
        "bigint(size(hashes)) AS size",
        "explode(hashes) AS shingle",
    )


def _meets_jaccard_threshold(
    sets: ShingleSets, ratio: tuple[int, int], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    (num, den), overlaps = ratio, sets.overlaps(left, right)
    return (
        den * overlaps >= num * (sets.sizes[left, None] + sets.sizes[right] - overlaps)
    ) & (left[:, None] != right)


def _find_spanning_links(
    shingling: Shingling, ratio: tuple[int, int], rows: pa.Table
) -> pa.Table:
    are_linked = partial(
        _meets_jaccard_threshold, shingling.sets(rows["text"].combine_chunks()), ratio
    )
    components = rows["component"].to_numpy()
    component_ids, first_indices, inverse = np.unique(
        components, return_index=True, return_inverse=True
    )
    merged_ids = components[
        merge_linked(first_indices[inverse], are_linked, _PAIR_BATCH_SIZE)[
            first_indices
        ]
    ]
    return pa.table({"node": component_ids, "neighbour": merged_ids}).filter(
        component_ids != merged_ids
    )


def _count_links(
    shingling: Shingling, ratio: tuple[int, int], tile: pa.Table
) -> pa.Table:
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py())
        for side in ("low_block", "high_block")
    )
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    adjacency[np.ix_(left, right)] = _meets_jaccard_threshold(
        shingling.sets(tile["text"].combine_chunks()), ratio, left, right
    )
    adjacency |= adjacency.T
    roots = union_classes(np.arange(len(nodes)), *np.nonzero(adjacency))
    return pa.table(
        {"node": nodes, "neighbour": nodes[roots], "links": adjacency @ copies}
    ).filter(adjacency.any(axis=1))
