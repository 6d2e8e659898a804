"""N-gram Jaccard similarity self-join using MinHash LSH banding.

Exact duplicates are collapsed before the join. Distinct texts that share a band hash become candidates and are
verified against their full n-gram sets, so there are no false positives. Candidate pairs are never fully enumerated as
rows: each text is paired only with the smallest node in its bucket, and ``set_links`` handles the rest.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, monotonically_increasing_id, struct

from deedbook.functions.sql import to_columns
from deedbook.llm.corpus import text_key, temp_column_name
from deedbook.llm.set_links import BLOCK_BYTES, SetLinker
from deedbook.llm.shingles import Shingling
from deedbook.llm.words import ngram_hashes, offsets, map_text_batches
from deedbook.operators.graphs import connected_components
from deedbook.operators.groups import first_per_group, skew_join
from deedbook.operators.lineage import materialize


class _Candidates(NamedTuple):
    """Keyed input rows, distinct texts as graph nodes, candidate pairs from LSH buckets, and the text contents."""

    rows: DataFrame
    texts: DataFrame
    pairs: DataFrame
    contents: DataFrame


class Banding(NamedTuple):
    """LSH parameters for a MinHash signature of ``bands`` times ``rows`` values."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this Jaccard similarity match in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int = 192) -> Banding:
    """Return the banding with the most rows (fewest false positives) that achieves ``recall`` at ``threshold``."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1).")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    return Banding(math.ceil(math.log1p(-recall) / math.log1p(-threshold)), 1)


def similarity_join(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999999,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link documents whose word n-gram sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest id in the connected component),
    ``n_links`` (the number of other similar rows, including exact duplicates) and ``text_key``. A pair exactly at the
    threshold is found with probability ``recall``, and more similar pairs with a higher probability.

    A text with fewer than ``n`` words is treated as a single n-gram. A text that is null or has no words matches
    nothing and forms its own cluster. Repeated rows count as duplicates of each other. Rows with null ids are linked
    as usual, but ``class_id`` is null only if every id in the cluster is null. Other columns are ignored, and empty
    input returns no rows. ``block_bytes`` affects only how the work is partitioned.
    """
    rows, texts, pairs, contents = _find_candidates(
        docs, n, choose_banding(threshold, recall)
    )
    links = materialize(
        SetLinker(Shingling(n), threshold, block_bytes).link_counts(
            pairs, texts, contents
        )
    )
    clusters = _with_representatives(
        texts, connected_components(links.select("node", "neighbour"))
    )
    with_link_counts = clusters.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    return skew_join(rows, with_link_counts, "text_key").selectExpr(
        "doc_id",
        "IF(leader IS NULL, doc_id, leader.first_id) AS class_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "text_key",
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.999999
) -> DataFrame:
    """Keep one unchanged row per ``similarity_join`` cluster: the one with the smallest id, even if it is duplicated.

    Rows without words are deduplicated by id and text. Other columns may have any name. Empty input returns no rows.
    """
    rows, texts, pairs, contents = _find_candidates(
        docs, n, choose_banding(threshold, recall)
    )
    clusters = _with_representatives(
        texts, SetLinker(Shingling(n), threshold).classes(pairs, texts, contents)
    )
    is_representative = (
        "leader IS NULL OR leader.text_key = text_key AND leader.first_id <=> doc_id"
    )
    representative_keys = (
        skew_join(rows, clusters, "text_key")
        .filter(is_representative)
        .select("row_key")
        .distinct()
    )
    key_col = temp_column_name()
    row_col = temp_column_name()
    deduplicated = first_per_group(
        docs.select(text_key("doc_id").alias(key_col), struct("*").alias(row_col)),
        [key_col],
        key_col,
    )
    return deduplicated.join(
        materialize(representative_keys).toDF(key_col), key_col, "left_semi"
    ).select(f"{row_col}.*")


def _find_candidates(docs: DataFrame, n: int, banding: Banding) -> _Candidates:
    key = text_key().alias("text_key")
    buckets = map_text_batches(
        "text", "array<long>", lambda: partial(_compute_band_hashes, n, banding)
    )
    rows = materialize(
        docs.select(
            "doc_id", key, text_key("doc_id").alias("row_key"), buckets.alias("buckets")
        )
    )
    grouped_by_text = rows.filter("size(buckets) > 0").groupBy("text_key", "buckets")
    distinct_texts = grouped_by_text.agg(
        *to_columns("count(*) AS copies", "min(doc_id) AS first_id")
    )
    texts = materialize(
        distinct_texts.withColumn("node", monotonically_increasing_id())
    )
    bucket_members = texts.select("node", explode("buckets").alias("bucket"))
    shared_buckets = (
        bucket_members.groupBy("bucket")
        .agg(*to_columns("count(*) AS size", "min(node) AS neighbour"))
        .filter("size > 1")
    )
    pairs = skew_join(bucket_members, shared_buckets, "bucket", "inner")
    return _Candidates(rows, texts.drop("buckets"), pairs, docs.select(key, "text"))


def _with_representatives(texts: DataFrame, components: DataFrame) -> DataFrame:
    """Add each text's cluster representative as ``leader``: the smallest ``first_id`` and its ``text_key``."""
    clustered = texts.join(components, "node", "left").selectExpr(
        "*", "coalesce(component, node) AS root"
    )
    representatives = clustered.groupBy("root").agg(
        expr("min(struct(first_id IS NULL, first_id, text_key)) AS leader")
    )
    return skew_join(clustered, representatives, "root")


def _compute_band_hashes(n: int, banding: Banding, texts: pa.Array) -> pa.Array:
    shingle_sets = Shingling(n).sets(texts)
    signatures = shingle_sets.min_hashes(banding.bands * banding.rows)[
        shingle_sets.sizes > 0
    ]
    buckets = ngram_hashes(signatures.ravel(), banding.rows)[:: banding.rows].astype(
        np.int64
    )
    return pa.ListArray.from_arrays(
        offsets((shingle_sets.sizes > 0) * banding.bands), buckets
    )
