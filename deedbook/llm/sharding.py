"""Assign documents to size-bounded shards by best-fit-decreasing bin packing, keeping identical texts together.

Bin packing is sequential, but it only needs the number of groups of each size. Spark computes that histogram and ranks
the groups within each size; packing the histogram then maps each (size, rank) to a shard. The result is identical to
packing the groups one at a time. With ``T`` total bytes there are fewer than ``sqrt(2 T)`` distinct positive sizes, so
the histogram has at most 15 million rows for 100 TB, and far fewer in practice.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, crc32, lit, octet_length

from deedbook.llm.bin_packing import (
    Placement,
    best_fit_decreasing,
    compute_balanced_capacity,
)
from deedbook.llm.corpus import text_key
from deedbook.operators.groups import first_per_group, skew_join
from deedbook.operators.lineage import materialize
from deedbook.operators.sequences import number_rows
from deedbook.session import get_shuffle_partitions

ROW_OVERHEAD = 16

_RANKS_PER_ROW = 10_000


def assign_shards(
    docs: DataFrame, capacity: int | None = None, shards: int | None = None
) -> DataFrame:
    """Bin-pack documents into shards of ``capacity`` bytes, or balance them across a fixed number of ``shards``.

    Returns one row per input row with ``doc_id``, ``size`` (UTF-8 bytes plus 16), ``text_crc32``, ``shard``, ``slot``
    and ``text_key``. Shards and slots are numbered consecutively from 0. Identical texts form one indivisible group and
    occupy adjacent slots in id order. A group that exceeds the capacity gets its own shard.

    When ``shards`` is given, the capacity is an even share of the total. The last few groups that do not fit go to the
    least-loaded shard, so shard sizes differ by at most one such group. Shards are empty only if there are fewer groups
    than shards. Null texts are treated as empty. Ids may be null or duplicated, and each duplicate row gets a slot.
    Other columns are ignored, and empty input returns no rows.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards."
        )
    text_bytes = coalesce("text", lit("")).cast("binary")
    size = (octet_length(text_bytes).cast("long") + ROW_OVERHEAD).alias("size")
    rows = materialize(
        docs.select(
            "doc_id",
            size,
            crc32(text_bytes).alias("text_crc32"),
            text_key().alias("text_key"),
        )
    )
    rows = rows.selectExpr(
        "*", f"IF(size = {ROW_OVERHEAD}, X'', text_key) AS group_key"
    )
    groups = materialize(rows.groupBy("group_key").agg(F.sum("size").alias("size")))
    ranked = number_rows(groups, "rank", ["group_key"], by=["size"])
    group_shards = ranked.join(
        _pack_into_shards(groups, capacity, shards), ["size", "rank"]
    ).select("group_key", "shard")
    assigned = number_rows(
        materialize(skew_join(rows, group_shards, "group_key")),
        "slot",
        ["text_key", "doc_id"],
        by=["shard"],
    )
    return assigned.selectExpr(
        "doc_id", "size", "text_crc32", "shard", "slot - 1 AS slot", "text_key"
    )


def write_shards(docs: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write ``doc_id``, ``slot`` and ``text`` to a new directory, as one Parquet file per shard sorted by slot.

    Every row of ``assignment`` is written, and null and empty texts are preserved. Other columns of ``docs`` are
    dropped. Empty input produces a directory with no shards.
    """
    texts = first_per_group(
        docs.select(text_key().alias("text_key"), "text"), ["text_key"], "text_key"
    )
    joined = skew_join(
        assignment.select("shard", "slot", "doc_id", "text_key"), texts, "text_key"
    ).drop("text_key")
    joined.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _pack_into_shards(
    groups: DataFrame, capacity: int | None, shards: int | None
) -> DataFrame:
    """Return the ``shard`` assigned to each (``size``, ``rank``) pair."""
    size_counts = (
        groups.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    histogram = np.column_stack(
        [size_counts["size"].to_numpy(), size_counts["count"].to_numpy()]
    )
    packing = best_fit_decreasing(
        histogram, capacity or compute_balanced_capacity(histogram, shards), shards
    )
    placements = np.fromiter(packing, np.dtype((np.int64, len(Placement._fields))))
    placements_df = groups.sparkSession.createDataFrame(
        pa.table(list(placements.T), Placement._fields)
    )
    # Explode in two steps to avoid building one array with an element for every group in a shard.
    rank_ranges = placements_df.selectExpr(
        "*", f"explode(sequence(first, first + count - 1, {_RANKS_PER_ROW})) AS start"
    )
    rank_expr = f"explode(sequence(start, least(start + {_RANKS_PER_ROW}, first + count) - 1)) AS rank"
    return rank_ranges.repartition(
        get_shuffle_partitions(groups.sparkSession), "size", "start"
    ).selectExpr("size", rank_expr, "int(bin) AS shard")
