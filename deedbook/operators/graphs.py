"""Hierarchy traversal and connected components, with iteration counts logarithmic in the path length."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr

from deedbook.functions.union_find import union_classes
from deedbook.operators.groups import skew_join
from deedbook.operators.lineage import materialize, materialize_and_measure, union_all
from deedbook.session import task_rows


def find_roots(nodes_df: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each node, given rows of ``node`` and ``parent``.

    A root is a node with a null parent. Nodes whose ancestor chain leads to a cycle or a missing parent are omitted.
    Uses pointer doubling: each iteration moves every unresolved node's pointer to its ancestor's ancestor. If an
    iteration resolves no node, there are no deeper nodes and only cycles remain.
    """
    current_df = nodes_df.selectExpr(
        "node",
        "coalesce(parent, node) AS root",
        "bigint(parent IS NOT NULL) AS depth",
        "parent IS NULL AS arrived",
    )
    resolved_dfs = []
    while True:
        current_df, resolved_count, pending_count = materialize_and_measure(
            current_df, "count_if(arrived)", "count_if(NOT arrived)"
        )
        ancestors_df = union_all([*resolved_dfs, current_df])
        resolved_dfs.append(current_df.filter("arrived"))
        if not resolved_count or not pending_count:
            return union_all(resolved_dfs).drop("arrived")
        pending_df = current_df.filter("NOT arrived").selectExpr(
            "node AS climber", "root AS node", "depth AS climbed"
        )
        current_df = pending_df.join(ancestors_df, "node").selectExpr(
            "climber AS node", "root", "climbed + depth AS depth", "arrived"
        )


def propagate_distances(nodes_df: DataFrame) -> DataFrame:
    """Return each node's minimum distance, own or inherited, given rows of ``node``, ``parent`` and ``distance``.

    A distance inherited from an ancestor grows by one per hop. Nodes with no distance are omitted, and cycles are
    allowed. Each iteration doubles the number of ancestors covered. If an iteration reduces no distance, more remote
    ancestors cannot either, so the loop stops.
    """
    current_df = nodes_df.selectExpr(
        "node", "parent", "distance", "distance IS NOT NULL AS is_nearer"
    )
    hops = 1
    resolved_dfs = []
    while True:
        current_df = current_df.withColumn(
            "parent", expr(f"IF(distance <= {hops}, NULL, parent)")
        )
        current_df = current_df.filter("parent IS NOT NULL OR distance IS NOT NULL")
        current_df, updated_count, pending_count = materialize_and_measure(
            current_df, "count_if(is_nearer)", "count(parent)"
        )
        all_nodes_df = union_all([*resolved_dfs, current_df])
        if not updated_count or not pending_count:
            return all_nodes_df.filter("distance IS NOT NULL").select(
                "node", "distance"
            )
        resolved_dfs.append(current_df.filter("parent IS NULL"))
        ancestors_df = all_nodes_df.selectExpr(
            "node AS parent", "parent AS further", f"distance + {hops} AS inherited"
        )
        current_df = skew_join(
            current_df.filter("parent IS NOT NULL"), ancestors_df, "parent"
        ).selectExpr(
            "node",
            "further AS parent",
            "NOT least(distance, inherited) <=> distance AS is_nearer",
            "least(distance, inherited) AS distance",
        )
        hops *= 2


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node with its component's minimum node as ``component``, given edges of ``node`` and ``neighbour``.

    The minimum nodes themselves are omitted. Implements the alternating large-star and small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neighbourhoods are only ever aggregated
    to their minimum, so the neighbours of a high-degree node are never collected in one task. Once the remaining
    edges fit in a single task, that task finishes with union-find and no further shuffle.
    """
    edges_df = edges_df.filter("node <> neighbour").selectExpr(
        "greatest(node, neighbour) AS node",
        "least(node, neighbour) AS neighbour",
        "true AS moved",
    )
    while True:
        edges_df = edges_df.groupBy("node", "neighbour").agg(
            bool_or("moved").alias("moved")
        )
        edges_df, edge_count, changed_count = materialize_and_measure(
            edges_df, "count(*)", "count_if(moved)"
        )
        components_df = edges_df.selectExpr("node", "neighbour AS component")
        if not changed_count:
            return components_df
        if edge_count <= task_rows(edges_df.sparkSession):
            return materialize(
                components_df.coalesce(1).mapInArrow(
                    _contract_partition, components_df.schema
                )
            )
        min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed(
            "node", "neighbour"
        )
        large_star_df = skew_join(edges_df, min_neighbours_df, "neighbour").selectExpr(
            "node",
            "coalesce(lowest, neighbour) AS neighbour",
            "lowest IS NOT NULL AS moved",
        )
        edges_df = skew_join(
            large_star_df, _get_min_neighbours(large_star_df), "node"
        ).selectExpr(
            "IF(neighbour = lowest, node, neighbour) AS node",
            "lowest AS neighbour",
            "moved OR neighbour <> lowest AS moved",
        )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = pa.concat_batches(list(batches))
    nodes, endpoint_indices = np.unique(
        [column.to_numpy(zero_copy_only=False) for column in edges.columns],
        return_inverse=True,
    )
    component_ids = nodes[union_classes(np.arange(len(nodes)), *endpoint_indices)]
    yield pa.record_batch([nodes, component_ids], edges.schema).filter(
        nodes != component_ids
    )


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("neighbour").alias("lowest"))
