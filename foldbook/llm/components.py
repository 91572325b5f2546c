"""Compute connected components from an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldbook import settings
from foldbook.operators.relational import join_skew_aware
from foldbook.sources.workspace import materialize


def connected_components(df: DataFrame) -> DataFrame:
    """Given integer edges (``node``, ``other``), return an edge from each node to the minimum id in its component.

    Root nodes get no row of their own, so the result can be unioned with new edges and passed back in.
    Small graphs are contracted in a single task and larger ones with iterative joins. Both give the same result.
    """
    oriented_df = df.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges_df = materialize(oriented_df, "links")
    if edges_df.count() <= settings.min_block_rows(df.sparkSession):
        return materialize(
            edges_df.coalesce(1).mapInArrow(_contract_partition, edges_df.schema),
            "components",
        )
    return _contract_by_joins(edges_df)


def _contract_by_joins(edges_df: DataFrame) -> DataFrame:
    """Contract the graph with iterative joins until no edge changes.

    A node's parent is its smallest neighbor. Each iteration relinks the node's other smaller neighbors to that parent
    and points the node at its grandparent (pointer jumping), which halves path lengths. The edge count never grows,
    adjacency lists are never collected, and each iteration is materialized to the shared directory.
    """
    while True:
        parents_df = materialize(
            edges_df.groupBy("node").agg(F.min("other").alias("parent")), "parents"
        )
        relinked_df = (
            join_skew_aware(edges_df, parents_df, "node")
            .filter("other != parent")
            .selectExpr("other AS node", "parent AS other", "true AS moved")
            .distinct()
        )
        grandparents_df = parents_df.selectExpr(
            "node AS parent", "parent AS grandparent"
        )
        shortcut_df = join_skew_aware(
            parents_df, grandparents_df, "parent", "left"
        ).selectExpr(
            "node",
            "coalesce(grandparent, parent) AS other",
            "grandparent IS NOT NULL AS moved",
        )
        updated_df = materialize(shortcut_df.unionByName(relinked_df), "links")
        edges_df = updated_df.drop("moved")
        if updated_df.filter("moved").isEmpty():
            return edges_df


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.column_stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    roots = np.arange(len(nodes))
    while np.ptp(endpoints, axis=1).any():
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    yield pa.record_batch(
        {"node": nodes[is_non_root], "other": nodes[roots][is_non_root]}
    )
