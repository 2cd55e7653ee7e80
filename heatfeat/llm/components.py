"""Distributed connected components for graphs too large for a single machine.

The algorithm alternates two steps, based on small-star and large-star (Kiveris et al., 2014): each
task contracts its edges into stars rooted at their smallest nodes, then each edge is redirected to
the parent of its smaller endpoint. The edge count never grows, and each iteration is materialized
to shared storage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatfeat.llm.batches import rebatch_by_group
from heatfeat.operators.skew import lookup_join, summary_join
from heatfeat.sources.storage import materialize

EDGE_SCHEMA = "node long, root long"


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component.

    ``nodes`` has a unique ``node`` and ``first_id``; ``edges`` has endpoints ``node`` and ``root``.
    """
    members_df = materialize(
        _find_roots(edges).join(nodes.select("node", "first_id"), "node")
    )
    components_df = members_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    assignments_df = summary_join(members_df, components_df, ["root"]).select(
        "node", "component_id"
    )
    return nodes.join(assignments_df, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into ``roots``, a union-find array of each index's smallest connected index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root; ``roots`` indexes into ``nodes``."""
    is_child = roots != np.arange(len(roots))
    return pa.record_batch({"node": nodes[is_child], "root": nodes[roots[is_child]]})


def _find_roots(edges: DataFrame) -> DataFrame:
    """Return each node in ``edges`` with the smallest node of its component as ``root``."""
    while True:
        sorted_df = edges.repartition("node").sortWithinPartitions("node")
        edges = materialize(sorted_df.mapInArrow(_contract_edges, EDGE_SCHEMA))
        unconverged_df = materialize(_unconverged_nodes(edges))
        if unconverged_df.isEmpty():
            return edges.union(edges.selectExpr("root AS node", "root").distinct())
        with_parent_df = lookup_join(edges, unconverged_df, ["root"], "left")
        edges = with_parent_df.select(
            "node", F.coalesce("parent", "root").alias("root")
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_group(batches, ["node"]):
        endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
        nodes, indices = np.unique(endpoints, return_inverse=True)
        yield star_edges(
            nodes, union_edges(np.arange(len(nodes)), *indices.reshape(2, -1))
        )


def _unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have several parents, or a parent and a child, with their minimum parent."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, root, root, NULL) AS (root, parent)"
    )
    return (
        endpoints_df.groupBy("root")
        .agg(F.min("parent").alias("parent"), F.count("*").alias("degree"))
        .where("parent IS NOT NULL AND degree > 1")
        .drop("degree")
    )
