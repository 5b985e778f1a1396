"""Distributed connected components, without loading the full graph into one task or machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull

from tallywick.llm.scratch import ScratchDirectory, broadcast_if_small

EDGE_SCHEMA = "node bigint, parent bigint"
MAX_LINKS_IN_MEMORY = 1_000_000

Edges = tuple[np.ndarray, np.ndarray]


def with_component_leaders(
    nodes_df: DataFrame, edges_df: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Add ``leader``, the minimum ``first`` in each component, to a materialized ``nodes_df``."""
    components_df = connected_components(edges_df, scratch)
    labeled_df = nodes_df.join(broadcast_if_small(components_df), "node", "left")
    leaders_df = (
        labeled_df.filter(isnotnull("component"))
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    return (
        labeled_df.withColumn("component", coalesce("component", "node"))
        .join(broadcast_if_small(scratch.store(leaders_df)), "component", "left")
        .select(*nodes_df.columns, coalesce("leader", "first").alias("leader"))
    )


def connected_components(edges_df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Label each ``node`` in the edges with its ``component``, the smallest reachable node id.

    Expects edges as produced by :func:`contract_to_stars`. Each iteration redirects every edge to
    its grandparent (pointer jumping), which halves long chains, and then merges each node's edges.
    Edges are grouped only by their larger endpoint to avoid skew when many nodes share a root.
    """
    while True:
        edges_df = scratch.store(edges_df)
        parents_df = scratch.store(
            edges_df.groupBy("node").agg(
                F.min("parent").alias("least"), F.max("parent").alias("most")
            )
        )
        grandparents_df = broadcast_if_small(parents_df).select(
            col("node").alias("parent"), "least"
        )
        joined_df = edges_df.join(grandparents_df, "parent", "left")
        multi_hop_df = joined_df.filter(isnotnull("least")).select("node")
        multi_parent_df = parents_df.filter(col("least") < col("most")).select("node")
        if multi_hop_df.union(multi_parent_df).count() == 0:
            roots_df = parents_df.select("least").distinct().select("least", "least")
            children_df = parents_df.select("node", col("least").alias("component"))
            return scratch.store(children_df.union(roots_df))
        edges_df = (
            joined_df.select("node", coalesce("least", "parent").alias("parent"))
            .repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_merge_edges, EDGE_SCHEMA)
        )


def contract_to_stars(edge_batches: Iterable[Edges]) -> Iterator[pa.RecordBatch]:
    """Yield edges with the same connectivity, each from a ``node`` to a smaller ``parent``.

    Each buffer of ``MAX_LINKS_IN_MEMORY`` edges is contracted to at most one edge per node.
    """
    buffer, n_buffered = [], 0
    for edges in edge_batches:
        buffer.append(np.stack(edges))
        n_buffered += len(edges[0])
        if n_buffered >= MAX_LINKS_IN_MEMORY:
            yield _link_to_roots(np.concatenate(buffer, axis=1))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _link_to_roots(np.concatenate(buffer, axis=1))


def _merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge sorted edges, carrying over each batch's last node to keep its edges together."""

    def rebatch_by_node() -> Iterator[Edges]:
        pending = np.empty((2, 0), np.int64)
        for batch in filter(len, batches):
            edges = np.concatenate(
                [pending, [batch["node"].to_numpy(), batch["parent"].to_numpy()]], 1
            )
            complete, pending = np.split(
                edges, [np.searchsorted(edges[0], edges[0, -1])], axis=1
            )
            yield complete[0], complete[1]
        yield pending[0], pending[1]

    return contract_to_stars(rebatch_by_node())


def _link_to_roots(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[roots[is_child]]})
