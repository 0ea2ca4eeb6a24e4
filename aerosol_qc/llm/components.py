"""Distributed connected components using alternating star operations (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosol_qc.llm.corpus import Scratch

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_BATCH = 500_000


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge edges into a union-find forest in which each index is labelled with its component's smallest index."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def build_star_edges(nodes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to the smallest node in its component. `nodes` must be sorted."""
    is_child = labels != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[labels[is_child]]})


def _contract_edges(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.stack(
        [column.to_numpy() for column in pa.concat_batches(edge_batches).columns]
    )
    nodes, indices = np.unique_inverse(endpoints)
    return build_star_edges(nodes, union_components(np.arange(len(nodes)), *indices))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_BATCH:
            yield _contract_edges(buffer)
            buffer = []
    if buffer:
        yield _contract_edges(buffer)


def connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one edge from each non-root node to the smallest node in its component.

    Input edges must point from a `node` to a smaller `parent`. Each iteration points nodes at their grandparents
    (pointer jumping), then contracts the edges within bounded batches. The edge count never grows. Both sides of the
    join are materialized tables, so adaptive query execution can split a skewed `parent` key.
    """
    while True:
        edges_df = scratch.store(edges_df)
        endpoints_df = edges_df.unionByName(
            edges_df.select(F.col("parent").alias("node")), allowMissingColumns=True
        )
        nodes_df = endpoints_df.groupBy("node").agg(
            F.min("parent").alias("above"), F.count("*").alias("links")
        )
        internal_df = scratch.store(
            nodes_df.filter("above IS NOT NULL AND links > 1").selectExpr(
                "node AS parent", "above"
            )
        )
        if internal_df.isEmpty():
            return edges_df
        reparented_df = edges_df.join(internal_df, "parent", "left").select(
            "node", F.coalesce("above", "parent").alias("parent")
        )
        edges_df = (
            reparented_df.repartition("node")
            .distinct()
            .sortWithinPartitions("node")
            .mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
