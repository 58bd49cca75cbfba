"""Connected components using iterative edge contraction."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, xxhash64

from cityflow.operators.skew import join_lookup
from cityflow.session import register_pickle_by_value
from cityflow.sources.scratch import materialize

register_pickle_by_value(__name__)

# With Spark's default Arrow batch size, a task holds at most a million edges at a time.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the bigint edges ``(a, b)`` with its ``component``'s smallest node ID.

    Each iteration sorts the edges, contracts the components within each chunk, and keeps only
    the edges between components. When adjacent nodes have similar IDs, as grid cells do, one
    iteration removes nearly all edges, so even very long chains converge quickly. The result is
    materialized.
    """
    edges = materialize(_normalize_edges(edges))
    labels = node_mapping = _contract_edges(edges)
    while not (
        edges := materialize(_inter_component_edges(edges, node_mapping))
    ).isEmpty():
        node_mapping = _contract_edges(edges)
        labels = materialize(
            _relabel_nodes(labels, "component", node_mapping, spread_by="node")
        )
    return labels


def union_edges(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add edges ``(a, b)`` to the union-find array ``root``. A set's root is its smallest index."""
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return root


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _contract_edges(edges: DataFrame) -> DataFrame:
    chunk_labels = edges.orderBy("a", "b").mapInArrow(
        _label_chunks, "node bigint, component bigint"
    )
    return materialize(
        chunk_labels.groupBy("node").agg(F.min("component").alias("component"))
    )


def _relabel_nodes(
    df: DataFrame, column: str, node_mapping: DataFrame, spread_by: str
) -> DataFrame:
    df = join_lookup(
        df, node_mapping.toDF(column, "renamed"), [column], [spread_by], "left"
    )
    return df.withColumn(column, coalesce("renamed", column)).drop("renamed")


def _inter_component_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    edges = edges.withColumn("edge", xxhash64("a", "b"))
    for endpoint in ("a", "b"):
        edges = _relabel_nodes(edges, endpoint, node_mapping, spread_by="edge")
    return _normalize_edges(edges.filter("a <> b"))


def _label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the smallest node ID reachable within its chunk of edges."""
    for chunk in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_CHUNK)):
        nodes, endpoints = np.unique(
            np.concatenate([chunk["a"], chunk["b"]]), return_inverse=True
        )
        root = union_edges(np.arange(len(nodes)), *np.split(endpoints, 2))
        yield pa.record_batch({"node": nodes, "component": nodes[root]})
