"""Connected components by iterative graph contraction.

Each iteration shuffles the edges, contracts every task-local component to a single root, and links
the roots assigned to the same node by different tasks. Those links form the next, smaller graph.
Roots are chosen in an order that is re-randomized on each iteration, so the node count falls by a
constant factor in expectation and even a long chain converges in O(log n) iterations
(Boegeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020). The final
iteration runs once the graph fits in a single chunk.

The result does not depend on how edges are partitioned, so the edges of a high-degree node can be
split across any number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, xxhash64

from trafficlens.operators.skew import lookup_join
from trafficlens.workspace import materialize_as_table, scratch_tables

# Approximate number of edges a task holds in memory at a time.
CHUNK_EDGES = 2_000_000


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Label every ``node`` in the edges ``(a, b)`` with its ``component``, the id of one member node.

    Node ids must be non-null strings or numbers. The result is materialized as a table in the shared directory.
    """
    with scratch_tables(edges.sparkSession, "contraction") as materialize:
        levels, edges = [], materialize(edges.select("a", "b"))
        while edges.count() > chunk_edges:
            rebalanced = _with_node_ranks(edges, len(levels)).hint("rebalance", "home")
            node_roots = materialize(_contract(rebalanced, chunk_edges))
            levels.append(
                node_roots.groupBy("node").agg(F.min("root").alias("component"))
            )
            # A node has one row per chunk it appeared in, regardless of its degree.
            parent = F.min("root").over(Window.partitionBy("node"))
            root_edges = node_roots.select(col("root").alias("a"), parent.alias("b"))
            edges = materialize(root_edges.filter(col("a") != col("b")).distinct())

        last_chunk = _with_node_ranks(edges, len(levels)).coalesce(1)
        labels = _contract(last_chunk, chunk_edges).toDF("node", "component")
        for level in reversed(levels):
            component_mapping = materialize(labels).toDF("component", "merged_into")
            labels = lookup_join(level, component_mapping, "component", "left").select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        return materialize_as_table(labels, "components")


def _with_node_ranks(edges: DataFrame, seed: int) -> DataFrame:
    """Add a seeded hash rank for each endpoint, and ``home``, the partition key used to co-locate edges."""
    ranked = edges.select(
        "a",
        "b",
        *(xxhash64(lit(seed), endpoint).alias(f"{endpoint}_rank") for endpoint in "ab"),
    )
    return ranked.withColumn("home", greatest("a_rank", "b_rank"))


def _contract(ranked: DataFrame, chunk_edges: int) -> DataFrame:
    """Map each node to its local root in every chunk that contains one of its edges."""
    node_type = ranked.schema["a"].dataType.simpleString()
    return ranked.mapInArrow(
        partial(_contract_chunks, chunk_edges), f"node {node_type}, root {node_type}"
    )


def _contract_chunks(
    chunk_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk, n_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        n_edges += batch.num_rows
        if n_edges >= chunk_edges:
            yield _contract_chunk(pa.concat_batches(chunk))
            chunk, n_edges = [], 0
    if n_edges:
        yield _contract_chunk(pa.concat_batches(chunk))


def _contract_chunk(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate([edges["a_rank"], edges["b_rank"]])
    rank_order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(rank_order)
    left, right = np.argsort(rank_order)[codes].reshape(2, -1)
    return pa.record_batch(
        {
            "node": nodes,
            "root": nodes.take(_find_component_roots(left, right, len(nodes))),
        }
    )


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, count: int
) -> np.ndarray:
    """Return the smallest node index in each node's component, for ``count`` nodes numbered from 0."""
    root = np.arange(count)
    while not np.array_equal(left, right):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
        left, right = root[left], root[right]
    return root
