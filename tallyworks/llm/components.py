"""Connected components of a distributed graph."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import join_salted
from tallyworks.workspace import materialize_table

EDGES_SCHEMA = "node bigint, parent bigint"
BATCHES_PER_CONTRACTION = 100


def connected_components(edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Return ``node, parent`` rows mapping each non-root node to its component's smallest node.

    ``edges`` has the same two columns and is undirected. In each iteration, every task contracts
    its local edges and every node is then pointed at its grandparent. This halves path lengths, so
    the iteration count is logarithmic in the longest path. Each iteration is materialized under
    ``scratch_dir``.
    """
    while True:
        edges = materialize_table(
            edges.mapInArrow(_contract_edges, EDGES_SCHEMA), scratch_dir
        )
        parents = materialize_table(_get_min_parents(edges), scratch_dir)
        if parents.filter("unsettled").isEmpty():
            return parents.drop("unsettled")
        edges = _shortcut_edges(edges, parents.drop("unsettled"))


def _get_min_parents(edges: DataFrame) -> DataFrame:
    """Return each node's smallest parent.

    A node is flagged ``unsettled`` (not converged) if it has several parents or is itself a parent.
    """
    parent_nodes = edges.select(
        F.col("parent").alias("node"), F.lit(None).alias("parent")
    )
    not_converged = (F.min("parent") < F.max("parent")) | (
        F.count("parent") < F.count("*")
    )
    by_node = edges.union(parent_nodes).groupBy("node")
    return by_node.agg(
        F.min("parent").alias("parent"), not_converged.alias("unsettled")
    ).dropna()


def _shortcut_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Point each node at its grandparent, and reattach its other edges to its smallest parent."""
    with_min_parent = join_salted(
        edges, parents.toDF("node", "own"), ["node"], spread_by=["parent"]
    )
    grandparents = parents.toDF("parent", "grandparent")
    with_grandparent = join_salted(
        with_min_parent, grandparents, ["parent"], "left", spread_by=["node"]
    )
    src = F.when(F.col("parent") == F.col("own"), F.col("node")).otherwise(F.col("own"))
    dst = F.coalesce("grandparent", "parent")
    return with_grandparent.select(src.alias("node"), dst.alias("parent"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each chunk's edges with one from each node to its local component's smallest node."""
    for chunk in batched(batches, BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            [edges["node"], edges["parent"]], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(next_root := root[root], root):
                root = next_root
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        non_root = root != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[non_root], "parent": nodes[root[non_root]]}
        )
