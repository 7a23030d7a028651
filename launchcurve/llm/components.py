"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchcurve.llm.frames import Store
from launchcurve.operators.grouped import join_group_summary

# Approximate number of edges that a task contracts at a time.
CONTRACTION_BATCH_SIZE = 1_000_000

EDGE_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each node to the minimum node of its component, given edges from a ``node`` to a smaller ``root``.

    The minimum node itself has no output row. Edges are first contracted within each partition to reduce
    the number of iterations; the star steps then merge components across partitions.
    """
    edges = store(edges.mapInArrow(_contract, EDGE_SCHEMA))
    while not _has_converged(edges):
        edges = store(_large_star(_small_star(edges)))
    return edges


def local_connected_components(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Compute ``connected_components`` for edges held in memory by a single task."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]})


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            buffer.append(batch)
            num_edges += len(batch)
        if buffer and (batch is None or num_edges >= CONTRACTION_BATCH_SIZE):
            edges = pa.Table.from_batches(buffer)
            buffer = []
            num_edges = 0
            yield from local_connected_components(
                edges["node"].to_numpy(), edges["root"].to_numpy()
            ).to_batches()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_group_summary(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined_df.select(
        "node", F.coalesce("least", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour, replacing the original edges."""
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = join_group_summary(edges, _min_neighbours(edges), ["node"])
    return joined_df.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints_df = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("links")
    )
    return degrees_df.filter((F.col("has_root") == 1) & (F.col("links") > 1)).isEmpty()
