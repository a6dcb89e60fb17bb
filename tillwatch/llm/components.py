"""Distributed connected components for arbitrarily large graphs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack, when

from tillwatch.llm.frames import skew_aware_left_join, save

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest ID in its connected component.

    ``edges`` must have two non-null ID columns. Each task contracts a bounded number of edges into stars. Where
    stars overlap, each shared node hooks its other roots onto its smallest root and reparents its children to that
    root, then contraction repeats. Each iteration halves path lengths, and high-degree nodes do not cause task skew.
    """
    edges = edges.toDF("node", "root")
    while True:
        edges = save(edges)
        num_partitions = 1 + edges.count() // links_per_task
        stars = save(
            edges.repartition(num_partitions).mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        endpoints = stars.select(
            stack(lit(2), "node", "root", "root", lit(None).cast("long")).alias(
                "id", "parent"
            )
        )
        node_stats = endpoints.groupBy("id").agg(
            F.min("parent").alias("parent"), count("*").alias("uses")
        )
        shared_nodes = save(
            node_stats.where(col("parent").isNotNull() & (col("uses") > 1))
        )
        if shared_nodes.isEmpty():
            return stars
        hooked = skew_aware_left_join(
            stars, shared_nodes.withColumnRenamed("id", "node"), "node", "uses", "root"
        ).select(
            when(col("parent") != col("root"), col("parent"))
            .otherwise(col("node"))
            .alias("node"),
            "root",
        )
        reparented = skew_aware_left_join(
            hooked, shared_nodes.withColumnRenamed("id", "root"), "root", "uses", "node"
        )
        edges = reparented.select(
            "node", coalesce("parent", "root").alias("root")
        ).distinct()


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars, linking each node to the smallest ID in its local component."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    ids, edges = np.unique(np.concatenate(edge_arrays, axis=1), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edges = parent[edges]
    children = np.flatnonzero(parent != np.arange(len(ids)))
    yield pa.record_batch({"node": ids[children], "root": ids[parent[children]]})
