"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.numeric import seeded_hash
from tallyfit.operators.batchwise import rebatch
from tallyfit.operators.lookup import LookupTable
from tallyfit.sources.storage import checkpoint, checkpoint_with_metrics

# Number of edges a task processes at a time, which bounds its memory usage.
EDGES_PER_BLOCK = 500_000


def connected_components(
    edges: DataFrame, block_size: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return ``(node, component)`` for every node of a two-column edge table, using a member as the component ID.

    In each iteration, tasks compute the local components of their edge blocks, and every node is merged into
    the node with the lowest random priority across its local components. The graph shrinks by at least a constant
    factor on average until it fits in one block, so even a long chain needs few iterations. The edges of a
    high-degree node may span any number of tasks.
    """
    edges, metrics = checkpoint_with_metrics(edges.toDF("a", "b"), rows=F.count("*"))
    mappings = []
    while metrics["rows"] > block_size:
        roots = _propose_roots(
            edges.repartition(math.ceil(metrics["rows"] / block_size)),
            block_size,
            len(mappings),
        )
        min_root = F.min(F.struct("draw", "leader"))["leader"].alias("component")
        lookup = LookupTable(
            roots.groupBy("node").agg(min_root, F.sum("degree").alias("degree")),
            ["node"],
            "degree",
        )
        mappings.append(lookup.table.select("node", "component"))

        for side in "ab":
            edges = (
                lookup.attach(edges, "component", on=[side])
                .drop(side)
                .withColumnRenamed("component", side)
            )
        cross_edges = edges.filter(F.col("a") != F.col("b"))
        contracted = cross_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
        edges, metrics = checkpoint_with_metrics(contracted, rows=F.count("*"))

    final_roots = _propose_roots(edges.coalesce(1), block_size, len(mappings))
    labels = checkpoint(final_roots.select("node", F.col("leader").alias("component")))
    for mapping in reversed(mappings):
        # A giant component is a hot key, so weight the label lookup by member count.
        sizes = mapping.groupBy(F.col("component").alias("node")).agg(
            F.count("*").alias("members")
        )
        label_lookup = LookupTable(
            labels.toDF("node", "later").join(sizes.hint("merge"), "node"),
            ["node"],
            "members",
        )
        joined = label_lookup.attach(mapping, "later", on=["component"], how="left")
        labels = checkpoint(
            joined.select("node", F.coalesce("later", "component").alias("component"))
        )
    return labels


def _propose_roots(edges: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Return each node's local root (``leader``), root priority (``draw``) and local ``degree`` per block."""

    def find_partition_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_find_block_roots, rebatch(batches, block_size))

    node_type = edges.schema["a"].dataType.simpleString()
    hashed = edges.withColumns(
        {f"draw_{side}": seeded_hash(seed, side) for side in "ab"}
    )
    return hashed.mapInArrow(
        find_partition_roots,
        f"node {node_type}, leader {node_type}, draw bigint, degree bigint",
    )


def _find_block_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node in a block to the node with the lowest random priority in its local component."""
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    nodes = endpoints.dictionary
    codes = endpoints.indices.to_numpy()
    priorities = np.empty(len(nodes), dtype=np.int64)
    priorities[codes] = np.concatenate([edges["draw_a"], edges["draw_b"]])

    # Union-find over nodes ranked by priority: each edge links the larger of its endpoints' roots to the smaller.
    priority_order = np.argsort(priorities)
    ranks = np.argsort(priority_order)
    a, b = ranks[codes].reshape(2, -1)
    parent = np.arange(len(nodes))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]

    roots = priority_order[parent[ranks]]
    return pa.record_batch(
        {
            "node": nodes,
            "leader": nodes.take(roots),
            "draw": priorities[roots],
            "degree": np.bincount(codes),
        }
    )
