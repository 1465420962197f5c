"""Connect nodes that share a bucket using at most one edge per membership, regardless of bucket size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfit.llm.arrays import split_batch_by_size, get_lengths, mixed
from tallyfit.llm.shards import PAYLOAD_SCHEMA, ShardShuffler, unpack
from tallyfit.operators.batchwise import get_parent_indices
from tallyfit.operators.relational import get_shuffle_partitions

# Approximate number of (node, bucket) memberships that a task groups at a time.
MEMBERSHIPS_PER_BATCH = 2**18


def build_bucket_edges(members_df: DataFrame, num_memberships: int) -> DataFrame:
    """Return distinct (``node``, ``pivot``) edges, with ``pivot < node``, that connect all nodes in each bucket.

    ``members_df`` has a 64-bit ``node`` and a ``buckets`` array of hashes, with about ``num_memberships`` in total.
    Nodes are first linked map-side to their bucket's minimum node within the batch. Only that local minimum
    is shuffled by bucket.
    """
    shuffler = ShardShuffler(
        max(
            num_memberships // MEMBERSHIPS_PER_BATCH + 1,
            2 * get_shuffle_partitions(members_df),
        )
    )

    def map_memberships(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch_by_size(
                batch, get_lengths(batch["buckets"]), MEMBERSHIPS_PER_BATCH
            ):
                nodes = chunk["node"].to_numpy()[get_parent_indices(chunk["buckets"])]
                buckets = chunk["buckets"].flatten().to_numpy()
                pivots = _min_node_per_bucket(nodes, buckets)
                # Shard resolved edges by node, so that duplicates are co-located and can be dropped.
                is_paired = pivots < nodes
                shard_ids = shuffler.of(
                    mixed(np.where(is_paired, nodes, buckets).view(np.uint64))
                )
                targets = np.where(is_paired, pivots, buckets)
                yield pa.record_batch(
                    {
                        "shard": shard_ids,
                        "node": nodes,
                        "paired": is_paired,
                        "target": targets,
                    }
                )

    def reduce_to_edges(payloads: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in unpack(payloads):
            _, nodes, is_paired, targets = (
                np.array(column) for column in pa.concat_batches(list(shard)).columns
            )
            targets[~is_paired] = _min_node_per_bucket(
                nodes[~is_paired], targets[~is_paired]
            )
            edges = pa.table({"node": nodes, "pivot": targets}).filter(targets < nodes)
            yield from edges.group_by(["node", "pivot"], use_threads=False).aggregate(
                []
            ).to_batches()

    # Sort for determinism: a retried task must form the same batches and send each shard the same records.
    sorted_df = members_df.select("node", "buckets").sortWithinPartitions("node")
    payloads_df = sorted_df.mapInArrow(
        lambda batches: shuffler.pack(map_memberships(batches)), PAYLOAD_SCHEMA
    )
    return (
        shuffler.deliver(payloads_df)
        .mapInArrow(reduce_to_edges, "node bigint, pivot bigint")
        .distinct()
    )


def _min_node_per_bucket(nodes: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Return the bucket's minimum node for each (node, bucket) membership."""
    bucket_indices = pa.array(buckets).dictionary_encode().indices.to_numpy()
    min_nodes = np.full(len(bucket_indices), np.iinfo(np.int64).max)
    np.minimum.at(min_nodes, bucket_indices, nodes)
    return min_nodes[bucket_indices]
