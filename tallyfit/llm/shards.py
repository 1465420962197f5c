"""Shuffle many small records as compressed Arrow payloads to avoid the overhead of one Spark row per record."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfit.llm.arrays import coalesce_batches, run_start_mask
from tallyfit.operators.relational import get_shuffle_partitions

PAYLOAD_SCHEMA = "route bigint, records binary"
# Bytes each task buffers before serializing records into payloads.
BUFFER_BYTES = 16 * 2**20


@dataclass(frozen=True)
class ShardShuffler:
    """Co-locates records by their ``shard`` column, an integer below ``count``.

    Each task writes to at most ``fan_out`` routes to keep payloads large. With more shards than that,
    records are first shuffled by shard group and then repartitioned within each group.
    """

    count: int
    fan_out: int = 8192

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard ID for each 64-bit hash, using only the high 32 bits."""
        return (hashes >> 32).astype(np.uint32) % np.uint32(self.count)

    def pack(self, records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Serialize records into ``PAYLOAD_SCHEMA`` rows. Runs inside a task."""
        return _pack_payloads(records, self._group_sizes()[0])

    def deliver(self, payloads: DataFrame) -> DataFrame:
        """Shuffle payloads so that each shard's records are contiguous within a single partition."""
        for group_size in self._group_sizes()[1:]:
            payloads = _reshuffle_payloads(payloads, group_size)
        # Each task gets only a few equally sized shards, so assign them round-robin; hashing would cause skew.
        partitioned = payloads.repartitionById(
            get_shuffle_partitions(payloads), payloads["route"].cast("int")
        )
        return partitioned.sortWithinPartitions("route")

    def _group_sizes(self) -> list[int]:
        """Return the number of shards per route for each shuffle stage."""
        sizes = [1]
        while sizes[0] * self.fan_out < self.count:
            sizes.insert(0, sizes[0] * self.fan_out)
        return sizes


def unpack(payloads: Iterable[pa.RecordBatch]) -> Iterator[Iterator[pa.RecordBatch]]:
    """Deserialize shuffled payloads, yielding one iterator of record batches per shard. Runs inside a task."""
    rows = (
        row
        for batch in payloads
        for row in zip(batch["route"].to_pylist(), batch["records"])
    )
    for _, route_rows in groupby(rows, itemgetter(0)):
        yield (
            pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
            for _, payload in route_rows
        )


def _reshuffle_payloads(payloads: DataFrame, group_size: int) -> DataFrame:
    def repack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_payloads(chain.from_iterable(unpack(batches)), group_size)

    return (
        payloads.hint("rebalance", "route")
        .sortWithinPartitions("route")
        .mapInArrow(repack_partition, PAYLOAD_SCHEMA)
    )


def _pack_payloads(
    records: Iterable[pa.RecordBatch], group_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(records, BUFFER_BYTES):
        keys = np.sort(
            (batch["shard"].to_numpy() // group_size).astype(np.int64) << 32
            | np.arange(len(batch))
        )
        routes, rows = keys >> 32, keys & 0xFFFFFFFF
        offsets = np.flatnonzero(run_start_mask(routes))
        payloads = [
            _serialize_records(batch.take(rows[start:end]))
            for start, end in pairwise([*offsets, len(batch)])
        ]
        yield pa.record_batch({"route": routes[offsets], "records": payloads})


def _serialize_records(records: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(
        compression=pa.Codec("zstd", compression_level=3), use_threads=False
    )
    with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
        writer.write_batch(records)
    return sink.getvalue().to_pybytes()
