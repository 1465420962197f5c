"""Incremental tables with idempotent writes: each batch is applied exactly once, even if it is replayed."""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfit.functions.columns import ColumnOrName, as_column
from tallyfit.sources import storage
from tallyfit.sources.tables import create_small_df

BUCKET_BYTES_SETTING = "spark.tallyfit.bucketBytes"
DEFAULT_BUCKET_BYTES = 32 * 2**20
# Compaction rewrites a snapshot only when the newer data is at least this fraction of the snapshot's size.
REWRITE_FRACTION = 0.25


class BatchFolder:
    """Numbered Parquet folders with a shared schema. Each batch is committed atomically and is immutable."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def __contains__(self, batch_id: int) -> bool:
        return storage.exists(self.spark, self.path(batch_id))

    def path(self, batch_id: int) -> str:
        """Return the path of a batch."""
        return f"{self.folder}/batch-{batch_id}"

    def numbers(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._numbers_in(self.folder, "batch-")

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch unless it is already committed."""
        storage.write_once(
            self.spark,
            df.select(*self.columns).write.format("parquet"),
            self.path(batch_id),
        )

    def write_each(self, df: DataFrame, batch_col: ColumnOrName) -> Iterator[int]:
        """Stage the new batches of ``df`` in one pass, then commit each in turn and yield its ID."""
        staging = storage.staging_path(self.folder)
        batched_df = df.select(*self.columns, as_column(batch_col).alias("batch"))
        batched_df.filter(~F.col("batch").isin(self.numbers())).write.partitionBy(
            "batch"
        ).parquet(staging)
        for batch_id in self._numbers_in(staging, "batch="):
            storage.publish(
                self.spark, f"{staging}/batch={batch_id}", self.path(batch_id)
            )
            yield batch_id

    def write_all(self, df: DataFrame, batch_col: ColumnOrName) -> list[int]:
        """Write the new batches of ``df`` and return their IDs."""
        return list(self.write_each(df, batch_col))

    def require_unchanged(self, df: DataFrame, batch_col: ColumnOrName) -> None:
        """Record each batch's input row count, and raise if the count has changed for a committed batch.

        Without this check, late-arriving rows would be silently skipped as part of a replayed batch.
        """
        committed = set(self.numbers())
        markers = set(storage.list_names(self.spark, f"{self.folder}/_offered"))
        for batch_id, count in df.groupBy(batch_col).count().collect():
            if (marker := f"batch-{batch_id}-rows-{count}") in markers:
                continue
            if batch_id in committed and any(
                name.startswith(f"batch-{batch_id}-") for name in markers
            ):
                raise ValueError(
                    f"Batch {batch_id} now has {count} rows, unlike when it was stored in {self.folder}."
                )
            storage.write_small_file(self.spark, f"{self.folder}/_offered/{marker}", "")

    def read(self, ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        return self.read_paths(
            [
                self.path(batch_id)
                for batch_id in (self.numbers() if ids is None else ids)
            ]
        )

    def read_paths(self, paths: Sequence[str]) -> DataFrame:
        """Read the given Parquet paths with this schema."""
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def latest(self) -> DataFrame:
        """Read the batch with the highest ID."""
        return self.read(self.numbers()[-1:])

    def _numbers_in(self, folder: str, prefix: str) -> list[int]:
        names = storage.list_names(self.spark, folder)
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )


class _Snapshot(NamedTuple):
    number: int
    buckets: int
    size: int


class MergeOnReadTable:
    """A table that merges its batches by ``keys`` on read, e.g. into the latest record or running total per key.

    Adding a batch writes only that batch. Once pending batches number ``compact_every`` or exceed one bucket in size,
    they are compacted into a snapshot, hash-partitioned by key into buckets of a fixed target size. Compaction is
    size-tiered: older snapshots are included only if they are not much larger than the new data, which keeps the
    snapshot count logarithmic and write amplification low.
    The merge function ``fold`` must preserve the schema and be associative and commutative.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        fold: Callable[[DataFrame], DataFrame],
        compact_every: int = 16,
    ):
        self.spark = spark
        self.batches = BatchFolder(spark, f"{folder}/batches", schema)
        self.snapshots = BatchFolder(spark, f"{folder}/snapshots", schema)
        self.keys = list(keys)
        self.fold = fold
        self.compact_every = compact_every
        self.bucket_bytes = int(
            spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Apply ``fold`` to a batch and add the result, unless the batch ID is already committed."""
        self.add_folded(batch_id, self.fold(df))

    def add_folded(self, batch_id: int, df: DataFrame) -> None:
        """Like ``add``, but for pre-merged rows that ``fold`` would leave unchanged."""
        self.batches.write(batch_id, df)
        _, pending = self._layout()
        if (
            len(pending) >= self.compact_every
            or self._size(pending) > self.bucket_bytes
        ):
            self.compact()

    def read(self) -> DataFrame:
        """Return the current table state by merging snapshots and pending batches."""
        snapshots, pending = self._layout()
        path_groups = [*map(self._buckets, snapshots), *([path] for path in pending)]
        base_df = self.batches.read_paths(sum(path_groups[:1], []))
        delta_paths = sum(path_groups[1:], [])
        return (
            self._combine(base_df, self.batches.read_paths(delta_paths))
            if delta_paths
            else base_df
        )

    def rows_near(self, keys_df: DataFrame) -> DataFrame:
        """Return an unmerged superset of the rows for the given keys, using bucket pruning on snapshots."""
        snapshots, paths = self._layout()
        if snapshots:
            # Bucket counts are powers of two, so a key's bucket at the largest count determines it at all smaller ones.
            bucket_col = self._bucket(max(snapshot.buckets for snapshot in snapshots))
            bucket_ids = [
                bucket for (bucket,) in keys_df.select(bucket_col).distinct().collect()
            ]
            folders = {
                f"{self.snapshots.path(s.number)}/bucket={b % s.buckets}"
                for s in snapshots
                for b in bucket_ids
            }
            paths += [
                folder
                for folder in sorted(folders)
                if storage.exists(self.spark, folder)
            ]
        return self.batches.read_paths(paths)

    def compact(self) -> None:
        """Compact pending batches into a new snapshot, with a manifest of compacted batches and active snapshots."""
        snapshots, paths = self._layout()
        if not paths:
            return
        total_bytes = self._size(paths)
        batch_ids = self.batches.numbers()
        while snapshots and total_bytes >= REWRITE_FRACTION * snapshots[-1].size:
            total_bytes += snapshots[-1].size
            paths += self._buckets(snapshots.pop())
        n_buckets = 2 ** (total_bytes // self.bucket_bytes).bit_length()
        with storage.staged(self.spark, self.snapshots.path(len(batch_ids))) as staging:
            merged = self._snapshot_rows(paths, is_whole=not snapshots).withColumn(
                "bucket", self._bucket(n_buckets)
            )
            # Use one task per bucket: hash partitioning would assign several buckets to some tasks and cause spills.
            merged.repartitionById(
                n_buckets, F.col("bucket").cast("int")
            ).write.partitionBy("bucket").parquet(staging)
            snapshots.append(
                _Snapshot(len(batch_ids), n_buckets, self._size([staging]))
            )
            layout = json.dumps({"batches": batch_ids, "snapshots": snapshots})
            storage.write_small_file(self.spark, f"{staging}/_layout.json", layout)

    def _snapshot_rows(self, paths: Sequence[str], is_whole: bool) -> DataFrame:
        """Merge the rows in ``paths``. ``is_whole`` indicates a full compaction, where they cover the entire table."""
        return self.fold(self.batches.read_paths(paths))

    def _combine(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        return self.fold(base_df.unionByName(delta_df))

    def _bucket(self, n_buckets: int) -> Column:
        fields = StructType.fromDDL(self.batches.schema)
        return F.pmod(
            F.xxhash64(*(F.col(key).cast(fields[key].dataType) for key in self.keys)),
            F.lit(n_buckets),
        )

    def _buckets(self, snapshot: _Snapshot) -> list[str]:
        folder = self.snapshots.path(snapshot.number)
        return [
            f"{folder}/{name}"
            for name in storage.list_names(self.spark, folder)
            if name.startswith("bucket=")
        ]

    def _size(self, paths: Sequence[str]) -> int:
        return sum(storage.stored_bytes(self.spark, path) for path in paths)

    def _layout(self) -> tuple[list[_Snapshot], list[str]]:
        """Return the active snapshots, oldest first, and the paths of batches pending compaction."""
        layout = {"batches": [], "snapshots": []}
        for latest_id in self.snapshots.numbers()[-1:]:
            layout = json.loads(
                storage.read_small_file(
                    self.spark, f"{self.snapshots.path(latest_id)}/_layout.json"
                )
            )
        pending = sorted(set(self.batches.numbers()) - set(layout["batches"]))
        return list(map(_Snapshot._make, layout["snapshots"])), list(
            map(self.batches.path, pending)
        )
