"""Operators for versioned records: current state, change logs and history."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfit.operators.lookup import broadcast_if_small
from tallyfit.operators.ranking import (
    SLICE_COLUMN,
    first_row_per_group,
    range_partition,
)
from tallyfit.sources.batches import MergeOnReadTable

SECONDS_PER_DAY = 86_400

Transform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged (the identity transform)."""
    return rows


def latest_versions(df: DataFrame, key: str, version_cols: Sequence[str]) -> DataFrame:
    """Return the latest row per key, ordered by ``version_cols``. Null versions are treated as the oldest."""
    return first_row_per_group(df, [key], [F.desc(name) for name in version_cols])


class VersionedTable(MergeOnReadTable):
    """A persisted table of the latest version per key. Stale, duplicate and replayed rows have no effect."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        version_cols: Sequence[str],
    ):
        super().__init__(
            spark,
            folder,
            schema,
            [key],
            lambda rows: latest_versions(rows, key, version_cols),
        )
        self.key = key
        self.version = list(version_cols)

    def add_batches(self, rows: DataFrame, batch_col: str) -> list[int]:
        """Upsert each new batch in ``rows``, reading the batches only once, and return their IDs."""
        self.batches.require_unchanged(rows, batch_col)
        latest = first_row_per_group(
            rows, [batch_col, self.key], [F.desc(name) for name in self.version]
        )
        return self.batches.write_all(latest, batch_col)

    def versions_of(self, rows: DataFrame) -> DataFrame:
        """Return stored versions of the keys in ``rows``, including the latest.

        The cost scales with the number of keys rather than the table size.
        """
        keys = broadcast_if_small(rows.select(self.key).distinct())
        return self.rows_near(keys).join(keys, self.key, "left_semi")

    def _touched_keys(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        """Return the keys present in both inputs, broadcast if small. New keys do not add to the broadcast size."""
        return broadcast_if_small(
            base.select(self.key).join(updates.select(self.key), self.key, "left_semi")
        )

    def _combine(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        """Merge only the keys present in ``updates``. When there are few, this avoids shuffling the base."""
        keys = self._touched_keys(base, updates)
        affected = base.join(keys, self.key, "left_semi").unionByName(updates)
        return (
            base.join(keys, self.key, "left_anti")
            .unionByName(self.fold(affected))
            .select(*base.columns)
        )


class ChangeLog(VersionedTable):
    """A versioned table whose batches record row-level changes.

    New versions have ``sign`` 1, and the versions they replace are retracted with ``sign`` -1.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        version_cols: Sequence[str],
    ):
        super().__init__(spark, folder, f"{schema}, sign int", key, version_cols)
        self.columns = self.batches.columns[:-1]

    def start_with(self, rows: DataFrame, enrich: Transform = unchanged) -> None:
        """Write ``rows``, which must have unique keys, as the first batch unless the log is already initialized."""
        self.add_folded(0, enrich(rows).withColumn("sign", F.lit(1)))

    def record(self, rows: DataFrame, enrich: Transform = unchanged) -> None:
        """Write the rows that are newer than their stored versions as the next batch. A replay yields no changes.

        ``enrich`` adds expensive columns and is applied only to those rows.
        """
        batch_ids = self.batches.numbers()
        if not batch_ids:
            self.start_with(self.fold(rows), enrich)
            return
        newer = enrich(self._newer_than_stored(rows))
        by_sign = F.create_map(
            F.lit(1), F.struct(*self.columns), F.lit(-1), "_replaced"
        )
        changes = newer.select(F.explode(by_sign).alias("sign", "row")).filter(
            F.col("row").isNotNull()
        )
        self.add_folded(batch_ids[-1] + 1, changes.select("row.*", "sign"))

    def read(self) -> DataFrame:
        """Return the current version of each key."""
        return super().read().drop("sign")

    def _newer_than_stored(self, rows: DataFrame) -> DataFrame:
        """Return each key's latest incoming row if newer than the stored row, which is attached as ``_replaced``."""
        stored = self.versions_of(rows).select(*self.columns)

        def pack_rows(df: DataFrame, name: str) -> DataFrame:
            versioned_row = F.struct(
                F.struct(*self.version).alias("version"),
                F.struct(*df.columns).alias("row"),
            )
            return df.select(self.key, versioned_row.alias(name))

        combined = pack_rows(rows, "offered").unionByName(
            pack_rows(stored, "stored"), allowMissingColumns=True
        )
        latest = combined.groupBy(self.key).agg(
            F.max("offered").alias("offered"), F.max("stored").alias("stored")
        )
        is_newer = F.col("stored").isNull() | (
            F.col("offered.version") > F.col("stored.version")
        )
        return latest.filter(is_newer).select(
            "offered.row.*", F.col("stored.row").alias("_replaced")
        )

    def _snapshot_rows(self, paths: Sequence[str], is_whole: bool) -> DataFrame:
        """Return the rows to snapshot. The base is already unique by key, so it needs no deduplication shuffle."""
        return super().read() if is_whole else super()._snapshot_rows(paths, is_whole)

    def _combine(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        """Upsert ``updates`` into ``base``. Updates are always newer, so only unmatched base rows are needed."""
        unmatched = base.join(self._touched_keys(base, updates), self.key, "left_anti")
        return unmatched.unionByName(self.fold(updates)).select(*base.columns)


class RunningTotals(MergeOnReadTable):
    """Persisted sums per key, updated incrementally with each batch's deltas, which may be negative."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, folder, schema, keys, self._add_up)

    def follow(self, change_log: ChangeLog, compute_deltas: Transform) -> None:
        """Apply the deltas of each unprocessed change log batch. Safe to resume after an interruption."""
        for batch_id in sorted(
            set(change_log.batches.numbers()) - set(self.batches.numbers())
        ):
            self.add(batch_id, compute_deltas(change_log.batches.read([batch_id])))

    def _add_up(self, rows: DataFrame) -> DataFrame:
        value_cols = [name for name in self.batches.columns if name not in self.keys]
        sums = rows.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in value_cols)
        )
        return sums.filter(
            F.array_contains(F.array(*(F.col(name) != 0 for name in value_cols)), True)
        )


def counter_growth(
    df: DataFrame, key: str, time: str, sequence_col: str, counter_col: str
) -> DataFrame:
    """Summarise a counter per key: number of ``readings``, net change (``gained``), rate ``per_day`` and ``drops``.

    Readings are ordered by ``time``, then ``sequence_col``; rows with the same sequence number are duplicates.
    A key's history may span multiple range partitions. Each is aggregated separately, then the results are merged.
    """
    partitioned = range_partition(
        df.select(key, time, sequence_col, counter_col).distinct(),
        [key, time, sequence_col],
    )
    previous = F.lag(counter_col).over(
        Window.partitionBy(SLICE_COLUMN, key).orderBy(time, sequence_col)
    )
    reading = F.struct(
        F.col(time).alias("time"),
        sequence_col,
        F.col(counter_col).cast("long").alias("value"),
    )
    partial_aggs = (
        partitioned.withColumn("fell", F.col(counter_col) < previous)
        .groupBy(SLICE_COLUMN, key)
        .agg(
            F.count("*").alias("readings"),
            F.count_if("fell").alias("drops"),
            F.min(reading).alias("first"),
            F.max(reading).alias("last"),
        )
    )
    is_boundary_drop = F.col("first.value") < F.lag("last.value").over(
        Window.partitionBy(key).orderBy(SLICE_COLUMN)
    )
    first, last = F.min("first"), F.max("last")
    net_change = last["value"] - first["value"]
    days = (last["time"] - first["time"]).cast("decimal(20, 6)").cast(
        "double"
    ) / SECONDS_PER_DAY
    return (
        partial_aggs.withColumn("fell", is_boundary_drop)
        .groupBy(key)
        .agg(
            F.sum("readings").alias("readings"),
            net_change.alias("gained"),
            F.try_divide(net_change, days).alias("per_day"),
            (F.sum("drops") + F.count_if("fell")).alias("drops"),
        )
    )
