"""Skew-aware joins against per-key lookup tables that may be too large to broadcast."""

import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tallyfit.functions.columns import ColumnOrName
from tallyfit.operators.relational import get_shuffle_partitions
from tallyfit.sources.storage import checkpoint_with_metrics

BROADCAST_LIMIT_KEY = "spark.tallyfit.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20
# A key with at most this fraction of one shuffle partition's rows cannot skew a join.
SKEW_SHARE_THRESHOLD = 0.01


class LookupTable:
    """A checkpointed table with one row per key, whose size and skew metrics determine the join strategy.

    ``uses`` names the key frequency column: the approximate number of rows that will look up each key.

    - A table within the broadcast limit is broadcast in full.
    - A larger table without key skew uses a sort-merge join.
    - Otherwise only the hot keys are broadcast: those whose share of all lookups is at least their share of the
      limit. These shares sum to at most 1, so the hot keys fit. The other keys use a sort-merge join, where each
      accounts for about a millionth of the rows or less. This scans the input twice, but never shuffles the
      rows of a hot key.

    Joins are null-safe: null keys match each other.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        uses: str,
        limit: float = math.inf,
        **aggregates: Column,
    ):
        """``limit`` may lower the session's broadcast limit. ``aggregates`` are extra metrics for ``measures``."""
        self.limit = min(limit, get_broadcast_limit(table))
        self.keys = list(keys)
        self.uses = uses
        self.table, self.measures = checkpoint_with_metrics(
            table,
            rows=F.count("*"),
            null_keys=F.count_if(reduce(operator.or_, map(F.isnull, keys))),
            uses=F.sum(uses),
            most_uses=F.max(uses),
            bytes=F.sum(estimate_row_bytes(table)),
            **aggregates,
        )

    @property
    def size(self) -> int:
        """The number of keys."""
        return self.measures["rows"]

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table's measured size is within the broadcast limit."""
        return (self.measures["bytes"] or 0) <= self.limit

    def is_hot(self, limit: int) -> Column:
        """Return a predicate for keys frequent enough to include in a broadcast of ``limit`` bytes."""
        return estimate_row_bytes(self.table) <= F.coalesce(self.uses, F.lit(0)) * (
            limit / (self.measures["uses"] or 1)
        )

    def attach(
        self,
        df: DataFrame,
        *values: ColumnOrName,
        on: Sequence[str] | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``values`` from this table onto ``df``. Pass ``on`` if the join keys in ``df`` are named differently.

        ``how`` is ``inner`` to drop unmatched rows or ``left`` to keep them.
        """
        aliases = [f"_key_{i}" for i in range(len(self.keys))]
        columns = [
            *(F.col(key).alias(alias) for key, alias in zip(self.keys, aliases)),
            *values,
        ]
        # Prefer plain equality so that a later groupBy on the same keys avoids a second shuffle.
        equal = F.equal_null if self.measures["null_keys"] else operator.eq
        join_condition = [
            equal(F.col(key), F.col(alias))
            for key, alias in zip(on or self.keys, aliases)
        ]

        lookup = self.table.select(*columns)
        if self.fits_broadcast:
            return df.join(F.broadcast(lookup), join_condition, how).drop(*aliases)
        if (self.measures["most_uses"] or 0) <= self._harmless_uses():
            return df.join(lookup.hint("merge"), join_condition, how).drop(*aliases)

        is_hot = self.is_hot(self.limit)
        hot_lookup = F.broadcast(self.table.filter(is_hot).select(*columns))
        cold_lookup = self.table.filter(~is_hot).select(*columns).hint("merge")
        cold_rows = df.join(hot_lookup, join_condition, "left_anti").join(
            cold_lookup, join_condition, how
        )
        return df.join(hot_lookup, join_condition).unionByName(cold_rows).drop(*aliases)

    def attach_pruned(
        self, df: DataFrame, value: str, prune: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Join one non-null ``value`` column onto ``df`` in a single scan. Use this when few rows are needed.

        If the table is too large to broadcast, ``prune`` receives the rows with ``value`` populated for hot keys and
        null for the others. Only the rows that it returns are shuffled.
        """
        if self.fits_broadcast:
            return self.attach(df, value)

        aliases = [f"_key_{i}" for i in range(len(self.keys))]
        join_condition = [
            F.equal_null(F.col(key), F.col(alias))
            for key, alias in zip(self.keys, aliases)
        ]
        is_hot = self.is_hot(self.limit)
        hot_lookup = (
            self.table.filter(is_hot).select(*self.keys, value).toDF(*aliases, value)
        )
        cold_lookup = (
            self.table.filter(~is_hot).select(*self.keys, value).toDF(*aliases, "_cold")
        )
        pruned = prune(
            df.join(F.broadcast(hot_lookup), join_condition, "left").drop(*aliases)
        )

        # Rows with hot keys already have their value and need no match, so salt them across all partitions.
        salt = F.when(F.isnull(value), F.xxhash64(*self.keys)).otherwise(
            F.xxhash64(*df.columns)
        )
        joined = pruned.join(
            cold_lookup.hint("merge"),
            [*join_condition, salt == F.xxhash64(*aliases)],
            "left",
        )
        return joined.select(
            *df.columns, F.coalesce(value, "_cold").alias(value)
        ).dropna(subset=value)

    def cold_uses_bound(self) -> Column:
        """Return a strict upper bound on a cold key's frequency, for rows that have this table's text columns."""
        return (
            estimate_row_bytes(self.table)
            * ((self.measures["uses"] or 1) / max(self.limit, 1))
            + 1
        )

    def _harmless_uses(self) -> float:
        return (
            (self.measures["uses"] or 0)
            / get_shuffle_partitions(self.table)
            * SKEW_SHARE_THRESHOLD
        )


def get_broadcast_limit(df: DataFrame) -> int:
    """Return the session's limit, in bytes, on the measured size of a broadcast table."""
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT))
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's broadcast size in bytes."""
    size = F.lit(16 + 16 * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size += 4 * F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    return size


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint one side of a join, and broadcast it only if its measured size is within the limit.

    Spark's own estimates ignore the row growth from an explode, so it may otherwise broadcast a large table.
    """
    checkpointed, metrics = checkpoint_with_metrics(
        df, bytes=F.sum(estimate_row_bytes(df))
    )
    return checkpointed.hint(
        "broadcast" if (metrics["bytes"] or 0) <= get_broadcast_limit(df) else "merge"
    )


def salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join materialized tables many-to-many, salting skewed keys so that no task produces most of the output.

    ``right`` is broadcast if its measured size is within the limit. Otherwise, a key that would produce more than one
    shuffle partition's share of the output gets one salt bucket per share. Its ``left`` rows are hashed across the
    buckets and its ``right`` rows are replicated to each. There are fewer such keys than partitions, so they can be
    broadcast.
    """
    right, metrics = checkpoint_with_metrics(
        right, bytes=F.sum(estimate_row_bytes(right))
    )
    if (metrics["bytes"] or 0) <= get_broadcast_limit(right):
        return left.join(F.broadcast(right), key)

    tagged = left.select(key, F.lit(True).alias("_left")).union(
        right.select(key, F.lit(False))
    )
    n_pairs = F.count_if("_left").cast("double") * F.count_if(~F.col("_left"))
    key_sizes, metrics = checkpoint_with_metrics(
        tagged.groupBy(key).agg(n_pairs.alias("_made")), made=F.sum("_made")
    )
    buckets_needed = F.ceil(
        F.col("_made") * (get_shuffle_partitions(left) / (metrics["made"] or 1))
    )
    hot_keys = F.broadcast(
        key_sizes.select(key, buckets_needed.alias("_parts")).filter(
            F.col("_parts") > 1
        )
    )

    n_salts = F.coalesce("_parts", F.lit(1))
    salted = left.join(hot_keys, key, "left").select(
        *left.columns, F.pmod(F.xxhash64(*left.columns), n_salts).alias("_part")
    )
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_part")
    replicated = right.join(hot_keys, key, "left").select(*right.columns, all_salts)
    return salted.join(replicated.hint("merge"), [key, "_part"]).drop("_part")


def with_group_aggregates(
    df: DataFrame, group: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add each group's aggregates to its rows, as a window would, without shuffling a group into one partition."""
    group_stats = df.groupBy(*group).agg(
        F.count("*").alias("_rows"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return LookupTable(group_stats, group, "_rows").attach(df, *aggregates)
