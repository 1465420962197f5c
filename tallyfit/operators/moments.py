"""Compute means and cross-products of vector columns in a single pass.

Squared errors, their gradients, correlations and singular vectors can all be derived from these moments.
Their size depends on the vector's width and not on the number of rows.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.columns import ColumnOrName, as_column

# Partial aggregates are merged into this many buckets per group, which bounds the data collected to the driver.
MERGE_PARALLELISM = 16


@dataclass(frozen=True, eq=False)
class Moments:
    """Summary statistics for ``count`` vectors. ``scatter`` sums the outer products of their deviations from ``mean``.

    Centring keeps the result numerically stable when a column's spread is small relative to its mean.
    ``skipped`` counts the rows excluded for having the wrong width or a non-finite value.
    """

    count: int
    skipped: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, width: int) -> "Moments":
        """Return the moments of an empty dataset."""
        return cls.of(np.zeros((0, width)))

    @classmethod
    def of(cls, rows: np.ndarray, skipped: int = 0) -> "Moments":
        """Compute the moments of one block of rows."""
        mean = rows.sum(axis=0) / max(len(rows), 1)
        centred = rows - mean
        low = rows.min(axis=0, initial=np.inf)
        high = rows.max(axis=0, initial=-np.inf)
        return cls(len(rows), skipped, mean, low, high, centred.T @ centred)

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        count = self.count + other.count
        weight = other.count / max(count, 1)
        delta = other.mean - self.mean
        return Moments(
            count,
            self.skipped + other.skipped,
            self.mean + delta * weight,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.scatter
            + other.scatter
            + np.outer(delta * (self.count * weight), delta),
        )

    @property
    def varies(self) -> np.ndarray:
        """A mask of the columns with at least two distinct values."""
        return self.high > self.low

    @property
    def products(self) -> np.ndarray:
        """The Gram matrix: the uncentred cross-products of the columns."""
        return self.scatter + self.count * np.outer(self.mean, self.mean)

    @property
    def correlations(self) -> np.ndarray:
        """The Pearson correlation matrix, with NaN where either column is constant."""
        norms = np.where(self.varies, np.sqrt(np.diag(self.scatter)), np.nan)
        return self.scatter / np.outer(norms, norms)

    def select(self, columns: Sequence[int]) -> "Moments":
        """Return the moments of the given columns."""
        idx = list(columns)
        return replace(
            self,
            mean=self.mean[idx],
            low=self.low[idx],
            high=self.high[idx],
            scatter=self.scatter[np.ix_(idx, idx)],
        )

    def scaled_by(self, ranges: "Moments", columns: Sequence[int]) -> "Moments":
        """Return the moments after min-max scaling ``columns`` by their bounds in ``ranges``."""
        offset = np.zeros_like(self.mean)
        scale = np.ones_like(self.mean)
        for i in columns:
            offset[i], scale[i] = (
                (ranges.low[i], 1 / (ranges.high[i] - ranges.low[i]))
                if ranges.varies[i]
                else (0, 0)
            )
        if not self.count:
            return self
        mean, low, high = (
            (values - offset) * scale for values in (self.mean, self.low, self.high)
        )
        return replace(
            self,
            mean=mean,
            low=low,
            high=high,
            scatter=self.scatter * np.outer(scale, scale),
        )

    def pack(self) -> np.ndarray:
        """All numbers in one flat array, for a column of type ``array<double>``."""
        return np.concatenate(
            [
                [self.count, self.skipped],
                self.mean,
                self.low,
                self.high,
                self.scatter.ravel(),
            ]
        )

    @classmethod
    def unpack(cls, packed: Sequence[float], width: int) -> "Moments":
        """Deserialize the output of ``pack``. Nulls are read as NaN."""
        rows = np.array(packed[2:], dtype=float).reshape(3 + width, width)
        return cls(int(packed[0]), int(packed[1]), *rows[:3], rows[3:])


def filter_valid_vectors(
    vectors: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors that consist of exactly ``width`` finite values, and a mask of their input rows."""
    is_valid = vectors.value_lengths().fill_null(-1).to_numpy() == width
    rows = (
        vectors.filter(is_valid)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(is_valid.sum(), width)
    )
    is_finite = np.isfinite(rows).all(axis=1)
    is_valid[is_valid] = is_finite
    return rows[is_finite], is_valid


def reduce_moments(
    df: DataFrame,
    width: int,
    summarise: Callable[[pa.RecordBatch], Iterable[tuple[int, Moments]]],
) -> dict[int, Moments]:
    """Tree-reduce the ``(group, moments)`` pairs that ``summarise`` returns for each batch of ``df``.

    The number of groups should be small and fixed. Groups without rows default to empty moments.
    """

    def merge(partials: Iterable[tuple[int, Moments]]) -> dict[int, Moments]:
        totals = defaultdict(lambda: Moments.empty(width))
        for group, moments in partials:
            totals[group] += moments
        return totals

    def emit(totals: dict[int, Moments]) -> Iterator[pa.RecordBatch]:
        bucket = TaskContext.get().partitionId() % MERGE_PARALLELISM
        if totals:
            packed = [moments.pack() for moments in totals.values()]
            yield pa.record_batch(
                {
                    "group": list(totals),
                    "lane": [bucket] * len(totals),
                    "packed": packed,
                }
            )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from emit(
            merge(partial for batch in batches for partial in summarise(batch))
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["group"].to_pylist(), batch["packed"])
        )
        yield from emit(
            merge(
                (group, Moments.unpack(packed.values.to_numpy(), width))
                for group, packed in rows
            )
        )

    schema = "group bigint, lane bigint, packed array<double>"
    merged = (
        df.mapInArrow(aggregate_partition, schema)
        .repartition("group", "lane")
        .mapInArrow(merge_partials, schema)
    )
    return merge(
        (row.group, Moments.unpack(row.packed, width)) for row in merged.collect()
    )


def group_moments(
    df: DataFrame, vector: ColumnOrName, width: int, group: Column
) -> dict[int, Moments]:
    """Compute the moments of ``vector`` by a low-cardinality integer or boolean ``group``, such as a fold."""

    def summarise(batch: pa.RecordBatch) -> Iterator[tuple[int, Moments]]:
        rows, is_valid = filter_valid_vectors(batch["vector"], width)
        groups = batch["group"].to_numpy()
        for group_id in np.unique(groups):
            in_group = groups == group_id
            yield int(group_id), Moments.of(
                rows[in_group[is_valid]], skipped=int(np.sum(in_group & ~is_valid))
            )

    selected = df.select(
        group.cast("long").alias("group"), as_column(vector).alias("vector")
    )
    return reduce_moments(selected, width, summarise)


def collect_moments(df: DataFrame, vector: ColumnOrName, width: int) -> Moments:
    """The moments of an ``array<double>`` column."""
    return group_moments(df, vector, width, F.lit(0))[0]


def sum_batches(
    df: DataFrame, size: int, accumulate: Callable[[np.ndarray, pa.RecordBatch], None]
) -> np.ndarray:
    """Sum ``df`` into a vector of length ``size``, calling ``accumulate(total, batch)`` to add each batch in place.

    Each task shuffles at most one partial sum per position, so only the final result is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            accumulate(total, batch)
        yield pa.record_batch(
            {"position": np.flatnonzero(total), "amount": total[total != 0]}
        )

    partial_sums = df.mapInArrow(sum_partition, "position bigint, amount double")
    sums = (
        partial_sums.groupBy("position").agg(F.sum("amount").alias("amount")).toArrow()
    )
    total = np.zeros(size)
    total[sums["position"].to_numpy()] = sums["amount"]
    return total
