"""Exact-size dataset splits.

A positional split only needs its boundary keys. These are computed from the key column alone,
and each row is labelled by comparing its key with them, so the table itself is never sorted or shuffled.
Keys must be unique and non-null.
"""

import math
import operator
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyfit.functions.columns import ColumnOrName, as_column
from tallyfit.functions.numeric import seeded_hash
from tallyfit.operators.ranking import number_rows
from tallyfit.sources.storage import checkpoint_with_metrics

TRAIN = "train"
VALIDATION = "validation"

# Each histogram pass narrows the search range for a boundary key by this many bits.
HISTOGRAM_BITS = 11


class _Range(NamedTuple):
    """Search range whose target key is at zero-based ``offset`` among the sorted keys in ``[low, high]``."""

    low: int
    high: int
    offset: int

    @property
    def settled(self) -> bool:
        return self.offset == 0 or self.low == self.high

    def narrowed(self, bins: Sequence[tuple[int, int, int]]) -> "_Range":
        offset = self.offset
        for low, high, row_count in bins:
            if self.low <= low <= self.high:
                if offset < row_count:
                    return _Range(low, high, offset)
                offset -= row_count
        raise RuntimeError(
            "The keys changed between two passes; checkpoint the input first."
        )


def _integer_keys_at(
    keys: DataFrame, low: int, high: int, positions: Sequence[int]
) -> list[int]:
    """Find the keys at ``positions`` in sort order by refining histograms. Only bin aggregates are shuffled."""
    key = F.col("key")
    ranges = [_Range(low, high, position) for position in positions]
    while pending := [r for r in ranges if not r.settled]:
        shift = max(
            0, max((r.high - r.low).bit_length() for r in pending) - HISTOGRAM_BITS
        )
        candidates = keys.filter(
            reduce(operator.or_, (key.between(r.low, r.high) for r in pending))
        )
        histogram = candidates.groupBy(F.shiftright(key, shift)).agg(
            F.min(key), F.max(key), F.count("*")
        )
        bins = sorted(row[1:] for row in histogram.collect())
        ranges = [r if r.settled else r.narrowed(bins) for r in ranges]
    return [r.low for r in ranges]


def _sorted_keys_at(keys: DataFrame, positions: Sequence[int]) -> list:
    numbered, _ = number_rows(keys, ["key"], "position")
    key_by_position = dict(
        numbered.filter(F.col("position").isin(positions))
        .select("position", "key")
        .collect()
    )
    return [key_by_position[position] for position in positions]


def range_split_index(
    df: DataFrame, key: ColumnOrName, get_starts: Callable[[int], Sequence[int]]
) -> Column:
    """Return each row's zero-based split index when the rows are split in ``key`` order.

    ``get_starts`` takes the row count and returns the start position of every split after the first.
    """
    keys, metrics = checkpoint_with_metrics(
        df.select(as_column(key).alias("key")),
        n=F.count("*"),
        low=F.min("key"),
        high=F.max("key"),
    )
    positions = [
        position for position in get_starts(metrics["n"]) if position < metrics["n"]
    ]
    if isinstance(keys.schema["key"].dataType, IntegralType):
        boundaries = _integer_keys_at(keys, metrics["low"], metrics["high"], positions)
    else:
        boundaries = _sorted_keys_at(keys, positions)
    return sum(
        ((as_column(key) >= F.lit(boundary)).cast("int") for boundary in boundaries),
        F.lit(0),
    )


def validation_rows(n: int, val_size: float) -> int:
    """Return the validation row count, ``floor(val_size * n)``, without floating-point error."""
    if not 0 <= val_size <= 1:
        raise ValueError(f"val_size must lie between 0 and 1, not {val_size}.")
    return math.floor(Fraction(str(val_size)) * n)


def split_name(is_validation: Column) -> Column:
    """Return the label ``validation`` where ``is_validation`` is true, otherwise ``train``."""
    return F.when(is_validation, VALIDATION).otherwise(TRAIN)


def holdout_split(df: DataFrame, key: ColumnOrName, val_size: float = 0.2) -> DataFrame:
    """Add a ``split`` column: ``validation`` for the first ``floor(val_size * n)`` rows by key, else ``train``."""
    split_index = range_split_index(df, key, lambda n: [validation_rows(n, val_size)])
    return df.withColumn("split", split_name(split_index == 0))


def shuffled_split(
    df: DataFrame, key: str, val_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Apply ``holdout_split`` in a pseudorandom order determined only by the seed and the keys."""
    return holdout_split(df, seeded_hash(seed, key), val_size)


def assign_folds(df: DataFrame, key: str, n_folds: int = 5) -> DataFrame:
    """Add a ``fold`` column: row ``i`` of ``n`` in key order is assigned to fold ``floor(n_folds * i / n)``."""

    def get_fold_starts(n: int) -> list[int]:
        return [math.ceil(Fraction(fold * n, n_folds)) for fold in range(1, n_folds)]

    return df.withColumn("fold", range_split_index(df, key, get_fold_starts))


def split_by_key_range(df: DataFrame, key: str, n_splits: int) -> list[DataFrame]:
    """Split the rows into up to ``n_splits`` contiguous integer key ranges. Keys may repeat; sizes are not exact."""
    low, high = df.agg(F.min(key), F.max(key)).first()
    if low is None:
        return []
    width = (high - low) // n_splits + 1
    return [
        df.filter(F.col(key).between(start, min(start + width - 1, high)))
        for start in range(low, high + 1, width)
    ]
