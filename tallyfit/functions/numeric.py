"""Numeric expressions that handle nulls, NaN and infinities, with or without ANSI mode."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfit.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return false for null, NaN and infinities. Spark orders NaN above infinity, so one comparison covers both."""
    return as_column(value).isNotNull() & (F.abs(value) < math.inf)


def all_finite(values: Iterable[ColumnOrName]) -> Column:
    """Check whether all ``values`` are finite."""
    return reduce(operator.and_, map(is_finite, values))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def rounded_sort_key(value: ColumnOrName, decimals: int) -> Column:
    """Return a sort key that ties values that are equal when rounded to ``decimals`` places."""
    return F.rint(as_column(value) * 10.0**decimals)


def min_max_scale_value(value: ColumnOrName, low: Column, high: Column) -> Column:
    """Compute ``(value - low) / (high - low)``, unclipped. Return 0 for an empty range, null for a non-finite value."""
    scaled = F.when(high > low, (as_column(value) - low) / (high - low)).otherwise(0.0)
    return F.when(is_finite(value), scaled)


def seeded_hash(seed: int, *keys: ColumnOrName) -> Column:
    """Return a deterministic 64-bit hash of ``seed`` and ``keys``, so task retries produce the same value."""
    return F.xxhash64(F.lit(seed).cast("long"), *keys)


def seeded_uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Return a deterministic pseudo-random double in [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(seed, *keys), 11) / 2.0**53
