"""Linear algebra on ``array<double>`` columns."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfit.functions.columns import ColumnOrName, as_column, bind_once
from tallyfit.functions.numeric import finite_or_null, is_finite

# Dot products up to this width are unrolled for Spark codegen. Wider ones use higher-order functions.
MAX_UNROLLED_WIDTH = 16


def double_sql(value: float) -> str:
    """Return a SQL expression for the exact double value, including NaN and infinities."""
    return f"double('{float(value)!r}')"


def vector_literal(values: Sequence[float]) -> Column:
    """A constant ``array<double>``."""
    return F.expr(f"array({', '.join(map(double_sql, values))})").cast("array<double>")


def has_invalid_element(vector: ColumnOrName) -> Column:
    """Check whether the vector contains a null, NaN or infinity. Return false for a null or empty vector."""
    vector = as_column(vector)
    # array_contains returns null, not false, when there is no match and the array contains a null.
    has_null_or_nan = F.coalesce(F.array_contains(vector, math.nan), F.lit(True))
    has_infinity = F.array_contains(vector, math.inf) | F.array_contains(
        vector, -math.inf
    )
    return vector.isNotNull() & (has_null_or_nan | has_infinity)


def is_trainable(features: ColumnOrName, label: ColumnOrName, width: int) -> Column:
    """Check whether a row has exactly ``width`` finite features and a finite label."""
    return (
        F.array_size(features).eqNullSafe(width)
        & ~has_invalid_element(features)
        & is_finite(label)
    )


def vector_sum(vector: Column) -> Column:
    """Return the sum of the elements."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, value: acc + value)


def squared_norm(vector: ColumnOrName) -> Column:
    """Return the squared L2 norm."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, value: acc + value * value)


def l2_normalize(vector: ColumnOrName) -> Column:
    """Scale the vector to unit L2 norm. A zero vector is returned unchanged."""
    vector = as_column(vector)
    l2_norm = F.sqrt(squared_norm(vector))
    return bind_once(
        l2_norm,
        lambda norm: F.when(
            norm > 0, F.transform(vector, lambda x: x / norm)
        ).otherwise(vector),
    )


def weighted_sum(values: Iterable[Column], weights: Sequence[float]) -> Column:
    """Multiply the values by constant weights and sum them from left to right."""
    return sum(
        (value * float(weight) for value, weight in zip(values, weights, strict=True)),
        F.lit(0.0),
    )


def dot(vector: ColumnOrName, weights: Sequence[float]) -> Column:
    """Compute the dot product of the vector and constant weights."""
    if len(weights) <= MAX_UNROLLED_WIDTH:
        return weighted_sum((F.get(vector, i) for i in range(len(weights))), weights)
    return vector_sum(
        F.zip_with(
            vector, vector_literal(weights), lambda value, weight: value * weight
        )
    )


def explode_sparse_vector(indices: ColumnOrName, values: ColumnOrName) -> Column:
    """Explode a sparse vector into one row of ``index`` and ``value`` per entry."""
    return F.inline(
        F.arrays_zip(
            as_column(indices).alias("index"), as_column(values).alias("value")
        )
    )


def linear_predict(
    features: ColumnOrName, weights: Sequence[float], bias: float
) -> Column:
    """Compute ``dot(features, weights) + bias``. Return null on a width mismatch or a non-finite feature or result."""
    return F.when(
        F.array_size(features) == len(weights),
        finite_or_null(dot(features, weights) + float(bias)),
    )


def row_gradient(
    features: ColumnOrName, label: ColumnOrName, weights: Sequence[float], bias: float
) -> Column:
    """Compute the gradient of a row's squared error with respect to the weights and bias, with the bias last."""
    loss_grad = -2.0 * (as_column(label) - (dot(features, weights) + float(bias)))
    if len(weights) <= MAX_UNROLLED_WIDTH:
        return F.array(
            *(loss_grad * F.get(features, i) for i in range(len(weights))), loss_grad
        )
    return bind_once(
        loss_grad,
        lambda grad: F.transform(F.array_append(features, 1.0), lambda x: grad * x),
    )
