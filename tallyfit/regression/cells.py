"""Gradients and predictions for dense and sparse vectors, without densifying sparse input.

Vectors are structs of ``size``, ``indices`` and ``values``, as built by ``features.to_vector_struct``.
Null ``indices`` denote a dense vector.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.numeric import finite_or_null
from tallyfit.functions.vectors import has_invalid_element
from tallyfit.operators.batchwise import get_parent_indices
from tallyfit.operators.moments import sum_batches
from tallyfit.regression.descent import Gradient


def is_valid_vector(vector: Column, width: int) -> Column:
    """Check for size ``width``, finite values and, if sparse, strictly increasing in-range indices, one per value."""
    indices = vector["indices"]
    values = vector["values"]
    is_increasing = indices == F.sort_array(
        F.array_except(indices, F.array(F.lit(None).cast("int")))
    )
    in_range = (F.array_size(indices) == 0) | (
        (F.array_min(indices) >= 0) & (F.array_max(indices) < width)
    )
    nnz = F.when(indices.isNull(), width).when(
        is_increasing & in_range, F.array_size(indices)
    )
    return (
        (vector["size"] == width)
        & (F.array_size(values) == nnz)
        & ~has_invalid_element(values)
    ).eqNullSafe(True)


def scan_gradient(df: DataFrame) -> Gradient:
    """Return a function that computes the mean gradient with one scan of ``df`` per call.

    Every row must have a valid vector in ``cells`` and a finite ``label``. Each task multiplies its own batches by
    the coefficients, so the cost is linear in the number of stored entries.
    """

    def compute_gradient(coefficients: np.ndarray) -> np.ndarray:
        def accumulate_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            row_indices, col_indices, values = _flatten(batch["cells"])
            predictions = (
                np.bincount(row_indices, values * coefficients[col_indices], len(batch))
                + coefficients[-1]
            )
            residuals = batch["label"].to_numpy() - predictions
            np.add.at(acc, col_indices, values * residuals[row_indices])
            acc[-2:] += residuals.sum(), len(batch)

        sums = sum_batches(df, len(coefficients) + 1, accumulate_batch)
        return -2 * sums[:-1] / (sums[-1] or np.nan)

    return compute_gradient


def predict_cells(vector: Column, weights: Sequence[float], bias: float) -> Column:
    """Return ``dot(vector, weights) + bias``, or null if the vector is invalid or the result is not finite."""
    weights = np.asarray(weights, dtype=float)

    @F.arrow_udf("double")
    def predict(vectors: pa.Array) -> pa.Array:
        row_indices, col_indices, values = _flatten(vectors)
        with np.errstate(all="ignore"):
            predictions = (
                np.bincount(row_indices, values * weights[col_indices], len(vectors))
                + bias
            )
        return pa.array(
            predictions, mask=vectors.is_null().to_numpy(zero_copy_only=False)
        )

    return finite_or_null(
        predict(F.when(is_valid_vector(vector, len(weights)), vector))
    )


def _flatten(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten vectors to COO format: row indices, column indices and values. Each vector must be valid or null."""
    _, indices, values = vectors.flatten()
    row_indices = get_parent_indices(values)
    col_indices = (
        np.arange(len(row_indices))
        - row_indices.searchsorted(np.arange(len(vectors)))[row_indices]
    )
    col_indices[pc.is_valid(indices).to_numpy(zero_copy_only=False)[row_indices]] = (
        indices.flatten().to_numpy()
    )
    return row_indices, col_indices, values.flatten().to_numpy()
