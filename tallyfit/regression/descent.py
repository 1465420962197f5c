"""Full-batch gradient descent on the mean squared error.

The gradient is linear in the coefficients, so every step can be computed from moments collected in a single
pass over the data. This yields the same coefficients as rescanning the data at each step.
When there are too many features for a scatter matrix, ``cells.scan_gradient`` aggregates the rows at each step.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.columns import ColumnOrName
from tallyfit.functions.vectors import is_trainable, row_gradient
from tallyfit.operators.moments import Moments
from tallyfit.sources.tables import create_small_df

Gradient = Callable[[np.ndarray], np.ndarray]

# Growth in the loss or step norm within this factor is treated as rounding error rather than divergence.
ROUNDING_TOLERANCE_FACTOR = 1 + 1e-9


class DivergenceError(ArithmeticError):
    """Raised when gradient descent diverges because the learning rate is too high for the feature scale."""


def check_divergence(
    first_step: np.ndarray, last_step: np.ndarray, learning_rate: float
) -> None:
    """Raise ``DivergenceError`` if the step norm grew or is NaN, which rules out convergence on a quadratic loss."""
    with np.errstate(all="ignore"):
        if (
            not np.linalg.norm(last_step)
            <= np.linalg.norm(first_step) * ROUNDING_TOLERANCE_FACTOR
        ):
            raise DivergenceError(
                f"The descent diverges at rate {learning_rate}; lower it or scale the features."
            )


def moment_gradient(moments: Moments) -> Gradient:
    """Return a function of the coefficients that computes the exact mean gradient from ``moments``."""

    def compute_gradient(coefficients: np.ndarray) -> np.ndarray:
        if not moments.count:
            return np.full_like(coefficients, np.nan)
        residual_weights = np.append(-coefficients[:-1], 1.0)
        mean_residual = residual_weights @ moments.mean - coefficients[-1]
        covariances = moments.scatter[:-1] @ residual_weights / moments.count
        return -2 * np.append(
            covariances + moments.mean[:-1] * mean_residual, mean_residual
        )

    return compute_gradient


def mean_gradient(
    df: DataFrame,
    features: ColumnOrName,
    label: ColumnOrName,
    coefficients: Sequence[float],
) -> DataFrame:
    """Return the mean gradient of trainable rows as ``(position, gradient, rows_used)``; empty if there are none."""
    *weights, bias = coefficients
    gradients = df.filter(is_trainable(features, label, len(weights))).select(
        F.posexplode(row_gradient(features, label, weights, bias)).alias(
            "position", "gradient"
        )
    )
    return gradients.groupBy("position").agg(
        F.avg("gradient").alias("gradient"), F.count("*").alias("rows_used")
    )


def gradient_step(
    df: DataFrame,
    features: ColumnOrName,
    label: ColumnOrName,
    coefficients: Sequence[float],
    learning_rate: float,
) -> DataFrame:
    """Apply one gradient descent update and return ``(position, gradient, updated, rows_used)``."""
    model_df = create_small_df(
        df.sparkSession, enumerate(coefficients), "position int, coefficient double"
    )
    return model_df.join(
        F.broadcast(mean_gradient(df, features, label, coefficients)),
        "position",
        "left",
    ).select(
        "position",
        "gradient",
        (F.col("coefficient") - learning_rate * F.col("gradient")).alias("updated"),
        F.coalesce("rows_used", F.lit(0)).alias("rows_used"),
    )


def iterate_descent(
    gradient: Gradient, initial_coefficients: np.ndarray, learning_rate: float
) -> Iterator[np.ndarray]:
    """Yield the initial coefficients, then the coefficients after each step, indefinitely."""
    coefficients = np.asarray(initial_coefficients, dtype=float)
    while True:
        yield coefficients
        with np.errstate(all="ignore"):
            coefficients = coefficients - learning_rate * gradient(coefficients)


def run_gradient_descent(moments: Moments, rate: float, steps: int) -> np.ndarray:
    """Return the coefficients after ``steps`` steps from zero at learning rate ``rate``; NaN if there are no rows."""
    return next(
        islice(
            iterate_descent(
                moment_gradient(moments), np.zeros(len(moments.mean)), rate
            ),
            steps,
            None,
        )
    )
