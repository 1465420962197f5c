"""Mini-batch gradient descent."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.numeric import seeded_hash
from tallyfit.operators.moments import Moments, group_moments
from tallyfit.regression.descent import moment_gradient
from tallyfit.regression.least_squares import (
    inverse_scatter,
    append_label,
    mean_squared_error,
)


def minibatch_fit(
    df: DataFrame,
    key: str,
    features: str,
    label: str,
    width: int,
    num_batches: int = 10,
    epochs: int = 200,
    seed: int = 42,
) -> tuple[np.ndarray, float]:
    """Fit by mini-batch gradient descent and return the coefficients and their mean squared error on all rows.

    Rows are assigned to ``num_batches`` batches by a seeded hash of ``key``, and all batch moments are computed
    in one pass. Each step uses the gradient of one batch, and the batch order is shuffled every epoch. Updates
    use whitened features and a decaying learning rate, so the rate needs no tuning.

    The results are NaN if there are no valid rows or the moments overflow.
    """
    moments_by_batch = group_moments(
        df,
        append_label(features, label),
        width + 1,
        F.pmod(seeded_hash(seed, key), F.lit(num_batches)),
    )
    batches = [
        moments for _, moments in sorted(moments_by_batch.items()) if moments.count
    ]
    total_moments = sum(batches, Moments.empty(width + 1))
    if not batches or not np.isfinite(total_moments.products).all():
        return np.full(width + 1, np.nan), np.nan

    preconditioner = _preconditioner(total_moments)
    batch_weights = [
        batch.count * len(batches) / total_moments.count for batch in batches
    ]
    max_curvature = max(
        np.abs(np.linalg.eigvals(preconditioner @ _hessian(batch))).max() * w
        for batch, w in zip(batches, batch_weights)
    )

    coefficients = np.zeros(width + 1)
    rng = np.random.default_rng(seed)
    for epoch in range(epochs):
        rate = (1 - epoch / epochs) ** 2 / max_curvature
        for i in rng.permutation(len(batches)):
            coefficients -= (
                rate
                * batch_weights[i]
                * (preconditioner @ moment_gradient(batches[i])(coefficients))
            )
    return coefficients, mean_squared_error(total_moments, coefficients)


def _hessian(moments: Moments) -> np.ndarray:
    """Return the Hessian of the mean squared error."""
    mean = np.append(moments.mean[:-1], 1.0)
    return 2 * (
        np.pad(moments.scatter[:-1, :-1], (0, 1)) / moments.count + np.outer(mean, mean)
    )


def _preconditioner(moments: Moments) -> np.ndarray:
    """Return the gradient preconditioning matrix equivalent to centring and whitening the features."""
    centring = np.vstack([np.eye(len(moments.mean) - 1), -moments.mean[:-1]])
    preconditioner = centring @ (inverse_scatter(moments) * moments.count) @ centring.T
    preconditioner[-1, -1] += 1
    return preconditioner
