"""Error metrics and closed-form fits from the moments of ``[features..., label]``. Undefined results are NaN."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.columns import ColumnOrName, as_column
from tallyfit.functions.vectors import linear_predict
from tallyfit.operators.moments import Moments, group_moments
from tallyfit.operators.splits import VALIDATION, holdout_split
from tallyfit.sources.storage import checkpoint

# Features are considered collinear if their correlation matrix has an eigenvalue below this threshold.
COLLINEARITY_TOLERANCE = 1e-12


def append_label(features: ColumnOrName, label: ColumnOrName) -> Column:
    """Append the label to the feature array to form the vector used to compute regression moments."""
    return F.array_append(features, as_column(label).cast("double"))


def split_moments(
    df: DataFrame, vector: ColumnOrName, width: int
) -> tuple[Moments, Moments]:
    """Compute the training and validation moments in one pass, using the ``split`` column."""
    moments_by_split = group_moments(df, vector, width, F.col("split") == VALIDATION)
    return moments_by_split[0], moments_by_split[1]


@np.errstate(all="ignore")
def mean_squared_error(moments: Moments, coefficients: np.ndarray) -> float:
    """Return the model's mean squared error on the rows summarised by ``moments``."""
    if not moments.count:
        return np.nan
    residual_weights = np.append(-coefficients[:-1], 1.0)
    variance = residual_weights @ moments.scatter @ residual_weights / moments.count
    return float(
        np.abs(variance) + (residual_weights @ moments.mean - coefficients[-1]) ** 2
    )


def r_squared(moments: Moments, coefficients: np.ndarray) -> float:
    """Return the model's coefficient of determination on the rows summarised by ``moments``."""
    if not moments.varies[-1]:
        return np.nan
    return float(
        1
        - mean_squared_error(moments, coefficients)
        / (moments.scatter[-1, -1] / moments.count)
    )


def has_unique_fit(moments: Moments) -> bool:
    """Return whether the solution is unique, meaning that no features are constant or collinear."""
    correlations = moments.correlations[:-1, :-1]
    return bool(
        np.isfinite(correlations).all()
        and (np.linalg.eigvalsh(correlations) > COLLINEARITY_TOLERANCE).all()
    )


def inverse_scatter(moments: Moments) -> np.ndarray:
    """Return the pseudo-inverse of the feature scatter matrix, standardising first for scale invariance."""
    scales = np.where(moments.varies, np.sqrt(np.diag(moments.scatter)), np.inf)[:-1]
    correlations = np.nan_to_num(moments.correlations[:-1, :-1])
    return np.linalg.pinv(
        correlations, rtol=COLLINEARITY_TOLERANCE, hermitian=True
    ) / np.outer(scales, scales)


def solve_least_squares(moments: Moments) -> np.ndarray:
    """Return the least-squares coefficients, or zeros if there are no rows.

    If the solution is not unique, the one with minimum norm on standardised features is returned.
    """
    weights = inverse_scatter(moments) @ moments.scatter[:-1, -1]
    return np.append(weights, moments.mean[-1] - weights @ moments.mean[:-1])


def standard_errors(moments: Moments) -> np.ndarray:
    """Return the classical standard errors of the coefficients from ``solve_least_squares``."""
    degrees_of_freedom = moments.count - len(moments.mean)
    if degrees_of_freedom <= 0 or not has_unique_fit(moments):
        return np.full(len(moments.mean), np.nan)
    residual_variance = (
        mean_squared_error(moments, solve_least_squares(moments))
        * moments.count
        / degrees_of_freedom
    )
    inverse = inverse_scatter(moments)
    means = moments.mean[:-1]
    return np.sqrt(
        residual_variance
        * np.append(np.diag(inverse), 1 / moments.count + means @ inverse @ means)
    )


class HoldoutFit(NamedTuple):
    """Least-squares coefficients, validation R-squared, and all rows with ``split`` and ``prediction`` columns."""

    coefficients: np.ndarray
    validation_r2: float
    scored: DataFrame


def fit_holdout(
    df: DataFrame,
    key: str,
    features: str,
    label: str,
    width: int,
    val_size: float = 0.2,
) -> HoldoutFit:
    """Hold out the first rows by ``key``, fit least squares on the rest, and score all rows.

    ``df`` is checkpointed so that it is computed only once.
    """
    split_df = holdout_split(checkpoint(df), key, val_size)
    train, validation = split_moments(
        split_df, append_label(features, label), width + 1
    )
    coefficients = solve_least_squares(train)
    scored_df = split_df.withColumn(
        "prediction", linear_predict(features, coefficients[:-1], coefficients[-1])
    )
    return HoldoutFit(coefficients, r_squared(validation, coefficients), scored_df)
