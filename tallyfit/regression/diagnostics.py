"""Regression diagnostics: influence measures and conformal prediction intervals."""

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.numeric import all_finite, finite_or_null
from tallyfit.functions.vectors import weighted_sum
from tallyfit.operators.moments import collect_moments
from tallyfit.operators.ranking import number_rows
from tallyfit.regression.least_squares import (
    has_unique_fit,
    inverse_scatter,
    mean_squared_error,
    solve_least_squares,
)
from tallyfit.regression.tabular import Design

INFLUENCE_COLUMNS = ("residual", "leverage", "cooks_distance")


def compute_influence(df: DataFrame, key: str, spec: Design) -> DataFrame:
    """Compute each trainable row's ``residual``, ``leverage`` and ``cooks_distance`` under the least-squares fit.

    Cook's distance measures how much the predictions would change if the row were removed. It is computed from the
    table's moments and the row itself, so no refitting is needed. All three are null unless the fit is unique
    and there are more rows than coefficients.
    """
    trainable_df = spec.trainable(df)
    n_terms = len(spec.terms)
    moments = collect_moments(trainable_df, spec.vector(), n_terms)
    if moments.count <= n_terms or not has_unique_fit(moments):
        return trainable_df.select(
            key, *(F.lit(None).cast("double").alias(name) for name in INFLUENCE_COLUMNS)
        )

    centred = [
        F.col(name) - float(mean) for name, mean in zip(spec.columns, moments.mean)
    ]
    whitened = [
        weighted_sum(centred[:-1], axis)
        for axis in np.linalg.cholesky(inverse_scatter(moments)).T
    ]
    influence_df = trainable_df.select(
        key,
        weighted_sum(centred, np.append(-solve_least_squares(moments)[:-1], 1.0)).alias(
            "residual"
        ),
        sum((F.pow(value, 2) for value in whitened), F.lit(1 / moments.count)).alias(
            "leverage"
        ),
    )
    residual_var = (
        mean_squared_error(moments, solve_least_squares(moments))
        * moments.count
        / (moments.count - n_terms)
    )
    leverage = F.col("leverage")
    cooks_distance = F.try_divide(
        F.pow("residual", 2) * leverage, n_terms * residual_var * F.pow(1 - leverage, 2)
    )
    return influence_df.withColumn("cooks_distance", finite_or_null(cooks_distance))


def conformal_margin(
    holdout: DataFrame, key: str, label: str, prediction: str, coverage: float = 0.9
) -> float | None:
    """Return the prediction interval half-width that covers a new label with probability at least ``coverage``.

    This is split conformal prediction (Lei et al., 2018): an exact order statistic of the absolute errors on
    rows that the model was not trained on. It assumes only that new rows are exchangeable with the holdout rows.
    Returns None if the holdout is too small.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"coverage must lie strictly between 0 and 1, not {coverage}.")
    errors = holdout.filter(all_finite([label, prediction])).select(
        key, F.abs(F.col(label) - F.col(prediction)).alias("error")
    )
    ranked, n_rows = number_rows(errors, ["error", key], "place", start=1)
    quantile_rows = ranked.filter(
        F.col("place") == math.ceil(Fraction(str(coverage)) * (n_rows + 1))
    ).collect()
    return quantile_rows[0].error if quantile_rows else None
