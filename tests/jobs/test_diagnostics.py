"""Test row influence against leave-one-out refits, and prediction intervals against error quantiles and unseen data."""

import math

import numpy as np
import pytest

from tallyfit.plans import charges, charges_checks
from tallyfit.regression.diagnostics import conformal_margin
from tallyfit.sources.tables import create_small_df
from tests.brute_force import descend, holdout, inputs, least_squares, mse, scale
from tests.jobs.test_training import insurance
from tests.support import assert_rows

PREDICTIONS_SCHEMA = "id int, label double, guess double"


def test_row_influence_matches_leave_one_out_refits(spark, tables):
    data = insurance(tables)
    rows = sorted(charges_checks.row_influence(spark, tables.folder).collect())
    assert len(rows) == len(data)
    x = inputs(data)
    coefficients = least_squares(data)
    leverages = np.sum(x * np.linalg.pinv(x).T, axis=1)
    for i, row in enumerate(rows):
        prediction_delta = x @ (
            coefficients - least_squares(np.delete(data, i, axis=0))
        )
        residual_variance = mse(data, coefficients) * len(data) / (len(data) - 6)
        expected = (
            data[i, -1] - x[i] @ coefficients,
            leverages[i],
            prediction_delta @ prediction_delta / (6 * residual_variance),
        )
        assert row[1:] == pytest.approx(expected)


def test_prediction_intervals_use_holdout_error_quantile(spark, tables):
    train, validation = holdout(insurance(tables))
    coefficients = descend(scale(train, by=train), 0.1, 1000)
    errors = sorted(
        np.abs(validation[:, -1] - inputs(scale(validation, by=train)) @ coefficients)
    )
    rank = math.ceil(9 * (len(errors) + 1) / 10)
    margin = errors[rank - 1] if rank <= len(errors) else math.nan

    predictions = (
        charges.train_then_apply_job(spark, tables.folder)
        .fillna(math.nan, ["prediction"])
        .collect()
    )
    expected = [
        (applicant_id, value, value - margin, value + margin)
        for applicant_id, value in predictions
    ]
    assert_rows(charges.prediction_intervals(spark, tables.folder), expected)


def test_conformal_margin_achieves_target_coverage_on_unseen_data(spark):
    calibration_errors, test_errors = np.random.default_rng(7).standard_cauchy(
        (2, 3000)
    )
    df = create_small_df(
        spark,
        [(i, error, 0.0) for i, error in enumerate(calibration_errors)],
        PREDICTIONS_SCHEMA,
    )
    margin = conformal_margin(df, "id", "label", "guess", coverage=0.8)
    assert np.mean(np.abs(test_errors) <= margin) == pytest.approx(0.8, abs=0.03)


def test_conformal_margin_is_none_with_too_few_valid_rows(spark):
    df = create_small_df(
        spark,
        [(1, 5.0, 3.0), (2, 1.0, 3.0), (3, 0.0, 7.0), (4, None, 1.0)],
        PREDICTIONS_SCHEMA,
    )
    assert conformal_margin(df, "id", "label", "guess", coverage=0.75) == 7
    assert conformal_margin(df, "id", "label", "guess", coverage=0.8) is None
