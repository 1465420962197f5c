"""Tests for moments, ridge regression and resumable gradient descent against dense NumPy references."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfit.operators.moments import Moments, group_moments
from tallyfit.regression import least_squares, studies
from tallyfit.regression.resumable import ResumableDescent
from tallyfit.regression.ridge import fit_ridge, predict_sparse
from tallyfit.regression.tabular import Design
from tallyfit.sources.tables import create_small_df
from tests import brute_force
from tests.support import assert_rows


def test_moments_are_numerically_stable_with_large_offsets(spark, as_if_large):
    data = np.random.default_rng(0).normal(size=(300, 3)) + [1e9, 0, -1e6]
    invalid_rows = [(1, None), (1, [1.0]), (1, [1.0, None, 1.0])]
    df = create_small_df(
        spark, [*enumerate(data), *invalid_rows], "id int, x array<double>"
    )
    moments = group_moments(df.repartition(20), "x", 3, F.col("id") % 2)
    for group, skipped in ((0, 0), (1, 3)):
        assert (moments[group].count, moments[group].skipped) == (150, skipped)
        assert np.allclose(
            moments[group].scatter / 149, np.cov(data[group::2].T), atol=1e-6
        )
        assert np.array_equal(moments[group].low, data[group::2].min(axis=0))
    assert moments[2].count == 0


@pytest.mark.parametrize(
    "extra", [lambda x: np.full(len(x), 0.1), lambda x: 3 * x[:, 0] - x[:, 1] + 1]
)
def test_collinear_feature_preserves_min_mse_but_gives_nan_standard_errors(extra):
    data = np.random.default_rng(1).normal(size=(50, 3)) * [1e-3, 1e3, 1]
    collinear_data = np.column_stack([extra(data), data])
    moments = Moments.of(collinear_data)
    assert least_squares.has_unique_fit(
        Moments.of(data)
    ) and not least_squares.has_unique_fit(moments)
    assert np.isnan(least_squares.standard_errors(moments)).all()
    min_mse = brute_force.mse(data, brute_force.least_squares(data))
    assert brute_force.mse(
        collinear_data, least_squares.solve_least_squares(moments)
    ) == pytest.approx(min_mse)


def test_r_squared_is_undefined_for_a_constant_label():
    assert np.isnan(
        least_squares.r_squared(
            Moments.of(np.array([[1, 0.1], [2, 0.1], [4, 0.1]])), np.zeros(2)
        )
    )


@pytest.mark.parametrize("max_broadcast_dimension", [1000, 10])
def test_ridge_matches_closed_form_with_broadcast_and_join_strategies(
    spark, max_broadcast_dimension
):
    rng = np.random.default_rng(2)
    x = rng.random((60, 25)) * (rng.random((60, 25)) < 0.2)
    x[0], x[1:, 3] = 0, 0.5
    y = x @ rng.normal(size=25) + 4
    rows = [
        (i, np.flatnonzero(row).tolist(), row[row != 0], label)
        for i, (row, label) in enumerate(zip(x, y))
    ]
    vectors_df = create_small_df(
        spark, rows, "id int, indices array<bigint>, values array<double>, y double"
    )

    model_df = fit_ridge(
        vectors_df,
        "id",
        "y",
        2.0,
        tolerance=1e-4,
        max_broadcast_dimension=max_broadcast_dimension,
    )
    centred = x - x.mean(axis=0)
    expected = (
        centred @ np.linalg.solve(centred.T @ centred + 2 * np.eye(25), centred.T @ y)
        + y.mean()
    )
    predictions_df = predict_sparse(
        vectors_df, ["id"], model_df.withColumn("uses", F.lit(1)), "uses"
    )
    assert_rows(predictions_df, enumerate(expected), tolerance=1e-3)


def test_gradient_descent_resumes_from_last_complete_checkpoint(spark, tmp_path):
    data = np.random.default_rng(3).random((20, 3))
    train_df = create_small_df(
        spark, [(row[:2], row[2]) for row in data], "x array<double>, y double"
    )

    def run_descent(until, rate=0.1, df=train_df):
        return ResumableDescent(spark, str(tmp_path), rate, every=10).run(
            df, "x", "y", 2, until
        )

    run_descent(until=15)
    # Simulate the partial output of a run that crashed while writing a checkpoint.
    (tmp_path / "_staging-0").mkdir()
    (tmp_path / "_staging-0" / "part-0.parquet").write_bytes(b"PAR1")
    assert run_descent(until=30) == pytest.approx(brute_force.descend(data, 0.1, 30))

    # Negate the labels to verify that the first 30 steps are restored from the checkpoint.
    expected = brute_force.descend(
        data * [1, 1, -1], 0.1, 2, start=brute_force.descend(data, 0.1, 30)
    )
    assert run_descent(
        until=32, df=train_df.withColumn("y", -F.col("y"))
    ) == pytest.approx(expected)
    with pytest.raises(ValueError, match="another rate"):
        run_descent(until=40, rate=0.2)


def test_bounded_oscillation_is_not_flagged_as_divergence(spark):
    # With this constant feature, each step at learning rate 0.1 exactly negates the residual.
    df = create_small_df(
        spark, [(i, 3.0, 7854.26) for i in range(40)], "id int, x double, y double"
    )
    sweep_df = studies.sweep_learning_rates(
        df, "id", Design(["x"], "y"), rates=[0.1, 0.1001]
    )
    assert_rows(sweep_df.select("rate", "diverged"), [(0.1, False), (0.1001, True)])
