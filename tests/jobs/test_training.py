"""Test the training jobs against a reference implementation of full-batch gradient descent."""

import numpy as np
import pytest

from tallyfit.plans import charges, charges_checks, streams, vector_models
from tallyfit.plans.charges_sql import NUMERIC_LINES
from tallyfit.plans.shared_sql import MEASURES, VALID_INSURANCE, held_out
from tallyfit.regression.tabular import import_model_csv
from tests.brute_force import descend, holdout, inputs, least_squares, mse, r2, scale
from tests.support import assert_rows

ROW_ARRAY_SQL = f"[{', '.join(MEASURES)}]"
TERMS = [*MEASURES[:5], "bias"]


def insurance(tables):
    return tables.matrix(
        f"SELECT {ROW_ARRAY_SQL} FROM ({VALID_INSURANCE}) ORDER BY row_id", 6
    )


def scaled_insurance(tables):
    return scale(insurance(tables), by=insurance(tables))


def load_finite_points(tables, relation="labelled_points", width=3):
    sql = f"SELECT list_append(features, targets) FROM {relation} WHERE len(features) = {width} ORDER BY point_id"
    data = tables.matrix(sql, width + 1)
    return data[np.isfinite(data).all(axis=1)]


def wide_points(tables):
    return load_finite_points(tables, "wide_points", 48)


def test_insurance_train_job(spark, tables):
    data = tables.matrix(
        f"SELECT {ROW_ARRAY_SQL} FROM ({NUMERIC_LINES}) ORDER BY line_id", 6
    )
    train, validation = holdout(scale(data, by=data))
    expected = []
    for epoch in range(100, 1001, 100):
        coefficients = descend(train, 0.1, epoch)
        score = r2(validation, coefficients)
        message = f"Epoch {epoch}: R2 score {score:.6f}" if np.isfinite(score) else None
        expected.append((epoch, *coefficients, score, message))
    assert_rows(charges.insurance_train_job(spark, tables.folder), expected)


def test_train_then_apply_job(spark, tables):
    train, _ = holdout(insurance(tables))
    coefficients = descend(scale(train, by=train), 0.1, 1000)
    applicants = tables.rows(
        f"SELECT DISTINCT applicant_id, {ROW_ARRAY_SQL} FROM applicants"
    )
    data = np.array([row for _, row in applicants], dtype=float).reshape(-1, 6)
    valid_mask = np.isfinite(data[:, :5]).all(axis=1)
    predictions = np.where(
        valid_mask,
        inputs(scale(np.nan_to_num(data, posinf=0, neginf=0), train)) @ coefficients,
        np.nan,
    )
    expected = zip((applicant_id for applicant_id, _ in applicants), predictions)
    assert_rows(charges.train_then_apply_job(spark, tables.folder), expected)


def test_learning_rate_sweep(spark, tables):
    train, validation = holdout(scaled_insurance(tables))
    runs = []
    for rate in (0.001, 0.01, 0.1, 0.2, 0.5):
        coefficients = descend(train, rate, 1000)
        diverged = not mse(train, coefficients) <= mse(train, np.zeros(6))
        metrics = (
            (np.nan, np.nan)
            if diverged
            else (mse(train, coefficients), r2(validation, coefficients))
        )
        runs.append((rate, diverged, *metrics))
    ranking = sorted(
        (-round(score, 6), rate) for rate, _, _, score in runs if np.isfinite(score)
    )
    expected = [(*run, bool(ranking) and run[0] == ranking[0][1]) for run in runs]
    assert_rows(charges_checks.learning_rate_sweep(spark, tables.folder), expected)


def test_cross_validated_r2(spark, tables):
    data = insurance(tables)
    folds = 5 * np.arange(len(data)) // max(len(data), 1)
    expected = []
    for fold in set(folds.tolist()):
        train = data[folds != fold]
        validation = scale(data[folds == fold], by=train)
        coefficients = descend(scale(train, by=train), 0.1, 1000)
        metrics = np.sqrt(mse(validation, coefficients)), r2(validation, coefficients)
        expected.append((fold, len(train), len(validation), *metrics))
    assert_rows(charges_checks.cross_validated_r2(spark, tables.folder), expected)


def test_feature_ablation(spark, tables):
    data = scaled_insurance(tables)
    expected = []
    for dropped_feature in ("none", *MEASURES[:5]):
        train, validation = holdout(
            data[:, [name != dropped_feature for name in MEASURES]]
        )
        coefficients = descend(train, 0.1, 1000)
        expected.append(
            (dropped_feature, mse(train, coefficients), r2(validation, coefficients))
        )
    assert_rows(charges_checks.feature_ablation(spark, tables.folder), expected)


def test_least_squares_check(spark, tables):
    data = scaled_insurance(tables)
    x = inputs(data)
    ols_coefficients = std_errors = np.full(6, np.nan)
    if len(data) > 6 and np.linalg.matrix_rank(x) == 6:
        ols_coefficients = least_squares(data)
        std_errors = np.sqrt(
            np.diag(np.linalg.inv(x.T @ x))
            * mse(data, ols_coefficients)
            * len(data)
            / (len(data) - 6)
        )
    expected = zip(TERMS, descend(data, 0.1, 1000), ols_coefficients, std_errors)
    assert_rows(charges_checks.least_squares_check(spark, tables.folder), expected)


def test_bootstrap_agrees_with_robust_standard_errors(spark, tables):
    data = scaled_insurance(tables)
    x = inputs(data)
    result_df = charges_checks.bootstrap_coefficient_intervals(spark, tables.folder)
    if len(data) < 6 or np.linalg.matrix_rank(x) < 6:
        assert_rows(result_df, [(term, None, None, None, None) for term in TERMS])
        return
    assert_rows(
        result_df.select("term", "coefficient"), zip(TERMS, least_squares(data))
    )
    influence = np.linalg.pinv(x) * (data[:, -1] - x @ least_squares(data))
    robust_std_errors = dict(zip(TERMS, np.linalg.norm(influence, axis=1)))
    for row in result_df.collect():
        assert row.std_error == pytest.approx(robust_std_errors[row.term], rel=0.3)
        assert row.low < row.coefficient < row.high


def test_hidden_model_recovery_matches_reference_from_same_initial_values(
    spark, tables
):
    result_df = vector_models.hidden_model_recovery(spark, tables.folder)
    initial_values = [row.start_value for row in sorted(result_df.collect())]
    assert (
        all(0 <= value < 1 for value in initial_values)
        and len(set(initial_values)) == 4
    )
    assert_rows(
        result_df,
        zip(
            range(4),
            initial_values,
            descend(load_finite_points(tables), 0.1, 1000, initial_values),
        ),
    )


def test_hidden_model_recovery_finds_true_weights(spark, sample):
    result_df = vector_models.hidden_model_recovery(spark, sample.folder)
    assert_rows(
        result_df.select("position", "coefficient"),
        enumerate([1.5, 0.3, -0.7, 0]),
        tolerance=0.005,
    )


def test_fitted_model_roundtrip(spark, tables):
    *weights, bias = descend(load_finite_points(tables), 0.01, 100)
    expected = [
        (
            point_id,
            (
                np.array(features, dtype=float) @ weights + bias
                if len(features or []) == 3
                else None
            ),
        )
        for point_id, features in tables.rows(
            "SELECT point_id, features FROM labelled_points"
        )
    ]
    assert_rows(vector_models.fitted_model_roundtrip(spark, tables.folder), expected)


def test_estimator_reload_and_override(spark, tables):
    settings = {"override": (0.1, 20), "saved": (0.01, 10), "default": (0.01, 100)}
    expected = [
        (name, *entry)
        for name, params in settings.items()
        for entry in enumerate(descend(load_finite_points(tables), *params))
    ]
    assert_rows(
        vector_models.estimator_reload_and_override(spark, tables.folder), expected
    )


def test_scanning_descent(spark, tables):
    assert_rows(
        vector_models.scanning_descent(spark, tables.folder),
        enumerate(descend(load_finite_points(tables), 0.1, 10)),
    )


def test_stage_holdout_errors(spark, tables):
    split_sql = f"(SELECT * FROM ({held_out('labelled_points', 'point_id')}) WHERE validates = {{}})"
    train, validation = (
        load_finite_points(tables, split_sql.format(is_validation))
        for is_validation in (False, True)
    )
    coefficients = descend(train, 0.01, 100)
    residuals = validation[:, -1] - inputs(validation) @ coefficients
    metrics = np.sqrt(mse(validation, coefficients)), (
        residuals.mean() if len(residuals) else None
    )
    expected = [(len(validation), r2(validation, coefficients), *metrics)]
    assert_rows(vector_models.stage_holdout_errors(spark, tables.folder), expected)


def test_descent_until_converged(spark, tables):
    data, coefficients, steps_taken = load_finite_points(tables), np.zeros(4), None
    for step in range(1, 10_001):
        prev_coefficients, coefficients = coefficients, descend(
            data, 0.1, 1, coefficients
        )
        if np.all(np.abs(coefficients - prev_coefficients) < 1e-6):
            steps_taken = step
            break
    expected = [
        (*entry, steps_taken, steps_taken is not None)
        for entry in enumerate(coefficients)
    ]
    assert_rows(vector_models.descent_until_converged(spark, tables.folder), expected)


def test_wide_regression_fit(spark, tables):
    train, validation = holdout(wide_points(tables))
    coefficients = descend(train, 0.1, 1000)
    expected = [
        (*entry, r2(validation, coefficients)) for entry in enumerate(coefficients)
    ]
    assert_rows(vector_models.wide_regression_fit(spark, tables.folder), expected)


def test_retrain_and_promote_job(spark, tables, tmp_path):
    applicants = tables.matrix(
        f"SELECT {ROW_ARRAY_SQL} FROM (SELECT DISTINCT * FROM applicants) ORDER BY applicant_id",
        6,
    )
    new_train, validation = holdout(applicants[np.isfinite(applicants).all(axis=1)])
    train_sets = {
        "current": insurance(tables),
        "candidate": np.vstack([insurance(tables), new_train]),
    }
    models = {
        name: descend(scale(rows, by=rows), 0.1, 1000)
        for name, rows in train_sets.items()
    }
    scores = {
        name: r2(scale(validation, by=rows), models[name])
        for name, rows in train_sets.items()
    }
    current_score, candidate_score = np.nan_to_num(
        np.round(list(scores.values()), 6), nan=-np.inf
    )
    promoted_name = "candidate" if candidate_score > current_score else "current"

    result_df = charges.retrain_and_promote_job(spark, tables.folder, str(tmp_path))
    assert_rows(
        result_df,
        [
            (name, len(rows), scores[name], name == promoted_name)
            for name, rows in train_sets.items()
        ],
        1e-7,
    )
    promoted_model = import_model_csv(spark, f"{tmp_path}/model", MEASURES[:5])
    assert [*promoted_model.weights, promoted_model.bias] == pytest.approx(
        models[promoted_name], nan_ok=True
    )


def test_sparse_regression_fit(spark, tables):
    def to_dense_vector(indices, values):
        if (
            indices is None
            or values is None
            or len(indices) != len(values)
            or None in indices + values
        ):
            return None
        if (
            indices != sorted(set(indices) & set(range(50_000)))
            or not np.isfinite(values).all()
        ):
            return None
        return np.bincount(np.array(indices, dtype=int), values, 50_000)

    rows = [
        (key, label, to_dense_vector(*vector))
        for key, *vector, label in tables.rows("SELECT * FROM sparse_points")
    ]
    data = np.array(
        [[*features, label] for _, label, features in rows if features is not None],
        dtype=float,
    ).reshape(-1, 50_001)
    *weights, bias = descend(data[np.isfinite(data[:, -1])], 0.01, 3)
    expected = [
        (key, None if features is None else features @ weights + bias)
        for key, _, features in rows
    ]
    assert_rows(
        vector_models.sparse_regression_fit(
            spark, tables.folder, rate=0.01, steps=3
        ).drop("targets"),
        expected,
    )


def test_descent_resume_does_not_rescan_input(spark, sample, tmp_path, monkeypatch):
    vector_models.descent_resume(spark, sample.folder, str(tmp_path), stops=[150])
    monkeypatch.delattr("tallyfit.regression.resumable.collect_moments")
    assert (
        vector_models.descent_resume(
            spark, sample.folder, str(tmp_path), stops=[300]
        ).count()
        == 3
    )


def test_descent_resume_matches_uninterrupted_run(spark, tables):
    data = wide_points(tables)
    coefficients_by_epoch = {
        epoch: descend(data, 0.01, epoch) for epoch in (100, 200, 300)
    }
    expected = [
        (epoch, coefficients, mse(data, coefficients))
        for epoch, coefficients in coefficients_by_epoch.items()
    ]
    assert_rows(vector_models.descent_resume(spark, tables.folder), expected)


def test_stream_regression_refit(spark, tables):
    data = wide_points(tables)
    expected = [(*entry, len(data)) for entry in enumerate(descend(data, 0.1, 1000))]
    assert_rows(streams.stream_regression_refit(spark, tables.folder), expected)


def test_minibatch_descent_approaches_minimum_mse(spark, tables):
    data = wide_points(tables)
    result_df = vector_models.minibatch_descent(spark, tables.folder)
    coefficients = np.array(
        [row.coefficient for row in sorted(result_df.collect())], dtype=float
    )
    assert_rows(
        result_df.select("position", "train_mse"),
        [(i, mse(data, coefficients)) for i in range(49)],
    )
    if len(data):
        assert (
            mse(data, coefficients)
            <= mse(data, least_squares(data)) + 0.001 * np.var(data[:, -1]) + 1e-12
        )
    else:
        assert np.isnan(coefficients).all()
