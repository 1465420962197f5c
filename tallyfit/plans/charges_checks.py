"""Diagnostics for the charges model: error analysis and sensitivity to hyperparameters, features and rows.

All jobs use the ``insurance`` rows whose features and label are finite, and train as described in ``plans.charges``.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyfit.operators.features import column_ranges
from tallyfit.plans.inputs import CHARGES, DEPLOYED_MODEL
from tallyfit.regression import diagnostics, evaluation, studies
from tallyfit.sources.tables import read_table

LEARNING_RATES = (0.001, 0.01, 0.1, 0.2, 0.5)


def _score_with_deployed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df = CHARGES.trainable(read_table(spark, data_dir, "insurance"))
    model = replace(DEPLOYED_MODEL, ranges=column_ranges(valid_df, CHARGES.scaled))
    return valid_df.withColumn("prediction", model.prediction())


def model_evaluation_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed model overall and by sex, smoking status and number of children.

    Good overall metrics can hide systematic bias in a segment. A positive mean residual means that the model
    underpredicts.

    Reads: ``insurance``.
    Returns: per ``dimension`` and ``level`` (``all`` has level 0): ``row_count``, ``r2``, ``rmse`` and
        ``mean_residual``.
    """
    dimensions = ["sex", "smoker", "children"]
    return evaluation.metrics_by_segment(
        _score_with_deployed_model(spark, data_dir), "charges", "prediction", dimensions
    )


def prediction_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual charges by prediction decile to check calibration.

    Rows are ordered by the deployed model's prediction and then by id, so ties may span two deciles.

    Reads: ``insurance``.
    Returns: per ``decile`` (1-based): ``row_count``, ``mean_prediction``, ``mean_charges`` and ``mean_abs_error``.
    """
    deciles_df = evaluation.prediction_quantile_bins(
        _score_with_deployed_model(spark, data_dir),
        "row_id",
        "charges",
        "prediction",
        bands=10,
    )
    return deciles_df.withColumnsRenamed(
        {"band": "decile", "mean_label": "mean_charges"}
    )


def learning_rate_sweep(
    spark: SparkSession, data_dir: str, *, rates: Sequence[float] = LEARNING_RATES
) -> DataFrame:
    """Train with several learning rates, flag those that diverge, and mark the best.

    A rate that is too low does not converge in time, and one that is too high ends above the initial loss. All
    rates share a single pass over the data.

    Reads: ``insurance``.
    Returns: per ``rate``: whether it ``diverged``, ``train_mse``, the validation ``r2``, and whether that score is
        the ``best``.
    """
    return studies.sweep_learning_rates(
        read_table(spark, data_dir, "insurance"), "row_id", CHARGES, rates
    )


def cross_validated_r2(
    spark: SparkSession, data_dir: str, *, folds: int = 5
) -> DataFrame:
    """Evaluate the model with k-fold cross-validation, which has lower variance than a single holdout.

    Folds are contiguous ranges of rows ordered by id. Each validation fold is excluded from fitting both the model
    and the scaling ranges, to prevent leakage.

    Reads: ``insurance``.
    Returns: per ``fold`` (0-based): ``train_rows``, ``validation_rows``, and the validation ``rmse`` and ``r2``.
    """
    return studies.cross_validate(
        read_table(spark, data_dir, "insurance"), "row_id", CHARGES, folds
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature importance by retraining with one feature dropped at a time.

    Reads: ``insurance``.
    Returns: per ``dropped`` feature, and for the ``none`` baseline: ``train_mse`` and the validation ``r2``.
    """
    return studies.ablate_features(
        read_table(spark, data_dir, "insurance"), "row_id", CHARGES
    )


def least_squares_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the gradient descent coefficients with the exact least-squares solution and its standard errors.

    Both are fitted on all rows. Gradient descent has converged if the differences are small relative to the
    standard errors.

    Reads: ``insurance``.
    Returns: per ``term``: ``descent``, ``optimum`` and ``std_error``. The last two are null if they are not
        identifiable from the data.
    """
    return studies.compare_with_least_squares(
        read_table(spark, data_dir, "insurance"), CHARGES
    )


def bootstrap_coefficient_intervals(
    spark: SparkSession, data_dir: str, *, resamples: int = 200, seed: int = 42
) -> DataFrame:
    """Compute bootstrap confidence intervals for the least-squares coefficients.

    Unlike classical standard errors, these don't assume constant error variance, which does not hold for charges.

    Reads: ``insurance``.
    Returns: per ``term``: its ``coefficient``, ``std_error``, and the 95% interval from ``low`` to ``high``.
    """
    return studies.bootstrap(
        read_table(spark, data_dir, "insurance"), "row_id", CHARGES, resamples, seed
    )


def row_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's influence on the least-squares fit to identify records for review.

    A row with high leverage and a large residual can distort the whole fit, and is often a data entry error.

    Reads: ``insurance``.
    Returns: per valid ``row_id``: its ``residual``, its ``leverage``, and ``cooks_distance``, which combines the
        two.
    """
    return diagnostics.compute_influence(
        read_table(spark, data_dir, "insurance"), "row_id", CHARGES
    )
