"""Model selection and diagnostics: learning rate sweeps, cross-validation, feature ablation and bootstrapping.

Each study aggregates per-group moments in one pass, then fits its models without rescanning the data.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.numeric import seeded_hash
from tallyfit.operators.batchwise import splitmix_uniform
from tallyfit.operators.features import column_ranges, min_max_scale
from tallyfit.operators.moments import (
    Moments,
    collect_moments,
    group_moments,
    reduce_moments,
    filter_valid_vectors,
)
from tallyfit.operators.relational import repartition_small_scan
from tallyfit.operators.splits import assign_folds, holdout_split
from tallyfit.regression.descent import ROUNDING_TOLERANCE_FACTOR, run_gradient_descent
from tallyfit.regression.least_squares import (
    has_unique_fit,
    mean_squared_error,
    solve_least_squares,
    r_squared,
    split_moments,
    standard_errors,
)
from tallyfit.regression.tabular import Design
from tallyfit.sources.tables import create_small_df

# Cumulative distribution function of Poisson(1) at 0, 1, 2, ...
POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


def _prepare_training_rows(df: DataFrame, spec: Design) -> DataFrame:
    return min_max_scale(spec.trainable(df), spec.scaled)


def _holdout_moments(df: DataFrame, key: str, spec: Design) -> tuple[Moments, Moments]:
    return split_moments(
        holdout_split(_prepare_training_rows(df, spec), key),
        spec.vector(),
        len(spec.columns),
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations over the rows where all ``columns`` are finite."""
    moments = collect_moments(df, F.array(*columns).cast("array<double>"), len(columns))
    matrix = moments.correlations
    rows = [
        (columns[a], columns[b], matrix[a, b], moments.count)
        for a, b in zip(*np.triu_indices(len(columns), 1))
    ]
    return create_small_df(
        df.sparkSession,
        rows,
        "column_a string, column_b string, correlation double, rows_used bigint",
    )


def sweep_learning_rates(
    df: DataFrame, key: str, spec: Design, rates: Sequence[float]
) -> DataFrame:
    """Report the training MSE and validation R-squared for each learning rate.

    Flags the rates that ``diverged`` and the ``best`` rate by validation R-squared.
    """
    train, validation = _holdout_moments(df, key, spec)
    initial_mse = mean_squared_error(train, np.zeros(len(spec.terms)))
    runs = []
    for rate in sorted(rates):
        coefficients = run_gradient_descent(train, rate, spec.steps)
        train_mse = mean_squared_error(train, coefficients)
        if (
            math.isfinite(train_mse)
            and train_mse <= initial_mse * ROUNDING_TOLERANCE_FACTOR
        ):
            runs.append((rate, False, train_mse, r_squared(validation, coefficients)))
        else:
            runs.append((rate, True, math.nan, math.nan))
    best_run = max(
        (run for run in runs if math.isfinite(run[-1])),
        key=lambda run: round(run[-1], 6),
        default=None,
    )
    schema = "rate double, diverged boolean, train_mse double, r2 double, best boolean"
    return create_small_df(
        df.sparkSession, [(*run, run is best_run) for run in runs], schema
    )


def cross_validate(
    df: DataFrame, key: str, spec: Design, num_folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation and return the validation metrics for each non-empty fold.

    Both the scaling and the model are fitted on the training folds only.
    """
    width = len(spec.columns)
    scaled_indices = [spec.columns.index(name) for name in spec.scaled]
    moments_by_fold = group_moments(
        assign_folds(spec.trainable(df), key, num_folds),
        spec.vector(),
        width,
        F.col("fold"),
    )
    rows = []
    for fold, held_out in sorted(moments_by_fold.items()):
        train = sum(
            (
                moments
                for other_fold, moments in moments_by_fold.items()
                if other_fold != fold
            ),
            Moments.empty(width),
        )
        coefficients = run_gradient_descent(
            train.scaled_by(train, scaled_indices), spec.rate, spec.steps
        )
        validation = held_out.scaled_by(train, scaled_indices)
        rmse = math.sqrt(mean_squared_error(validation, coefficients))
        rows.append(
            (
                fold,
                train.count,
                validation.count,
                rmse,
                r_squared(validation, coefficients),
            )
        )
    schema = (
        "fold int, train_rows bigint, validation_rows bigint, rmse double, r2 double"
    )
    return create_small_df(df.sparkSession, rows, schema)


def ablate_features(df: DataFrame, key: str, spec: Design) -> DataFrame:
    """Report the training MSE and validation R-squared with all features, and with each one ``dropped`` in turn."""
    train, validation = _holdout_moments(df, key, spec)
    rows = []
    for dropped_feature in (None, *spec.features):
        selected_indices = [
            i for i, name in enumerate(spec.columns) if name != dropped_feature
        ]
        coefficients = run_gradient_descent(
            train.select(selected_indices), spec.rate, spec.steps
        )
        train_mse = mean_squared_error(train.select(selected_indices), coefficients)
        rows.append(
            (
                dropped_feature or "none",
                train_mse,
                r_squared(validation.select(selected_indices), coefficients),
            )
        )
    return create_small_df(
        df.sparkSession, rows, "dropped string, train_mse double, r2 double"
    )


def compare_with_least_squares(df: DataFrame, spec: Design) -> DataFrame:
    """Return each term's gradient ``descent`` coefficient, with the least-squares ``optimum`` and its ``std_error``."""
    moments = collect_moments(
        _prepare_training_rows(df, spec), spec.vector(), len(spec.columns)
    )
    std_errors = standard_errors(moments)
    ols_coefficients = np.where(
        np.isnan(std_errors), np.nan, solve_least_squares(moments)
    )
    rows = zip(
        spec.terms,
        run_gradient_descent(moments, spec.rate, spec.steps),
        ols_coefficients,
        std_errors,
    )
    return create_small_df(
        df.sparkSession,
        rows,
        "term string, descent double, optimum double, std_error double",
    )


def bootstrap(
    df: DataFrame, key: str, spec: Design, num_resamples: int = 200, seed: int = 42
) -> DataFrame:
    """Return each term's least-squares ``coefficient``, bootstrap ``std_error`` and 95% confidence interval.

    Uses the Poisson bootstrap: each resample repeats every row a Poisson(1) number of times, derived from the
    seed and the row's key, so tasks resample their own rows and all resamples share one scan.
    """
    width = len(spec.columns)
    original_sample_id = -1

    def compute_resample_moments(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, Moments]]:
        rows, valid_mask = filter_valid_vectors(batch["vector"], width)
        hashes = batch["hash"].to_numpy()[valid_mask]
        yield original_sample_id, Moments.of(rows)
        columns = np.ascontiguousarray(rows.T)
        row_indices = np.arange(len(rows))
        for resample_id in range(num_resamples):
            repeat_counts = np.searchsorted(
                POISSON_CDF, splitmix_uniform(hashes, resample_id)
            )
            yield resample_id, Moments.of(
                columns.take(row_indices.repeat(repeat_counts), axis=1).T
            )

    ranges = column_ranges(spec.trainable(df), spec.scaled)
    scaled_df = min_max_scale(repartition_small_scan(df, key), spec.scaled, ranges)
    hashed_df = scaled_df.select(
        spec.vector().alias("vector"), seeded_hash(seed, key).alias("hash")
    )
    moments_by_sample = reduce_moments(hashed_df, width, compute_resample_moments)
    estimates = [
        solve_least_squares(moments_by_sample[i])
        for i in range(num_resamples)
        if has_unique_fit(moments_by_sample[i])
    ]

    stats = np.full((4, width), np.nan)
    if has_unique_fit(moments_by_sample[original_sample_id]):
        stats[0] = solve_least_squares(moments_by_sample[original_sample_id])
        if len(estimates) > 1:
            stats[1:] = np.std(estimates, axis=0, ddof=1), *np.percentile(
                estimates, [2.5, 97.5], axis=0
            )
    schema = (
        "term string, coefficient double, std_error double, low double, high double"
    )
    return create_small_df(df.sparkSession, zip(spec.terms, *stats), schema)
