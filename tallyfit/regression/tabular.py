"""Linear regression on named columns: feature scaling, training with validation, CSV persistence and scoring."""

import csv
import io
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.numeric import all_finite, finite_or_null
from tallyfit.functions.vectors import weighted_sum
from tallyfit.operators.features import (
    Ranges,
    column_ranges,
    min_max_scale,
    scaled_column,
)
from tallyfit.operators.splits import TRAIN, holdout_split
from tallyfit.regression.descent import (
    iterate_descent,
    moment_gradient,
    check_divergence,
)
from tallyfit.regression.least_squares import r_squared, split_moments
from tallyfit.sources.storage import exists, read_small_file, staged, write_small_file
from tallyfit.sources.tables import create_small_df


@dataclass(frozen=True)
class Design:
    """Model configuration: feature and label columns, columns to min-max scale, and hyperparameters."""

    features: Sequence[str]
    label: str
    scaled: Sequence[str] = ()
    rate: float = 0.1
    steps: int = 1000

    @property
    def columns(self) -> list[str]:
        """The feature column names, followed by the label."""
        return [*self.features, self.label]

    @property
    def terms(self) -> list[str]:
        """The names of the coefficients."""
        return [*self.features, "bias"]

    def vector(self) -> Column:
        """``columns`` as one ``array<double>``."""
        return F.array(*self.columns).cast("array<double>")

    def trainable(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose features and label are all finite."""
        return df.filter(all_finite(self.columns))


@dataclass(frozen=True)
class TabularModel:
    """A fitted linear model with feature weights, a bias and min-max ranges for the scaled features."""

    features: Sequence[str]
    weights: Sequence[float]
    bias: float
    ranges: Ranges = field(default_factory=dict)

    def prediction(self) -> Column:
        """Build the prediction from unscaled input columns; null if a feature or the result is not finite."""
        values = [
            scaled_column(name, self.ranges) if name in self.ranges else F.col(name)
            for name in self.features
        ]
        return finite_or_null(weighted_sum(values, self.weights) + self.bias)


def export_model_csv(spark: SparkSession, model: TabularModel, folder: str) -> None:
    """Write ``weights.csv`` (one row), ``bias.csv`` and, if the model has ranges, ``ranges.csv`` to a new folder."""
    files = {
        "weights": [[float(weight) for weight in model.weights]],
        "bias": [[float(model.bias)]],
        "ranges": [(name, low, high) for name, (low, high) in model.ranges.items()],
    }
    with staged(spark, folder) as staging:
        for name, rows in files.items():
            if rows:
                buffer = io.StringIO()
                csv.writer(buffer, lineterminator="\n").writerows(rows)
                write_small_file(spark, f"{staging}/{name}.csv", buffer.getvalue())


def import_model_csv(
    spark: SparkSession, folder: str, features: Sequence[str]
) -> TabularModel:
    """Load a model saved by ``export_model_csv``. ``ranges.csv`` is optional."""
    weights = tuple(
        map(float, read_small_file(spark, f"{folder}/weights.csv").split(","))
    )
    if len(weights) != len(features):
        raise ValueError(
            f"The model in {folder} has {len(weights)} weights for {len(features)} features."
        )
    ranges = {}
    if exists(spark, f"{folder}/ranges.csv"):
        for name, *bounds in csv.reader(
            read_small_file(spark, f"{folder}/ranges.csv").splitlines()
        ):
            ranges[name] = tuple(float(bound) if bound else None for bound in bounds)
    return TabularModel(
        features, weights, float(read_small_file(spark, f"{folder}/bias.csv")), ranges
    )


def fit_validated(
    df: DataFrame,
    key: str,
    spec: Design,
    scale_by: str = "train",
    val_size: float = 0.2,
    **options,
) -> tuple[TabularModel, DataFrame]:
    """Hold out the first trainable rows by ``key`` for validation, then call ``fit_split`` with ``options``."""
    return fit_split(
        holdout_split(spec.trainable(df), key, val_size), spec, scale_by, **options
    )


def fit_split(
    rows: DataFrame,
    spec: Design,
    scale_by: str = "train",
    every: int = 100,
    keep_failed: bool = False,
) -> tuple[TabularModel, DataFrame]:
    """Scale ``rows``, run gradient descent from zero, and return the final model and its training history.

    ``rows`` must contain only trainable rows and have a ``split`` column.
    The history records the coefficients and validation R-squared at intervals of ``every`` steps.
    ``scale_by`` selects the rows used to compute the scaling ranges: ``train`` or ``all``.
    Raises on divergence or an empty training set. With ``keep_failed``, returns the invalid coefficients instead.
    """
    scaling_df = {"train": rows.filter(F.col("split") == TRAIN), "all": rows}[scale_by]
    ranges = column_ranges(scaling_df, spec.scaled)
    train, validation = split_moments(
        min_max_scale(rows, spec.scaled, ranges), spec.vector(), len(spec.columns)
    )

    records = []
    gradient = moment_gradient(train)
    initial = np.zeros(len(spec.terms))
    for epoch, coefficients in enumerate(
        islice(iterate_descent(gradient, initial, spec.rate), spec.steps + 1)
    ):
        if epoch and epoch % every == 0:
            records.append((epoch, *coefficients, r_squared(validation, coefficients)))
    if not keep_failed:
        if not train.count:
            raise ValueError("No training row has finite values in all columns.")
        with np.errstate(all="ignore"):
            check_divergence(gradient(initial), gradient(coefficients), spec.rate)
    weight_columns = "".join(f"`w_{name}` double, " for name in spec.features)
    history = create_small_df(
        rows.sparkSession, records, f"epoch int, {weight_columns}bias double, r2 double"
    )
    *weights, bias = coefficients.tolist()
    return TabularModel(spec.features, tuple(weights), bias, ranges), format_history(
        history
    )


def format_history(history: DataFrame) -> DataFrame:
    """Add a ``message`` column, such as ``Epoch 100: R2 score 0.750000``; null where R-squared is undefined."""
    message = F.format_string("Epoch %d: R2 score %.6f", "epoch", "r2")
    return history.withColumn("message", F.when(F.col("r2").isNotNull(), message))
