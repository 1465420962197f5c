"""Gradient descent with checkpointing, so that a later run can resume training."""

from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallyfit.operators.moments import Moments, collect_moments
from tallyfit.regression.descent import iterate_descent, moment_gradient
from tallyfit.regression.least_squares import append_label, mean_squared_error
from tallyfit.sources.batches import BatchFolder
from tallyfit.sources.storage import table_fingerprint
from tallyfit.sources.tables import create_small_df

CHECKPOINT_SCHEMA = "epoch int, rate double, rows_used bigint, coefficients array<double>, train_mse double"


class ResumableDescent:
    """Gradient descent that writes a checkpoint at intervals of ``every`` epochs.

    Resumes from the latest complete checkpoint in ``folder``, or starts from zero coefficients if there is none.
    """

    def __init__(self, spark: SparkSession, folder: str, rate: float, every: int = 100):
        self.spark = spark
        self.checkpoints = BatchFolder(spark, folder, CHECKPOINT_SCHEMA)
        self.moments = BatchFolder(
            spark, f"{folder}/moments", "origin string, moments array<double>"
        )
        self.rate = rate
        self.every = every

    def run(
        self,
        df: DataFrame,
        features: str,
        label: str,
        width: int,
        until: int,
        source: str | None = None,
    ) -> np.ndarray:
        """Train up to epoch ``until`` and return the coefficients.

        Raises ``ValueError`` if the checkpoint has a different learning rate, row count or number of features.
        If ``df`` is the table at the path ``source``, it is scanned only if its files have changed since the last run.
        """
        moments = self._moments_of(df, features, label, width, source)
        last_epoch, coefficients = 0, np.zeros(width + 1)
        checkpoint_epochs = [
            epoch for epoch in self.checkpoints.numbers() if epoch <= until
        ]
        if checkpoint := self.checkpoints.read(checkpoint_epochs[-1:]).first():
            if (
                checkpoint.rate,
                checkpoint.rows_used,
                len(checkpoint.coefficients),
            ) != (self.rate, moments.count, width + 1):
                raise ValueError(
                    f"The checkpoints in {self.checkpoints.folder} are for another rate or table."
                )
            last_epoch = checkpoint.epoch
            coefficients = np.array(checkpoint.coefficients, dtype=float)

        steps = islice(
            iterate_descent(moment_gradient(moments), coefficients, self.rate),
            1,
            until - last_epoch + 1,
        )
        for epoch, coefficients in enumerate(steps, last_epoch + 1):
            if epoch % self.every == 0:
                record = (
                    epoch,
                    self.rate,
                    moments.count,
                    coefficients,
                    mean_squared_error(moments, coefficients),
                )
                self.checkpoints.write(
                    epoch, create_small_df(self.spark, [record], CHECKPOINT_SCHEMA)
                )
        return coefficients

    def _moments_of(
        self, df: DataFrame, features: str, label: str, width: int, source: str | None
    ) -> Moments:
        if source is None:
            return collect_moments(df, append_label(features, label), width + 1)
        cache_key = (
            f"{features} {label} {width} {table_fingerprint(self.spark, source)}"
        )
        cached_row = self.moments.latest().first()
        if cached_row and cached_row.origin == cache_key:
            return Moments.unpack(cached_row.moments, width + 1)
        moments = collect_moments(df, append_label(features, label), width + 1)
        moments_df = create_small_df(
            self.spark, [(cache_key, moments.pack())], self.moments.schema
        )
        self.moments.write(len(self.moments.numbers()), moments_df)
        return moments
