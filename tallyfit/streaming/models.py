"""Streaming jobs for scoring, monitoring and refitting linear models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyfit.functions.columns import week_start
from tallyfit.functions.numeric import all_finite
from tallyfit.operators.moments import Moments, collect_moments
from tallyfit.regression.descent import run_gradient_descent
from tallyfit.regression.evaluation import error_metrics
from tallyfit.regression.least_squares import append_label
from tallyfit.regression.tabular import TabularModel
from tallyfit.sources.batches import BatchFolder
from tallyfit.sources.tables import create_small_df
from tallyfit.streaming.base import StreamJob, materialize_batch, deduplicate_stream


class ModelScoring(StreamJob):
    """Scores each key once. Rows with invalid features are quarantined with all their columns under ``status=rejected``."""

    def __init__(self, spark: SparkSession, folder: str, model: TabularModel, key: str):
        super().__init__(spark, folder)
        self.model = model
        self.key = key

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        status = F.when(all_finite(self.model.features), "scored").otherwise("rejected")
        scored_df = deduplicate_stream(stream, self.key).withColumns(
            {"prediction": self.model.prediction(), "status": status}
        )
        return (
            scored_df.writeStream.format("parquet")
            .partitionBy("status")
            .option("path", f"{self.folder}/predictions")
        )

    def result(self) -> DataFrame:
        """Return the ``status`` and ``prediction`` of every key processed so far."""
        schema = f"{self.key} bigint, prediction double, status string"
        predictions_df = self.spark.read.schema(schema).parquet(
            f"{self.folder}/predictions"
        )
        return predictions_df.select(self.key, "status", "prediction")


class ModelMonitor(StreamJob):
    """Publishes a model's weekly error metrics after each micro-batch. Late rows update their event-time week."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: TabularModel,
        key: str,
        time: str,
        label: str,
    ):
        super().__init__(spark, folder)
        self.model = model
        self.key = key
        self.time = time
        self.label = label
        schema = "week_start date, row_count bigint, mean_residual double, rmse double, r2 double"
        self.reports = BatchFolder(spark, f"{folder}/weekly_errors", schema)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        scored_df = stream.filter(F.col(self.time).isNotNull()).select(
            self.key,
            week_start(self.time).alias("week_start"),
            self.label,
            self.model.prediction().alias("prediction"),
        )
        metrics_df = error_metrics(
            deduplicate_stream(scored_df, self.key),
            self.label,
            "prediction",
            ["week_start"],
        )
        return metrics_df.writeStream.outputMode("complete").foreachBatch(self.publish)

    def publish(self, metrics_df: DataFrame, batch_id: int) -> None:
        """Write a snapshot of the metrics for all weeks as of this micro-batch."""
        self.reports.write(batch_id, materialize_batch(metrics_df).hint("rebalance"))

    def result(self) -> DataFrame:
        """Return the latest report."""
        return self.reports.latest()


class RegressionRefit(StreamJob):
    """Saves a model after each micro-batch, equivalent to running gradient descent on all rows so far.

    Each saved model includes the moments of its training data, so earlier rows never need to be reread.
    """

    MODEL = "coefficients array<double>, rows_used bigint, moments array<double>"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        features: str,
        label: str,
        width: int,
        rate: float = 0.1,
        steps: int = 1000,
    ):
        super().__init__(spark, folder)
        self.vector = append_label(features, label)
        self.width = width
        self.rate = rate
        self.steps = steps
        self.models = BatchFolder(spark, f"{folder}/models", self.MODEL)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.refit)

    def refit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the latest model's moments and rerun gradient descent."""
        if batch_id in self.models:
            return
        moments = collect_moments(batch_df, self.vector, self.width + 1)
        if previous_model := self.models.latest().first():
            moments += Moments.unpack(previous_model.moments, self.width + 1)
        model = (
            run_gradient_descent(moments, self.rate, self.steps),
            moments.count,
            moments.pack(),
        )
        self.models.write(batch_id, create_small_df(self.spark, [model], self.MODEL))

    def result(self) -> DataFrame:
        """Return the latest model as ``(position, coefficient, rows_used)``. Coefficients are null until rows arrive."""
        coefficients, rows_used, _ = self.models.latest().first() or (
            [None] * (self.width + 1),
            0,
            None,
        )
        rows = [
            (position, coefficient, rows_used)
            for position, coefficient in enumerate(coefficients)
        ]
        return create_small_df(
            self.spark, rows, "position int, coefficient double, rows_used bigint"
        )
