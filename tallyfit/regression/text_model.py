"""Linear regression on raw text. The model includes its vocabulary, so scoring needs no other artifacts."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.text import words
from tallyfit.functions.vectors import linear_predict
from tallyfit.operators.matrix import Vocabulary
from tallyfit.operators.moments import collect_moments
from tallyfit.regression.descent import run_gradient_descent
from tallyfit.regression.least_squares import append_label
from tallyfit.regression.reports import write_coefficients
from tallyfit.sources.storage import staged


@dataclass(frozen=True)
class TextModel:
    """A linear model over L2-normalized TF-IDF vectors, with one weight per vocabulary word followed by a bias."""

    vocabulary: Vocabulary
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        vocabulary: Vocabulary,
        docs: DataFrame,
        text: str,
        label: str,
        rate: float = 0.1,
        steps: int = 1000,
    ) -> "TextModel":
        """Fit by gradient descent from zero, scanning the labelled documents once.

        If there are no labelled documents, the model predicts null.
        """
        vectors = docs.select(
            vocabulary.vector(words(text), unit=True)["weights"].alias("features"),
            label,
        )
        moments = collect_moments(
            vectors,
            append_label("features", F.col(label).cast("double")),
            len(vocabulary.words) + 1,
        )
        return cls(vocabulary, run_gradient_descent(moments, rate, steps))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TextModel":
        """Load a model written by ``save``."""
        rows = sorted(spark.read.parquet(f"{folder}/coefficients").collect())
        return cls(
            Vocabulary.load(spark, f"{folder}/vocabulary"),
            np.array([row.coefficient for row in rows], float),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Atomically write the ``vocabulary`` and ``coefficients`` tables to a new folder."""
        with staged(spark, folder) as staging:
            self.vocabulary.save(spark, f"{staging}/vocabulary")
            write_coefficients(
                spark,
                self.vocabulary.words,
                self.coefficients,
                f"{staging}/coefficients",
            )

    def predict(self, docs: DataFrame, key: str, text: str) -> DataFrame:
        """Return each row's ``key`` and ``prediction``. For text with no vocabulary words, predict the bias."""
        vectors = docs.select(
            key,
            self.vocabulary.vector(words(text), unit=True)["weights"].alias(
                "_features"
            ),
        )
        *weights, bias = self.coefficients
        return vectors.select(
            key, linear_predict("_features", weights, bias).alias("prediction")
        )
