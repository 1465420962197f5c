"""Gradient descent linear regression as a Spark ML estimator and model."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
from pyspark.ml import PredictionModel, Predictor
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasHandleInvalid,
    HasMaxIter,
    HasSeed,
    HasSolver,
    HasStepSize,
    HasTol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StructType

from tallyfit.functions.numeric import is_finite
from tallyfit.functions.vectors import double_sql, linear_predict, vector_literal
from tallyfit.operators.features import (
    feature_array,
    to_vector_struct,
    feature_dimension,
)
from tallyfit.operators.moments import collect_moments
from tallyfit.regression.cells import is_valid_vector, predict_cells, scan_gradient
from tallyfit.regression.descent import (
    Gradient,
    iterate_descent,
    moment_gradient,
    check_divergence,
)
from tallyfit.regression.least_squares import append_label
from tallyfit.sources.storage import checkpoint_with_metrics

logger = logging.getLogger(__name__)

# The "auto" solver uses moments up to this many features, which limits their size to 8 MB.
MAX_MOMENT_FEATURES = 1024

PARAM_CHOICES = {
    "solver": ("auto", "moments", "scan"),
    "init": ("zeros", "uniform"),
    "handleInvalid": ("error", "skip"),
    "handleDivergence": ("error", "keep"),
}


@dataclass(frozen=True, eq=False)
class TrainingSummary:
    """Summary of a training run. ``converged`` is true only if training stopped because ``tol`` was met."""

    rows_used: int
    rows_skipped: int
    start: np.ndarray
    steps: int
    converged: bool


class _DescentParams(
    HasStepSize, HasMaxIter, HasTol, HasSeed, HasSolver, HasHandleInvalid
):
    init = Param(
        Params._dummy(),
        "init",
        "start at 'zeros', or 'uniform' in [0, 1)",
        TypeConverters.toString,
    )
    vectorSize = Param(
        Params._dummy(),
        "vectorSize",
        "the vector width; found from the data if unset",
        TypeConverters.toInt,
    )
    handleDivergence = Param(
        Params._dummy(),
        "handleDivergence",
        "'error', or 'keep' a model that diverged",
        TypeConverters.toString,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(
            stepSize=0.01,
            maxIter=100,
            tol=0.0,
            seed=42,
            init="zeros",
            solver="auto",
            handleInvalid="error",
            handleDivergence="error",
            predictionCol="preds",
        )


class GradientDescentRegressor(
    _DescentParams, Predictor, DefaultParamsReadable, DefaultParamsWritable
):
    """Linear regression estimator that minimises mean squared error with full-batch gradient descent.

    Training runs for up to ``maxIter`` iterations with learning rate ``stepSize``. A positive ``tol`` stops it
    after the first iteration in which every coefficient changes by less than ``tol``.

    ``featuresCol`` may hold ML vectors, numeric arrays, or sparse structs of ``size``, ``indices`` and ``values``.
    The ``scan`` solver, the default for high-dimensional vectors, preserves sparsity. Rows with the wrong
    dimension or a non-finite value fail the fit, unless ``handleInvalid`` is ``skip``. Any param can be passed
    to the constructor.
    """

    def __init__(self, **params):
        super().__init__()
        self.setParams(**params)

    def setParams(self, **params) -> "GradientDescentRegressor":
        """Set any params by name."""
        return self._set(**params)

    def setStepSize(self, value: float) -> "GradientDescentRegressor":
        """Set the learning rate."""
        return self._set(stepSize=value)

    def setMaxIter(self, value: int) -> "GradientDescentRegressor":
        """Set the maximum number of iterations."""
        return self._set(maxIter=value)

    def _fit(self, dataset: DataFrame) -> "GradientDescentModel":
        self._validate(dataset)
        features_col = self.getFeaturesCol()
        label = F.col(self.getLabelCol()).cast("double").alias("label")
        if self.isDefined(self.vectorSize):
            width = self.getOrDefault(self.vectorSize)
        else:
            width = feature_dimension(dataset, features_col)

        prefer_moments = width <= MAX_MOMENT_FEATURES and not isinstance(
            dataset.schema[features_col].dataType, StructType
        )
        if self.getSolver() == "moments" or (
            self.getSolver() == "auto" and prefer_moments
        ):
            train_df = dataset.select(
                feature_array(dataset, features_col).alias("features"), label
            )
            moments = collect_moments(
                train_df, append_label("features", "label"), width + 1
            )
            return self._descend(
                moment_gradient(moments), width, moments.count, moments.skipped
            )

        train_df = dataset.select(
            to_vector_struct(dataset, features_col).alias("cells"), label
        )
        train_df = train_df.withColumn(
            "trainable", is_valid_vector(F.col("cells"), width) & is_finite("label")
        )
        train_df, counts = checkpoint_with_metrics(
            train_df,
            used=F.count_if("trainable"),
            skipped=F.count_if(~F.col("trainable")),
        )
        train_df = train_df.filter("trainable").drop("trainable").persist()
        try:
            return self._descend(scan_gradient(train_df), width, **counts)
        finally:
            train_df.unpersist()

    def _validate(self, dataset: DataFrame) -> None:
        for name, choices in PARAM_CHOICES.items():
            if self.getOrDefault(name) not in choices:
                raise ValueError(
                    f"{name} must be one of {choices}, not {self.getOrDefault(name)!r}."
                )
        if self.getStepSize() <= 0 or self.getMaxIter() < 0:
            raise ValueError(
                "stepSize must be positive and maxIter must not be negative."
            )
        if not isinstance(dataset.schema[self.getLabelCol()].dataType, NumericType):
            raise TypeError(f"Column {self.getLabelCol()} must be numeric.")

    def _descend(
        self, gradient: Gradient, width: int, used: int, skipped: int
    ) -> "GradientDescentModel":
        if self.getHandleInvalid() == "error" and (skipped or not used):
            raise ValueError(
                f"{used} rows have {width} finite features and a finite label, and {skipped} do not. "
                "Set handleInvalid to 'skip' to train on the former."
            )
        level = logging.WARNING if skipped else logging.INFO
        logger.log(
            level, "Training on %d rows; skipped %d unusable ones.", used, skipped
        )

        initial_coefficients = np.zeros(width + 1)
        if self.getOrDefault(self.init) == "uniform":
            initial_coefficients = np.random.default_rng(
                self.getSeed() % 2**64
            ).random(width + 1)

        coefficients = initial_coefficients
        update_norms = []
        converged = False
        steps = islice(
            pairwise(
                iterate_descent(gradient, initial_coefficients, self.getStepSize())
            ),
            self.getMaxIter(),
        )
        with np.errstate(all="ignore"):
            for previous_coefficients, coefficients in steps:
                update_norms.append(
                    np.linalg.norm(coefficients - previous_coefficients)
                )
                converged = bool(
                    np.all(np.abs(coefficients - previous_coefficients) < self.getTol())
                )
                if converged or np.isnan(coefficients).all():
                    break

        if (
            used
            and update_norms
            and self.getOrDefault(self.handleDivergence) == "error"
        ):
            check_divergence(update_norms[0], update_norms[-1], self.getStepSize())

        model = self._copyValues(GradientDescentModel(coefficients))
        model.summary = TrainingSummary(
            used, skipped, initial_coefficients, len(update_norms), converged
        )
        return model


class GradientDescentModel(_DescentParams, PredictionModel, MLReadable, MLWritable):
    """Fitted linear model. Appends ``predictionCol``, which is null for rows with invalid features."""

    def __init__(self, coefficients: Sequence[float] = (0.0,)):
        """Create a model from ``coefficients``: the weights followed by the bias."""
        super().__init__()
        self.coefficients = np.array(coefficients, dtype=float)
        self.summary: TrainingSummary | None = None

    @property
    def weights(self) -> np.ndarray:
        """One weight per feature."""
        return self.coefficients[:-1]

    @property
    def numFeatures(self) -> int:
        """The number of features the model expects."""
        return len(self.weights)

    @property
    def bias(self) -> float:
        """The intercept."""
        return float(self.coefficients[-1])

    def predict(self, value: Sequence[float]) -> float:
        """Predict the label for a single local feature vector."""
        return float(np.dot(list(value), self.weights) + self.bias)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.getPredictionCol() in dataset.columns:
            raise ValueError(f"Column {self.getPredictionCol()} exists already.")
        if not isinstance(dataset.schema[self.getFeaturesCol()].dataType, ArrayType):
            prediction = predict_cells(
                to_vector_struct(dataset, self.getFeaturesCol()),
                self.weights,
                self.bias,
            )
            return dataset.withColumn(self.getPredictionCol(), prediction)
        # Stage the features as doubles in the prediction column so they are cast only once.
        converted_df = dataset.withColumn(
            self.getPredictionCol(), feature_array(dataset, self.getFeaturesCol())
        )
        prediction = linear_predict(self.getPredictionCol(), self.weights, self.bias)
        return converted_df.withColumn(self.getPredictionCol(), prediction)

    def register(self, spark: SparkSession, name: str | None = None) -> str:
        """Make the model callable from SQL on ``array<double>``, by default as ``<uid>_transform``.

        The function's body is SQL, so Spark inlines it in the calling query. Returns its name.
        """
        name = name or f"{self.uid}_transform"
        if not re.fullmatch(r"\w+", name):
            raise ValueError(f"{name!r} is not a plain function name.")
        weights = ", ".join(map(double_sql, self.weights))
        spark.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {name}(features ARRAY<DOUBLE>) RETURNS DOUBLE
            RETURN aggregate(
                zip_with(features, CAST(array({weights}) AS ARRAY<DOUBLE>), (x, w) -> x * w),
                0D,
                (total, term) -> total + term,
                total -> IF(abs(total + {double_sql(self.bias)}) < double('inf'), total + {double_sql(self.bias)}, NULL)
            )
            """)
        return name

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the params as metadata and the coefficients as the one-row table ``vectors``."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for models saved with ``write``."""
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        coefficients = array_to_vector(vector_literal(self.instance.coefficients))
        self.sparkSession.range(1, numPartitions=1).select(
            coefficients.alias("_1")
        ).write.parquet(f"{path}/vectors")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> GradientDescentModel:
        model = super().load(path)
        coefficients_df = self.sparkSession.read.schema(
            StructType().add("_1", VectorUDT())
        ).parquet(f"{path}/vectors")
        model.coefficients = coefficients_df.first()["_1"].toArray()
        return model
