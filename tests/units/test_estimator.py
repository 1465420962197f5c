"""Tests for the regression estimator, standalone and in Spark ML pipelines."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from tallyfit.operators.features import (
    assemble_vector,
    feature_dimension,
    generate_regression_data,
)
from tallyfit.regression import (
    DivergenceError,
    GradientDescentModel,
    GradientDescentRegressor,
)
from tests.support import assert_rows, physical_plan

TRUE_WEIGHTS = (1.5, 0.3, -0.7)
ROWS = [([0.3, 0.5, 0.1], 0.53), ([0.4, 1.0, 0.7], 0.41), ([0.5, 0.6, 0.7], 0.44)]
SCHEMA = "features array<double>, label double"


@pytest.fixture(scope="module")
def points(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.mark.parametrize("solver", ["moments", "scan"])
def test_single_step_matches_hand_computed_values(points, solver):
    model = GradientDescentRegressor(solver=solver).setMaxIter(1).fit(points)
    assert [*model.weights, model.bias] == pytest.approx(
        [0.00362, 0.00626, 0.00432, 0.0092]
    )


def test_solvers_agree_on_high_dimensional_features(spark):
    df = generate_regression_data(spark.range(300), "id", np.linspace(-1, 1, 30))
    estimator = GradientDescentRegressor(labelCol="targets", init="uniform", maxIter=4)
    moments_coefs, scan_coefs = (
        estimator.fit(df, {estimator.solver: solver}).coefficients
        for solver in ("moments", "scan")
    )
    assert moments_coefs == pytest.approx(scan_coefs, rel=1e-10)


def test_recovers_true_weights_from_100k_rows(spark):
    df = generate_regression_data(spark.range(100_000), "id", TRUE_WEIGHTS)
    model = (
        GradientDescentRegressor(labelCol="targets", init="uniform")
        .setStepSize(0.1)
        .setMaxIter(1000)
        .fit(df)
    )
    assert model.coefficients == pytest.approx([*TRUE_WEIGHTS, 0], abs=1e-3)


def test_predictions_are_consistent_across_arrays_vectors_and_sql(spark, points):
    model = GradientDescentModel([1.0, 0.2, 0.6, 1.0])
    expected = [(1.46,), (2.02,), (2.04,)]
    assert_rows(model.transform(points.drop("label")).select("preds"), expected)
    assert model.predict(Vectors.dense(ROWS[0][0])) == pytest.approx(1.46)

    vectors_df = spark.createDataFrame(
        [(Vectors.sparse(3, {1: 5.0}),), (Vectors.dense(1, 1),), (None,)], ["features"]
    )
    assert_rows(model.transform(vectors_df).select("preds"), [(2.0,), (None,), (None,)])

    assert model.register(spark) == f"{model.uid}_transform"
    predictions_df = spark.sql(
        f"SELECT {model.uid}_transform(features) FROM {{points}}", points=points
    )
    assert_rows(predictions_df, expected)
    assert "Python" not in physical_plan(predictions_df)


def test_pipeline_save_and_load_before_and_after_fitting(spark, points, tmp_path):
    df = spark.createDataFrame([(*x, y) for x, y in ROWS], ["a", "b", "c", "y"])
    estimator = (
        GradientDescentRegressor(maxIter=7)
        .setFeaturesCol("x")
        .setLabelCol("y")
        .setPredictionCol("guess")
    )
    Pipeline(
        stages=[VectorAssembler(inputCols=["a", "b", "c"], outputCol="x"), estimator]
    ).save(str(tmp_path / "unfitted"))
    fitted = Pipeline.load(str(tmp_path / "unfitted")).fit(df)
    fitted.save(str(tmp_path / "fitted"))

    loaded = PipelineModel.load(str(tmp_path / "fitted"))
    model = loaded.stages[-1]
    assert model.getMaxIter() == 7
    assert model.coefficients == pytest.approx(
        GradientDescentRegressor(maxIter=7).fit(points).coefficients
    )
    assert loaded.transform(df).columns == ["a", "b", "c", "y", "x", "guess"]
    assert loaded.transform(df).collect() == fitted.transform(df).collect()
    (saved_row,) = spark.read.parquet(
        *map(str, tmp_path.glob("fitted/stages/*/vectors"))
    ).collect()
    assert list(saved_row["_1"]) == [*model.weights, model.bias]


def test_tuning_applies_param_maps_without_mutating_estimator(spark):
    df = generate_regression_data(spark.range(200), "id", TRUE_WEIGHTS)
    estimator = GradientDescentRegressor(labelCol="targets")
    tuner = TrainValidationSplit(
        estimator=estimator,
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(estimator.stepSize, [0.001, 0.3])
        .build(),
        evaluator=RegressionEvaluator(labelCol="targets", predictionCol="preds"),
    )
    assert tuner.fit(df).bestModel.getStepSize() == 0.3
    assert (estimator.getStepSize(), estimator.getMaxIter()) == (0.01, 100)


@pytest.mark.parametrize("solver", ["moments", "scan"])
def test_fit_raises_on_invalid_rows_unless_skipped(spark, points, solver):
    invalid_rows = [
        ([1.0], 1.0),
        (None, 1.0),
        ([1.0, None, 1.0], 1.0),
        ([1.0, 1.0, 1.0], float("nan")),
    ]
    df = spark.createDataFrame(invalid_rows + ROWS, SCHEMA)
    estimator = GradientDescentRegressor(solver=solver, maxIter=2)
    with pytest.raises(ValueError, match="4 do not"):
        estimator.fit(df)
    model = estimator.fit(df, {estimator.handleInvalid: "skip"})
    assert (model.summary.rows_used, model.summary.rows_skipped) == (3, 4)
    assert model.coefficients == pytest.approx(estimator.fit(points).coefficients)


@pytest.mark.parametrize("steps", [5, 5000])
def test_fit_raises_on_divergence(points, steps):
    with pytest.raises(DivergenceError):
        GradientDescentRegressor(stepSize=2.0, maxIter=steps).fit(points)


def test_rejects_invalid_columns_and_params(points):
    with pytest.raises(TypeError, match="must hold vectors"):
        GradientDescentRegressor(featuresCol="label").fit(points)
    with pytest.raises(TypeError, match="must hold vectors"):
        GradientDescentModel().setFeaturesCol("label").transform(points)
    with pytest.raises(TypeError, match="must be numeric"):
        GradientDescentRegressor(labelCol="features").fit(points)
    with pytest.raises(ValueError, match="solver must be one of"):
        GradientDescentRegressor(solver="guess").fit(points)
    with pytest.raises(ValueError, match="exists already"):
        GradientDescentModel().setPredictionCol("label").transform(points)


def test_assemble_vector_combines_scalars_arrays_and_vectors(spark):
    df = spark.createDataFrame(
        [(1, [2.0, 3.0], Vectors.sparse(2, {1: 5.0}))], ["a", "b", "c"]
    )
    assembled_df = assemble_vector(df, ["a", "b", "c"])
    assert_rows(assembled_df.select("features"), [([1, 2, 3, 0, 5],)])
    assert feature_dimension(assembled_df, "features") == 5


def test_model_reports_num_features(points):
    assert GradientDescentRegressor().fit(points).numFeatures == 3


def test_fit_and_transform_do_not_densify_sparse_vectors(spark):
    # As dense vectors, these rows would take 20 GB.
    num_features = 2**20
    sparse_rows = [
        (
            Vectors.sparse(num_features, {i % 3: 1.0, num_features - 1: i % 2}),
            float(i % 3 + 5 * (i % 2)),
        )
        for i in range(2400)
    ]
    dense_rows = [
        (Vectors.dense([*vector.toArray()[:3], vector[num_features - 1]]), label)
        for vector, label in sparse_rows[:6]
    ]
    estimator = GradientDescentRegressor(stepSize=0.2, maxIter=3)
    sparse_df, dense_df = (
        spark.createDataFrame(rows, ["features", "label"])
        for rows in (sparse_rows, dense_rows)
    )
    sparse_model = estimator.fit(sparse_df)
    dense_model = estimator.fit(dense_df)
    assert sparse_model.coefficients[[0, 1, 2, -2, -1]] == pytest.approx(
        dense_model.coefficients
    )
    predictions_df = sparse_model.transform(sparse_df).drop("features").distinct()
    assert_rows(
        predictions_df, dense_model.transform(dense_df).drop("features").collect()
    )
