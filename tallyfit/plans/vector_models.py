"""Jobs that audit labelled vectors and train, save and apply regression models.

Training skips points that have the wrong vector size or contain a null, NaN or infinity. In the results,
``position`` is the zero-based coefficient index, with the bias last. Coefficients that could not be fitted are null.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.vectors import is_trainable, row_gradient
from tallyfit.operators.features import audit_vectors, generate_regression_data
from tallyfit.operators.splits import TRAIN, VALIDATION, holdout_split
from tallyfit.plans.inputs import NARROW_WIDTH, SPARSE_WIDTH, WIDE_WIDTH
from tallyfit.regression import GradientDescentModel, GradientDescentRegressor, descent
from tallyfit.regression.evaluation import evaluate
from tallyfit.regression.least_squares import append_label, r_squared, split_moments
from tallyfit.regression.minibatch import minibatch_fit
from tallyfit.regression.resumable import ResumableDescent
from tallyfit.sources.storage import new_folder
from tallyfit.sources.tables import read_table, create_small_df, table_path

# Ground-truth weights for the synthetic labels, and the coefficients of a preset model (bias last).
HIDDEN_WEIGHTS = (1.5, 0.3, -0.7)
PRESET_COEFFICIENTS = (1.0, 0.2, 0.6, 1.0)


def _regressor(**params) -> GradientDescentRegressor:
    """Build the estimator for ``labelled_points``. It skips invalid rows and reports a failed fit as nulls."""
    return GradientDescentRegressor(
        featuresCol="features",
        labelCol="targets",
        predictionCol="preds",
        vectorSize=NARROW_WIDTH,
        handleInvalid="skip",
        handleDivergence="keep",
        **params,
    )


def vector_dimension_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the vector sizes in both point tables, and count the rows that are invalid for training.

    The first row's size is flagged because tools that infer the dimension from it go wrong if that row is atypical.

    Reads: ``labelled_points`` and ``wide_points``.
    Returns: per ``table_name`` and ``vector_size`` (-1 for null): ``row_count``, ``bad_features``, ``bad_targets``
        and ``is_first_size``.
    """
    narrow_audit, wide_audit = (
        audit_vectors(
            read_table(spark, data_dir, table_name), "point_id", "features", "targets"
        ).select(F.lit(table_name).alias("table_name"), "*")
        for table_name in ("labelled_points", "wide_points")
    )
    return narrow_audit.unionByName(wide_audit)


def synthetic_regression_table(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = HIDDEN_WEIGHTS,
    seed: int = 42,
) -> DataFrame:
    """Generate synthetic regression data from known weights, for testing a trainer at scale.

    Features are uniform in [0, 1) and depend only on the seed and the point id. Labels have no bias term and no
    noise.

    Reads: the ids of ``labelled_points``.
    Returns: per ``point_id``: ``features``, and their dot product with ``weights`` as ``targets``.
    """
    return generate_regression_data(
        read_table(spark, data_dir, "labelled_points"), "point_id", weights, seed
    )


def point_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-point gradients under the preset model, to show which points contribute most to an update.

    Reads: ``labelled_points``.
    Returns: per trainable ``point_id``, the ``gradient`` of its squared error, with the bias last.
    """
    points = read_table(spark, data_dir, "labelled_points").filter(
        is_trainable("features", "targets", NARROW_WIDTH)
    )
    *weights, bias = PRESET_COEFFICIENTS
    return points.select(
        "point_id", row_gradient("features", "targets", weights, bias).alias("gradient")
    )


def gradient_step(
    spark: SparkSession, data_dir: str, *, rate: float = 0.01
) -> DataFrame:
    """Compute the preset model's mean gradient over all points, and apply one update.

    This exposes a single gradient descent step for inspection.

    Reads: ``labelled_points``.
    Returns: per ``position``: the ``gradient``, the ``updated`` coefficient, and ``rows_used``.
    """
    points = read_table(spark, data_dir, "labelled_points")
    return descent.gradient_step(
        points, "features", "targets", PRESET_COEFFICIENTS, rate
    )


def sql_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the preset model as a SQL function, and score the points with a query that calls it.

    Analysts can then use the model from plain SQL as ``<model id>_transform``.

    Reads: ``labelled_points``.
    Returns: per ``point_id``, its ``preds``, which is null for invalid features.
    """
    function_name = GradientDescentModel(PRESET_COEFFICIENTS).register(spark)
    points = read_table(spark, data_dir, "labelled_points")
    return spark.sql(
        f"SELECT point_id, {function_name}(features) AS preds FROM {{points}}",
        points=points,
    )


def hidden_model_recovery(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = 0.1,
    steps: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Recover the ground-truth linear model by gradient descent from a random initialisation.

    Converging to the known weights from any initialisation shows that the trainer works at this scale. The counts
    of used and skipped rows are logged.

    Reads: ``labelled_points``.
    Returns: per ``position``: the ``start_value`` drawn from [0, 1), and the fitted ``coefficient``.
    """
    regressor = _regressor(init="uniform", stepSize=rate, maxIter=steps, seed=seed)
    model = regressor.fit(read_table(spark, data_dir, "labelled_points"))
    rows = zip(range(NARROW_WIDTH + 1), model.summary.start, model.coefficients)
    return create_small_df(
        spark, rows, "position int, start_value double, coefficient double"
    )


def scanning_descent(
    spark: SparkSession, data_dir: str, *, rate: float = 0.1, steps: int = 10
) -> DataFrame:
    """Run gradient descent with one scan per step, as the estimator does for high-dimensional vectors.

    This produces the same coefficients as the default solver, so it serves as a cross-check.

    Reads: ``labelled_points``.
    Returns: per ``position``, the ``coefficient`` after ``steps`` steps from zero.
    """
    model = _regressor(solver="scan", stepSize=rate, maxIter=steps).fit(
        read_table(spark, data_dir, "labelled_points")
    )
    return create_small_df(
        spark, enumerate(model.coefficients), "position int, coefficient double"
    )


def descent_until_converged(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = 0.1,
    tolerance: float = 1e-6,
    max_steps: int = 10_000,
) -> DataFrame:
    """Run gradient descent until every coefficient changes by less than ``tolerance`` in a step.

    Reads: ``labelled_points``.
    Returns: per ``position``: the final ``coefficient``, whether training ``converged`` within ``max_steps``, and
        if so the ``steps_taken``.
    """
    regressor = _regressor(stepSize=rate, maxIter=max_steps, tol=tolerance)
    model = regressor.fit(read_table(spark, data_dir, "labelled_points"))
    converged = model.summary.converged
    steps = model.summary.steps if converged else None
    rows = [
        (position, value, steps, converged)
        for position, value in enumerate(model.coefficients)
    ]
    return create_small_df(
        spark,
        rows,
        "position int, coefficient double, steps_taken int, converged boolean",
    )


def fitted_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a pipeline with default parameters, save it, reload it, and score all points.

    This exercises the workflow from training to serving. The fitted pipeline overwrites a saved copy of the
    unfitted estimator, so the job always writes to its own new directory.

    Reads: ``labelled_points``.
    Returns: per ``point_id``, its ``preds``, which is null for invalid features.
    """
    points = read_table(spark, data_dir, "labelled_points")
    path = new_folder(spark, "fitted-chain")
    regressor = _regressor()
    regressor.save(path)
    Pipeline(stages=[regressor]).fit(points).write().overwrite().save(path)
    return PipelineModel.load(path).transform(points).select("point_id", "preds")


def estimator_reload_and_override(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and reload an unfitted estimator, then fit with overridden, saved and default parameters.

    Per-fit overrides, as used in hyperparameter tuning, must not mutate the estimator: 10 steps at step size 0.01.

    Reads: ``labelled_points``.
    Returns: per ``setting`` (``override``, ``saved`` or ``default``) and ``position``, the ``coefficient``.
    Writes: the unfitted pipeline to ``chain``.
    """
    points = read_table(spark, data_dir, "labelled_points")
    path = f"{output or new_folder(spark, 'unfitted-chain')}/chain"
    Pipeline(stages=[_regressor(maxIter=10)]).save(path)
    (regressor,) = Pipeline.load(path).getStages()
    models = {
        "override": regressor.fit(
            points, {regressor.stepSize: 0.1, regressor.maxIter: 20}
        ),
        "saved": regressor.fit(points),
        "default": _regressor().fit(points),
    }
    rows = [
        (setting, *entry)
        for setting, model in models.items()
        for entry in enumerate(model.coefficients)
    ]
    return create_small_df(
        spark, rows, "setting string, position int, coefficient double"
    )


def stage_holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the estimator with default parameters, and evaluate it on a holdout of the first 20% of points.

    Reads: ``labelled_points``.
    Returns: one row of ``row_count``, ``r2``, ``rmse`` and ``mean_residual``.
    """
    points = holdout_split(read_table(spark, data_dir, "labelled_points"), "point_id")
    model = _regressor().fit(points.filter(F.col("split") == TRAIN))
    return evaluate(model, points.filter(F.col("split") == VALIDATION))


def wide_regression_fit(
    spark: SparkSession, data_dir: str, *, rate: float = 0.1, steps: int = 1000
) -> DataFrame:
    """Fit and validate the regression on vectors with dozens of features.

    The first 20% of trainable points by id are held out for validation. Features are not scaled.

    Reads: ``wide_points``.
    Returns: per ``position``: its ``coefficient``, and the model's validation ``r2``.
    """
    points = read_table(spark, data_dir, "wide_points").filter(
        is_trainable("features", "targets", WIDE_WIDTH)
    )
    vector = append_label("features", "targets")
    train_moments, validation_moments = split_moments(
        holdout_split(points, "point_id"), vector, WIDE_WIDTH + 1
    )
    coefficients = descent.run_gradient_descent(train_moments, rate, steps)
    r2 = r_squared(validation_moments, coefficients)
    rows = [(position, value, r2) for position, value in enumerate(coefficients)]
    return create_small_df(spark, rows, "position int, coefficient double, r2 double")


def sparse_regression_fit(
    spark: SparkSession, data_dir: str, *, rate: float = 0.01, steps: int = 20
) -> DataFrame:
    """Fit the estimator on sparse vectors of 50,000 features, and score every point.

    Vectors are never densified, so the cost of a step scales with the number of stored entries. A valid vector has
    strictly increasing indices and one finite value per index.

    Reads: ``sparse_points``.
    Returns: per ``point_id``: its ``targets``, and ``preds``, which is null for an invalid vector.
    """
    indices = F.col("feature_indices").alias("indices")
    values = F.col("feature_values").alias("values")
    vector = F.when(
        indices.isNotNull(),
        F.struct(F.lit(SPARSE_WIDTH).alias("size"), indices, values),
    )
    points = read_table(spark, data_dir, "sparse_points").select(
        "point_id", "targets", vector.alias("features")
    )
    regressor = _regressor(stepSize=rate, maxIter=steps).setParams(
        vectorSize=SPARSE_WIDTH
    )
    return regressor.fit(points).transform(points).drop("features")


def descent_resume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    stops: Sequence[int] = (150, 300),
) -> DataFrame:
    """Split gradient descent across several runs, each resuming from the latest checkpoint.

    A checkpoint is written every 100 steps, and ``stops`` gives the final step of each run. The result matches an
    uninterrupted run. Rerunning with the same ``output`` and a later stop continues training.

    Reads: ``wide_points``.
    Returns: per checkpointed ``epoch``: all ``coefficients``, with the bias last, and their ``train_mse``.
    Writes: a ``batch-<epoch>`` directory for each checkpoint, with its settings, and the points' ``moments``.
    """
    output = output or new_folder(spark, "descent")
    points = read_table(spark, data_dir, "wide_points")
    for last_step in stops:
        trainer = ResumableDescent(spark, output, rate=0.01, every=100)
        trainer.run(
            points,
            "features",
            "targets",
            WIDE_WIDTH,
            last_step,
            source=table_path(data_dir, "wide_points"),
        )
    return trainer.checkpoints.read().select("epoch", "coefficients", "train_mse")


def minibatch_descent(
    spark: SparkSession, data_dir: str, *, batches: int = 10, seed: int = 42
) -> DataFrame:
    """Fit the wide points by mini-batch gradient descent, assigning points to batches at random.

    The fit approximates the least-squares solution without tuning the learning rate to the data.

    Reads: ``wide_points``.
    Returns: per ``position``: its ``coefficient``, and the model's ``train_mse`` on all trainable points.
    """
    points = read_table(spark, data_dir, "wide_points")
    coefficients, train_mse = minibatch_fit(
        points, "point_id", "features", "targets", WIDE_WIDTH, batches, seed=seed
    )
    rows = [(position, value, train_mse) for position, value in enumerate(coefficients)]
    return create_small_df(
        spark, rows, "position int, coefficient double, train_mse double"
    )
