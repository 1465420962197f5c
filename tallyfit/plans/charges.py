"""Training and scoring jobs for the insurance charges model.

The model is a linear regression on age, sex, bmi, children and smoker, with age and bmi min-max scaled to [0, 1].
Training holds out the first 20% of valid rows and runs 1,000 gradient descent steps on the rest, with zero initial
weights and a learning rate of 0.1. These jobs return nulls for a failed fit, whereas the ``train`` command raises.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.numeric import finite_or_null
from tallyfit.operators.splits import TRAIN, VALIDATION, holdout_split
from tallyfit.plans.inputs import CHARGES, DEPLOYED_MODEL
from tallyfit.regression.diagnostics import conformal_margin
from tallyfit.regression.evaluation import r2_score
from tallyfit.regression.tabular import export_model_csv, fit_split, import_model_csv
from tallyfit.regression.workflow import run_command
from tallyfit.sources.storage import checkpoint, new_folder
from tallyfit.sources.tables import read_table, create_small_df, table_path, write_table


def insurance_train_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the charges model from numeric CSV files, validating every 100 steps, and save it.

    Lines are ordered by id and min-max scaled using the ranges of all valid lines. The history shows whether
    gradient descent has converged.

    Reads: ``insurance_lines``.
    Returns: per validated ``epoch``: a weight ``w_<feature>`` for each feature, the ``bias``, the validation ``r2``,
        and a ``message`` reporting that score.
    Writes: invalid lines to ``quarantine``, one text record per epoch to ``history``, and CSV files to ``model``.
    """
    output = output or new_folder(spark, "charges-training")
    source_path = table_path(data_dir, "insurance_lines")
    return run_command(
        spark,
        "train",
        CHARGES,
        source_path,
        f"{output}/model",
        output,
        scale_by="all",
        keep_failed=True,
    )


def insurance_score_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score numeric CSV files with the deployed model, min-max scaling each file independently.

    This is the only way to use a model saved without its scaling ranges. Each prediction then depends on the other
    rows in its file. ``scaling_drift_by_file`` measures this effect, and ``train_then_apply_job`` avoids it.

    Reads: ``insurance_lines``.
    Returns: per valid ``line_id``: its ``file_name`` and ``prediction``.
    Writes: the model CSV files used for scoring to ``model``, invalid lines to ``quarantine``, and CSV to
        ``predictions``.
    """
    output = output or new_folder(spark, "charges-scoring")
    export_model_csv(spark, DEPLOYED_MODEL, f"{output}/model")
    source_path = table_path(data_dir, "insurance_lines")
    return run_command(
        spark, "apply", CHARGES, source_path, f"{output}/model", output, scale_by="file"
    )


def train_then_apply_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the model with its scaling ranges, then score applicants using only the saved artifacts.

    The ranges are fitted on the training set, which prevents leakage from the validation set and keeps each
    applicant's prediction independent of the others.

    Reads: ``insurance`` and ``applicants``.
    Returns: per ``applicant_id``, its ``prediction``, which is null if a feature is missing or not finite.
    Writes: the validation records to ``history``, CSV files to ``model``, and CSV to ``predictions``.
    """
    output = output or new_folder(spark, "charges")
    model_path = f"{output}/model"
    source_path = table_path(data_dir, "insurance")
    run_command(
        spark,
        "train",
        CHARGES,
        source_path,
        model_path,
        output,
        key="row_id",
        keep_failed=True,
    )
    return run_command(
        spark,
        "apply",
        CHARGES,
        table_path(data_dir, "applicants"),
        model_path,
        output,
        key="applicant_id",
    )


def retrain_and_promote_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain with newly labelled applicants, and promote the new model only if it outperforms the current one.

    The first 20% of labelled applicants by id are held out to evaluate both saved models: ``current``, trained on
    the insurance rows only, and ``candidate``. Promotion requires a higher R², rounded to six decimal places.

    Reads: ``insurance`` and ``applicants``.
    Returns: per ``model``: its ``train_rows``, validation ``r2``, and whether it is ``live``.
    Writes: both models to ``models``, the returned rows to ``validation``, and the live model to ``model``, for
        ``apply`` to load.
    """
    output = output or new_folder(spark, "charges-retraining")
    applicants_df = CHARGES.trainable(read_table(spark, data_dir, "applicants")).select(
        "applicant_id", *CHARGES.columns
    )
    new_df = holdout_split(checkpoint(applicants_df.distinct()), "applicant_id").drop(
        "applicant_id"
    )
    existing_df = (
        CHARGES.trainable(read_table(spark, data_dir, "insurance"))
        .drop("row_id")
        .withColumn("split", F.lit(TRAIN))
    )
    training_sets = {
        "current": existing_df,
        "candidate": existing_df.unionByName(new_df.filter(F.col("split") == TRAIN)),
    }
    for name, train_df in training_sets.items():
        export_model_csv(
            spark,
            fit_split(train_df, CHARGES, keep_failed=True)[0],
            f"{output}/models/{name}",
        )

    models = {
        name: import_model_csv(spark, f"{output}/models/{name}", CHARGES.features)
        for name in training_sets
    }
    validation_df = new_df.filter(F.col("split") == VALIDATION)
    scored_df = validation_df.withColumns(
        {name: model.prediction() for name, model in models.items()}
    )
    r2_exprs = (
        F.when(
            F.count(name) == F.count("*"), finite_or_null(r2_score(CHARGES.label, name))
        )
        for name in models
    )
    r2 = dict(zip(models, scored_df.agg(*r2_exprs).first()))
    best_name = max(
        models, key=lambda name: -math.inf if r2[name] is None else round(r2[name], 6)
    )
    export_model_csv(spark, models[best_name], f"{output}/model")

    report_rows = [
        (name, train_df.count(), r2[name], name == best_name)
        for name, train_df in training_sets.items()
    ]
    schema = "model string, train_rows bigint, r2 double, live boolean"
    return write_table(
        create_small_df(spark, report_rows, schema), f"{output}/validation"
    )


def prediction_intervals(
    spark: SparkSession, data_dir: str, *, coverage: float = 0.9
) -> DataFrame:
    """Compute a conformal prediction interval for each applicant's charges at the given ``coverage``.

    Uses the same model as ``train_then_apply_job`` and calibrates the intervals on its validation residuals.
    Coverage is marginal: it holds on average for applicants distributed like the validation set, not per subgroup.

    Reads: ``insurance`` and ``applicants``.
    Returns: per ``applicant_id``: its ``prediction``, ``low`` and ``high``. The bounds are null if the validation
        set is too small.
    """
    split_df = holdout_split(
        CHARGES.trainable(read_table(spark, data_dir, "insurance")), "row_id"
    )
    model, _ = fit_split(split_df, CHARGES, keep_failed=True)
    validation_df = split_df.filter(F.col("split") == VALIDATION).withColumn(
        "prediction", model.prediction()
    )
    margin = F.lit(
        conformal_margin(validation_df, "row_id", CHARGES.label, "prediction", coverage)
    ).cast("double")

    applicants_df = read_table(spark, data_dir, "applicants")
    scored_df = applicants_df.select(
        "applicant_id", model.prediction().alias("prediction")
    ).distinct()
    return scored_df.withColumns(
        {"low": F.col("prediction") - margin, "high": F.col("prediction") + margin}
    )
