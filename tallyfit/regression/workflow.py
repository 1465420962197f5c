"""The ``train`` and ``apply`` jobs for a tabular model. The saved model files are their only shared state.

A source is either CSV with a header in each file, or Parquet if the path ends in ``.parquet``.
Parquet sources may contain typed columns, or raw CSV lines as ``(line_id, file_name, line)``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyfit.operators import lines
from tallyfit.operators.features import min_max_scale_per_group
from tallyfit.regression import reports
from tallyfit.regression.tabular import (
    Design,
    export_model_csv,
    fit_validated,
    import_model_csv,
)
from tallyfit.sources.files import is_parquet, read_numbered_lines
from tallyfit.sources.storage import checkpoint

LINE_KEY = "line_id"


def read_records(
    spark: SparkSession, design: Design, source: str, output: str
) -> DataFrame:
    """Read ``source`` as typed records.

    CSV lines that don't parse as exactly the numeric columns of ``design`` go to ``<output>/quarantine``.
    """
    df = (
        spark.read.parquet(source)
        if is_parquet(source)
        else read_numbered_lines(spark, source)
    )
    if "line" not in df.columns:
        return df
    return lines.quarantine(
        lines.parse_numeric(df, design.columns), f"{output}/quarantine"
    )[0]


def train_job(
    spark: SparkSession,
    design: Design,
    source: str,
    model_folder: str,
    output: str,
    key: str = LINE_KEY,
    scale_by: str = "train",
    keep_failed: bool = False,
) -> DataFrame:
    """Fit with validation, save the model as CSV and the history under ``output``, and return the history.

    ``key`` is a unique sort key. ``scale_by`` selects the rows used to compute scaling ranges: ``train`` or ``all``.
    Raises before saving the model on divergence or an empty training set, unless ``keep_failed`` is set.
    """
    records = read_records(spark, design, source, output)
    model, history = fit_validated(
        records, key, design, scale_by, keep_failed=keep_failed
    )
    reports.write_history(history, f"{output}/history")
    export_model_csv(spark, model, model_folder)
    return history


def score_job(
    spark: SparkSession,
    design: Design,
    source: str,
    model_folder: str,
    output: str,
    key: str = LINE_KEY,
    scale_by: str = "model",
) -> DataFrame:
    """Predict once per ``key`` with a saved model, write ``<output>/predictions`` as CSV, and return them.

    ``scale_by`` takes the ranges saved with the ``model``, or each ``file``'s own.
    """
    model = import_model_csv(spark, model_folder, design.features)
    if scale_by not in ("model", "file"):
        raise ValueError(f"scale_by must be 'model' or 'file', not {scale_by!r}.")
    if scale_by == "model" and set(model.ranges) != set(design.scaled):
        raise ValueError(
            f"The model in {model_folder} was saved without its ranges; scale by 'file' instead."
        )

    records = read_records(spark, design, source, output)
    if scale_by == "file":
        records = min_max_scale_per_group(records, design.scaled, "file_name")
        model = replace(model, ranges={})
    prediction = model.prediction().alias("prediction")
    if key == LINE_KEY:
        predictions = records.select(key, "file_name", prediction)
    else:
        predictions = checkpoint(records.select(key, prediction).distinct())
    reports.write_predictions(predictions, f"{output}/predictions")
    return predictions


COMMANDS = {"train": train_job, "apply": score_job}


def run_command(
    spark: SparkSession,
    command: str,
    design: Design,
    source: str,
    model_folder: str,
    output: str,
    **options,
) -> DataFrame:
    """Run ``train`` or ``apply``. An unknown command raises ``ValueError`` before any data is read."""
    if command not in COMMANDS:
        raise ValueError(
            f"Unknown command {command!r}; use one of: {', '.join(COMMANDS)}."
        )
    return COMMANDS[command](spark, design, source, model_folder, output, **options)
