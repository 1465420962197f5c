"""Report writers for training and scoring runs."""

import json
import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.sources.storage import write_small_file
from tallyfit.sources.tables import create_small_df

logger = logging.getLogger(__name__)


def write_history(history_df: DataFrame, path: str) -> None:
    """Write the validation messages as text, partitioned by ``epoch``."""
    message = F.coalesce(
        "message", F.format_string("Epoch %d: R2 score undefined", "epoch")
    )
    history_df.select("epoch", message.alias("message")).write.partitionBy(
        "epoch"
    ).text(path)


def write_predictions(predictions_df: DataFrame, path: str) -> None:
    """Write keyed predictions as CSV with a header, one row per input row."""
    predictions_df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_coefficients(
    spark: SparkSession, terms: Sequence[str], coefficients: Sequence[float], path: str
) -> None:
    """Write ``(position, term, coefficient)`` rows as Parquet. The bias row has a null ``term``."""
    rows = zip(range(len(coefficients)), [*terms, None], coefficients, strict=True)
    create_small_df(
        spark, rows, "position int, term string, coefficient double"
    ).coalesce(1).write.parquet(path)


def report_validation(spark: SparkSession, r2: float | None, model_dir: str) -> None:
    """Log a model's validation R² and write it to ``validation.json``; it is null if undefined."""
    r2 = r2 if r2 is not None and math.isfinite(r2) else None
    logger.info("Validation R2 of the model in %s: %s", model_dir, r2)
    write_small_file(
        spark, f"{model_dir}/validation.json", json.dumps({"r2": r2}) + "\n"
    )
