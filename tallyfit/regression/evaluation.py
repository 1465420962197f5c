"""Regression evaluation metrics."""

from collections.abc import Sequence

from pyspark.ml import PredictionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.columns import ColumnOrName
from tallyfit.functions.numeric import all_finite, rounded_sort_key
from tallyfit.operators.ranking import number_rows


def r2_score(label: str, prediction: str) -> Column:
    """Return an aggregate for R-squared relative to the group's mean label, or null if the label is constant."""
    residual = F.col(label) - F.col(prediction)
    return F.when(
        F.max(label) > F.min(label),
        1 - F.try_divide(F.avg(residual * residual), F.var_pop(label)),
    )


def error_metrics(
    df: DataFrame, label: str, prediction: str, group_cols: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Compute ``row_count``, ``r2``, ``rmse`` and ``mean_residual`` per group.

    Only rows with a finite label and prediction are included.
    """
    residual = F.col(label) - F.col(prediction)
    return (
        df.filter(all_finite([label, prediction]))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("row_count"),
            r2_score(label, prediction).alias("r2"),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
            F.avg(residual).alias("mean_residual"),
        )
    )


def evaluate(model: PredictionModel, df: DataFrame) -> DataFrame:
    """Score ``df`` with a fitted model and return one row of ``error_metrics``."""
    return error_metrics(
        model.transform(df), model.getLabelCol(), model.getPredictionCol()
    )


def metrics_by_segment(
    df: DataFrame, label: str, prediction: str, dimensions: Sequence[str]
) -> DataFrame:
    """Compute ``error_metrics`` for each ``level`` of each ``dimension`` in one pass.

    Overall metrics are reported under dimension ``all``, level 0.
    """
    levels = {
        "all": F.lit(0.0),
        **{name: F.col(name).cast("double") for name in dimensions},
    }
    segments = [
        F.struct(F.lit(name).alias("dimension"), level.alias("level"))
        for name, level in levels.items()
    ]
    segmented_df = df.select(label, prediction, F.inline(F.array(*segments)))
    return error_metrics(segmented_df, label, prediction, ["dimension", "level"])


def prediction_quantile_bins(
    df: DataFrame, key: str, label: str, prediction: str, bands: int = 10
) -> DataFrame:
    """Compute the mean prediction, label and absolute error per prediction quantile bin, numbered from 1."""
    sort_keys = [rounded_sort_key(prediction, 6), key]
    numbered_df, row_count = number_rows(
        df.select(key, label, prediction), sort_keys, "place"
    )
    return numbered_df.groupBy(
        F.expr(f"int(place * {bands} div {max(row_count, 1)}) + 1").alias("band")
    ).agg(
        F.count("*").alias("row_count"),
        F.avg(prediction).alias("mean_prediction"),
        F.avg(label).alias("mean_label"),
        F.avg(F.abs(F.col(label) - F.col(prediction))).alias("mean_abs_error"),
    )


def fit_lines_by_group(
    df: DataFrame, group_col: str, x: Column, y: Column, min_rows: int = 3
) -> DataFrame:
    """Fit a simple linear regression per group.

    Returns ``row_count``, ``slope``, ``intercept`` and ``r2``, with nulls for undefined values.
    """
    can_fit = (F.count("*") >= min_rows) & (F.max("x") > F.min("x"))
    slope = F.try_divide(F.covar_pop("x", "y"), F.var_pop("x"))
    r2 = F.try_divide(slope * F.covar_pop("x", "y"), F.var_pop("y"))
    return (
        df.select(group_col, x.alias("x"), y.alias("y"))
        .groupBy(group_col)
        .agg(
            F.count("*").alias("row_count"),
            F.when(can_fit, slope).alias("slope"),
            F.when(can_fit, F.avg("y") - slope * F.avg("x")).alias("intercept"),
            F.when(can_fit & (F.max("y") > F.min("y")), r2).alias("r2"),
        )
    )
