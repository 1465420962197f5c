"""Jobs that split, scale and profile the insurance data before training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.numeric import all_finite
from tallyfit.operators import features, splits
from tallyfit.operators.ranking import number_rows
from tallyfit.plans.inputs import CHARGES
from tallyfit.regression import studies
from tallyfit.sources.storage import new_folder
from tallyfit.sources.tables import read_table, create_small_df, write_table


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    val_size: float = 0.2,
) -> DataFrame:
    """Split the table by position into a validation set and a training set of exact sizes.

    The validation set is the first ``val_size`` fraction of rows by ``row_id``, rounded down. Other columns do not
    affect the split.

    Reads: ``insurance``.
    Returns: per ``row_id``: its ``position`` (0-based) and its ``split``.
    Writes: all columns to ``insurance/split=train`` and ``insurance/split=validation``.
    """
    numbered_df, n_rows = number_rows(
        read_table(spark, data_dir, "insurance"), ["row_id"], "position"
    )
    is_validation = F.col("position") < splits.validation_rows(n_rows, val_size)
    split_df = numbered_df.withColumn("split", splits.split_name(is_validation))
    saved_df = write_table(
        split_df,
        f"{output or new_folder(spark, 'holdout')}/insurance",
        partition_by=["split"],
    )
    return saved_df.select("row_id", "position", "split")


def shuffled_split(
    spark: SparkSession, data_dir: str, *, val_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Create a reproducible random train/validation split with exact sizes.

    Use this when the data has a trend in row order. The assignment depends only on the seed and the row ids.

    Reads: ``insurance``.
    Returns: per ``row_id``, its ``split``: ``validation`` or ``train``.
    """
    return splits.shuffled_split(
        read_table(spark, data_dir, "insurance").select("row_id"),
        "row_id",
        val_size,
        seed,
    )


def scaled_feature_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assemble labelled feature vectors for training, with age and bmi min-max scaled to [0, 1].

    Gradient descent needs features on similar scales. Rows with a missing or non-finite feature or label are
    quarantined first, so that they cannot affect the scaling ranges.

    Reads: ``insurance``.
    Returns: per valid ``row_id``: ``features`` (age, sex, bmi, children, smoker) and the charges as ``targets``.
    Writes: each scaled column's minimum and maximum to ``ranges``, and invalid rows to ``quarantine``.
    """
    output = output or new_folder(spark, "feature-vectors")
    insurance_df = read_table(spark, data_dir, "insurance")
    insurance_df.filter(~all_finite(CHARGES.columns)).write.parquet(
        f"{output}/quarantine"
    )

    valid_df = CHARGES.trainable(insurance_df)
    ranges = features.column_ranges(valid_df, CHARGES.scaled)
    range_rows = [(name, low, high) for name, (low, high) in ranges.items()]
    create_small_df(
        spark, range_rows, "name string, minimum double, maximum double"
    ).write.parquet(f"{output}/ranges")
    scaled_df = features.min_max_scale(valid_df, CHARGES.scaled, ranges)
    return features.split_features_label(scaled_df, CHARGES.label, keep=["row_id"])


def scaling_drift_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between each applicant file's feature ranges and the training ranges.

    Values outside the training ranges make the model extrapolate. Per-file scaling hides this and shifts every
    applicant's features instead.

    Reads: ``insurance`` and ``applicants``.
    Returns: per ``file_name`` and ``feature``: ``file_min``, ``file_max``, ``train_min``, ``train_max``, the number
        of applicants ``outside`` the training range, and ``max_shift``, the largest difference between the scalings.
    """
    train_ranges = features.column_ranges(
        read_table(spark, data_dir, "insurance"), CHARGES.scaled
    )
    applicants_df = read_table(spark, data_dir, "applicants").select(
        "applicant_id", "file_name", *CHARGES.scaled
    )
    drift_df = features.scaling_drift(
        applicants_df.distinct(), "file_name", train_ranges
    )
    return drift_df.withColumnsRenamed(
        {"own_min": "file_min", "own_max": "file_max"}
    ).select(
        "file_name",
        "feature",
        "file_min",
        "file_max",
        "train_min",
        "train_max",
        "outside",
        "max_shift",
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the features and label to identify predictive and redundant features.

    Only rows with finite values in all six columns are included, so every pair uses the same rows.

    Reads: ``insurance``.
    Returns: per ``column_a`` and later ``column_b``: Pearson's ``correlation``, null for a constant column, and
        ``rows_used``.
    """
    return studies.correlations(
        read_table(spark, data_dir, "insurance"), CHARGES.columns
    )
