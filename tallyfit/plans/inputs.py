"""Input table readers and settings shared across job modules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.text import words
from tallyfit.operators.ranking import number_rows
from tallyfit.operators.relational import drop_empty_rows, repartition_small_scan
from tallyfit.operators.tfidf import aggregate_term_counts
from tallyfit.regression.tabular import Design, TabularModel
from tallyfit.sources.tables import read_table

VOCABULARY_SIZE = 100
WATCH_LIST = ("dirty", "noisy", "refund", "wifi", "café")

# The initial snapshot is stored under a batch id that cannot collide with any 32-bit batch_no.
INITIAL_BATCH_ID = -(2**32)

# The number of features in labelled_points, wide_points and sparse_points.
NARROW_WIDTH = 3
WIDE_WIDTH = 48
SPARSE_WIDTH = 50_000

CHARGES = Design(
    features=("age", "sex", "bmi", "children", "smoker"),
    label="charges",
    scaled=("age", "bmi"),
)
# The deployed charges model. Expects age and bmi to be scaled.
DEPLOYED_MODEL = TabularModel(
    CHARGES.features, weights=(11500.0, -280.0, 11900.0, 540.0, 24000.0), bias=-2000.0
)


def read_all_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows of ``reviews``, repartitioning small inputs to parallelize tokenization."""
    return repartition_small_scan(read_table(spark, data_dir, "reviews"), "review_id")


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document corpus: reviews that have text or a rating."""
    return drop_empty_rows(read_all_reviews(spark, data_dir), ["review", "rating"])


def hotel_word_counts(
    spark: SparkSession, data_dir: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Run ``aggregate_term_counts``, treating all reviews of each non-null ``hotel_id`` as one document."""
    return aggregate_term_counts(
        read_all_reviews(spark, data_dir).dropna(subset="hotel_id"),
        "hotel_id",
        words("review"),
        only,
    )


def split_files_in_two(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into two DataFrames: the first half of the files by name (rounded down) and the rest."""
    files_df, n_files = number_rows(
        lines_df.select("file_name").distinct(), ["file_name"], "number"
    )
    boundary_row = files_df.filter(F.col("number") == n_files // 2).first()
    is_first_half = F.col("file_name") < (
        boundary_row.file_name if boundary_row else ""
    )
    return lines_df.filter(is_first_half), lines_df.filter(~is_first_half)
