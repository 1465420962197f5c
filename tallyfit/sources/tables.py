"""Input table schemas and helpers for reading and writing Parquet tables."""

import math
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ARTIST_SCHEMA = (
    "mbid string, artist_mb string, artist_lastfm string, country_mb string, country_lastfm string, "
    "tags_mb string, tags_lastfm string, listeners_lastfm int, scrobbles_lastfm int, ambiguous_artist string"
)
REVIEW_SCHEMA = "review_id bigint, hotel_id bigint, review string, rating int, posted_at timestamp_ntz"
PERSON_SCHEMA = (
    "age double, sex double, bmi double, children double, smoker double, charges double"
)
POINT_SCHEMA = "point_id bigint, features array<double>, targets double"
LINE_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "artists": ARTIST_SCHEMA,
    "artist_updates": f"update_id bigint, batch_no int, fetched_at timestamp_ntz, {ARTIST_SCHEMA}",
    "pokes": "foo int, bar string",
    "reviews": REVIEW_SCHEMA,
    "review_feed": f"delivery_id bigint, {REVIEW_SCHEMA}, received_at timestamp_ntz",
    "documents": "doc_id bigint, text string, lang string",
    "insurance": f"row_id bigint, {PERSON_SCHEMA}",
    "applicants": f"applicant_id bigint, file_name string, applied_at timestamp_ntz, {PERSON_SCHEMA}",
    "labelled_points": POINT_SCHEMA,
    "wide_points": POINT_SCHEMA,
    "sparse_points": "point_id bigint, feature_indices array<int>, feature_values array<double>, targets double",
    "artist_lines": LINE_SCHEMA,
    "review_lines": LINE_SCHEMA,
    "insurance_lines": LINE_SCHEMA,
}


def has_content() -> Column:
    """Return a predicate for reviews with text or a rating. An update with neither is a tombstone."""
    return F.col("review").isNotNull() | F.col("rating").isNotNull()


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back. Fails if ``path`` exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as coefficients. NaN and infinities become null."""
    struct = StructType.fromDDL(schema)
    records = [
        dict(zip(struct.names, map(_non_finite_to_none, row), strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _non_finite_to_none(value):
    if isinstance(value, (list, tuple, np.ndarray)):
        return [_non_finite_to_none(item) for item in value]
    return None if isinstance(value, float) and not math.isfinite(value) else value
