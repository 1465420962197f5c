"""Helpers for reading, ingesting and copying text files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyfit.operators.lines import parse_delimited
from tallyfit.operators.lookup import LookupTable
from tallyfit.operators.ranking import number_rows
from tallyfit.sources import storage
from tallyfit.sources.landing import LandingZone

# Matches a CSV line that ends inside a quoted field.
UNCLOSED_QUOTE_PATTERN = (
    r'^(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]++|"")*+$'
)


def read_csv(
    spark: SparkSession, path: str | list[str], sep: str = ",", **options
) -> DataFrame:
    """Read CSV files with a header and quotes escaped by doubling, inferring the schema."""
    return spark.read.csv(
        path, sep=sep, header=True, inferSchema=True, escape='"', **options
    )


def is_parquet(path: str) -> bool:
    """Return whether a file or folder path ends in ``.parquet``."""
    return path.rstrip("/").endswith(".parquet")


def read_dataset(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read ``path`` as Parquet if it ends in ``.parquet``, otherwise as CSV with a header.

    With ``multi_line``, quoted fields may contain line breaks, but each file is read by a single task. Without it,
    such a field raises an error, because its record would be split across multiple rows.
    """
    if is_parquet(path):
        return spark.read.parquet(path)
    if not multi_line and (
        bad_row := read_lines(spark, path)
        .filter(F.col("line").rlike(UNCLOSED_QUOTE_PATTERN))
        .first()
    ):
        raise ValueError(
            f"A quoted field runs past the line {bad_row.line[:80]!r}; read {path} as multi-line."
        )
    return read_csv(spark, path, multiLine=multi_line)


def read_numeric_csv(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read every field as a double, skipping each file's header. A malformed line fails the job."""
    schema = StructType([StructField(name, DoubleType()) for name in columns])
    return spark.read.csv(path, schema=schema, header=True, mode="FAILFAST")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a single ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_delimited(
    spark: SparkSession, path: str, schema: str, sep: str = ","
) -> DataFrame:
    """Read unquoted, headerless delimited text with an explicit schema."""
    return parse_delimited(read_lines(spark, path), schema, sep)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as a DataFrame of ``(line_id, file_name, line)``.

    Lines are numbered by file path and then by position in the file, regardless of how Spark splits the input.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    numbered, _ = number_rows(lines, ["file_name", "block", "place"], "line_id")
    return numbered.select("line_id", "file_name", "line")


def land_lines(lines: DataFrame, folder: str) -> LandingZone:
    """Write lines from new source files to ``folder`` as text. A modified file raises ``LandingConflict``.

    Each record is ``line_id <tab> file name <tab> line``. Storing the source file and line ID lets a large file
    be written and read in parallel without losing its line order.
    """
    # The second sum weights each line by its offset from the first, so it detects reordering but not a uniform ID shift.
    line_id = F.col("line_id").cast("decimal(19)")
    line_hash = F.hash("line").cast("decimal(10)")
    sums = F.sum(F.xxhash64("line").cast("decimal(19)")), F.sum(
        line_hash * line_id
    ) - F.sum(line_hash) * F.min(line_id)
    source_files = lines.groupBy(F.col("file_name").alias("name")).agg(
        F.count("*").alias("lines"),
        F.concat_ws(":", F.count("*"), *sums).alias("stamp"),
    )

    landing = LandingZone(lines.sparkSession, folder)

    def write(new_files: DataFrame, path: str) -> None:
        first_load = not landing.manifests.numbers()
        new_lines = (
            lines
            if first_load
            else LookupTable(new_files, ["name"], "lines").attach(
                lines, on=["file_name"]
            )
        )
        new_lines.select(
            F.concat_ws("\t", "line_id", F.url_encode("file_name"), "line")
        ).write.text(path)

    landing.add(source_files, write)
    return landing


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``land_lines`` as ``(line_id, file_name, line)``."""
    parts = F.split("line", "\t", 3)
    return read_lines(spark, path).select(
        parts[0].cast("long").alias("line_id"),
        F.url_decode(parts[1]).alias("file_name"),
        parts[2].alias("line"),
    )


def ingest_files(
    spark: SparkSession,
    source: str,
    target: str,
    file_format: str = "parquet",
    **options,
) -> None:
    """Incrementally ingest new CSV files into a typed dataset. ``options`` are passed to ``read_csv``.

    The schema is inferred on the first load and enforced on later loads. Files are identified by their path relative
    to ``source``. A change to an ingested file's size or modification time raises ``LandingConflict``.
    """
    landing = LandingZone(spark, target)

    def write(new_files: DataFrame, path: str) -> None:
        if 1 in landing.manifests:
            schema = storage.read_small_file(
                spark, f"{landing.manifests.path(1)}/_data/_schema"
            )
            strict_options = {
                "schema": schema,
                "enforceSchema": False,
                "mode": "FAILFAST",
            }
            df = read_csv(spark, _collect_paths(new_files), **strict_options | options)
        else:
            df = read_csv(spark, _collect_paths(new_files), **options)
        df.write.format(file_format).option("header", True).save(path)
        storage.write_small_file(spark, f"{path}/_schema", df.schema.toDDL())

    landing.add(_list_files_with_names(spark, source), write)


def copy_dataset(
    spark: SparkSession,
    source: str,
    target: str,
    file_format: str = "parquet",
    **options,
) -> None:
    """Incrementally copy rows from new source files to ``target``. ``options`` apply to both reading and writing.

    Files are identified by their path relative to ``source``. A change to a copied file's size or modification time
    raises ``LandingConflict``.
    """

    def write(new_files: DataFrame, path: str) -> None:
        partition_options = (
            {"basePath": source} if storage.exists(spark, source) else {}
        )
        df = (
            spark.read.format(file_format)
            .options(**partition_options, **options)
            .load(_collect_paths(new_files))
        )
        df.write.format(file_format).options(**options).save(path)

    LandingZone(spark, target).add(_list_files_with_names(spark, source), write)


def _list_files_with_names(spark: SparkSession, source: str) -> DataFrame:
    """List files with a ``name`` column: the path relative to ``source``, falling back to the basename."""
    prefix = f"{storage.qualify_path(spark, source)}/"
    relpath = F.when(
        F.col("path").startswith(prefix), F.substr("path", F.lit(len(prefix) + 1))
    )
    return storage.list_files(spark, source).withColumn(
        "name", F.coalesce(relpath, F.substring_index("path", "/", -1))
    )


def _collect_paths(files: DataFrame) -> list[str]:
    """Collect glob-escaped paths to the driver, where Spark's reader holds the same list anyway."""
    return [storage.escape_glob(row.path) for row in files.select("path").collect()]
