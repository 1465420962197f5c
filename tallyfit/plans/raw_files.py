"""Jobs that land, preview, validate and load raw files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.delimited import matches
from tallyfit.operators import lines
from tallyfit.operators.ranking import number_rows_per_group
from tallyfit.operators.relational import head_rows
from tallyfit.plans.inputs import CHARGES, split_files_in_two
from tallyfit.sources import catalog, files
from tallyfit.sources.batches import BatchFolder
from tallyfit.sources.storage import make_folder, new_folder
from tallyfit.sources.tables import SCHEMAS, read_table, write_table

logger = logging.getLogger(__name__)


def dataset_land_and_copy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land raw files in shared storage, copy them, and read the copy back line by line.

    This is the first ingestion step: keep an immutable original and work from a copy. No line is parsed, trimmed
    or dropped. The job is idempotent: rerunning with the same ``output`` adds new files and completes any missing
    step without creating duplicates. The run fails if a file has changed since it was landed.

    Reads: ``insurance_lines``.
    Returns: every line of the copy as ``file_name``, ``line_no`` (1-based within each file) and ``line``.
    Writes: ``landed`` and ``copy``, both as text.
    """
    output = output or new_folder(spark, "landing")
    files.land_lines(read_table(spark, data_dir, "insurance_lines"), f"{output}/landed")
    files.copy_dataset(spark, f"{output}/landed", f"{output}/copy", "text")
    copied_df = files.read_landed_lines(spark, f"{output}/copy")
    return number_rows_per_group(
        copied_df, ["file_name"], ["line_id"], "line_no"
    ).select("file_name", "line_no", "line")


def landing_folder_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally land files in an existing folder over two runs, syncing and listing a copy after each.

    The first run ingests the first half of the files by name, and the second ingests all of them. Files that were
    already landed are skipped. A file with the same name but different contents fails the run without overwriting.

    Reads: ``review_lines``.
    Returns: per ``run_no`` and ``file_name`` in the copy: the run it ``landed_in``, ``line_count`` and ``byte_count``.
    Writes: ``landed`` and ``copy`` as text, and each run's rows to ``listings``.
    """
    output = output or new_folder(spark, "landing-folder")
    landing_path = f"{output}/landed"
    copy_path = f"{output}/copy"
    for folder in (landing_path, copy_path):
        make_folder(spark, folder)
    raw_df = read_table(spark, data_dir, "review_lines")
    schema = "run_no int, file_name string, landed_in int, line_count bigint, byte_count bigint"
    listings = BatchFolder(spark, f"{output}/listings", schema)

    for run_no, batch_df in enumerate((split_files_in_two(raw_df)[0], raw_df), 1):
        files.land_lines(batch_df, landing_path)
        files.copy_dataset(spark, landing_path, copy_path, "text")
        listings.require_unchanged(
            batch_df.withColumn("run_no", F.lit(run_no)), "run_no"
        )
        lines_by_file = files.read_landed_lines(spark, copy_path).groupBy("file_name")
        sizes_df = lines_by_file.agg(
            F.count("*").alias("line_count"),
            F.sum(F.octet_length("line") + 1).alias("byte_count"),
        )
        previous_df = listings.read(range(1, run_no)).select("file_name", "landed_in")
        run_cols = {
            "run_no": F.lit(run_no),
            "landed_in": F.coalesce("landed_in", F.lit(run_no)),
        }
        listings.write(
            run_no,
            sizes_df.join(previous_df, "file_name", "left").withColumns(run_cols),
        )
    return listings.read()


def file_head_and_tail(
    spark: SparkSession, data_dir: str, *, head_lines: int = 5, tail_bytes: int = 1024
) -> DataFrame:
    """Preview the first ``head_lines`` lines and the last ``tail_bytes`` bytes of each file.

    Use the head to check the header and the tail to detect truncation in transit. A line that overlaps the last
    ``tail_bytes`` is returned in full. In a short file, the same line can appear in both the head and the tail.

    Reads: ``review_lines``.
    Returns: ``file_name``, ``side`` (``head`` or ``tail``), ``line_no`` and ``line``.
    """
    return lines.get_file_head_tail(
        read_table(spark, data_dir, "review_lines"), head_lines, tail_bytes
    )


def pokes_overwrite_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the key-value catalog table from an input file and read it back.

    The table is created if it does not exist. Data from an earlier run with the same ``output`` is replaced in one
    step, so the load is idempotent. The catalog listing and ten sample rows are logged.

    Reads: ``pokes``.
    Returns: the table's ``foo`` and ``bar``, preserving duplicates, nulls and empty strings.
    Writes: the table ``pokes`` in a database under ``warehouse``.
    """
    database = catalog.create_database(
        spark, f"{output or new_folder(spark, 'pokes')}/warehouse"
    )
    table = f"{database}.pokes"
    catalog.create_table(spark, table, SCHEMAS["pokes"], exist_ok=True)
    logger.info("Tables in %s: %s", database, catalog.list_tables(spark, database))

    catalog.load_overwrite(read_table(spark, data_dir, "pokes"), table)
    loaded_df = catalog.scan_table(spark, table)
    logger.info("Some rows of %s: %s", table, head_rows(loaded_df, 10).collect())
    return loaded_df


def review_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load quoted review CSV into a typed table and quarantine invalid lines.

    Every non-header line gets a status, so nothing is silently dropped: ``malformed`` unless it has exactly two
    correctly quoted fields, ``empty`` if both are empty, ``bad_rating`` if the rating is neither empty nor an
    unsigned integer of up to nine digits, and otherwise ``ok``.

    Reads: ``review_lines``.
    Returns: ``line_id``, ``status``, and for valid lines ``review`` and ``rating``.
    Writes: valid rows to ``reviews``, and invalid lines with their status to ``quarantine``.
    """
    output = output or new_folder(spark, "review-load")
    review = F.get("fields", 0)
    rating = F.get("fields", 1)
    status = (
        F.when(F.col("fields").isNull(), "malformed")
        .when(review.isNull() & rating.isNull(), "empty")
        .when(~matches(rating, "[0-9]{1,9}"), "bad_rating")
        .otherwise(lines.STATUS_OK)
    )
    parsed_df = lines.parse_quoted(
        read_table(spark, data_dir, "review_lines"), 2
    ).withColumn("status", status)
    typed_df = parsed_df.withColumns(
        {"review": review, "rating": rating.try_cast("int")}
    ).drop("fields")
    valid_df, invalid_df = lines.quarantine(typed_df, f"{output}/quarantine")
    loaded_df = write_table(valid_df.drop("file_name"), f"{output}/reviews").withColumn(
        "status", F.lit(lines.STATUS_OK)
    )
    return loaded_df.unionByName(invalid_df, allowMissingColumns=True).select(
        "line_id", "status", "review", "rating"
    )


def numeric_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate numeric CSV files, reporting which would fail a strict read, why, and at which line.

    Run this before training or scoring to reject corrupt files before they fail a long job. A file is accepted if
    it has the expected header, at least one record, and exactly six finite numbers on every data line.

    Reads: ``insurance_lines``.
    Returns: per ``file_name``: ``header_ok``, the counts ``blank_lines``, ``wrong_width``, ``not_numeric`` and
        ``good_lines``, ``first_bad_line_id``, and ``accepted``.
    """
    return lines.validate_numeric_files(
        read_table(spark, data_dir, "insurance_lines"), CHARGES.columns
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column names and types from all its lines to detect schema drift.

    A column is ``integer`` or ``double`` if all its non-empty values parse as that type, so a single non-numeric
    value makes it ``string``. Lines whose field count differs from the header's are skipped.

    Reads: ``insurance_lines``.
    Returns: per ``file_name`` and ``position``: ``column_name``, ``inferred_type``, ``filled_values`` and
        ``empty_values``.
    """
    return lines.infer_column_types(read_table(spark, data_dir, "insurance_lines"))
