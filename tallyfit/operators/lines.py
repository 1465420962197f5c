"""Parse, validate and preview files stored as a table of ``(line_id, file_name, line)``.

``line_id`` orders the lines of a file, and a file's first line is its header.
"""

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from tallyfit.functions import delimited
from tallyfit.functions.vectors import has_invalid_element
from tallyfit.operators.lookup import LookupTable
from tallyfit.operators.relational import repartition_small_scan, with_column_once
from tallyfit.sources.storage import new_folder
from tallyfit.sources.tables import write_table

logger = logging.getLogger(__name__)

STATUS_OK = "ok"
# Flush buffered head and tail candidates above this size, to bound memory when a task reads many files.
BUFFER_BYTES = 2**20


def file_headers(lines: DataFrame) -> LookupTable:
    """Return each file's ``header_id`` (its first line id) and ``line_count``, without reading the line text."""
    files = lines.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"), F.count("*").alias("line_count")
    )
    return LookupTable(files, ["file_name"], "line_count")


def mark_headers(lines: DataFrame) -> DataFrame:
    """Add an ``is_header`` flag and the file's ``line_count`` to each line."""
    joined = file_headers(lines).attach(
        repartition_small_scan(lines, "line_id"), "header_id", "line_count"
    )
    return joined.withColumn("is_header", F.col("line_id") == F.col("header_id")).drop(
        "header_id"
    )


def skip_headers(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file."""
    return mark_headers(lines).filter(~F.col("is_header")).select(*lines.columns)


def parse_delimited(
    lines: DataFrame, schema: str, sep: str = ",", keep_cols: Sequence[str] = ()
) -> DataFrame:
    r"""Parse each line into ``schema`` by position, without handling quotes or rejecting any line.

    Missing fields, ``\N`` and values that cannot be cast become null. Extra fields are ignored.
    """

    def parse_field(position: int, field: StructField) -> Column:
        text = delimited.nullify_marker(F.get("_fields", position))
        if isinstance(field.dataType, IntegralType):
            return delimited.parse_truncated_integer(
                text, field.dataType.simpleString()
            ).alias(field.name)
        return text.try_cast(field.dataType).alias(field.name)

    columns = [
        parse_field(position, field)
        for position, field in enumerate(StructType.fromDDL(schema))
    ]
    return lines.withColumn(
        "_fields", delimited.split_delimited_fields("line", sep)
    ).select(*keep_cols, *columns)


def parse_quoted(lines: DataFrame, width: int) -> DataFrame:
    """Skip headers and parse each line into ``fields``, which is null unless it has exactly ``width`` CSV fields."""
    parsed = with_column_once(
        skip_headers(lines), "fields", delimited.parse_csv_fields("line")
    )
    return parsed.withColumn(
        "fields", F.when(F.array_size("fields") == width, F.col("fields"))
    )


def _with_numbers(lines: DataFrame, width: int) -> DataFrame:
    """Add ``numbers`` and a ``status`` of ``ok``, ``blank``, ``wrong_width`` or ``not_numeric``."""
    fields = delimited.split_delimited_fields("line")
    well_formed = delimited.matches(
        "line",
        f"{delimited.DECIMAL_PATTERN}(?:,{delimited.DECIMAL_PATTERN}){{{width - 1}}}+",
    )
    parsed = with_column_once(
        lines, "numbers", F.when(well_formed, fields.try_cast("array<double>"))
    )
    status = (
        F.when(
            F.col("numbers").isNotNull() & ~has_invalid_element("numbers"), STATUS_OK
        )
        .when(F.col("line") == "", "blank")
        .when(F.array_size(fields) != width, "wrong_width")
        .otherwise("not_numeric")
    )
    return parsed.withColumn("status", status)


def parse_numeric(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Skip headers and add ``columns`` and ``status``, which is ``ok`` if the line has one valid number per column."""
    parsed = _with_numbers(skip_headers(lines), len(columns))
    return parsed.withColumns(
        {name: F.get("numbers", i) for i, name in enumerate(columns)}
    ).drop("numbers")


def quarantine(parsed: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the lines whose ``status`` isn't ``ok`` to ``path``, parsing each line only once.

    Returns the accepted records without their raw text, and the quarantined lines.
    """
    is_ok = F.col("status") == STATUS_OK
    observation = Observation()
    observed = parsed.observe(
        observation, F.count("*").alias("lines"), F.count_if(~is_ok).alias("rejected")
    )
    staging_dir = new_folder(parsed.sparkSession, "parsed-lines")
    staged = write_table(
        observed.withColumn("line", F.when(~is_ok, F.col("line"))),
        staging_dir,
        ["status"],
    )
    counts = observation.get
    logger.info(
        "Quarantining %d of %d lines in %s.", counts["rejected"], counts["lines"], path
    )
    rejected = write_table(
        staged.filter(~is_ok).select("line_id", "file_name", "line", "status"), path
    )
    return staged.filter(is_ok).drop("line", "status"), rejected


def validate_numeric_files(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report per file whether the header matches ``columns``, line counts by status, and if a strict read would pass."""
    parsed = _with_numbers(mark_headers(lines), len(columns))
    kind = F.when(F.col("is_header"), "header").otherwise(F.col("status"))
    report = (
        parsed.withColumn("kind", kind)
        .groupBy("file_name")
        .agg(
            F.bool_or(F.col("is_header") & (F.col("line") == ",".join(columns))).alias(
                "header_ok"
            ),
            F.count_if(F.col("kind") == "blank").alias("blank_lines"),
            F.count_if(F.col("kind") == "wrong_width").alias("wrong_width"),
            F.count_if(F.col("kind") == "not_numeric").alias("not_numeric"),
            F.count_if(F.col("kind") == STATUS_OK).alias("good_lines"),
            F.min(
                F.when(~F.col("kind").isin("header", STATUS_OK), F.col("line_id"))
            ).alias("first_bad_line_id"),
        )
    )
    accepted = (
        F.col("header_ok")
        & F.col("first_bad_line_id").isNull()
        & (F.col("good_lines") > 0)
    )
    return report.withColumn("accepted", accepted)


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column of each file, and count its empty and non-empty values.

    Lines whose field count differs from the header's are ignored.
    """
    parsed = mark_headers(lines).withColumn(
        "fields", delimited.split_delimited_fields("line")
    )
    header_lines = parsed.filter("is_header").select(
        "file_name", "line_count", F.col("fields").alias("names")
    )
    headers = LookupTable(header_lines, ["file_name"], "line_count")
    records = headers.attach(
        parsed.filter(~F.col("is_header")), F.array_size("names").alias("width")
    )
    values = records.filter(F.array_size("fields") == F.col("width")).select(
        "file_name", F.posexplode("fields").alias("position", "value")
    )

    value = F.trim("value")
    types = F.array(F.lit("integer"), F.lit("double"), F.lit("string"))
    type_index = (
        F.when(value == "", None)
        .when(delimited.matches(value, delimited.INTEGER_PATTERN), 0)
        .when(delimited.parse_finite_decimal(value).isNotNull(), 1)
        .otherwise(2)
    )
    column_stats = values.groupBy("file_name", "position").agg(
        F.max(type_index).alias("widest"),
        F.count_if(value != "").alias("filled_values"),
        F.count_if(value == "").alias("empty_values"),
    )
    columns = headers.table.select(
        "file_name", F.posexplode("names").alias("position", "column_name")
    )
    return columns.join(column_stats, ["file_name", "position"], "left").select(
        *columns.columns,
        F.get(types, F.coalesce("widest", F.lit(2))).alias("inferred_type"),
        F.coalesce("filled_values", F.lit(0)).alias("filled_values"),
        F.coalesce("empty_values", F.lit(0)).alias("empty_values"),
    )


def get_file_head_tail(
    lines: DataFrame, head_lines: int = 5, tail_bytes: int = 1024
) -> DataFrame:
    """Return ``(file_name, side, line_no, line)`` for each file's ``head`` and ``tail``.

    The tail contains the complete lines that overlap the last ``tail_bytes``, measured as UTF-8 plus one LF per line.
    Each task emits only its local head and tail candidates and a line count per file, so this needs one scan
    and one small shuffle.
    """

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer = [
                _head_tail_candidates(
                    pa.concat_batches([*buffer, batch]), head_lines, tail_bytes
                )
            ]
            if buffer[0].nbytes > BUFFER_BYTES:
                yield buffer.pop()
        yield from buffer

    weighted = lines.select(
        "file_name", "line_id", "line", F.lit(1).cast("long").alias("stands_for")
    )
    running_window = Window.partitionBy("file_name").orderBy("line_id")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    line_bytes = F.octet_length("line") + 1
    rank = F.row_number().over(running_window).cast("long")
    bytes_after = F.sum(line_bytes).over(file_window) - F.sum(line_bytes).over(
        running_window
    )
    n_pruned = F.sum(F.col("stands_for") - 1).over(file_window)
    candidates = weighted.mapInArrow(prune_partition, weighted.schema).withColumns(
        {
            "head": F.when(rank <= head_lines, rank),
            "tail": F.when(bytes_after < tail_bytes, rank + n_pruned),
        }
    )
    preview = candidates.unpivot(
        ["file_name", "line"], ["head", "tail"], "side", "line_no"
    ).dropna(subset="line_no")
    return preview.select("file_name", "side", "line_no", "line")


def _head_tail_candidates(
    lines: pa.RecordBatch, head_lines: int, tail_bytes: int
) -> pa.RecordBatch:
    """Filter a batch to each file's head and tail. A file's last line is always kept and carries its line count."""
    lines = lines.sort_by([("file_name", "ascending"), ("line_id", "ascending")])
    files = lines["file_name"].dictionary_encode().indices.to_numpy()
    rows = np.arange(len(files))
    first = files.searchsorted(files)
    last = files.searchsorted(files, "right") - 1
    end_offsets = np.cumsum(
        pc.binary_length(lines["line"]).to_numpy() + 1, dtype=np.int64
    )
    line_counts = np.bincount(files, lines["stands_for"].to_numpy()).astype(np.int64)
    lines = pa.record_batch(
        [*lines.columns[:-1], np.where(rows == last, line_counts[files], 0)],
        lines.schema,
    )
    return lines.filter(
        (rows - first < head_lines)
        | (end_offsets[last] - end_offsets < max(tail_bytes, 1))
    )
