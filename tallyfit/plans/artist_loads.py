"""Jobs that load the artist export into tables and update them incrementally."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfit.functions import delimited
from tallyfit.operators import lines, tags
from tallyfit.operators.ranking import first_row_per_group
from tallyfit.operators.relational import project, rows_with_max
from tallyfit.operators.versions import VersionedTable
from tallyfit.plans.inputs import INITIAL_BATCH_ID, split_files_in_two
from tallyfit.sources import catalog, files
from tallyfit.sources.batches import BatchFolder
from tallyfit.sources.storage import new_folder
from tallyfit.sources.tables import (
    ARTIST_SCHEMA,
    read_table,
    create_small_df,
    write_table,
)

logger = logging.getLogger(__name__)

COUNT_COLUMNS = ("listeners_lastfm", "scrobbles_lastfm")
ARTIST_BIGINT_SCHEMA = ARTIST_SCHEMA.replace(" int,", " bigint,")


def _load_unquoted_export(export: DataFrame, output: str) -> catalog.AppendOnceTable:
    """Add the export's new files to the landing directory and append every batch not yet loaded into the table."""
    spark = export.sparkSession
    landing = files.land_lines(export, f"{output}/export")
    database = catalog.create_database(spark, f"{output}/warehouse")
    table = catalog.AppendOnceTable(
        spark, f"{database}.artists", ARTIST_SCHEMA, f"{output}/loads"
    )
    for batch_id in landing.manifests.numbers():
        raw_lines = files.read_landed_lines(spark, landing.files_of(batch_id))
        table.append(batch_id, lines.parse_delimited(raw_lines, ARTIST_SCHEMA))
    return table


def artists_table_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the export as text and load every line into a catalog table, splitting on every comma.

    As with any delimited-text table, no line is rejected: headers become rows, a quoted comma shifts the later
    fields, and a count that is not a 32-bit integer becomes null. Use ``artists_csv_load`` for a validated load.
    Rerunning with the same ``output`` appends only new files, and fails if a loaded file has changed.

    Reads: ``artist_lines``.
    Returns: the ten artist columns, one row per line.
    Writes: the raw text to ``export`` and the table's partitions to ``loads``; the table is registered as ``artists``
        in a database under ``warehouse``.
    """
    export = read_table(spark, data_dir, "artist_lines")
    return _load_unquoted_export(export, output or new_folder(spark, "artists")).scan()


def artists_report_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw export and report the most-scrobbled artist and the most frequent tag.

    The export is loaded as in ``artists_table_load``, and both queries run against the loaded table. All tied
    artists are included. Tags are counted without normalization.

    Reads: ``artist_lines``.
    Returns: ``finding`` (``max_scrobbles`` or ``top_tag``), the artist's or tag's ``name``, and its ``amount``.
    Writes: the outputs of ``artists_table_load``, and the report for each new export to ``findings``.
    """
    output = output or new_folder(spark, "artists-report")
    table = _load_unquoted_export(read_table(spark, data_dir, "artist_lines"), output)
    artists = table.scan()
    most_scrobbled = project(
        rows_with_max(artists, "scrobbles_lastfm"),
        {
            "finding": F.lit("max_scrobbles"),
            "name": "artist_mb",
            "amount": "scrobbles_lastfm",
        },
    )
    top_tag = project(
        tags.top_tags(tags.tag_counts(artists, "tags_lastfm", trim=False)),
        {"finding": F.lit("top_tag"), "name": "tag", "amount": "occurrences"},
    )
    findings = BatchFolder(
        spark, f"{output}/findings", "finding string, name string, amount bigint"
    )
    findings.write(len(table.batches.numbers()), most_scrobbled.unionByName(top_tag))
    return findings.latest()


def artists_next_export_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load two exports into one table in separate runs, and refresh the report after each.

    The first export is the first half of the files sorted by name. Each is appended to the table as in
    ``artists_table_load``.

    Reads: ``artist_lines``.
    Returns: per ``export_no``: its ``rows_added``, and the whole table's ``table_rows``, ``max_scrobbles``,
        unnormalized ``top_tag`` and ``top_tag_count`` after that load.
    Writes: the outputs of ``artists_table_load``, and one row per export to ``reports``.
    """
    output = output or new_folder(spark, "artists-exports")
    schema = "export_no int, rows_added bigint, table_rows bigint, max_scrobbles int, top_tag string, top_tag_count bigint"
    reports = BatchFolder(spark, f"{output}/reports", schema)
    for export_no, export in enumerate(
        split_files_in_two(read_table(spark, data_dir, "artist_lines")), 1
    ):
        reports.require_unchanged(
            export.withColumn("export_no", F.lit(export_no)), "export_no"
        )
        artists = _load_unquoted_export(export, output).scan()
        n_rows, max_scrobbles = artists.agg(
            F.count("*"), F.max("scrobbles_lastfm")
        ).first()
        n_previous_rows = sum(
            report.rows_added for report in reports.read(range(1, export_no)).collect()
        )
        tag_counts = tags.tag_counts(artists, "tags_lastfm", trim=False)
        top_tag = tags.top_tags(tag_counts).select("tag", "occurrences").first()
        report = (
            export_no,
            n_rows - n_previous_rows,
            n_rows,
            max_scrobbles,
            *(top_tag or (None, None)),
        )
        reports.write(export_no, create_small_df(spark, [report], schema))
    return reports.read()


def artists_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the export with CSV quoting and 64-bit counts, and quarantine invalid lines with the reason.

    Quoted commas are preserved and headers are skipped. A line is quarantined if it does not have ten correctly
    quoted fields, has no ``mbid``, or has a non-integer count.

    Reads: ``artist_lines``.
    Returns: ``line_id`` and the ten artist columns of each valid line.
    Writes: the table ``artists`` in a database under ``warehouse``, and the rejected lines to ``quarantine``.
    """
    output = output or new_folder(spark, "artists-csv")
    schema = StructType.fromDDL(ARTIST_BIGINT_SCHEMA)
    fields = {
        name: delimited.nullify_marker(F.get("fields", i))
        for i, name in enumerate(schema.names)
    }
    status = F.when(F.col("fields").isNull(), "malformed").when(
        fields["mbid"].isNull(), "missing_mbid"
    )
    for name in COUNT_COLUMNS:
        status = status.when(
            ~delimited.matches(fields[name], delimited.INTEGER_PATTERN), f"bad_{name}"
        )

    parsed = lines.parse_quoted(
        read_table(spark, data_dir, "artist_lines"), len(schema)
    )
    typed_cols = {
        field.name: fields[field.name].try_cast(field.dataType) for field in schema
    }
    records = parsed.withColumns(
        {**typed_cols, "status": status.otherwise(lines.STATUS_OK)}
    ).drop("fields")
    valid_records, _ = lines.quarantine(records, f"{output}/quarantine")

    table = f"{catalog.create_database(spark, f'{output}/warehouse')}.artists"
    catalog.create_table(spark, table, f"line_id bigint, {ARTIST_BIGINT_SCHEMA}")
    catalog.load_append(valid_records, table)
    return catalog.scan_table(spark, table)


def artists_append_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the artists into a catalog table, and append each batch of updates exactly once.

    This keeps the full history: nothing is merged or deleted. Each ``batch_no`` becomes a partition, and rerunning
    with the same ``output`` appends only the missing batches. It fails if a stored batch has changed size.

    Reads: ``artists`` and ``artist_updates``.
    Returns: the ten artist columns of all rows in the table.
    Writes: the table's partitions to ``loads``; the table is registered in a database under ``warehouse``.
    """
    output = output or new_folder(spark, "artists-append")
    database = catalog.create_database(spark, f"{output}/warehouse")
    table = catalog.AppendOnceTable(
        spark, f"{database}.artists", ARTIST_SCHEMA, f"{output}/loads"
    )
    export = read_table(spark, data_dir, "artists").withColumn(
        "batch_no", F.lit(INITIAL_BATCH_ID)
    )
    updates = read_table(spark, data_dir, "artist_updates").select(*export.columns)
    table.append_batches(export.unionByName(updates), "batch_no")
    return table.scan()


def artists_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each batch of updates into a persisted table with one current row per artist.

    The most recently fetched update replaces the entire row, including nulls, regardless of arrival order. An artist
    without updates keeps its export row with the most scrobbles. Rerunning with the same ``output`` merges only the
    missing batches, and fails if a merged batch has changed size.

    Reads: ``artists`` and ``artist_updates``.
    Returns: per ``mbid``, the ten artist columns and the applied ``update_id``, which is null for an export row.
    Writes: the merged ``batches`` and compacted ``snapshots`` of the table.
    """
    schema = f"{ARTIST_SCHEMA}, update_id bigint, fetched_at timestamp_ntz"
    table = VersionedTable(
        spark,
        output or new_folder(spark, "artists-upsert"),
        schema,
        "mbid",
        ["fetched_at", "update_id"],
    )
    artists = read_table(spark, data_dir, "artists")
    tiebreakers = [
        F.asc_nulls_last(name)
        for name in artists.columns
        if name not in ("mbid", "scrobbles_lastfm")
    ]
    initial_rows = first_row_per_group(
        artists, ["mbid"], [F.desc_nulls_last("scrobbles_lastfm"), *tiebreakers]
    )
    null_version_cols = {
        "update_id": F.lit(None).cast("long"),
        "fetched_at": F.lit(None).cast("timestamp_ntz"),
    }
    table.batches.require_unchanged(
        artists.withColumn("batch_no", F.lit(INITIAL_BATCH_ID)), "batch_no"
    )
    table.add_folded(INITIAL_BATCH_ID, initial_rows.withColumns(null_version_cols))

    merged_batch_ids = table.add_batches(
        read_table(spark, data_dir, "artist_updates"), "batch_no"
    )
    logger.info("Merged the update batches %s.", merged_batch_ids)
    table.compact()
    return table.read().drop("fetched_at")


def artist_tag_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Explode both tag fields into a table with one row per artist, source and tag.

    Downstream joins and lookups can then use plain columns instead of splitting the fields again.

    Reads: ``artists``.
    Returns: ``mbid``, ``source`` (``mb`` or ``lastfm``), ``tag``, its 1-based ``first_position`` in the field, and
        its ``occurrences`` across all the artist's rows.
    Writes: the same rows to ``artist_tags``.
    """
    sources = {"mb": "tags_mb", "lastfm": "tags_lastfm"}
    artist_tags = tags.build_tag_table(
        read_table(spark, data_dir, "artists"), "mbid", sources
    )
    return write_table(
        artist_tags, f"{output or new_folder(spark, 'artist-tags')}/artist_tags"
    )
