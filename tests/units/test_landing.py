"""Tests that ingestion and copying either append new data or fail, never silently skip it. All files are synthetic."""

import pytest

from tallyfit.sources import files, storage
from tallyfit.sources.landing import LandingConflict
from tallyfit.sources.tables import LINE_SCHEMA, create_small_df
from tests.support import assert_rows

MONDAY_ROWS = [(1, "monday", "x,y"), (2, "monday", ""), (5, "monday", "1,2")]
TUESDAY_ROWS = [(11, "tuesday", "x,y"), (12, "tuesday", ""), (15, "tuesday", "1,2")]


def test_ingest_and_copy_append_new_files_to_existing_folders(spark, tmp_path):
    inbox_dir, landing_dir, copy_dir = (
        tmp_path / name for name in ("inbox", "landed", "copy")
    )
    for folder in (inbox_dir, landing_dir, copy_dir):
        folder.mkdir()
    expected = []
    for name, row in (("a [1].csv", ("Alba", 1.5)), ("b c.csv", ("7", 2))):
        (inbox_dir / name).write_text(f"name,n\n{row[0]},{row[1]}\n")
        expected.append(row)
        for source in (inbox_dir, inbox_dir / "*.csv"):
            files.ingest_files(spark, str(source), str(landing_dir))
            files.copy_dataset(spark, str(landing_dir), str(copy_dir))
        for folder in (landing_dir, copy_dir):
            assert_rows(spark.read.parquet(str(folder)), expected)


def test_ingest_rejects_modified_file_or_schema_mismatch_without_side_effects(
    spark, tmp_path
):
    def ingest(name, contents):
        (tmp_path / name).write_text(contents)
        files.ingest_files(spark, str(tmp_path / name), str(tmp_path / "landed"))

    ingest("a.csv", "n\n1\n")
    with pytest.raises(LandingConflict, match="a.csv"):
        ingest("a.csv", "n\n1\n2\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        ingest("b.csv", "n\nthree\n")
    ingest("b.csv", "n\n3\n")
    assert_rows(spark.read.parquet(str(tmp_path / "landed")), [(1,), (3,)])


def test_copy_dataset_preserves_partition_columns(spark, tmp_path):
    spark.range(4).selectExpr("id", "int(id % 2) AS day").write.partitionBy(
        "day"
    ).parquet(f"{tmp_path}/source")
    files.copy_dataset(spark, f"{tmp_path}/source", f"{tmp_path}/copy")
    assert_rows(spark.read.parquet(f"{tmp_path}/copy"), [(i, i % 2) for i in range(4)])


def test_land_lines_is_idempotent_regardless_of_ids_and_rejects_modified_files(
    spark, tmp_path
):
    def land_rows(rows):
        files.land_lines(create_small_df(spark, rows, LINE_SCHEMA), str(tmp_path))

    land_rows(MONDAY_ROWS)
    land_rows([(line_id + 100, *rest) for line_id, *rest in MONDAY_ROWS] + TUESDAY_ROWS)
    appended = [*MONDAY_ROWS, (6, "monday", "3,4")]
    reordered = [(1, "monday", ""), (2, "monday", "x,y"), MONDAY_ROWS[2]]
    for modified_rows in (appended, reordered):
        with pytest.raises(LandingConflict, match="monday"):
            land_rows([*modified_rows, (20, "wednesday", "x,y")])
    assert_rows(
        files.read_landed_lines(spark, str(tmp_path)), MONDAY_ROWS + TUESDAY_ROWS
    )


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_land_lines_recovers_on_retry_after_any_rename_failure(
    spark, tmp_path, monkeypatch, renames
):
    df = create_small_df(spark, MONDAY_ROWS + TUESDAY_ROWS, LINE_SCHEMA).repartition(3)
    remaining_calls = [storage.publish] * renames

    def failing_publish(*args):
        if not remaining_calls:
            raise OSError("made-up failure")
        remaining_calls.pop()(*args)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(storage, "publish", failing_publish)
        files.land_lines(df, str(tmp_path))
    files.land_lines(df, str(tmp_path))
    assert_rows(
        files.read_landed_lines(spark, str(tmp_path)), MONDAY_ROWS + TUESDAY_ROWS
    )
