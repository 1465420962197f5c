"""Test the jobs' side output files against results computed in DuckDB."""

from tallyfit.plans import artist_loads, charges_data
from tallyfit.plans.artist_loads_sql import ARTISTS_CSV_LOAD
from tallyfit.plans.shared_sql import VALID_INSURANCE, csv_records
from tests.support import assert_rows


def test_artists_csv_load_quarantines_rejected_lines_with_reason(
    spark, tables, tmp_path
):
    artist_loads.artists_csv_load(spark, tables.folder, str(tmp_path))
    quarantine_sql = rf"""
        SELECT line_id, file_name, line,
               CASE WHEN fields IS NULL THEN 'malformed'
                    WHEN nullif(fields[1], '\N') IS NULL THEN 'missing_mbid'
                    WHEN NOT regexp_full_match(fields[8], '\\N|[+-]?[0-9]{{1,18}}') THEN 'bad_listeners_lastfm'
                    ELSE 'bad_scrobbles_lastfm' END
        FROM ({csv_records("artist_lines", 10)}) ANTI JOIN ({ARTISTS_CSV_LOAD}) USING (line_id)
    """
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), tables.rows(quarantine_sql)
    )


def test_scaled_feature_vectors_writes_ranges_and_rejected_rows(
    spark, tables, tmp_path
):
    charges_data.scaled_feature_vectors(spark, tables.folder, str(tmp_path))
    range_queries = [
        f"SELECT '{name}', min({name}), max({name}) FROM ({VALID_INSURANCE})"
        for name in ("age", "bmi")
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/ranges"),
        tables.rows(" UNION ALL ".join(range_queries)),
    )
    rejected = tables.rows(
        f"SELECT * FROM insurance ANTI JOIN ({VALID_INSURANCE}) USING (row_id)"
    )
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert sorted(repr(tuple(row)) for row in quarantined) == sorted(
        map(repr, rejected)
    )
