"""Test the corpus jobs against their reference SQL and through the CLI."""

import duckdb
import pytest

from tallyfit.llm import jobs, jobs_sql
from tallyfit.llm.__main__ import main
from tests.support import assert_rows


@pytest.mark.parametrize("job", [jobs.boilerplate_lines, jobs.near_duplicates])
def test_job_matches_reference_sql(spark, larger_sample, job):
    connection = duckdb.connect()
    connection.read_parquet(f"{larger_sample}/documents.parquet").create_view(
        "documents"
    )
    result_df = job(spark, larger_sample)
    expected = connection.sql(getattr(jobs_sql, job.__name__.upper()))
    assert result_df.columns == expected.columns
    assert_rows(result_df, expected.fetchall())


@pytest.mark.parametrize(
    ("name", "table", "key"),
    [
        ("formatted_conversations", "conversations", "conv_id"),
        ("document_fingerprints", "documents", "doc_id"),
    ],
)
def test_cli_writes_job_result(spark, sample, tmp_path, name, table, key):
    main([name, sample.folder, f"{tmp_path}/result"])
    keys_df = jobs.read_corpus(spark, sample.folder, table).select(key).distinct()
    assert_rows(spark.read.parquet(f"{tmp_path}/result").select(key), keys_df.collect())


def test_cli_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicates" in capsys.readouterr().out
