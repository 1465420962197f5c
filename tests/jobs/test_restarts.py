"""Test that stateful jobs give the same results after redeliveries, restarts and reruns."""

import os
import shutil
from dataclasses import replace

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tallyfit.functions.text import hash_bucket, words
from tallyfit.operators.features import column_ranges
from tallyfit.operators.tfidf import Dictionary
from tallyfit.plans import streams, streams_sql
from tallyfit.plans.inputs import CHARGES, DEPLOYED_MODEL, read_corpus
from tallyfit.sources.tables import SCHEMAS, read_table, table_path
from tallyfit.streaming import artists, models, reviews
from tallyfit.streaming.base import (
    ROCKSDB_PROVIDER,
    ROCKSDB_STATE_SETTINGS,
    read_stream,
)
from tests.support import assert_matches_sql, assert_rows, get_reference_sql


def deliver(data_dir, table, file_stem, rows):
    """Write a Parquet file into a table's directory."""
    os.makedirs(table_path(data_dir, table), exist_ok=True)
    pq.write_table(rows, f"{table_path(data_dir, table)}/{file_stem}.parquet")


def copy_without_table(tables, table, target_dir):
    """Copy a dataset without one table, and return the copy's path and the excluded table's rows."""
    shutil.copytree(
        tables.folder, target_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    return str(target_dir), pq.read_table(table_path(tables.folder, table))


def test_uses_rocksdb_state_store_without_changing_session_conf(spark, odd, tmp_path):
    streams.stream_score_applicants(spark, odd.folder, str(tmp_path))
    assert ROCKSDB_PROVIDER in (tmp_path / "progress" / "offsets" / "0").read_text()
    assert not any(spark.conf.get(name, None) for name in ROCKSDB_STATE_SETTINGS)


def test_stream_does_full_refresh_when_source_is_rewritten_or_moved(
    spark, odd, tmp_path
):
    job = streams.stream_artist_file_ingest
    output_dir = str(tmp_path / "output")
    data_dir, rows = copy_without_table(odd, "artist_lines", tmp_path / "data")
    deliver(data_dir, "artist_lines", "only", rows[: len(rows) // 2])
    job(spark, data_dir, output_dir)
    deliver(data_dir, "artist_lines", "only", rows)
    for source_dir in (data_dir, data_dir, odd.folder):
        assert_matches_sql(
            job(spark, source_dir, output_dir), odd, get_reference_sql(job)
        )
    assert sorted(name for name in os.listdir(output_dir) if "generation" in name) == [
        "generation-1",
        "generation-2",
    ]


def test_leaderboard_finds_new_leaders_when_candidates_drop_out(spark, tmp_path):
    def make_updates(start, end, update_id, scrobbles_expr):
        columns = (
            f"{update_id}L AS update_id",
            "timestamp_ntz'2025-01-01' AS fetched_at",
            "'' AS artist_mb",
        )
        ids_df = spark.range(start, end)
        return ids_df.selectExpr(
            "string(id) AS mbid", f"int({scrobbles_expr}) AS scrobbles_lastfm", *columns
        )

    leaderboard = artists.ScrobbleLeaderboard(spark, str(tmp_path), places=2)
    batches = [
        (make_updates(0, 100, 0, "id"), ["99", "98"]),
        (
            make_updates(99, 100, 1, "0")
            .union(make_updates(3, 4, 1, "500"))
            .union(make_updates(4, 5, -1, "900")),
            ["3", "98"],
        ),
        (make_updates(70, 100, 2, "NULL"), ["3", "69"]),
    ]
    for batch_id, (batch_df, expected_mbids) in enumerate(batches):
        leaderboard.merge(batch_df, batch_id)
        assert_rows(
            leaderboard.result().select("place", "mbid"), enumerate(expected_mbids, 1)
        )


@pytest.fixture
def rough_ride(spark, odd, tmp_path, monkeypatch):
    """Return a function that feeds a table to a streaming job in two overlapping batches.

    A job with a ``foreachBatch`` sink fails once, after the sink writes the first batch but before the
    checkpoint is committed, so Spark replays that batch.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, sink):
        def write_then_fail(batch_df, batch_id):
            sink(batch_df, batch_id)
            raise RuntimeError("made-up failure")

        return original_foreach_batch(writer, write_then_fail)

    def run(job_factory, table, key, redeliver=True, inject_failure=True):
        landing_dir = str(tmp_path / "inbox")
        job_dir = str(tmp_path / "job")
        source_df = read_table(spark, odd.folder, table)
        source_df.filter(hash_bucket(key, 3) > 0).write.parquet(f"{landing_dir}/first")
        if inject_failure:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up failure"
            ):
                patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
                job_factory(spark, job_dir).catch_up(
                    read_stream(spark, landing_dir, SCHEMAS[table])
                )
        job_factory(spark, job_dir).catch_up(
            read_stream(spark, landing_dir, SCHEMAS[table])
        )
        source_df.filter(hash_bucket(key, 3) <= int(redeliver)).write.parquet(
            f"{landing_dir}/second"
        )
        job = job_factory(spark, job_dir)
        job.catch_up(read_stream(spark, landing_dir, SCHEMAS[table]))
        return job.result()

    return run


@pytest.fixture
def model(spark, odd):
    return replace(
        DEPLOYED_MODEL,
        ranges=column_ranges(
            read_table(spark, odd.folder, "insurance"), CHARGES.scaled
        ),
    )


@pytest.mark.parametrize(
    "job, table, key, sql",
    [
        (
            artists.TagCounts,
            "artist_updates",
            "update_id",
            streams_sql.STREAM_TAG_COUNTS,
        ),
        (
            artists.ScrobbleLeaderboard,
            "artist_updates",
            "update_id",
            streams_sql.STREAM_TOP_SCROBBLED,
        ),
        (
            reviews.DocumentFrequencies,
            "review_feed",
            "delivery_id",
            streams_sql.STREAM_DOCUMENT_FREQUENCIES,
        ),
        (
            reviews.WeeklyTopWords,
            "review_feed",
            "delivery_id",
            streams_sql.STREAM_WEEKLY_TOP_WORDS,
        ),
    ],
    ids=["tag counts", "chart", "dictionary", "weekly words"],
)
def test_aggregation_streams(rough_ride, odd, job, table, key, sql):
    assert_matches_sql(rough_ride(job, table, key), odd, sql)


def test_keyword_stream(spark, rough_ride, odd):
    dictionary = Dictionary.fit(read_corpus(spark, odd.folder), words("review"))
    result_df = rough_ride(
        lambda *args: reviews.ReviewKeywords(*args, dictionary),
        "review_feed",
        "delivery_id",
    )
    assert_matches_sql(result_df, odd, streams_sql.STREAM_REVIEW_KEYWORDS)


def test_scoring_stream(rough_ride, odd, model):
    def make_scoring_job(*args):
        return models.ModelScoring(*args, model, "applicant_id")

    result_df = rough_ride(
        make_scoring_job, "applicants", "applicant_id", inject_failure=False
    )
    assert_matches_sql(result_df, odd, streams_sql.STREAM_SCORE_APPLICANTS)


def test_monitor_stream(rough_ride, odd, model):
    def make_monitor_job(*args):
        return models.ModelMonitor(
            *args, model, "applicant_id", "applied_at", "charges"
        )

    assert_matches_sql(
        rough_ride(make_monitor_job, "applicants", "applicant_id"),
        odd,
        streams_sql.STREAM_MODEL_MONITOR,
    )


def test_refit_stream(spark, rough_ride, odd):
    def make_refit_job(*args):
        return models.RegressionRefit(*args, "features", "targets", 48)

    result_df = rough_ride(make_refit_job, "wide_points", "point_id", redeliver=False)
    assert_rows(result_df, streams.stream_regression_refit(spark, odd.folder).collect())
