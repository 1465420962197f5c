"""Stored tables reach the same state regardless of batch order, batch boundaries and replays."""

from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import functions as F

from tallyfit.operators.corpus_index import CorpusIndex
from tallyfit.operators.lookup import BROADCAST_LIMIT_KEY
from tallyfit.operators.tfidf import tfidf
from tallyfit.operators.versions import (
    ChangeLog,
    RunningTotals,
    VersionedTable,
    counter_growth,
)
from tallyfit.sources.batches import BUCKET_BYTES_SETTING
from tallyfit.sources.tables import create_small_df
from tests.support import assert_rows, physical_plan

RECORD_SCHEMA = "key string, version int, colour string"


def test_late_batch_is_applied_after_snapshot(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), RECORD_SCHEMA, "key", ["version"])
    table.compact_every = 2
    table.add(
        5,
        create_small_df(
            spark, [("a", 2, "red"), ("a", 1, "old"), ("b", 1, "old")], RECORD_SCHEMA
        ),
    )
    table.add(6, create_small_df(spark, [("c", 1, "blue")], RECORD_SCHEMA))
    assert table.snapshots.numbers() == [2]
    table.add(
        1, create_small_df(spark, [("a", 0, "late"), ("b", 3, None)], RECORD_SCHEMA)
    )
    table.add(6, create_small_df(spark, [("c", 9, "offered again")], RECORD_SCHEMA))
    assert_rows(table.read(), [("a", 2, "red"), ("b", 3, None), ("c", 1, "blue")])


def test_running_totals_catch_up_with_change_log_and_ignore_replays(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path / "log"), RECORD_SCHEMA, "key", ["version"])
    totals = RunningTotals(
        spark, str(tmp_path / "totals"), "colour string, n bigint", ["colour"]
    )
    first_batch = create_small_df(
        spark, [("a", 1, "red"), ("b", 5, "green"), ("b", 5, "green")], RECORD_SCHEMA
    )
    second_batch = create_small_df(
        spark, [("a", 2, "green"), ("b", 4, "late"), ("c", 1, "blue")], RECORD_SCHEMA
    )
    for batch in (first_batch, second_batch, second_batch, first_batch):
        log.record(batch)
    assert_rows(
        log.batches.read([1, 2, 3]),
        [("a", 1, "red", -1), ("a", 2, "green", 1), ("c", 1, "blue", 1)],
    )
    for _ in range(2):
        totals.follow(
            log, lambda changes: changes.select("colour", F.col("sign").alias("n"))
        )
        assert_rows(totals.read(), [("green", 2), ("blue", 1)])


def test_bytes_read_for_small_batch_do_not_scale_with_table_size(
    spark, change_settings, tmp_path
):
    change_settings({BUCKET_BYTES_SETTING: "200000"})

    def create_records(row_count, version):
        return spark.range(row_count).selectExpr(
            "string(id) AS key", f"{version} AS version", "sha1(string(id)) AS colour"
        )

    def get_total_bytes_read():
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    bytes_read = []
    for row_count in (20_000, 200_000):
        log = ChangeLog(
            spark, f"{tmp_path}/{row_count}", RECORD_SCHEMA, "key", ["version"]
        )
        log.record(create_records(row_count, 1))
        log.compact_every = 1
        bytes_before = get_total_bytes_read()
        log.record(create_records(3, 2))
        bytes_read.append(get_total_bytes_read() - bytes_before)
        assert_rows(
            log.batches.read([1]).groupBy("version", "sign").count(),
            [(1, -1, 3), (2, 1, 3)],
        )
        assert_rows(log.read().groupBy("version").count(), [(1, row_count - 3), (2, 3)])
    assert 0 < bytes_read[1] < 1.5 * bytes_read[0]


def create_versioned_df(spark, start, end, version):
    return spark.range(start, end).selectExpr(
        "string(id) AS key", f"{version} AS version", "'red' AS colour"
    )


def test_read_with_many_new_keys_does_not_shuffle_existing_rows(
    spark, change_settings, tmp_path
):
    change_settings(
        {BROADCAST_LIMIT_KEY: "400", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    log = ChangeLog(spark, str(tmp_path), RECORD_SCHEMA, "key", ["version"])
    log.start_with(create_versioned_df(spark, 0, 500, 1))
    log.record(create_versioned_df(spark, 497, 800, 2))
    assert "SortMergeJoin" not in physical_plan(log.read())
    assert_rows(log.read(), [(str(i), 1 + (i >= 497), "red") for i in range(800)])


def test_log_compaction_does_not_reaggregate_initial_rows(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), RECORD_SCHEMA, "key", ["version"])
    original_fold, fold_row_counts = log.fold, []

    def counting_fold(df):
        fold_row_counts.append(df.count())
        return original_fold(df)

    log.fold, log.compact_every = counting_fold, 1
    log.start_with(create_versioned_df(spark, 0, 500, 1))
    log.record(create_versioned_df(spark, 497, 800, 2))
    assert log.snapshots.numbers() == [1, 2]
    assert_rows(log.read(), [(str(i), 1 + (i >= 497), "red") for i in range(800)])
    assert fold_row_counts == [303 + 3]


def test_corpus_index_matches_full_recompute_after_updates_and_deletes(spark, tmp_path):
    def open_index():
        return CorpusIndex(
            spark, str(tmp_path), "id", "text", live=F.col("text").isNotNull()
        )

    schema = "id bigint, edit bigint, text string"
    open_index().start_with(
        create_small_df(
            spark,
            [(1, 0, "old words"), (2, 0, "gone soon"), (3, 0, "kept words")],
            schema,
        )
    )
    open_index().merge(
        create_small_df(
            spark, [(1, 7, "new words words"), (2, -1, None), (4, 1, "")], schema
        ),
        "edit",
    )
    open_index().start_with(
        create_small_df(spark, [(9, 0, "too late to start")], schema)
    )
    open_index().merge(create_small_df(spark, [(1, 6, "stale")], schema), "edit")
    current_df = create_small_df(
        spark, [(1, 0, "new words words"), (3, 0, "kept words"), (4, 0, "")], schema
    )
    assert_rows(open_index().weights(), tfidf(current_df, "id", "text").collect())


def test_counter_growth_for_key_spanning_all_time_buckets(spark, as_if_large):
    values = [i * 37 % 101 for i in range(200)]
    rows = [
        ("hot", datetime(2025, 1, 1) + timedelta(hours=12 * (i // 4)), i, value)
        for i, value in enumerate(values)
    ]
    readings_df = create_small_df(
        spark, rows[::-1] * 2, "key string, time timestamp_ntz, serial int, plays int"
    )
    net_change = values[-1] - values[0]
    decrease_count = sum(curr < prev for prev, curr in pairwise(values))
    growth_df = counter_growth(readings_df, "key", "time", "serial", "plays")
    assert_rows(
        growth_df, [("hot", 200, net_change, net_change / 24.5, decrease_count)]
    )
