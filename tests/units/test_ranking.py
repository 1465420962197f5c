"""Tests for distributed row numbering and ranking against sorted lists, with a skewed group spanning many slices."""

import random

import pytest
from pyspark.sql import functions as F

from tallyfit.operators import ranking
from tests.support import assert_rows, physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")

pick = random.Random(1).choice
ROWS = [
    (
        i * 37 % 301,
        pick(["hot"] * 6 + [None] * 3 + ["a", f"g{i}"]),
        pick([0, 0, 0, -5, 7, i]),
    )
    for i in range(300)
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, "key int, team string, score int")


def test_number_rows(rows):
    numbered_df, row_count = ranking.number_rows(
        rows, [F.desc("score"), "key"], "number", start=5
    )
    assert row_count == len(ROWS)
    assert_rows(
        numbered_df,
        [
            (*row, i)
            for i, row in enumerate(sorted(ROWS, key=lambda r: (-r[2], r[0])), 5)
        ],
    )


def test_range_partition_splits_skewed_group(rows):
    sizes = (
        ranking.range_partition(rows, ["team", "key"])
        .groupBy(ranking.SLICE_COLUMN)
        .count()
        .collect()
    )
    assert max(size for _, size in sizes) < len(ROWS) / 5


def test_row_numbers_and_running_totals_continue_across_slices(rows):
    def scores_up_to(row):
        return [score for key, team, score in ROWS if team == row[1] and key <= row[0]]

    assert_rows(
        ranking.number_rows_per_group(rows, ["team"], ["key"], "n"),
        [(*r, len(scores_up_to(r))) for r in ROWS],
    )
    assert_rows(
        ranking.running_totals(rows, ["team"], ["key"], total="score"),
        [(*r, sum(scores_up_to(r))) for r in ROWS],
    )


def test_ties_share_a_rank(rows):
    def rank_and_total(row, group_rows):
        return 1 + sum(r[2] > row[2] for r in group_rows), sum(
            r[2] for r in group_rows if r[2] >= row[2]
        )

    expected = [
        (
            *row,
            *rank_and_total(row, ROWS),
            *rank_and_total(row, [r for r in ROWS if r[1] == row[1]]),
        )
        for row in ROWS
    ]
    assert_rows(
        ranking.with_ranks(rows, "score", {"overall": [], "in_team": ["team"]}),
        expected,
    )


@pytest.mark.parametrize("k", [1, 60, 1000])
def test_top_with_ties(rows, k):
    ranked_rows = [(*row, 1 + sum(other[2] > row[2] for other in ROWS)) for row in ROWS]
    assert_rows(
        ranking.top_with_ties(rows, "score", k),
        [row for row in ranked_rows if row[3] <= k],
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_per_group_prunes_before_shuffling_by_group(spark, k):
    df = spark.range(4000).withColumn("team", F.col("id") % 2)
    top_df = ranking.top_per_group(df, ["team"], ["id"], k)
    assert "Partial" in physical_plan(top_df) or "xxhash64" in physical_plan(top_df)
    assert_rows(top_df, [(i, i % 2, i // 2 + 1) for i in range(2 * k)])


def test_generated_ids_are_unique_and_stable(rows):
    with_ids_df = ranking.assign_row_id(rows.repartition(5))
    joined_df = with_ids_df.join(
        with_ids_df.select("id", F.col("key").alias("again")), "id"
    )
    assert_rows(joined_df.select("key", "again"), [(key, key) for key, _, _ in ROWS])
