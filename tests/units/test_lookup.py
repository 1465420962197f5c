"""Tests that lookup joins return the same rows with full, partial or no broadcast."""

import pytest
from pyspark.sql import functions as F

from tallyfit.operators.lookup import (
    BROADCAST_LIMIT_KEY,
    LookupTable,
    with_group_aggregates,
    salted_join,
)
from tests.support import assert_rows, physical_plan

SKEWED_KEYS = ["hot"] * 60 + [None] * 40 + [f"rare {i}" for i in range(50)]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(list(enumerate(SKEWED_KEYS)), "id int, key string")


@pytest.mark.parametrize("limit", [0, 300, 10**6])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_attach_joins_each_row_once_at_any_broadcast_limit(
    rows, change_settings, limit, how
):
    change_settings({BROADCAST_LIMIT_KEY: str(limit)})
    lookup = LookupTable(
        rows.filter("id < 140").groupBy("key").count(), ["key"], "count"
    )
    joined_df = lookup.attach(
        rows.withColumnRenamed("key", "name"), "count", on=["name"], how=how
    )
    expected = [
        (i, key, SKEWED_KEYS[:140].count(key) or None)
        for i, key in enumerate(SKEWED_KEYS)
    ]
    assert_rows(joined_df, expected if how == "left" else expected[:140])
    assert ("SortMergeJoin" in physical_plan(joined_df)) == (limit < 10**6)


def test_attach_pruned_joins_rows_and_spreads_hot_keys_across_partitions(
    rows, as_if_large
):
    lookup = LookupTable(
        rows.filter("id < 140").groupBy("key").count(), ["key"], "count"
    )
    joined_df = lookup.attach_pruned(rows, "count", lambda df: df.filter("id > 0"))
    assert_rows(
        joined_df,
        [(i, SKEWED_KEYS[i], SKEWED_KEYS.count(SKEWED_KEYS[i])) for i in range(1, 140)],
    )
    rows_with_partition = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in rows_with_partition if row.key == "hot"}) > 4


def test_large_lookup_broadcasts_only_hot_keys(rows):
    lookup = LookupTable(rows.groupBy("key").count(), ["key"], "count")
    assert_rows(
        lookup.table.filter(lookup.is_hot(limit=300)), [("hot", 60), (None, 40)]
    )


def test_uniform_keys_are_joined_in_one_pass(spark, as_if_large):
    df = spark.range(2000)
    joined_df = LookupTable(df.groupBy("id").count(), ["id"], "count").attach(
        df, "count"
    )
    assert "Union" not in physical_plan(joined_df) and "Broadcast" not in physical_plan(
        joined_df
    )
    assert_rows(joined_df, [(i, 1) for i in range(2000)])


def test_group_aggregates_match_window_semantics(rows, as_if_large):
    expected = [(i, key, SKEWED_KEYS.index(key)) for i, key in enumerate(SKEWED_KEYS)]
    assert_rows(with_group_aggregates(rows, ["key"], first=F.min("id")), expected)


def test_salted_join_distributes_key_skewed_on_both_sides(spark, as_if_large):
    left_df = spark.range(600).selectExpr("if(id < 400, -1, id) AS key", "id")
    right_df = spark.range(370, 430).selectExpr(
        "if(id < 400, -1, id) AS key", "id AS partner"
    )
    joined_df = salted_join(left_df, right_df, "key")
    assert_rows(joined_df, left_df.join(right_df, "key").collect())
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count") / F.sum("count")).first()[0] < 0.5
