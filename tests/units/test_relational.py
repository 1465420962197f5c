"""Tests for projections, filters, aggregations and tag counts on a table small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from tallyfit.operators import relational, tags
from tests.support import assert_rows


@pytest.fixture(scope="module")
def artists(spark):
    rows = [
        ("A", "rock; pop;", 500),
        ("B", "pop; rock", 500),
        ("C", "jazz; rock", 20),
        ("D", "", None),
        ("E", None, 5),
    ]
    return spark.createDataFrame(
        [*rows, (None, None, None)], "name string, tags string, plays int"
    )


def names(df):
    return [row.name for row in df.collect()]


def test_filters(artists):
    assert names(relational.drop_empty_rows(artists)) == list("ABCDE")
    assert names(relational.drop_empty_rows(artists, ["plays"])) == list("ABCE")
    assert names(relational.filter_in(artists, "plays", {5, 20})) == list("CE")
    assert names(relational.filter_nonempty(artists, "tags")) == list("ABC")


def test_project_and_fill_nulls(artists):
    projected_df = relational.project(
        artists.filter("name > 'C'"), {"artist": "name", "twice": F.col("plays") * 2}
    )
    assert projected_df.columns == ["artist", "twice"]
    assert_rows(relational.fill_nulls(projected_df), [("D", 0), ("E", 10)])


def test_max_keeps_ties_and_ignores_nulls(artists):
    assert_rows(relational.global_max(artists, "plays"), [(500,)])
    assert names(relational.rows_with_max(artists, "plays")) == list("AB")
    assert (
        names(relational.rows_with_max(artists.filter("plays IS NULL"), "plays")) == []
    )


def test_head_and_tail(artists):
    assert relational.head_rows(artists, 4).count() == 4
    assert names(relational.head_rows(artists, 2, ["name"])) == [None, "A"]
    assert names(relational.tail_rows(artists, 2, ["name"])) == list("DE")


def test_tag_counts_with_and_without_trimming(artists):
    assert_rows(
        tags.tag_counts(artists, "tags"), [("rock", 3), ("pop", 2), ("jazz", 1)]
    )
    untrimmed_df = tags.tag_counts(artists, "tags", trim=False)
    assert_rows(
        untrimmed_df, [(" rock", 2), ("rock", 1), (" pop", 1), ("pop", 1), ("jazz", 1)]
    )
    assert_rows(tags.top_tags(untrimmed_df, 2), [(" rock", 2, 1), (" pop", 1, 2)])


def test_top_items_per_tag(artists):
    top_items_df = tags.top_items_per_tag(
        artists, "tags", [F.desc("plays"), "name"], n_tags=2, k=2
    )
    expected = [("rock", 1, "A"), ("rock", 2, "B"), ("pop", 1, "A"), ("pop", 2, "B")]
    assert_rows(top_items_df.select("tag", "place", "name"), expected)
