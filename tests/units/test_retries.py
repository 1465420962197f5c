"""Tests that counts, row numbers and sums are unchanged when tasks fail midway and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyfit.operators.moments import collect_moments
from tallyfit.operators.ranking import number_rows
from tallyfit.operators.splits import shuffled_split
from tallyfit.sources.storage import checkpoint_with_metrics
from tests.support import assert_rows

N = 100


@pytest.fixture
def flaky(spark, as_if_large):
    """Return a DataFrame of ids below ``N`` whose tasks fail on their first attempt, after emitting their rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up failure")

    return spark.range(N, numPartitions=2).mapInArrow(fail_once, "id bigint")


def test_checkpoint_metrics_count_each_row_once(flaky):
    checkpointed_df, metrics = checkpoint_with_metrics(flaky, rows=F.count("*"))
    assert metrics == {"rows": N}
    assert_rows(checkpointed_df, zip(range(N)))


def test_row_numbers_have_no_gaps(flaky):
    numbered_df, _ = number_rows(flaky, [F.desc("id")], "number")
    assert_rows(numbered_df, [(i, N - 1 - i) for i in range(N)])


def test_shuffled_split_is_deterministic(spark, flaky):
    assert_rows(
        shuffled_split(flaky, "id"), shuffled_split(spark.range(N), "id").collect()
    )


def test_moments_count_each_row_once(flaky):
    moments = collect_moments(flaky, F.array(F.col("id").cast("double")), 1)
    assert (moments.count, moments.mean[0]) == (N, pytest.approx((N - 1) / 2))
