"""Tests that clustering limits the number of vectors per task, regardless of input partitioning."""

from pyspark.sql import functions as F

from tallyfit.operators import themes
from tests.support import assert_rows


def test_clustering_splits_large_partition_into_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(themes, "TASK_CELLS", 1000, raising=False)
    df = spark.range(2400, numPartitions=1).selectExpr(
        "id", "array(double(id % 2), double(1 - id % 2)) AS vector"
    )
    assignments_df, centroids_df = themes.cluster(
        df, "id", "vector", width=2, k=2, starts=1
    )
    assert (
        assignments_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 550
    )
    assert_rows(
        assignments_df.select("id", "distance"), [(i, 0.0) for i in range(2400)]
    )
    assert_rows(
        centroids_df.select("members", "centre"),
        [(1200, [0.0, 1.0]), (1200, [1.0, 0.0])],
    )
