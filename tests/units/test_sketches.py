"""Tests that sketches stay within their error bounds on inputs that exceed their capacity."""

import pytest
from pyspark.sql import functions as F

from tallyfit.functions.numeric import seeded_uniform
from tallyfit.operators import sketches, tfidf


def test_frequent_words_adds_shards_until_within_tolerance(spark):
    def random_word(i):
        return F.floor(F.pow(10.0**6, seeded_uniform(1, "id", i))).cast("string")

    docs_df = spark.range(1000).select(
        F.transform(F.sequence(F.lit(1), F.lit(400)), random_word).alias("tokens")
    )
    doc_freq = dict(
        tfidf.count_docs_per_word(docs_df, F.col("tokens"))
        .dropna()
        .filter("num_docs > 20")
        .collect()
    )
    result = sketches.frequent_words(
        docs_df, F.col("tokens"), k=50, tolerance=0.01, tracked=1, shards=1
    ).collect()
    cutoff = sorted(doc_freq.values())[-50]
    assert len(result) == 50
    assert all(
        abs(row.estimated_docs - doc_freq[row.word]) <= 10
        and doc_freq[row.word] >= cutoff - 10
        for row in result
    )


def test_hll_estimate_is_independent_of_duplicates_and_partitioning(spark):
    def estimate(input_df, num_batches):
        sketches_df = input_df.groupBy(F.col("id") % num_batches).agg(
            sketches.build_hll_sketch("id").alias("sketch")
        )
        return sketches_df.agg(sketches.estimate_hll_union("sketch")).first()[0]

    df = spark.range(200_000)
    baseline = estimate(df.coalesce(1), 1)
    assert baseline == estimate(df, 1) == estimate(df, 7) == estimate(df.union(df), 3)
    assert baseline == pytest.approx(200_000, rel=0.03)


def test_group_quantiles_are_within_tolerance_for_large_group(spark):
    df = spark.range(300_000).select(
        F.lit("all").alias("group"), (F.col("id") * 7919 % 300_000 + 1).alias("rank")
    )
    (row,) = sketches.group_quantiles(
        df, ["group"], "rank", {"median": 0.5, "high": 0.99}
    ).collect()
    assert row[1:] == pytest.approx((300_000, 150_000, 297_000), abs=300)
