"""Approximate aggregations using mergeable sketches."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.columns import ColumnOrName
from tallyfit.operators.ranking import top_k_rows
from tallyfit.operators.tfidf import distinct_words_with_null
from tallyfit.sources.storage import checkpoint, checkpoint_with_metrics

# 2**14 HyperLogLog registers give a standard error of 0.8%. Low-cardinality sets use far less memory.
REGISTER_BITS = 14

# A frequent-items sketch with capacity m over w input items has a count error of at most about 3.5 * w / m.
MISCOUNT_FACTOR = 3.5

# Each shard's partial sketches are first merged in this many groups, so that no single task has to merge them all.
MERGE_PARALLELISM = 512


def build_hll_sketch(value: ColumnOrName) -> Column:
    """Aggregate values into a HyperLogLog sketch. Values are hashed first because the sketch skips empty strings."""
    return F.hll_sketch_agg(F.xxhash64(value), REGISTER_BITS)


def estimate_hll_union(sketch: ColumnOrName) -> Column:
    """Aggregate sketches into the estimated distinct count of their union."""
    union = F.hll_union_agg(sketch)
    # Merging the union with itself selects the estimator that is independent of the order and number of merges.
    return F.hll_sketch_estimate(F.hll_union(union, union))


def vocabulary_sizes(docs: DataFrame, group: str, tokens: Column) -> DataFrame:
    """Return ``occurrences`` and ``estimated_words`` for each group that has words, plus an ``is_total`` row."""
    sketches = checkpoint(
        docs.select(group, F.explode(tokens).alias("word"))
        .groupBy(group)
        .agg(
            F.count("*").alias("occurrences"), build_hll_sketch("word").alias("sketch")
        )
    )
    group_estimates = sketches.select(
        F.lit(False).alias("is_total"),
        group,
        "occurrences",
        F.hll_sketch_estimate("sketch").alias("estimated_words"),
    )
    total = sketches.agg(
        F.lit(True).alias("is_total"),
        F.coalesce(F.sum("occurrences"), F.lit(0)).alias("occurrences"),
        estimate_hll_union("sketch").alias("estimated_words"),
    )
    return group_estimates.unionByName(total, allowMissingColumns=True)


def frequent_words(
    docs: DataFrame,
    tokens: Column,
    k: int = 100,
    tolerance: float = 0.005,
    tracked: int = 8192,
    shards: int = 16,
) -> DataFrame:
    """Return the top ``k`` words by ``estimated_docs``, accurate to within ``tolerance`` times the document count.

    Words are hashed into ``shards`` sketches of capacity ``tracked``, so memory doesn't grow with the
    vocabulary. If long documents push the error bound above the tolerance, the pass is retried with more shards.
    """
    # Sharding cannot split a word that occurs in every document, so each sketch needs capacity for a few such words.
    tracked = max(tracked, k + 1, math.ceil(4 * MISCOUNT_FACTOR / tolerance))
    doc_words = docs.select(F.explode(distinct_words_with_null(tokens)).alias("word"))
    while True:
        sketches = _sketch_shards(doc_words, shards, tracked, k + 1)
        sketches, metrics = checkpoint_with_metrics(
            sketches, fullest=F.max("fed"), documents=F.sum("documents")
        )
        max_shard_size = metrics["fullest"] or 0
        allowed_error = tolerance * (metrics["documents"] or 0)
        error_bound = (
            MISCOUNT_FACTOR * max_shard_size / tracked
            if max_shard_size > tracked
            else 0
        )
        if error_bound <= allowed_error:
            break
        shards *= math.ceil(error_bound / allowed_error)
    candidates = (
        sketches.select(F.inline("leaders")).toDF("word", "estimated_docs").dropna()
    )
    return top_k_rows(candidates, [F.desc("estimated_docs"), "word"], k, "word_rank")


def _sketch_shards(
    doc_words: DataFrame, shards: int, tracked: int, k: int
) -> DataFrame:
    """Return each shard's top ``k`` words (``leaders``), input word count (``fed``) and null count (``documents``)."""
    sharded = doc_words.withColumns(
        {
            "shard": F.pmod(F.xxhash64("word"), F.lit(shards)),
            "lane": F.spark_partition_id() % MERGE_PARALLELISM,
        }
    )
    partial_sketches = sharded.groupBy("shard", "lane").agg(
        F.call_function("approx_top_k_accumulate", F.col("word"), F.lit(tracked)).alias(
            "sketch"
        ),
        F.count("word").alias("fed"),
        F.count_if(F.col("word").isNull()).alias("documents"),
    )
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), F.lit(tracked))
    return partial_sketches.groupBy("shard").agg(
        F.call_function("approx_top_k_estimate", merged, F.lit(k)).alias("leaders"),
        F.sum("fed").alias("fed"),
        F.sum("documents").alias("documents"),
    )


def group_quantiles(
    df: DataFrame,
    group: Sequence[str],
    measure: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute ``row_count`` and quantiles per group. Each is an observed value within ``rank_error`` of its rank."""
    estimates = F.percentile_approx(
        measure, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return df.groupBy(*group).agg(
        F.count(measure).alias("row_count"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles))
    )
