"""Tests for nearest-neighbour search against brute force, using tiles much smaller than the dataset."""

import random

import pytest

from tallyfit.operators.neighbours import find_similar_sets


def holdings(spark, sets):
    return spark.createDataFrame(
        [(i, str(tag)) for i, tags in enumerate(sets) for tag in tags],
        "item int, tag string",
    )


def jaccard_similarity(a, b):
    return len(a & b) / len(a | b)


def similarity_recall(result_df, sets, k, threshold):
    """Assert that all similarities are exact and return their sum as a fraction of the brute-force top-k sum."""
    rows = sorted(result_df.collect())
    assert [row.item for row in rows] == list(range(len(sets)))
    optimal_sum = 0
    for item, neighbours, similarities in rows:
        assert item not in neighbours and len(set(neighbours)) == len(neighbours) <= k
        assert similarities == [
            jaccard_similarity(sets[item], sets[other]) for other in neighbours
        ]
        all_similarities = [
            jaccard_similarity(sets[item], other)
            for i, other in enumerate(sets)
            if i != item
        ]
        optimal_sum += sum(sorted(s for s in all_similarities if s >= threshold)[-k:])
    return sum(sum(row.similarities) for row in rows) / optimal_sum


def random_sets(n):
    rng = random.Random(5)
    return [set(rng.sample(range(25), rng.randint(3, 6))) for _ in range(n)]


def test_search_expands_until_target_recall_is_reached(spark):
    sets = random_sets(400)
    search_options = {"tile_rows": 16, "first_sorts": 2}
    result_df = find_similar_sets(
        holdings(spark, sets),
        "item",
        k=3,
        min_similarity=0.4,
        recall=0.97,
        **search_options,
    )
    assert similarity_recall(result_df, sets, 3, 0.4) >= 0.95


def test_search_handles_duplicate_sets_spanning_many_tiles(spark):
    sets = [{"a", "b", "c"}] * 300 + [{"x", "y", "z"}, {"x", "y", "w"}, {"alone"}]
    result_df = find_similar_sets(
        holdings(spark, sets), "item", k=5, recall=1.0, tile_rows=16, probes=400
    )
    assert similarity_recall(result_df, sets, 5, 0.4) == pytest.approx(1)


def test_search_handles_very_large_sets(spark):
    sets = [
        set(range(size)) for size in (3, 5, 9, 10, 11, 24, 25, 60, 200, 21_000, 30_000)
    ]
    result_df = find_similar_sets(
        holdings(spark, sets), "item", k=5, min_similarity=0.4
    )
    assert similarity_recall(result_df, sets, 5, 0.4) == pytest.approx(1)
