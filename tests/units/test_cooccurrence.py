"""Tests for tag co-occurrence and connected components against brute-force references."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise, permutations

import pytest
from pyspark.sql import functions as F

from tallyfit.operators.components import connected_components
from tallyfit.operators.cooccurrence import Cooccurrence
from tallyfit.operators.lookup import BROADCAST_LIMIT_KEY
from tests.support import assert_rows, physical_plan


@pytest.mark.parametrize("min_items, block_tags", [(3, 100), (3, 4), (2, 4), (1, 4)])
def test_pair_counts_are_exact_for_any_block_size(spark, min_items, block_tags):
    rng = random.Random(3)
    tag_lists = [
        rng.sample([f"t{i}" for i in range(30)], size)
        for size in [30, 29, 20, 20, 12, 5] + [4, 3, 2, 1] * 8
    ]
    item_tags_df = spark.createDataFrame(
        [(i, tag) for i, tags in enumerate(tag_lists) for tag in tags],
        "item int, tag string",
    )
    pair_counts = Counter(
        pair for tags in tag_lists for pair in combinations(sorted(tags), 2)
    )
    pairs_df = (
        Cooccurrence(item_tags_df, "item", min_items, block_tags)
        .pairs()
        .select("tag_a", "tag_b", "together")
    )
    assert_rows(
        pairs_df, [(*pair, n) for pair, n in pair_counts.items() if n >= min_items]
    )


def test_counts_long_tag_lists_without_enumerating_all_pairs(spark):
    item_col = F.explode(F.array(F.lit(-1), F.lit(-2), F.floor(F.col("id") / 2)))
    item_tags_df = spark.range(100_000).select(
        item_col.alias("item"), F.col("id").cast("string").alias("tag")
    )
    assert_rows(
        Cooccurrence(item_tags_df, "item").pairs().groupBy("together").count(),
        [(3, 50_000)],
    )


@pytest.mark.parametrize(
    "limit, block_tags, shuffles", [(10**6, 100, 1), (1000, 100, 1), (10**6, 6, 3)]
)
def test_suggestions_are_exact_and_only_long_lists_need_extra_shuffles(
    spark, change_settings, limit, block_tags, shuffles
):
    change_settings({BROADCAST_LIMIT_KEY: str(limit)})
    rng = random.Random(5)
    tags_by_item = {
        item: rng.sample("abcdefghijkl", size)
        for item, size in enumerate([10, 8] + [5, 4, 2, 1] * 7)
    }
    tags_by_item |= {
        None: ["a", "x", "y"],
        -1: ["x", "y"],
        -2: ["x", "y"],
        -3: ["y"],
        -4: ["z"],
    }
    rows = [(item, tag) for item, tags in tags_by_item.items() for tag in tags]
    tag_counts = Counter(tag for _, tag in rows)
    pair_counts = Counter(
        pair for tags in tags_by_item.values() for pair in permutations(tags, 2)
    )
    rules = sorted(
        (-n / tag_counts[s], t, s)
        for (s, t), n in pair_counts.items()
        if n >= 3 and 4 * n >= tag_counts[s]
    )
    expected = []
    for item, tags in tags_by_item.items():
        best_confidence = {}
        for neg_confidence, consequent, antecedent in rules:
            if antecedent in tags and consequent not in tags:
                best_confidence.setdefault(consequent, -neg_confidence)
        expected += [
            (item, *suggestion, rank)
            for rank, suggestion in zip((1, 2, 3), best_confidence.items())
        ]

    item_tags_df = spark.createDataFrame(rows, "item int, tag string")
    suggestions_df = Cooccurrence(
        item_tags_df, "item", block_tags=block_tags
    ).suggestions()
    plan = physical_plan(suggestions_df)
    assert_rows(suggestions_df, expected)
    assert ("SortMergeJoin" in plan) == (limit == 1000)
    assert len(re.findall(r"Exchange hashpartitioning\(item#", plan)) == shuffles


@pytest.mark.parametrize("block_edges", [1, 40, 10_000])
def test_connected_components_of_chain_star_and_clique(spark, block_edges):
    chain = range(0, 400)
    star = range(1000, 1300)
    clique = range(2000, 2012)
    edges = [
        *pairwise(chain),
        *((leaf, star[-1]) for leaf in star),
        *combinations(clique, 2),
        (3000, 3000),
    ]
    labels_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), block_edges
    )
    members_df = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("component")
    )
    assert_rows(members_df, [(list(group),) for group in (chain, star, clique, [3000])])
