"""Tests that dataset splits have exact sizes and are determined by the key, regardless of key distribution."""

import pytest

from tallyfit.operators.splits import (
    assign_folds,
    holdout_split,
    shuffled_split,
    validation_rows,
)
from tests.support import assert_rows, physical_plan

KEY_SETS = {
    "one": ("bigint", [4]),
    "few": ("int", [-1, 0, 9]),
    "huddled": ("bigint", [-(2**63), *range(2**62, 2**62 + 97), 2**63 - 1]),
    "doubling": ("bigint", [2**i for i in range(63)]),
    "text": (
        "string",
        sorted(["", "Z", "a", "é", "～", "\U0001f3b8", *(f"id{i}" for i in range(20))]),
    ),
}


@pytest.mark.parametrize("name", KEY_SETS)
def test_holdout_and_folds_follow_key_order(spark, as_if_large, name):
    key_type, keys = KEY_SETS[name]
    df = spark.createDataFrame(list(zip(reversed(keys))), f"key {key_type}")
    n = len(keys)
    assert_rows(
        holdout_split(df, "key"), zip(keys, ["validation"] * (n // 5) + ["train"] * n)
    )
    assert_rows(
        assign_folds(df, "key", 5), [(key, 5 * i // n) for i, key in enumerate(keys)]
    )


def test_shuffled_split_plan_has_no_exchange(spark):
    assert "Exchange" not in physical_plan(shuffled_split(spark.range(1000), "id"))


def test_seeds_give_different_splits_of_the_same_size(spark):
    df = spark.range(50_003)
    first_ids, second_ids = (
        {
            row.id
            for row in shuffled_split(df, "id", 0.3, seed).collect()
            if row.split == "validation"
        }
        for seed in (1, 2)
    )
    assert len(first_ids) == len(second_ids) == 15_000
    assert len(first_ids & second_ids) == pytest.approx(0.3 * 15_000, rel=0.05)


def test_holdout_split_does_not_unpersist_input(spark):
    cached_df = spark.range(10).toDF("key").cache()
    holdout_split(cached_df, "key")
    assert cached_df.storageLevel.useMemory
    cached_df.unpersist()


def test_validation_size_has_no_rounding_error():
    assert [validation_rows(100, fraction) for fraction in (0, 0.29, 1)] == [0, 29, 100]
    with pytest.raises(ValueError, match="between 0 and 1"):
        validation_rows(100, 20)
