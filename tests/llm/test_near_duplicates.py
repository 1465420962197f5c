"""Tests for the statistical properties of sketches, and for near-duplicate groups against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tallyfit.llm import jobs
from tallyfit.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tallyfit.llm.sketching import EMPTY_BIN, fast_sketches
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_words,
    lower_ascii,
    generate_text,
    read_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows


def shingles(text):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force(rows, threshold_pct):
    sets, labels = [shingles(row[1]) for row in rows], list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= threshold_pct * (
            len(sets[i]) + len(sets[j] - sets[i])
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for row, row_shingles, row_label in zip(rows, sets, labels):
        member_ids = [
            other[0]
            for other, label in zip(rows, labels)
            if label == row_label and other[0] is not None
        ]
        yield row[0], len(row_shingles), min(member_ids, default=None), row[0] == min(
            member_ids, default=None
        )


def sketch(sets, num_bins):
    return fast_sketches(
        np.concatenate(sets), np.cumsum([0, *map(len, sets)]), num_bins
    )


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_jaccard_estimate_is_unbiased_and_within_minhash_variance(size):
    unions = np.random.default_rng(size).integers(
        0, 2**64, (200, size), dtype=np.uint64
    )
    left = sketch(list(unions[:, : 2 * size // 3]), 128)
    right = sketch(list(unions[:, size // 3 :]), 128)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert estimates.std() <= 1.15 * np.sqrt(2 / 9 / 128)


def test_nonempty_sets_fill_all_bins_regardless_of_batching():
    sets = [np.arange(size, dtype=np.uint64) for size in (1, 0, 2, 900)]
    batched = sketch(sets, 96)
    assert (batched == EMPTY_BIN).sum(axis=1).tolist() == [0, 96, 0, 0]
    assert (batched == np.vstack([sketch([hashes], 96) for hashes in sets])).all()


def test_groups_match_brute_force(docs, rows):
    assert_rows(near_duplicate_groups(docs), brute_force(rows, 80))


def test_job_uses_inclusive_85_percent_threshold(spark, sample, tmp_path):
    words = generate_text("threshold", 104).split()
    rows = read_documents(sample.folder) + [
        (1000 + n, " ".join(words[: n + 4])) for n in (100, 85, 72)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = list(brute_force(rows, 85))
    assert [row[2] for row in expected[-3:]] == [1085, 1085, 1072]
    assert_rows(jobs.near_duplicates(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(85), SimilarityConfig(85, bands=12, band_rows=1)]
)
def test_finds_non_pivot_pairs_in_large_buckets(spark, similarity):
    rng = random.Random(2)
    base = generate_text("base", 150)
    passage = generate_text("passage", 120)
    # Variants near the threshold, a chain of increasingly different texts, and documents that share only one passage.
    texts = [
        replace_words(base, *rng.sample(range(5, 150, 12), rng.randint(2, 4)))
        for _ in range(120)
    ]
    texts += [
        replace_words(base, *range(2, 6 * steps, 6), mark="chain")
        for steps in range(1, 20)
    ]
    texts += [f"{passage} {generate_text(i // 2, 25)} {i}" for i in range(60)] + [
        base
    ] * 30
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    assert_rows(
        near_duplicate_groups(documents(spark, rows), similarity, block_shingles=4000),
        brute_force(rows, 85),
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    deduplicated = drop_near_duplicates(docs).collect()
    assert set(deduplicated) <= set(docs.collect())
    expected = {
        (doc_id, size)
        for doc_id, size, _, is_kept in brute_force(EDGE_CASE_DOCUMENTS, 80)
        if is_kept
    }
    assert sorted(
        ((row.doc_id, len(shingles(row.text))) for row in deduplicated), key=str
    ) == sorted(expected, key=str)
