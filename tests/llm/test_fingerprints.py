"""Test document fingerprints against exact generalised Jaccard similarity."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfit.llm.fingerprints import NUM_SAMPLES, fingerprints, fingerprint_similarity
from tests.llm.corpora import documents, generate_text, split_words
from tests.support import physical_plan


def bag_of_words(text):
    return Counter(split_words((text or "").lower()))


def test_each_row_is_fingerprinted_by_its_bag_of_words(docs, rows):
    fingerprints_df = fingerprints(
        docs, ["doc_id", "text", "a.b", "fingerprint"], samples=16
    )
    assert fingerprints_df.columns == ["doc_id", "text", "a.b", "fingerprint"]
    result_rows = fingerprints_df.collect()
    assert Counter(row[:2] for row in result_rows) == Counter(row[:2] for row in rows)
    assert all(len(row.fingerprint) == 64 for row in result_rows)
    bag_fingerprint_pairs = {
        (frozenset(bag_of_words(row.text).items()), row.fingerprint)
        for row in result_rows
    }
    assert len(bag_fingerprint_pairs) == len(dict(bag_fingerprint_pairs))


def test_similarity_is_unbiased_estimate_of_generalised_jaccard(spark):
    scenarios = {
        "reordered": lambda i: (
            generate_text(i),
            " ".join(reversed(generate_text(i).upper().split())),
        ),
        "tripled": lambda i: (generate_text(i), " ".join([generate_text(i)] * 3)),
        "reweighted": lambda i: (f"a{i} " * 9 + f"b{i}", f"a{i} " * 4 + f"b{i} " * 6),
        "overlapping": lambda i: (
            f"{generate_text(i, 600)} {generate_text(-i, 300)}",
            f"{generate_text(i, 600)} {generate_text(i, 300, 'bb')}",
        ),
        "disjoint": lambda i: (generate_text(i), None),
    }
    pairs = [
        (scenario, i, make_pair(i))
        for scenario, make_pair in scenarios.items()
        for i in range(1, 81)
    ]
    rows = [
        (i, text, scenario, str(side))
        for scenario, i, texts in pairs
        for side, text in enumerate(texts)
    ]
    fingerprints_df = fingerprints(documents(spark, rows), ["doc_id", "lang", "source"])
    pairs_df = fingerprints_df.groupBy("lang", "doc_id").agg(
        F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")
    )
    estimates = {
        (scenario, i): value
        for scenario, i, value in pairs_df.select(
            "lang", "doc_id", fingerprint_similarity("a", "b")
        ).collect()
    }

    for scenario in scenarios:
        bag_pairs = [
            (i, bag_of_words(a), bag_of_words(b))
            for pair_scenario, i, (a, b) in pairs
            if pair_scenario == scenario
        ]
        exact_jaccard = np.array(
            [(a & b).total() / (a | b).total() for _, a, b in bag_pairs]
        )
        errors = (
            np.array([estimates[scenario, i] for i, _, _ in bag_pairs]) - exact_jaccard
        )
        expected_std = np.sqrt(
            np.mean(exact_jaccard * (1 - exact_jaccard)) / NUM_SAMPLES
        )
        assert errors.mean() == pytest.approx(
            0, abs=3.5 * expected_std / np.sqrt(len(bag_pairs)) + 1e-3
        ), scenario
        assert errors.std() <= 1.3 * expected_std + 2e-3, scenario


def test_pruned_sampling_matches_minimum_rank_over_all_words(spark, monkeypatch):
    docs_df = documents(
        spark, [(0, None), *((i, generate_text(i, i)) for i in range(1, 300))]
    )
    baseline = sorted(fingerprints(docs_df).collect())
    # An infinite cutoff disables pruning, and a low cutoff defers most samples to the second pass.
    for cutoff in (np.inf, 0.1):
        monkeypatch.setattr("tallyfit.llm.fingerprints.REACH", cutoff)
        assert sorted(fingerprints(docs_df).collect()) == baseline


def test_sampling_uses_one_shuffle_and_no_python_udfs(spark, sample):
    plan = physical_plan(
        fingerprints(
            spark.read.parquet(f"{sample.folder}/documents.parquet"), samples=4
        )
    )
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan
