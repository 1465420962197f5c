"""Tests for quality heuristics against a Python reference, and for the classifier on held-out labels."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfit.llm import jobs
from tallyfit.llm.quality import QUALITY_METRICS, QualityModel, calibrate
from tests.llm.corpora import documents, read_documents, split_words
from tests.support import assert_rows


def measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for j in range(3)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    fails_rules = len(words) < 50 or 100 * repeated_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_words,
        fails_rules,
    )


def create_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id bigint, quality int")


def test_metrics_match_python_reference(spark, docs, rows):
    labels = create_labels_df(
        spark,
        [
            (1, 0),
            (2, None),
            (None, 1),
            (8, 1),
            (8, 1),
            (9, 1),
            (9, 0),
            (10, 1),
            (12, 7),
        ],
    )
    assessed = QualityModel.fit(docs, labels).assess(docs, docs.columns)
    assert_rows(
        assessed.select("doc_id", *QUALITY_METRICS, "base_failed"),
        [(row[0], *measures(row[1])) for row in rows],
    )


def test_falls_back_to_rules_without_labels(spark):
    def make_distinct_words(n):
        return " ".join(f"w{i}" for i in range(n))

    texts = [
        make_distinct_words(49),
        make_distinct_words(50),
        f"{make_distinct_words(30)} {'x ' * 30}",
        f"{make_distinct_words(30)} {'x ' * 31}",
    ]
    texts += [f"a b\n \n \na b\na b \n\na b\r\n{make_distinct_words(60)} #*$%&|<>!"]
    docs = documents(spark, list(enumerate(texts)))
    is_kept = [False, True, True, False, True]
    expected = [
        (i, *measures(text)[:-1], 0.5, not is_kept[i], is_kept[i])
        for i, text in enumerate(texts)
    ]
    assert_rows(
        QualityModel.fit(docs, create_labels_df(spark, [])).assess(docs), expected
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, larger_sample):
    docs = jobs.read_corpus(spark, larger_sample)
    labels = jobs.read_corpus(spark, larger_sample, "labels")
    is_held_out = F.col("doc_id") % 3 == 0
    model = QualityModel.fit(docs, labels.where(~is_held_out))
    assessed = model.assess(docs).join(labels.where(is_held_out), "doc_id").toPandas()
    passed = assessed[~assessed.base_failed]
    assert (passed.quality == 0).sum() >= 5
    assert (passed.kept == passed.quality).mean() >= 0.98
    assert ((passed.probability - passed.quality) ** 2).mean() < 0.02
    assert (
        QualityModel.fit(docs.repartition(5), labels.where(~is_held_out)).weights
        == model.weights
    ).all()


def test_calibration_recovers_slope_and_bias():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(1 - 3 * margins))
    assert calibrate(margins, labels.astype(float)) == pytest.approx((3, -1), abs=0.12)


def test_job_rejects_documents_that_fail_rules(spark, sample):
    actual = jobs.quality_verdicts(spark, sample.folder).collect()
    expected = [(row[0], *measures(row[1])) for row in read_documents(sample.folder)]
    assert sorted(row[:7] for row in actual) == sorted(expected)
    assert {(row.base_failed, row.kept) for row in actual} == {
        (True, False),
        (False, False),
        (False, True),
    }
