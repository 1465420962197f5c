"""Tests for source mixing: token targets against a reference implementation, and proportions in every prefix."""

from collections import Counter

import pytest

from tallyfit.llm import jobs
from tallyfit.llm.mixing import plan_mix
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows


def standard_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2.0 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in newly_capped
        }


def create_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "name string, share int")


def test_each_source_is_within_one_document_of_target(docs, rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    targets = standard_targets(sizes)
    report = jobs.plan_default_mix(docs).report()
    expected = [
        (doc_id, len(split_words(text)), sizes[source], targets[source], source)
        for doc_id, text, _, source in rows
    ]
    assert_rows(report.drop("taken"), expected)

    report_rows = report.collect()
    assert sum(row.taken for row in report_rows) <= 1.5 * sizes.total()
    for source, target in targets.items():
        source_rows = [row for row in report_rows if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        epochs = {row.taken / row.size for row in source_rows if row.size}
        assert epochs <= {0, 1} or epochs <= {1, 2}


def test_mix_is_independent_of_partitioning(spark, sample, change_settings):
    expected = jobs.source_mix(spark, sample.folder).collect()
    change_settings(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_rows(
        jobs.plan_default_mix(
            jobs.read_corpus(spark, sample.folder).repartition(7)
        ).report(),
        expected,
    )


def test_every_prefix_matches_target_proportions(spark, as_if_large):
    sources = ("small", "hot", "unlisted", "hot", "muted", "hot")
    rows = [(i, generate_text(i, 5 + i % 6), "aa", sources[i % 6]) for i in range(600)]
    # The budget is small enough that no source is exhausted.
    mix = plan_mix(
        documents(spark, rows),
        create_weights_df(spark, hot=3, small=1, muted=0, absent=9),
        budget_share=0.4,
    )
    token_counts = Counter()
    mixed_rows = mix.documents().collect()
    for row in mixed_rows:
        token_counts[row.source] += len(split_words(row.text))
        assert abs(token_counts["hot"] / 3 - token_counts["small"]) <= 10
    assert set(token_counts) == {"hot", "small"}
    assert token_counts.total() == pytest.approx(
        0.4 * sum(len(split_words(row[1])) for row in rows), abs=10
    )
    hot_ids = [row.doc_id for row in mixed_rows if row.source == "hot"]
    assert hot_ids != sorted(hot_ids) and len(hot_ids) == len(set(hot_ids))


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs = documents(spark, [(1, "a b", "aa", "x"), (2, "c", "aa", "y")])
    report = plan_mix(
        docs, create_weights_df(spark, x=1, y=5), budget_share=9, max_epochs=3
    ).report()
    assert_rows(report, [(1, 2, 2, 6.0, 6, "x"), (2, 1, 1, 3.0, 3, "y")])


def test_mixed_documents_match_report(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    mix = jobs.plan_default_mix(docs)
    expected = Counter()
    for row in mix.report().filter("taken > 0").collect():
        expected[row.doc_id, row.source, row.size] += row.taken // row.size
    mixed_df = mix.documents()
    assert mixed_df.columns == docs.columns
    assert (
        Counter(
            (row.doc_id, row.source, len(split_words(row.text)))
            for row in mixed_df.collect()
        )
        == expected
    )
