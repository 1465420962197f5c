"""Test boilerplate removal against exact distinct site counts."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyfit.llm import jobs
from tallyfit.llm.boilerplate import (
    WHITESPACE_CHARS,
    remove_boilerplate,
    find_cross_site_lines,
)
from tests.llm.corpora import documents, read_documents
from tests.support import assert_rows


def brute_force(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, _, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(WHITESPACE_CHARS)].add(site)
    sites_by_line[""] = set()
    for doc_id, text, _, site in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(WHITESPACE_CHARS)]) < min_sites
        ]
        n_lines = sum(bool(line.strip(WHITESPACE_CHARS)) for line in lines)
        yield doc_id, site, text and "\n".join(retained_lines), n_lines, len(
            lines
        ) - len(retained_lines)


def test_remove_boilerplate_matches_brute_force(docs, rows):
    cleaned_df = remove_boilerplate(docs, min_sites=2, counts=True)
    assert cleaned_df.columns == [*docs.columns, "n_removed"]
    assert_rows(
        cleaned_df.select("doc_id", "source", "text", "n_lines", "n_removed"),
        brute_force(rows, 2),
    )


def test_job_removes_lines_shared_by_at_least_five_sources(spark, sample):
    expected = list(brute_force(read_documents(sample.folder), 5))
    assert any(row[-1] for row in expected)
    assert_rows(jobs.boilerplate_lines(spark, sample.folder), expected)


@pytest.mark.parametrize(("spare", "mirrored"), [(False, ""), (True, "Mirrored")])
def test_removes_only_lines_repeated_across_sites(spark, spare, mirrored):
    rows = [(i, f"Own footer\n\nBody {i}", "aa", "one") for i in range(10)]
    rows += [
        (
            10 + i,
            f"Body {10 + i}\n{' ' * i}Accept cookies\r\n\nEnd {i}",
            "aa",
            f"site{i}",
        )
        for i in range(3)
    ]
    rows += [(20 + i, "Mirrored", "aa", f"site{i}") for i in range(3)]
    expected = [row[:2] for row in rows[:10]] + [
        (10 + i, f"Body {10 + i}\n\nEnd {i}") for i in range(3)
    ]
    cleaned_df = remove_boilerplate(
        documents(spark, rows), min_sites=3, spare_whole_texts=spare
    )
    assert_rows(
        cleaned_df.select("doc_id", "text"),
        expected + [(20 + i, mirrored) for i in range(3)],
    )


def test_lines_misclassified_by_hll_estimate_are_counted_exactly(spark):
    site_counts_df = spark.range(300).select(
        F.col("id").alias("line"), F.expr("array(50, 999, 1000, 5000)[id % 4] AS sites")
    )
    lines_df = site_counts_df.select(
        "line", "sites", F.explode(F.sequence(F.lit(1), "sites")).alias("site")
    )
    lines_df = lines_df.withColumn("site", F.xxhash64("line", "site"))
    estimates_df = lines_df.groupBy("line", "sites").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", 8)).alias("estimate")
    )
    assert estimates_df.filter("(estimate >= 1000) != (sites >= 1000)").count() > 20
    assert_rows(
        find_cross_site_lines(lines_df, 1000, sketch_bits=8),
        site_counts_df.filter("sites >= 1000").collect(),
    )
