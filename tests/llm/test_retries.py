"""Tests that corpus operators return the same result when tasks reading their input fail and are retried."""

import pytest
from pyspark import TaskContext

from tallyfit.llm.boilerplate import remove_boilerplate
from tallyfit.llm.jobs import plan_default_mix
from tallyfit.llm.language import LanguageIdentifier
from tallyfit.llm.near_duplicates import near_duplicate_groups
from tallyfit.llm.repeats import deduplicate_substrings
from tallyfit.llm.scoring import LanguageModel
from tests.llm.corpora import documents, replace_words, generate_text
from tests.support import assert_rows

# Synthetic pages: three near-duplicates of each of ten texts, with a boilerplate line shared by all sites.
PAGES = [
    (
        i,
        f"{replace_words(generate_text(i % 10, 150, lang), i)}\nAll rights reserved",
        lang,
        f"site{i % 6}",
    )
    for i, lang in enumerate(["aa", "bb"] * 15)
]
OPERATORS = {
    "languages": lambda docs: LanguageIdentifier.fit(docs).predict(docs),
    "boilerplate": remove_boilerplate,
    "near duplicates": near_duplicate_groups,
    "repeats": lambda docs: deduplicate_substrings(docs, min_bytes=50).selectExpr(
        "doc_id", "hex(kept) AS kept"
    ),
    "scores": lambda docs: LanguageModel.fit(docs, table_bits=14).score(docs),
    "mix": lambda docs: plan_default_mix(docs).report(),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_and_partitioning_do_not_affect_results(spark, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up failure")

    baseline_df = documents(spark, PAGES)
    flaky_df = documents(spark, PAGES, partitions=2).mapInArrow(
        fail_first_attempt, baseline_df.schema
    )
    expected = OPERATORS[name](baseline_df).collect()
    assert len(expected) == len(PAGES)
    assert_rows(OPERATORS[name](flaky_df), expected)
