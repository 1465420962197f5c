"""Tests for suffix arrays and substring deduplication against brute-force references."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfit.llm import jobs
from tallyfit.llm.repeats import deduplicate_substrings
from tallyfit.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.corpora import documents, replace_words, generate_text
from tests.support import assert_rows, physical_plan


def brute_force(rows, window):
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    min_doc_ids = {}
    for doc_id, data in sorted(
        (text for text in texts if text[0] is not None), reverse=True
    ):
        min_doc_ids.update(
            (data[i : i + window], doc_id) for i in range(len(data) - window + 1)
        )
    for doc_id, data in texts:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window + 1 if doc_id is not None else 0):
            if min_doc_ids[data[i : i + window]] < doc_id:
                duplicate_mask[i : i + window] = b"\1" * window
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            run.span() for run in re.finditer(b"\1+", duplicate_mask)
        ], kept_bytes


def check_suffix_array(data):
    expected = sorted(range(len(data)), key=lambda i: data[i:])
    array = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(array)
    assert suffix_array.tolist() == expected
    permuted_lcp = compute_permuted_lcp(array, suffix_array)
    for prev_start, start in zip([len(data), *expected], expected):
        length = permuted_lcp[start]
        assert data[prev_start : prev_start + length] == data[start : start + length]
        assert (
            data[prev_start : prev_start + length + 1]
            != data[start : start + length + 1]
        )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"ab", b"abaab", b"\xff"]), max_size=60
    ).map(b"".join)
)
def test_suffix_array_and_lcp_on_short_strings(data):
    check_suffix_array(data)


def test_suffix_array_and_lcp_with_deep_recursion():
    previous, fibonacci = b"a", b"ab"
    while len(fibonacci) < 2000:
        previous, fibonacci = fibonacci, fibonacci + previous
    for data in (
        fibonacci,
        b"\0" * 500,
        bytes(range(256)) * 4,
        generate_text(0, 2000).encode() * 2,
    ):
        check_suffix_array(data)


def test_deduplication_matches_brute_force(docs, rows):
    assert_rows(deduplicate_substrings(docs), brute_force(rows, 50))


def test_job_reports_counts_and_digest(spark, data_dir, rows):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force(rows, 50)
    ]
    assert_rows(jobs.repeated_passages(spark, data_dir), expected)


def test_duplicate_requires_full_window_in_one_earlier_document(spark):
    text = generate_text("edge", 40)
    rows = [
        (1, text[:50]),
        (2, f"<{text[:49]}>"),
        (3, f"<{text[:50]}>"),
        (4, text[50:80]),
        (5, text[80:110]),
    ]
    rows += [(6, text[50:110]), (7, generate_text("own") * 2)]
    spans = {
        row.doc_id: row.spans
        for row in deduplicate_substrings(documents(spark, rows)).collect()
        if row.spans
    }
    assert spans == {3: [(0, 51)]}


@pytest.mark.parametrize(
    ("window", "shard_bytes", "hot_sampling"),
    [(50, 2000, 1), (17, 300, 10**9), (64, 2**20, 3)],
)
def test_skew_and_shard_size_do_not_affect_results(
    spark, as_if_large, window, shard_bytes, hot_sampling
):
    rng = random.Random(1)
    passage = generate_text("common", 60, "cc")
    excerpts = [passage[rng.randrange(40) : -rng.randrange(1, 40)] for _ in range(120)]
    rows = [
        (min(i, 60), f"{generate_text(i, 9)} {excerpt} {generate_text(-i, 9)}")
        for i, excerpt in enumerate(excerpts)
    ]
    rows += [(100 + i, replace_words(passage, i % 45)) for i in range(90)]
    rows += [(200 + i, "".join(rng.choices("ab", [12, 1], k=300))) for i in range(20)]
    actual = deduplicate_substrings(
        documents(spark, rows),
        window,
        shard_bytes=shard_bytes,
        hot_sampling=hot_sampling,
    )
    assert_rows(actual, brute_force(rows, window))


def test_texts_are_shuffled_once(spark, sample):
    result = jobs.repeated_passages(spark, sample.folder)
    result.collect()
    plan = physical_plan(result).split("== Initial Plan ==")[0]
    assert plan.count("ReusedExchange") == 2
    assert plan.count("- Exchange hashpartitioning(key") == 1
