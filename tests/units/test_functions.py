"""Tests for column expressions against pure Python reference implementations."""

import math
import re
import unicodedata
from collections import Counter
from datetime import date
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyfit.functions import delimited, numeric, text, vectors
from tallyfit.functions.columns import week_start
from tallyfit.sources.tables import create_small_df

NAN, INF = math.nan, math.inf


def evaluate(spark, values, data_type, expression):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def reference_tokenize(value):
    valid_chars = (
        c for c in value.lower() if c in " \t\r\n" or unicodedata.category(c)[0] in "LN"
    )
    return re.findall(r"[^ \t\r\n]+", "".join(valid_chars))


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.text("abA É\u0301ßİ朝٣½\U0001d41a👍-,\t\r\n\x0c\x85\xa0", max_size=30),
        min_size=60,
        max_size=60,
    )
)
def test_tokens_bigrams_and_counts_match_reference(spark, texts):
    tokens_col = text.words("x")
    counts_col = F.transform(
        text.group_token_runs(tokens_col),
        lambda run: F.struct(*text.parse_token_run(run)),
    )
    df = create_small_df(spark, zip(texts), "x string")
    for value, tokens, bigrams, counts, has_words in df.select(
        "x", tokens_col, text.to_bigrams(tokens_col), counts_col, text.has_words("x")
    ).collect():
        assert tokens == reference_tokenize(value)
        assert bigrams == [" ".join(pair) for pair in pairwise(tokens)]
        assert counts == sorted(Counter(tokens).items())
        assert has_words == bool(tokens)


def test_strip_first_removes_uppercase_and_keeps_empty_tokens(spark):
    result = evaluate(
        spark, ["Good  bed ", "ÉÉ", None], "string", text.strip_first_words("x")
    )
    assert result == [["ood", "", "bed", ""], [""], None]


def test_parse_tags_trims_only_spaces(spark):
    fields = ["rock; pop;;Rock ;\tjazz", " ", None]
    assert evaluate(spark, fields, "string", text.parse_tags("x")) == [
        ["rock", "pop", "Rock", "\tjazz"],
        [],
        None,
    ]
    assert evaluate(spark, ["a|b.c"], "string", text.parse_tags("x", sep="|")) == [
        ["a", "b.c"]
    ]


def parse_csv_strict(line):
    """Parse one CSV line character by character, returning None if its quoting is malformed."""
    fields, state = [""], "start"
    for c in line:
        if c == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif c == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (c == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += c
            state = "quoted" if state in ("quoted", "closed") else "bare"
    return None if state == "quoted" else [field or None for field in fields]


def test_parse_csv_fields_matches_reference_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('a,"\\', repeat=length)
    ]
    assert evaluate(spark, lines, "string", delimited.parse_csv_fields("x")) == [
        parse_csv_strict(line) for line in lines
    ]


def test_parse_csv_fields_handles_very_long_quoted_field(spark):
    line = '"' + 'a,"" ' * 200_000 + '",1'
    assert evaluate(spark, [line], "string", delimited.parse_csv_fields("x")) == [
        ['a," ' * 200_000, "1"]
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_parsing_returns_null_for_invalid_input(spark, change_settings, ansi):
    change_settings({"spark.sql.ansi.enabled": ansi})
    integers = {
        "+66": 66,
        "48.9": 48,
        "-0.5": 0,
        "0" * 30 + "7": 7,
        **dict.fromkeys(["2147483648", "1e4", " 5", ""]),
    }
    assert evaluate(
        spark, integers, "string", delimited.parse_truncated_integer(F.col("x"))
    ) == list(integers.values())
    decimals = {
        " -1.5E2 ": -150.0,
        ".5": 0.5,
        "1e400": None,
        "NaN": None,
        "1d": None,
        "5\x85": None,
        ".": None,
    }
    assert evaluate(
        spark, decimals, "string", delimited.parse_finite_decimal(F.col("x"))
    ) == list(decimals.values())


def test_min_max_scaling_handles_non_finite_values_and_zero_range(spark):
    values = [15.0, 30.0, NAN, -INF, None]
    assert evaluate(spark, values, "double", numeric.is_finite("x")) == [
        True,
        True,
        False,
        False,
        False,
    ]
    for high, scaled in ((20, [0.5, 2]), (10, [0, 0])):
        assert (
            evaluate(
                spark,
                values,
                "double",
                numeric.min_max_scale_value("x", F.lit(10), F.lit(high)),
            )
            == scaled + [None] * 3
        )


@pytest.mark.parametrize("width", [2, vectors.MAX_UNROLLED_WIDTH + 1])
def test_predictions_and_gradients_for_narrow_and_wide_vectors(spark, width):
    ones = [1.0] * width
    weights = [0.0] + [2.0] * (width - 1)
    rows = [
        ones,
        None,
        [],
        [*ones, 1.0],
        *([invalid, *ones[1:]] for invalid in (None, NAN, INF, -INF)),
    ]
    expected_prediction = 2.0 * (width - 1) + 0.5
    predictions = evaluate(
        spark, rows, "array<double>", vectors.linear_predict("x", weights, 0.5)
    )
    assert predictions == [expected_prediction] + [None] * 7
    assert (
        evaluate(spark, rows, "array<double>", vectors.has_invalid_element("x"))
        == [False] * 4 + [True] * 4
    )
    gradient = vectors.row_gradient("x", F.lit(1.0), weights, 0.5)
    assert evaluate(spark, [ones], "array<double>", gradient) == [
        [2 * (expected_prediction - 1)] * (width + 1)
    ]


def test_weeks_start_on_monday_in_any_session_time_zone(spark, change_settings):
    change_settings({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    timestamps = ["2025-01-05 23:59:59.999999", "2025-01-06 00:00:00"]
    weeks = evaluate(
        spark, timestamps, "string", week_start(F.col("x").cast("timestamp_ntz"))
    )
    assert weeks == [date(2024, 12, 30), date(2025, 1, 6)]
