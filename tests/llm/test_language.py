"""Test cross-parsing language identification against naive substring search, and check its held-out accuracy."""

import math
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyfit.llm import jobs
from tallyfit.llm.language import (
    PASSAGE_BYTES,
    LanguageIdentifier,
    build_suffix_automaton,
)
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    generate_text,
    read_documents,
    with_conflicting_columns,
    write_documents,
)
from tests.support import assert_rows

LABELLED_DOCUMENTS = [
    (i, generate_text(i, 200, lang), lang)
    for i, lang in enumerate(["aa"] * 30 + ["bb"] * 6 + ["cc"] * 2)
]


def normalize_text(text):
    return re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())


def count_phrases(data, sample):
    n_phrases = start = 0
    while start < len(data):
        end = start + 1
        while (
            end < len(data) and end % PASSAGE_BYTES and data[start : end + 1] in sample
        ):
            end += 1
        n_phrases, start = n_phrases + 1, end
    return n_phrases


@given(st.text("abc", max_size=25).map(str.encode))
def test_suffix_automaton_recognises_all_and_only_substrings(sample):
    states = build_suffix_automaton(sample)
    paths = [(b"", 0)]
    for substring, state in paths:
        paths += [
            (substring + bytes([symbol]), next_state)
            for symbol, next_state in states[state].items()
        ]
    assert set(dict(paths)) == {
        sample[i:j] for j in range(len(sample) + 1) for i in range(j + 1)
    }
    assert len(states) <= 2 * len(sample) + 1


def test_predictions_match_greedy_substring_search(spark):
    samples = {
        lang: generate_text("sample", n_words, lang)
        for lang, n_words in zip(SYLLABLES, (40, 22, 12))
    }
    assert all(len(normalize_text(text)) <= PASSAGE_BYTES for text in samples.values())
    model = LanguageIdentifier.fit(
        documents(spark, [(0, text, lang) for lang, text in samples.items()])
    )
    texts = [generate_text(n, n, lang) for lang in SYLLABLES for n in (1, 5, 300)] + [
        "Qxw, 日本 KAKI!"
    ]

    def predict(text):
        data = normalize_text(text)
        candidates = [
            (
                count_phrases(data, normalize_text(sample)),
                math.log2(len(normalize_text(sample))),
                label,
            )
            for label, sample in samples.items()
        ]
        (n_phrases, phrase_cost, lang), second_best, _ = sorted(
            candidates, key=lambda candidate: candidate[0] * candidate[1]
        )
        return (
            lang,
            1
            - n_phrases
            * phrase_cost
            / min(second_best[0] * second_best[1], len(data) * phrase_cost),
            len(data) / n_phrases,
        )

    expected = [(i, *predict(text)) for i, text in enumerate(texts)]
    assert_rows(model.predict(documents(spark, list(enumerate(texts)))), expected)


def test_predicts_known_language_unless_text_has_no_letters(docs, rows):
    model = LanguageIdentifier.fit(docs)
    predictions = model.predict(docs, docs.columns).collect()
    assert Counter(row[:2] for row in predictions) == Counter(row[:2] for row in rows)
    for row in predictions:
        assert row.lang_pred in (
            model.languages if any(map(str.isalpha, row.text or "")) else ["und"]
        )
        assert 0 <= row.score <= 1


def test_classifies_held_out_documents_without_label_leakage(
    spark, larger_sample, tmp_path
):
    rows = read_documents(larger_sample)
    predictions = {
        row.doc_id: row
        for row in jobs.document_languages(spark, larger_sample).collect()
    }
    is_correct = [
        predictions[doc_id].lang_pred == lang
        for doc_id, _, lang, _ in rows
        if predictions[doc_id].held_out
    ]
    assert len(is_correct) > 300 and sum(is_correct) / len(is_correct) >= 0.97

    relabelled = [
        (doc_id, text, "xx" if predictions[doc_id].held_out else lang, None)
        for doc_id, text, lang, _ in reversed(rows)
    ]
    assert_rows(
        jobs.document_languages(spark, write_documents(tmp_path, relabelled)),
        predictions.values(),
    )


def test_prediction_uses_full_text(spark):
    text = f"{generate_text('start', 2000, 'aa')} {generate_text('rest', 9000, 'bb')}"
    assert (
        LanguageIdentifier.fit(documents(spark, LABELLED_DOCUMENTS))
        .predict(documents(spark, [(1, text)]))
        .first()[1]
        == "bb"
    )


def test_keep_recognised_drops_only_unrecognised_texts(spark):
    texts = [generate_text("new", 40, "cc"), "Привет, как дела сегодня", "1 2 3", None]
    docs_df = with_conflicting_columns(
        documents(spark, [(i, text, None) for i, text in enumerate(texts, 1)])
    )
    recognised_df = LanguageIdentifier.fit(
        documents(spark, LABELLED_DOCUMENTS)
    ).keep_recognised(docs_df)
    assert recognised_df.collect() == docs_df.filter("doc_id = 1").collect()

    empty_model = LanguageIdentifier.fit(docs_df)
    assert {row.lang_pred for row in empty_model.predict(docs_df).collect()} == {"und"}
    assert {row.doc_id for row in empty_model.keep_recognised(docs_df).collect()} == {
        1,
        2,
    }


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageIdentifier.fit(documents(spark, LABELLED_DOCUMENTS), max_languages=2)
