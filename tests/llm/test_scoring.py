"""Tests for the unigram baseline, and for the context-mixing model's probabilities and held-out scores."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyfit.llm import jobs, scoring
from tallyfit.llm.context_mixing import MAX_ORDER, Mixer
from tallyfit.llm.scoring import LanguageModel
from tests.llm.corpora import (
    documents,
    lower_ascii,
    generate_text,
    read_documents,
    split_words,
)
from tests.support import assert_rows

TRAINING_DOCUMENTS = [(i, generate_text(i, 300, "bb")) for i in range(60)]
BASELINE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def unigram_scores(training_rows, rows):
    def tokenize(text):
        return [*split_words(lower_ascii(text)), None]

    counts = Counter(token for row in training_rows for token in tokenize(row[1]))
    total = counts.total()
    for row in rows:
        token_counts = [counts[token] for token in tokenize(row[1])]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield row[0], len(token_counts), sum(
            count > 0 for count in token_counts
        ), total, score


def grams(text):
    data = text.encode()
    windows = (data[i : i + MAX_ORDER + 1] for i in range(len(data) - MAX_ORDER))
    return np.array([int.from_bytes(window, "little") for window in windows], np.uint64)


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(documents(spark, TRAINING_DOCUMENTS), table_bits=16)


def test_baseline_matches_python_reference_for_common_and_rare_words(spark, docs, rows):
    fitted = LanguageModel.fit(documents(spark, rows[::2]), table_bits=12)
    scored = fitted.score(docs, docs.columns, common_words=300)
    assert_rows(scored.select(*BASELINE_COLUMNS), unigram_scores(rows[::2], rows))
    assert all(
        -math.inf < row.score < 0 < row.bits_per_byte for row in scored.collect()
    )


@pytest.mark.parametrize("history", [b" lich", b"\xff" * 5, b"#####"])
def test_next_byte_probabilities_sum_to_one(model, history):
    candidates = int.from_bytes(history, "little") + (
        np.arange(256, dtype=np.uint64) << 8 * MAX_ORDER
    )
    assert np.exp2(
        -model.mixer.bits(candidates, model.table.value)
    ).sum() == pytest.approx(1)


def test_mixer_training_reduces_held_out_cross_entropy(model):
    held_out_ngrams = grams(generate_text("unseen", 3000, "bb"))
    trained_bits, untrained_bits = (
        mixer.bits(held_out_ngrams, model.table.value).sum()
        for mixer in (model.mixer, Mixer())
    )
    # Each word has 1-4 syllables from a set of 13; both the length and the syllables are drawn uniformly.
    entropy = 3000 * (2 + 2.5 * math.log2(13))
    assert 0.97 * entropy < trained_bits < min(untrained_bits, 1.1 * entropy)


def test_in_domain_text_has_lower_bits_per_byte_regardless_of_partitioning(
    spark, model
):
    in_domain = generate_text("unseen", 200, "bb")
    docs = documents(
        spark,
        [
            (1, in_domain),
            (2, in_domain[::-1]),
            (3, generate_text("other", 200, "cc")),
            (4, None),
        ],
    )
    scores = {row.doc_id: row for row in model.score(docs).collect()}
    assert 2 * scores[1].bits_per_byte < min(
        scores[2].bits_per_byte, scores[3].bits_per_byte
    )
    assert scores[1].score == pytest.approx(
        -scores[1].bits_per_byte * (len(in_domain.encode()) + 1) * math.log10(2)
    )
    refitted = LanguageModel.fit(
        documents(spark, TRAINING_DOCUMENTS[::-1], partitions=7), table_bits=16
    )
    assert_rows(refitted.score(docs), scores.values())


def test_scores_are_independent_of_broadcast_size(spark, model):
    docs = documents(
        spark,
        [
            *TRAINING_DOCUMENTS[:3],
            (100, generate_text("unseen", 200, "bb")),
            (101, generate_text("other", 200, "cc")),
        ],
    )
    expected = model.score(docs).collect()
    small_table_model = LanguageModel.fit(
        documents(spark, TRAINING_DOCUMENTS), table_bits=4
    )
    assert_rows(small_table_model.score(docs), expected)
    assert_rows(small_table_model.score(docs, common_grams=0), expected)


def test_each_ngram_and_rare_context_is_assigned_to_one_shard(
    spark, model, monkeypatch
):
    docs = documents(
        spark,
        [
            *TRAINING_DOCUMENTS[:3],
            (100, generate_text("unseen", 200, "bb")),
            (101, generate_text("other", 200, "cc")),
        ],
    )
    expected = model.score(docs).collect()
    monkeypatch.setattr(scoring, "ROWS_PER_SHARE", 500)
    small_table_model = LanguageModel.fit(
        documents(spark, TRAINING_DOCUMENTS), table_bits=4
    )
    assert_rows(small_table_model.score(docs, common_grams=100), expected)

    def count_shard_rows(shard, rare_contexts):
        return pa.table(
            {"grams": [len(shard)], "contexts": [len(rare_contexts.keys) - 1]}
        )

    shard_sizes = scoring._map_ngrams(
        small_table_model.gram_counts,
        small_table_model.rare_contexts,
        count_shard_rows,
        "grams long, contexts long",
    ).collect()
    assert len(shard_sizes) > 5
    assert np.sum(shard_sizes, axis=0).tolist() == [
        small_table_model.gram_counts.count(),
        small_table_model.rare_contexts.count(),
    ]


def test_context_counts_match_python_reference(model):
    counts = Counter()
    for _, text in TRAINING_DOCUMENTS:
        data = b"\xff" * MAX_ORDER + text.encode() + b"\xff"
        for pos in range(MAX_ORDER, len(data)):
            for order in range(1, MAX_ORDER + 1):
                counts.update(
                    [
                        (data[pos - order : pos], None),
                        (data[pos - order : pos], data[pos] >> 4),
                    ]
                )
    assert sorted(row["count"] for row in model.contexts.collect()) == sorted(
        counts.values()
    )


def test_job_fits_only_on_training_folds(spark, sample):
    rows = read_documents(sample.folder)
    training_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scored = jobs.language_model_scores(spark, sample.folder)
    assert_rows(scored.select(*BASELINE_COLUMNS), unigram_scores(training_rows, rows))
    assert {row.doc_id for row in scored.collect() if not row.held_out} == {
        row[0] for row in training_rows
    }
