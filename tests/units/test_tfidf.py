"""Tests for TF-IDF weights and matrices on a corpus small enough to verify by hand."""

import random
from math import log

import pytest
from pyspark.sql import functions as F

from tallyfit.functions.text import words
from tallyfit.operators import retrieval, sparse, tfidf
from tallyfit.operators.lookup import BROADCAST_LIMIT_KEY
from tests.support import assert_rows, physical_plan

LN2, LN4 = log(2), log(4)
EXPECTED_WEIGHTS = [
    (0, "good", LN2 / 2),
    (0, "room", LN2 / 4),
    (0, "view", LN4 / 4),
    (1, "good", LN2 / 2),
    (1, "bed", LN4 / 2),
    (2, "room", LN2 / 2),
    (2, "42", LN4 / 2),
]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ["good room, good view", "Good  bed", "room 42!", None]
    return spark.createDataFrame(list(enumerate(texts)), "id int, text string")


def test_standard_profile(docs):
    assert_rows(tfidf.tfidf(docs, "id", "text"), EXPECTED_WEIGHTS)


def test_strip_first_profile(docs):
    expected = [
        (0, "good", 2 / 3 * LN4),
        (0, "room", LN2 / 3),
        (0, "view", LN4 / 3),
        *EXPECTED_WEIGHTS[5:],
    ]
    expected += [(1, word, LN4 / 3) for word in ("ood", "", "bed")]
    assert_rows(tfidf.tfidf(docs, "id", "text", profile="strip_first"), expected)


def test_vocabulary_limit_does_not_change_weights(docs):
    assert_rows(
        tfidf.tfidf(docs, "id", "text", top_k=3),
        [row for row in EXPECTED_WEIGHTS if row[1] in ("good", "room", "42")],
    )


def test_corpus_size_can_be_overridden(docs):
    weights_df = tfidf.tfidf(docs, "id", "text", top_k=1, n_docs=20)
    assert_rows(weights_df, [(0, "good", log(10) / 2), (1, "good", log(10) / 2)])


def test_tfidf_tokenizes_once_without_shuffling_documents(docs):
    tfidf_plan = physical_plan(tfidf.tfidf(docs, "id", "text"))
    count_plan = physical_plan(tfidf.count_terms(docs, ["id"], words("text")))
    assert (count_plan.count("regexp_replace"), tfidf_plan.count("regexp_replace")) == (
        1,
        0,
    )
    assert "hashpartitioning" not in count_plan + tfidf_plan


def test_words_in_same_hash_bucket_share_one_weight(docs):
    hashed_df = sparse.build_hashed_tfidf_vectors(docs, "id", words("text"), buckets=1)
    assert_rows(
        hashed_df.select("id", F.inline("terms")),
        [(i, word, 0, log(4 / 3)) for i, word, _ in EXPECTED_WEIGHTS],
    )
    expected_vectors = [(i, 1, [0], [log(4 / 3)]) for i in range(3)]
    assert_rows(hashed_df.drop("terms"), [*expected_vectors, (3, 1, [], [])])
    assert "Exchange" not in physical_plan(hashed_df)


@pytest.mark.parametrize("limit", [0, 10**6], ids=["by join", "in place"])
def test_sparse_vectors_keep_documents_without_vocabulary_words(
    spark, docs, change_settings, limit
):
    change_settings({BROADCAST_LIMIT_KEY: str(limit)})
    dictionary = tfidf.Dictionary.fit(docs, words("text"), indexed=True)
    new_docs_df = spark.createDataFrame(
        list(enumerate(["view sauna good view", "sauna", "", None])), docs.schema
    )
    vectors_df = sparse.build_tfidf_vectors(
        new_docs_df, ["id"], words("text"), dictionary
    )
    assert ("Exchange" in physical_plan(vectors_df)) == (limit == 0)
    assert_rows(
        vectors_df,
        [(0, 5, [0, 4], [LN2 / 4, LN4 / 2]), *((i, 5, [], []) for i in (1, 2, 3))],
    )


def test_term_counts_handles_very_long_document(spark):
    text = F.expr(
        "array_join(transform(sequence(1, 300000), i -> string(least(i, 100000))), ' ')"
    )
    counts_df = tfidf.term_counts(spark.range(1), ["id"], words(text))
    assert_rows(
        counts_df.agg(F.count("*"), F.sum("occurrences"), F.max("occurrences")),
        [(100_000, 300_000, 200_001)],
    )


def test_keywords_prunes_candidates_before_sorting(spark, monkeypatch):
    original_top_per_group = tfidf.top_per_group
    input_row_counts = []

    def top_per_group_spy(df, *args):
        input_row_counts.append(df.count())
        return original_top_per_group(df, *args)

    monkeypatch.setattr(tfidf, "top_per_group", top_per_group_spy)
    ids_df = spark.range(500, numPartitions=1)
    weights_df = ids_df.selectExpr(
        "id div 100 AS doc",
        "string(id % 100) AS word",
        "double(id % 100 div 2) AS tf_idf",
    )
    expected_keywords = [("98", 49.0, 1), ("99", 49.0, 2), ("96", 48.0, 3)]
    assert_rows(
        tfidf.keywords(weights_df, "doc", 3),
        [(doc, *row) for doc in range(5) for row in expected_keywords],
    )
    assert input_row_counts == [5 * 4]


@pytest.mark.parametrize("key", ["doc", "string(doc)", "struct(doc)"])
def test_keywords_match_window_ranking_with_nulls_ties_and_split_documents(
    spark, as_if_large, key
):
    weight_sql = "CASE WHEN id % 11 = 0 THEN null WHEN id % 37 = 0 THEN double('nan') ELSE id % 4 + id * 1e-15 END"
    ids_df = spark.range(200, numPartitions=3)
    weights_df = ids_df.selectExpr(
        "nullif(id div 9 % 12, 5) AS doc",
        "string(id) AS word",
        f"{weight_sql} AS tf_idf",
    )
    weights_df = weights_df.withColumn("doc", F.expr(key))
    rank_col = F.expr(
        "row_number() OVER (PARTITION BY doc ORDER BY round(tf_idf, 12) DESC, word)"
    )
    expected_df = (
        weights_df.withColumn("place", rank_col).filter("place <= 3").drop("tf_idf")
    )
    assert_rows(
        tfidf.keywords(weights_df, "doc", 3).drop("tf_idf"), expected_df.collect()
    )


@pytest.mark.parametrize(
    "limit, scans",
    [(6000, 1), (0, 2)],
    ids=["hot words broadcast", "not even corpus sizes"],
)
def test_grouped_tfidf_pruning_halves_scans_and_preserves_top_keywords(
    spark, change_settings, limit, scans
):
    change_settings(
        {
            BROADCAST_LIMIT_KEY: str(limit),
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )
    # Synthetic texts of common and rare words, with duplicate and null ids, a null language and null/empty text.
    rng = random.Random(1)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(rng.randint(1, 60)))
        for _ in range(90)
    ]
    rows = [
        (i, ("en", "de", None)[i % 3], f"{text} " + f"own{i} " * (i % 5))
        for i, text in enumerate(texts)
    ]
    rows += [
        rows[-1],
        (None, "en", texts[0]),
        (90, "en", None),
        (91, "de", ""),
        (92, "fr", "a b c d e"),
    ]
    docs_df = spark.createDataFrame(rows, "id int, lang string, text string")

    full_df = tfidf.grouped_tfidf(docs_df, "id", "text", "lang")
    pruned_df = tfidf.grouped_tfidf(docs_df, "id", "text", "lang", heaviest=3)
    assert [
        physical_plan(df).count("FileScan parquet") for df in (pruned_df, full_df)
    ] == [scans, 2 * scans]
    assert_rows(
        tfidf.keywords(pruned_df, "id", 3),
        tfidf.keywords(full_df, "id", 3).collect(),
        tolerance=0,
    )
    if limit:
        assert pruned_df.count() < full_df.count()


def test_search_ignores_out_of_vocabulary_words(docs):
    result_df = retrieval.search(docs, "id", "text", ["GOOD bed sauna", "sauna", ""])
    assert_rows(
        result_df,
        [("GOOD bed sauna", 1, 1, 1.0), ("GOOD bed sauna", 0, 2, 2 / 3 / 5**0.5)],
    )
