"""Test the matrix, topic, similarity and rating model jobs against dense NumPy references on DuckDB TF-IDF weights."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tallyfit.plans import review_insights, review_models, review_terms
from tallyfit.plans.shared_sql import tfidf_ctes, words
from tests.brute_force import (
    descend,
    inputs,
    kmeans_cost,
    least_squares,
    mse,
    normalize_rows,
)
from tests.support import assert_rows, assert_saved_model_fits


def query_tfidf(tables, select_sql):
    return tables.rows(f"WITH {tfidf_ctes()} {select_sql}")


def dense_tfidf_matrix(tables, vocab_size=10**9):
    """Return the sorted document IDs, the top words by document frequency and their dense TF-IDF matrix."""
    ids = [
        review_id
        for (review_id,) in query_tfidf(tables, "SELECT review_id FROM docs ORDER BY 1")
    ]
    ranked_words = query_tfidf(
        tables,
        f"SELECT word FROM dictionary WHERE word_rank <= {vocab_size} ORDER BY word_rank",
    )
    index_by_id = {review_id: i for i, review_id in enumerate(ids)}
    matrix = np.zeros((len(ids), len(ranked_words)))
    entries = query_tfidf(
        tables,
        f"SELECT review_id, word_rank, tf_idf FROM weights WHERE word_rank <= {vocab_size}",
    )
    for review_id, rank, weight in entries:
        matrix[index_by_id[review_id], rank - 1] = weight
    return ids, [word for (word,) in ranked_words], matrix


def build_rating_dataset(tables, ids, matrix):
    """Return the IDs of documents rated 1 to 5, their feature rows with the rating appended and the training mask."""
    ratings = dict(
        tables.rows(
            "SELECT review_id, rating FROM reviews WHERE rating BETWEEN 1 AND 5 ORDER BY 1"
        )
    )
    data = np.column_stack(
        [matrix[[review_id in ratings for review_id in ids]], list(ratings.values())]
    )
    return list(ratings), data, np.arange(len(data)) >= len(data) // 5


def collect_predictions(result_df, ids, data, train_mask):
    splits = np.where(train_mask, "train", "validation").tolist()
    assert_rows(
        result_df.drop("prediction"), zip(ids, splits, data[:, -1].astype(int).tolist())
    )
    return np.array(
        [row.prediction for row in sorted(result_df.collect())], dtype=float
    )


def test_approx_top_vocabulary(spark, tables):
    doc_freqs = dict(query_tfidf(tables, "SELECT word, num_docs FROM dictionary"))
    tolerance = 0.005 * query_tfidf(tables, "SELECT count(*) FROM docs")[0][0]
    cutoff = sorted(doc_freqs.values())[-100] if len(doc_freqs) >= 100 else 0
    rows = sorted(review_terms.approx_top_vocabulary(spark, tables.folder).collect())
    assert [row.word_rank for row in rows] == list(
        range(1, min(100, len(doc_freqs)) + 1)
    )
    assert rows == sorted(rows, key=lambda row: (-row.estimated_docs, row.word))
    assert all(
        abs(row.estimated_docs - doc_freqs[row.word]) <= tolerance
        and doc_freqs[row.word] >= cutoff - tolerance
        for row in rows
    )
    assert {word for word, n in doc_freqs.items() if n > cutoff + tolerance} <= {
        row.word for row in rows
    }


def test_approx_vocabulary_per_hotel(spark, tables):
    exact_counts = tables.rows(f"""
        SELECT CASE WHEN grouping(hotel_id) = 1 THEN 'all' ELSE 'hotel' END, hotel_id, count(*), count(DISTINCT word)
        FROM (SELECT hotel_id, unnest({words("review")}) AS word FROM reviews) GROUP BY ROLLUP (hotel_id)
        """)
    result_df = review_terms.approx_vocabulary_per_hotel(spark, tables.folder)
    assert_rows(result_df.drop("estimated_words"), [row[:3] for row in exact_counts])
    estimates = {row[:2]: row.estimated_words for row in result_df.collect()}
    for scope, hotel_id, _, distinct_count in exact_counts:
        assert estimates[scope, hotel_id] == pytest.approx(
            distinct_count, rel=0.05, abs=2
        )


def test_similar_reviews(spark, tables):
    ids, _, matrix = dense_tfidf_matrix(tables)
    vectors = normalize_rows(matrix)[:, np.count_nonzero(matrix, axis=0) > 1]
    cosine_similarities = vectors @ vectors.T
    np.fill_diagonal(cosine_similarities, 0)
    index_by_id = {review_id: i for i, review_id in enumerate(ids)}

    rows = sorted(review_insights.similar_reviews(spark, tables.folder).collect())
    assert [row.review_id for row in rows] == ids
    for exact_scores, (_, neighbours, similarities) in zip(cosine_similarities, rows):
        assert len(set(neighbours)) == len(neighbours) <= 3
        assert similarities == sorted(similarities, reverse=True) and all(
            s > 0 for s in similarities
        )
        assert similarities == pytest.approx(
            [exact_scores[index_by_id[neighbour_id]] for neighbour_id in neighbours]
        )
    optimal_total = sum(
        np.sort(exact_scores)[-3:].sum() for exact_scores in cosine_similarities
    )
    assert sum(sum(row.similarities) for row in rows) >= 0.9 * optimal_total


def test_review_clusters(spark, tables, tmp_path):
    ids, vocabulary, matrix = dense_tfidf_matrix(tables, 100)
    points = normalize_rows(matrix)[matrix.any(axis=1)]
    rows = sorted(
        review_insights.review_clusters(spark, tables.folder, str(tmp_path)).collect()
    )
    assert [row.review_id for row in rows] == [
        i for i, is_nonzero in zip(ids, matrix.any(axis=1)) if is_nonzero
    ]

    labels = np.array([row.cluster_id for row in rows])
    centroids = {
        label: points[labels == label].mean(axis=0) for label in set(labels.tolist())
    }
    assert set(centroids) <= set(range(8))
    clusters_df = spark.read.parquet(str(tmp_path / "clusters"))
    assert_rows(clusters_df.select("cluster_id", "centre"), centroids.items())
    for row in clusters_df.collect():
        assert row.centre[vocabulary.index(row.heaviest_words[0])] == max(row.centre)
    if rows:
        distances = np.array([row.distance for row in rows])
        assert np.allclose(
            distances,
            np.linalg.norm(points - [centroids[label] for label in labels], axis=1),
        )
        min_distances = np.min(
            [
                np.linalg.norm(points - centroid, axis=1)
                for centroid in centroids.values()
            ],
            axis=0,
        )
        assert np.mean(distances <= min_distances + 1e-9) >= 0.97
        assert (
            np.sum(distances**2)
            <= 1.06 * min(kmeans_cost(points, 8, seed) for seed in range(10)) + 1e-9
        )


def test_latent_topics(spark, tables):
    _, vocabulary, matrix = dense_tfidf_matrix(tables, 100)
    matrix = normalize_rows(matrix)
    topics = defaultdict(dict)
    for row in review_insights.latent_topics(spark, tables.folder).collect():
        topics[row.topic, row.singular_value][row.word] = row.loading

    singular_values = [
        value for value in np.linalg.svd(matrix, compute_uv=False)[:5] if value > 1e-9
    ]
    assert [topic for topic, _ in sorted(topics)] == list(
        range(1, len(singular_values) + 1)
    )
    assert [value for _, value in sorted(topics)] == pytest.approx(singular_values)
    components = np.array(
        [[topics[key][word] for word in vocabulary] for key in sorted(topics)]
    )
    for value, component in zip(singular_values, components):
        assert np.allclose(matrix.T @ (matrix @ component), value**2 * component)
        assert sorted(np.abs(components @ component).round(9)) == [0] * (
            len(components) - 1
        ) + [1]


def test_rating_from_tfidf_matrix(spark, tables, tmp_path):
    all_ids, vocabulary, matrix = dense_tfidf_matrix(tables, 100)
    ids, data, train_mask = build_rating_dataset(tables, all_ids, matrix)
    result_df = review_models.rating_from_tfidf_matrix(
        spark, tables.folder, str(tmp_path)
    )
    predictions = collect_predictions(result_df, ids, data, train_mask)
    _, terms, coefficients = zip(
        *sorted(spark.read.parquet(f"{tmp_path}/coefficients").collect())
    )
    assert list(terms) == [*vocabulary, None]
    expected_vocab = query_tfidf(
        tables, "SELECT word_rank - 1, word, idf FROM dictionary WHERE word_rank <= 100"
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/vocabulary"), expected_vocab)
    assert_saved_model_fits(tmp_path, coefficients, data, train_mask, predictions)
    if ids:
        fitted_data = np.column_stack([data[:, :-1], predictions])
        assert mse(fitted_data, least_squares(fitted_data)) < 1e-12
        min_mse = mse(data[train_mask], least_squares(data[train_mask]))
        assert np.mean((predictions - data[:, -1])[train_mask] ** 2) == pytest.approx(
            min_mse, abs=1e-9
        )


def test_rating_from_full_vocabulary(spark, tables, tmp_path):
    all_ids, vocabulary, matrix = dense_tfidf_matrix(tables)
    ids, data, train_mask = build_rating_dataset(
        tables, all_ids, normalize_rows(matrix)
    )
    result_df = review_models.rating_from_full_vocabulary(
        spark, tables.folder, str(tmp_path)
    )
    predictions = collect_predictions(result_df, ids, data, train_mask)
    saved_weights = dict(
        spark.read.parquet(f"{tmp_path}/weights").select("word", "weight").collect()
    )
    assert_saved_model_fits(
        tmp_path,
        [saved_weights.get(word) for word in [*vocabulary, None]],
        data,
        train_mask,
        predictions,
    )
    if ids:
        centred = data - data[train_mask].mean(axis=0)
        kernel = centred[:, :-1] @ centred[train_mask, :-1].T
        dual_coefficients = np.linalg.solve(
            kernel[train_mask] + np.eye(train_mask.sum()), centred[train_mask, -1]
        )
        errors = predictions - (
            kernel @ dual_coefficients + data[train_mask, -1].mean()
        )
        for split_mask in (train_mask, ~train_mask):
            assert np.sum(errors[split_mask] ** 2) <= 0.02**2 * split_mask.sum()


def test_feed_rating_job(spark, tables, tmp_path):
    ids, vocabulary, matrix = dense_tfidf_matrix(tables, 100)
    coefficients = descend(
        build_rating_dataset(tables, ids, normalize_rows(matrix))[1], 0.1, 1000
    )
    idf = dict(query_tfidf(tables, "SELECT word, idf FROM dictionary"))
    deliveries = dict(
        tables.rows(f"SELECT DISTINCT delivery_id, {words('review')} FROM review_feed")
    )
    vectors = [
        [*((tokens or []).count(word) * idf[word] for word in vocabulary), 0]
        for tokens in deliveries.values()
    ]
    expected = (
        inputs(normalize_rows(np.reshape(vectors, (-1, len(vocabulary) + 1))))
        @ coefficients
    )

    result_df = review_models.feed_rating_job(spark, tables.folder, str(tmp_path))
    for predictions_df in (result_df, spark.read.parquet(f"{tmp_path}/predictions")):
        assert_rows(predictions_df, zip(deliveries, expected))
    coefficients_df = spark.read.parquet(f"{tmp_path}/model/coefficients").drop(
        "position"
    )
    assert_rows(coefficients_df, zip([*vocabulary, None], coefficients))
