"""TF-IDF analysis jobs: keyword extraction, search, nearest neighbours, clustering and topic modelling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.text import words
from tallyfit.operators import neighbours, retrieval, tfidf, themes
from tallyfit.operators.matrix import Vocabulary, pivot_terms
from tallyfit.operators.relational import repartition_small_scan, with_column_once
from tallyfit.plans.inputs import (
    VOCABULARY_SIZE,
    WATCH_LIST,
    hotel_word_counts,
    read_corpus,
)
from tallyfit.sources.storage import new_folder
from tallyfit.sources.tables import read_table, create_small_df

SEARCHES = (
    "quiet room sea view",
    "rude staff refund",
    "airport shuttle",
    "café breakfast",
)


def review_keywords(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Extract the top ``k`` keywords for each review by TF-IDF.

    Reads: ``reviews``.
    Returns: up to ``k`` rows per ``review_id``: ``word``, ``place`` and ``tf_idf``.
    """
    tfidf_df = tfidf.tfidf(read_corpus(spark, data_dir), "review_id", "review")
    return tfidf.keywords(tfidf_df, "review_id", k).select(
        "review_id", "word", "place", "tf_idf"
    )


def hotel_keywords(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Extract the top ``k`` keywords for each hotel by TF-IDF.

    All reviews of a hotel are treated as one document, so a term scores highest if it is frequent in that hotel's
    reviews and appears for few other hotels.

    Reads: ``reviews``.
    Returns: up to ``k`` rows per non-null ``hotel_id``: ``word``, ``place``, ``occurrences`` and ``tf_idf``.
    """
    tfidf_df = tfidf.tfidf_from_counts(hotel_word_counts(spark, data_dir), "hotel_id")
    return tfidf.keywords(tfidf_df, "hotel_id", k).select(
        "hotel_id", "word", "place", "occurrences", "tf_idf"
    )


def hotel_watch_matrix(
    spark: SparkSession, data_dir: str, *, watch_list: Sequence[str] = WATCH_LIST
) -> DataFrame:
    """Build a hotel-by-term TF-IDF matrix for the terms in ``watch_list``.

    Uses the same weights as ``hotel_keywords``, pivoted so that hotels can be sorted by any complaint term.

    Reads: ``reviews``.
    Returns: per ``hotel_id`` with at least one token, a zero-filled column ``w_<word>`` for each watch list term.
    """
    tfidf_df = tfidf.tfidf_from_counts(
        hotel_word_counts(spark, data_dir, only=watch_list), "hotel_id"
    )
    return pivot_terms(tfidf_df, "hotel_id", watch_list)


def language_keywords(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Extract keywords from a multilingual corpus, computing IDF separately for each language.

    In a combined corpus, common words of an underrepresented language would get a high IDF and rank as keywords.
    Documents with a null language form their own group.

    Reads: ``documents``.
    Returns: up to ``k`` rows per ``doc_id``: ``word``, ``lang``, ``place`` and ``tf_idf``.
    """
    documents_df = repartition_small_scan(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    tfidf_df = tfidf.grouped_tfidf(
        documents_df, "doc_id", "text", scope="lang", heaviest=k
    )
    return tfidf.keywords(tfidf_df, "doc_id", k).select(
        "doc_id", "word", "lang", "place", "tf_idf"
    )


def rating_term_profile(
    spark: SparkSession, data_dir: str, *, k: int = 20
) -> DataFrame:
    """Find the most distinctive terms for each star rating.

    Terms are ranked by their mean TF-IDF within the rating minus their mean TF-IDF across all reviews.

    Reads: ``reviews``.
    Returns: up to ``k`` rows per ``rating`` from 1 to 5: ``word``, ``place``, ``mean_tf_idf`` and ``overall_mean``.
    """
    profiles_df = retrieval.class_profiles(
        read_corpus(spark, data_dir), "review", "rating", range(1, 6), k
    )
    return profiles_df.select("rating", "word", "place", "mean_tf_idf", "overall_mean")


def review_search(
    spark: SparkSession,
    data_dir: str,
    *,
    searches: Sequence[str] = SEARCHES,
    k: int = 20,
) -> DataFrame:
    """Rank reviews by cosine similarity to free-text queries.

    Queries are TF-IDF weighted like reviews but do not affect the corpus statistics. All queries are scored in a
    single pass.

    Reads: ``reviews``.
    Returns: up to ``k`` rows per ``search_text``: ``review_id``, ``place`` and a positive ``score``.
    """
    return retrieval.search(
        read_corpus(spark, data_dir), "review_id", "review", searches, k
    )


def representative_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most representative review for each hotel.

    This is the review whose TF-IDF vector has the highest cosine similarity to the hotel's centroid. Vectors are
    L2-normalized first so that each review contributes equally. Zero vectors are excluded.

    Reads: ``reviews``.
    Returns: per non-null ``hotel_id``: ``reviews_used``, the selected ``review_id``, and its cosine ``similarity``.
    """
    representatives_df = retrieval.find_representative_documents(
        read_corpus(spark, data_dir), "review_id", "review", "hotel_id"
    )
    return representatives_df.withColumnRenamed("documents_used", "reviews_used")


def similar_reviews(spark: SparkSession, data_dir: str, *, k: int = 3) -> DataFrame:
    """Find each review's nearest neighbours by TF-IDF cosine similarity, for "more like this" links.

    The similarities are exact, but the search is approximate: it continues until the neighbours found for a sample
    of reviews reach 92% of the similarity of their true nearest neighbours.

    Reads: ``reviews``.
    Returns: per ``review_id``: up to ``k`` ``neighbour_ids`` and their ``similarities``, most similar first.
    """
    neighbours_df = neighbours.find_similar_documents(
        read_corpus(spark, data_dir), "review_id", words("review"), k
    )
    return neighbours_df.withColumnRenamed("neighbours", "neighbour_ids")


def review_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None, *, k: int = 8
) -> DataFrame:
    """Group reviews into ``k`` clusters using k-means on TF-IDF vectors of the top 100 terms by document frequency.

    Vectors are L2-normalized, so clusters reflect content rather than review length. Reviews with a zero vector are
    excluded.

    Reads: ``reviews``.
    Returns: per ``review_id``: its ``cluster_id`` (0-based) and its ``distance`` from the cluster centroid.
    Writes: each cluster's size, centroid and top ten terms by weight to ``clusters``.
    """
    corpus_df = read_corpus(spark, data_dir)
    vocabulary = Vocabulary.fit(corpus_df, words("review"), VOCABULARY_SIZE)
    vectors_df = with_column_once(
        corpus_df, "vector", vocabulary.vector(words("review"), unit=True)["weights"]
    )
    non_zero_df = vectors_df.filter(F.array_max("vector") > 0)
    assignments_df, centroids_df = themes.cluster(
        non_zero_df, "review_id", "vector", len(vocabulary.words), k
    )

    weighted_terms = F.arrays_zip(
        "centre", F.lit(list(vocabulary.words)).cast("array<string>").alias("word")
    )
    summary_df = centroids_df.withColumn(
        "heaviest_words",
        F.slice(F.sort_array(weighted_terms, asc=False)["word"], 1, 10),
    )
    summary_df.write.parquet(
        f"{output or new_folder(spark, 'review-clusters')}/clusters"
    )
    return assignments_df


def latent_topics(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Extract the top ``k`` latent topics from the document-term matrix using truncated SVD.

    This is latent semantic analysis over the top 100 terms by document frequency, with L2-normalized rows. Terms
    with high loadings on the same topic tend to co-occur.

    Reads: ``reviews``.
    Returns: per ``topic`` (1-based) and ``word``: the topic's ``singular_value`` and the word's ``loading``.
    """
    corpus_df = read_corpus(spark, data_dir)
    vocabulary = Vocabulary.fit(corpus_df, words("review"), VOCABULARY_SIZE)
    vectors_df = corpus_df.select(
        vocabulary.vector(words("review"), unit=True)["weights"].alias("vector")
    )
    components = themes.truncated_svd(vectors_df, "vector", len(vocabulary.words), k)
    rows = [
        (topic, word, singular_value, loading)
        for topic, (singular_value, loadings) in enumerate(components, 1)
        for word, loading in zip(vocabulary.words, loadings)
    ]
    return create_small_df(
        spark, rows, "topic int, word string, singular_value double, loading double"
    )
