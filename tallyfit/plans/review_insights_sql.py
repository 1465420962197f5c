"""DuckDB reference queries for the jobs in ``review_insights`` that have exact results."""

from tallyfit.plans.shared_sql import place, tfidf_ctes, words

BY_WEIGHT = "round(tf_idf, 12) DESC, word"

UNIT_WEIGHTS = """
unit AS (
    SELECT review_id, word, tf_idf / sqrt(sum(tf_idf * tf_idf) OVER (PARTITION BY review_id)) AS weight
    FROM weights WHERE tf_idf > 0
)
"""

REVIEW_KEYWORDS = f"""
WITH {tfidf_ctes()}
SELECT review_id, word, {place("review_id", BY_WEIGHT)}, tf_idf FROM weights QUALIFY place <= 5
"""

_HOTELS = "SELECT hotel_id, string_agg(review, ' ') AS review FROM reviews WHERE hotel_id IS NOT NULL GROUP BY ALL"

HOTEL_KEYWORDS = f"""
WITH {tfidf_ctes(_HOTELS, "hotel_id")}
SELECT hotel_id, word, {place("hotel_id", BY_WEIGHT)}, occurrences, tf_idf FROM weights QUALIFY place <= 10
"""

_WATCHED_COLUMNS = ", ".join(
    f"coalesce(max(tf_idf) FILTER (word = '{word}'), 0) AS w_{word}"
    for word in ("dirty", "noisy", "refund", "wifi", "café")
)

HOTEL_WATCH_MATRIX = f"""
WITH {tfidf_ctes(_HOTELS, "hotel_id")}
SELECT hotel_id, {_WATCHED_COLUMNS} FROM weights GROUP BY hotel_id
"""

LANGUAGE_KEYWORDS = f"""
WITH docs AS (SELECT *, count(*) OVER (PARTITION BY lang) AS n_docs FROM documents),
counts AS (
    SELECT *, count(*) AS n FROM (SELECT doc_id, lang, n_docs, unnest({words("text")}) AS word FROM docs) GROUP BY ALL
),
weights AS (
    SELECT *, n / sum(n) OVER (PARTITION BY doc_id) * ln(n_docs / count(*) OVER (PARTITION BY lang, word)) AS tf_idf
    FROM counts
)
SELECT doc_id, word, lang, {place("doc_id", BY_WEIGHT)}, tf_idf FROM weights QUALIFY place <= 10
"""

RATING_TERM_PROFILE = f"""
WITH {tfidf_ctes()},
sized AS (SELECT review_id, rating, count(*) OVER (PARTITION BY rating) AS size FROM docs),
rated AS (
    SELECT rating, word, sum(tf_idf) / size AS mean_tf_idf FROM weights JOIN sized USING (review_id)
    WHERE rating BETWEEN 1 AND 5 GROUP BY rating, word, size
),
overall AS (SELECT word, sum(tf_idf) / (SELECT count(*) FROM docs) AS overall_mean FROM weights GROUP BY word)
SELECT rating, word, {place("rating", "round(mean_tf_idf - overall_mean, 12) DESC, word")}, mean_tf_idf, overall_mean
FROM rated JOIN overall USING (word) QUALIFY place <= 20
"""

REVIEW_SEARCH = f"""
WITH {tfidf_ctes()}, {UNIT_WEIGHTS},
searches(search_text) AS (
    VALUES ('quiet room sea view'), ('rude staff refund'), ('airport shuttle'), ('café breakfast')
),
asked AS (
    SELECT search_text, word, idf / sqrt(sum(idf * idf) OVER (PARTITION BY search_text)) AS wanted
    FROM (SELECT search_text, unnest(string_split(search_text, ' ')) AS word FROM searches)
    JOIN dictionary USING (word) WHERE idf > 0
),
scores AS (SELECT search_text, review_id, sum(wanted * weight) AS score FROM asked JOIN unit USING (word) GROUP BY ALL)
SELECT search_text, review_id, {place("search_text", "round(score, 9) DESC, review_id")}, score
FROM scores QUALIFY place <= 20
"""

REPRESENTATIVE_REVIEWS = f"""
WITH {tfidf_ctes()}, {UNIT_WEIGHTS},
cells AS (SELECT hotel_id, unit.* FROM unit JOIN docs USING (review_id) WHERE hotel_id IS NOT NULL),
centres AS (
    SELECT hotel_id, word, sum(weight) / sqrt(sum(sum(weight) ** 2) OVER (PARTITION BY hotel_id)) AS centre
    FROM cells GROUP BY hotel_id, word
),
cosines AS (
    SELECT hotel_id, review_id, sum(weight * centre) AS similarity
    FROM cells JOIN centres USING (hotel_id, word) GROUP BY ALL
)
SELECT hotel_id, count(*) OVER (PARTITION BY hotel_id) AS reviews_used, review_id, similarity FROM cosines
QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY round(similarity, 9) DESC, review_id) = 1
"""
