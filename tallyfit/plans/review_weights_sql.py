"""DuckDB reference queries for the exact (non-approximate) jobs in ``review_weights``."""

from tallyfit.plans.shared_sql import REVIEW_DOCUMENTS, csv_records, tfidf_ctes, words

TFIDF_WEIGHTS = f"WITH {tfidf_ctes()} SELECT review_id, word, tf_idf FROM weights"

TFIDF_VOCABULARY_WEIGHTS = f"{TFIDF_WEIGHTS} WHERE word_rank <= 100"

_TOKENIZED = f"SELECT review_id, {words('review')} AS w FROM ({REVIEW_DOCUMENTS})"

PHRASE_TFIDF = f"""
WITH {tfidf_ctes(_TOKENIZED, tokens="[w[i] || ' ' || w[i + 1] FOR i IN range(1, len(w))]")}
SELECT review_id, word AS phrase, tf_idf FROM weights WHERE word_rank <= 100
"""

_CSV_DOCUMENTS = f"""
SELECT line_id AS doc_id, fields[1] AS text FROM ({csv_records("review_lines", 2)})
WHERE coalesce(fields[1], fields[2]) IS NOT NULL
"""

TFIDF_STRIP_FIRST_JOB = f"""
WITH {tfidf_ctes(_CSV_DOCUMENTS, "doc_id", "string_split(regexp_replace(text, '[^a-z0-9 ]', '', 'g'), ' ')")}
SELECT doc_id, word, occurrences / distinct_words * idf AS tf_idf FROM weights
"""

TFIDF_SPARSE_VECTORS = f"""
WITH {tfidf_ctes()}
SELECT review_id, (SELECT count(*) FROM dictionary) AS dimension,
       coalesce(list(word_rank - 1 ORDER BY word_rank) FILTER (word IS NOT NULL), []) AS indices,
       coalesce(list(tf_idf ORDER BY word_rank) FILTER (word IS NOT NULL), []) AS weights
FROM docs LEFT JOIN weights USING (review_id) GROUP BY review_id
"""

DELIVERED_WORDS = f"""
deliveries AS (SELECT DISTINCT delivery_id, {words("review")} AS tokens FROM review_feed),
delivered AS (
    SELECT delivery_id, word, count(*) AS n, count(*) / length AS tf
    FROM (SELECT delivery_id, len(tokens) AS length, unnest(tokens) AS word FROM deliveries)
    GROUP BY delivery_id, word, length
)
"""

TFIDF_FROZEN_VOCABULARY = f"""
WITH {tfidf_ctes()}, {DELIVERED_WORDS}
SELECT delivery_id,
       coalesce(list(coalesce(tf * idf, 0) ORDER BY word_rank) FILTER (word IS NOT NULL), []) AS weights,
       CAST(coalesce(length, 0) - coalesce(sum(n), 0) AS BIGINT) AS unknown_words
FROM (SELECT delivery_id, len(tokens) AS length FROM deliveries)
LEFT JOIN vocabulary ON true LEFT JOIN delivered USING (delivery_id, word)
GROUP BY delivery_id, length
"""

VOCABULARY_DRIFT = f"""
WITH {tfidf_ctes()},
latest AS (FROM review_feed QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY delivery_id DESC) = 1),
arrivals AS (FROM latest WHERE review IS NOT NULL OR rating IS NOT NULL),
arrived AS (
    SELECT word, count(*) AS num_docs, ln((SELECT count(*) FROM arrivals) / count(*)) AS idf,
           row_number() OVER (ORDER BY count(*) DESC, word) AS word_rank
    FROM (SELECT DISTINCT review_id, unnest({words("review")}) AS word FROM arrivals) GROUP BY word
)
SELECT word, coalesce(d.num_docs, 0) AS old_docs, coalesce(a.num_docs, 0) AS new_docs,
       CASE WHEN d.word_rank <= 100 THEN CAST(d.word_rank AS INTEGER) END AS old_rank,
       CASE WHEN a.word_rank <= 100 THEN CAST(a.word_rank AS INTEGER) END AS new_rank,
       a.idf - d.idf AS idf_shift
FROM dictionary d FULL JOIN arrived a USING (word) WHERE d.word_rank <= 100 OR a.word_rank <= 100
"""

_CURRENT_REVIEWS = """
SELECT * FROM (
    SELECT * FROM (FROM reviews UNION ALL BY NAME FROM review_feed)
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY delivery_id DESC NULLS LAST) = 1
)
WHERE review IS NOT NULL OR rating IS NOT NULL
"""

TFIDF_INCREMENTAL_UPDATE = (
    f"WITH {tfidf_ctes(_CURRENT_REVIEWS)} SELECT review_id, word, tf_idf FROM weights"
)
