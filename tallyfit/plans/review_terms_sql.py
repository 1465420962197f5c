"""DuckDB reference queries for the exact (non-approximate) jobs in ``review_terms``."""

from tallyfit.plans.shared_sql import REVIEW_DOCUMENTS, tfidf_ctes, words

FIRST_REVIEWS = "SELECT * FROM reviews ORDER BY review_id LIMIT 10"

LAST_REVIEWS = "SELECT * FROM reviews ORDER BY review_id DESC LIMIT 10"

REVIEW_ROW_NUMBERS = f"""
SELECT review_id, row_number() OVER (ORDER BY posted_at NULLS LAST, review_id) - 1 AS doc_no
FROM ({REVIEW_DOCUMENTS})
"""

CLEAN_REVIEWS = f"""
SELECT review_id, array_to_string({words("review")}, ' ') AS clean_text,
       regexp_replace(review, '[^a-z0-9 ]', '', 'g') AS coded_text,
       coalesce(len({words("review")}), 0) AS word_count
FROM ({REVIEW_DOCUMENTS})
"""

REVIEW_TOKENS = f"""
SELECT review_id, generate_subscripts(tokens, 1) AS position, unnest(tokens) AS word
FROM (SELECT review_id, {words("review")} AS tokens FROM reviews)
"""

HOTEL_LENGTHS = f"""
SELECT hotel_id, count(word) AS total_words, count(DISTINCT word) AS distinct_words
FROM reviews LEFT JOIN ({REVIEW_TOKENS}) USING (review_id) WHERE hotel_id IS NOT NULL GROUP BY hotel_id
"""

TERM_FREQUENCIES = f"""
WITH {tfidf_ctes()}
SELECT *, occurrences / total_words AS tf, occurrences / distinct_words AS tf_distinct FROM counts
"""

DOCUMENT_FREQUENCIES = f"""
WITH {tfidf_ctes()}
SELECT word, num_docs, CAST(sum(occurrences) AS BIGINT) AS occurrences, idf FROM weights GROUP BY word, num_docs, idf
"""

TOP_VOCABULARY = f"""
WITH {tfidf_ctes()}
SELECT word, CAST(word_rank AS INTEGER) AS word_rank, num_docs,
       sum(sum(occurrences)) OVER (ORDER BY word_rank) / sum(sum(occurrences)) OVER () AS coverage
FROM weights GROUP BY word, word_rank, num_docs QUALIFY word_rank <= 100
"""

CORPUS_STATISTICS = f"""
WITH {tfidf_ctes()}
SELECT *, filled_cells / nullif(document_count * distinct_words, 0) AS density
FROM (
    SELECT (SELECT count(*) FROM docs) AS document_count,
           (SELECT count(*) FROM reviews ANTI JOIN docs USING (review_id)) AS dropped_rows,
           (SELECT count(*) FROM docs ANTI JOIN counts USING (review_id)) AS wordless_documents,
           CAST(coalesce(sum(occurrences), 0) AS BIGINT) AS occurrences,
           count(DISTINCT word) AS distinct_words,
           count(*) FILTER (num_docs = 1) AS single_document_words,
           count(*) AS filled_cells
    FROM weights
)
"""

WORD_POSTINGS_LOOKUP = f"""
SELECT review_id, word, count(*) AS occurrences, min(position) AS first_position, rating
FROM reviews JOIN ({REVIEW_TOKENS}) USING (review_id)
WHERE word IN ('dirty', 'noisy', 'refund', 'wifi', 'café') GROUP BY ALL
"""
