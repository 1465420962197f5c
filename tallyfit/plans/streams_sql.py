"""DuckDB reference queries for the final results of the jobs in ``streams``."""

from tallyfit.plans.review_insights_sql import BY_WEIGHT
from tallyfit.plans.review_weights_sql import DELIVERED_WORDS
from tallyfit.plans.shared_sql import (
    DEPLOYED_PREDICTION,
    MEASURES,
    place,
    r2,
    scaled,
    tags,
    tfidf_ctes,
    words,
)

STREAM_ARTIST_FILE_INGEST = """
SELECT file_name, count(*) AS rows_loaded,
       count(*) FILTER (len(string_split(line, ',')) < 10) AS short_rows,
       count(*) FILTER (len(string_split(line, ',')) > 10) AS long_rows
FROM artist_lines GROUP BY file_name
"""

_CURRENT_ARTISTS = """
SELECT * FROM artist_updates QUALIFY row_number() OVER (PARTITION BY mbid ORDER BY fetched_at DESC, update_id DESC) = 1
"""

STREAM_TAG_COUNTS = f"""
SELECT tag, count(*) AS artist_count, CAST(sum(scrobbles_lastfm) AS BIGINT) AS scrobbles
FROM (SELECT scrobbles_lastfm, unnest(list_distinct({tags("tags_lastfm")})) AS tag FROM ({_CURRENT_ARTISTS}))
GROUP BY tag
"""

STREAM_TOP_SCROBBLED = f"""
SELECT mbid, artist_mb, scrobbles_lastfm, CAST(rank() OVER (ORDER BY scrobbles_lastfm DESC) AS INTEGER) AS place
FROM ({_CURRENT_ARTISTS}) WHERE scrobbles_lastfm IS NOT NULL QUALIFY place <= 10
"""

_CURRENT_REVIEWS = """
SELECT * FROM (FROM review_feed QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY delivery_id DESC) = 1)
WHERE review IS NOT NULL OR rating IS NOT NULL
"""

STREAM_DOCUMENT_FREQUENCIES = (
    f"WITH {tfidf_ctes(_CURRENT_REVIEWS)} SELECT word, num_docs, idf FROM dictionary"
)

STREAM_WEEKLY_TOP_WORDS = f"""
SELECT week_start, word, {place("week_start", "num_docs DESC, word")}, num_docs
FROM (
    SELECT CAST(date_trunc('week', posted_at) AS DATE) AS week_start, word, count(DISTINCT delivery_id) AS num_docs
    FROM (SELECT *, unnest({words("review")}) AS word FROM review_feed WHERE posted_at IS NOT NULL) GROUP BY ALL
)
QUALIFY place <= 20
"""

STREAM_REVIEW_KEYWORDS = f"""
WITH {tfidf_ctes()}, {DELIVERED_WORDS}
SELECT delivery_id, word, {place("delivery_id", BY_WEIGHT)}, tf_idf
FROM (SELECT *, tf * idf AS tf_idf FROM delivered JOIN dictionary USING (word)) QUALIFY place <= 3
"""

_SCORED_APPLICANTS = f"""
SELECT *, coalesce({" AND ".join(f"isfinite({name})" for name in MEASURES[:5])}, false) AS usable,
       CASE WHEN usable THEN {DEPLOYED_PREDICTION} END AS prediction
FROM ({scaled("(SELECT DISTINCT * FROM applicants)", "insurance")})
"""

STREAM_SCORE_APPLICANTS = f"""
SELECT applicant_id, CASE WHEN usable THEN 'scored' ELSE 'rejected' END AS status, prediction
FROM ({_SCORED_APPLICANTS})
"""

STREAM_MODEL_MONITOR = f"""
SELECT CAST(date_trunc('week', applied_at) AS DATE) AS week_start, count(*) AS row_count,
       avg(charges - prediction) AS mean_residual, sqrt(avg((charges - prediction) ** 2)) AS rmse,
       {r2("charges", "prediction")} AS r2
FROM ({_SCORED_APPLICANTS}) WHERE usable AND isfinite(charges) AND applied_at IS NOT NULL GROUP BY week_start
"""
