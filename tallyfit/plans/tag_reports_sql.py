"""DuckDB reference queries for the jobs in ``tag_reports`` that return exact results."""

from tallyfit.plans.shared_sql import place, tags

TAGGED_ROWS = f"SELECT *, unnest({tags('tags_lastfm')}) AS tag FROM artists"

_COUNTRY_TAGS = f"""
SELECT country_mb, tag, count(DISTINCT mbid) AS artist_count,
       first(mbid ORDER BY scrobbles_lastfm DESC, mbid) AS top_mbid, max(scrobbles_lastfm) AS top_scrobbles
FROM ({TAGGED_ROWS}) WHERE country_mb <> '' GROUP BY ALL
"""

_PAIRS = f"""
held AS (SELECT *, count(*) OVER (PARTITION BY tag) AS holders FROM (SELECT DISTINCT mbid, tag FROM ({TAGGED_ROWS}))),
pairs AS (
    SELECT x.tag AS tag_a, y.tag AS tag_b, x.holders AS a, y.holders AS b, count(*) AS together
    FROM held x JOIN held y ON x.mbid = y.mbid AND x.tag <> y.tag
    GROUP BY ALL HAVING count(*) >= 3
)
"""

ARTIST_TAG_ROWS = f"SELECT mbid, artist_mb, scrobbles_lastfm, tag FROM ({TAGGED_ROWS})"

UNTRIMMED_TAG_COUNTS = """
SELECT tag, count(*) AS occurrences
FROM (SELECT unnest(string_split(tags_lastfm, ';')) AS tag FROM artists)
WHERE tag <> '' GROUP BY tag
"""

TOP_TAG_UNTRIMMED = f"""
SELECT tag AS tag_lastfm, occurrences AS cnt FROM ({UNTRIMMED_TAG_COUNTS}) ORDER BY cnt DESC, tag LIMIT 1
"""

TOP_ARTISTS_OF_TOP_TAGS = f"""
WITH tagged AS ({TAGGED_ROWS}),
ranked AS (
    SELECT tag, CAST(row_number() OVER (ORDER BY count(*) DESC, tag) AS INTEGER) AS tag_rank, count(*) AS occurrences
    FROM tagged GROUP BY tag QUALIFY tag_rank <= 10
)
SELECT tag, tag_rank, occurrences, mbid, artist_mb, scrobbles_lastfm FROM ranked JOIN tagged USING (tag)
QUALIFY row_number() OVER (PARTITION BY tag ORDER BY scrobbles_lastfm DESC, mbid, artist_mb) = 1
"""

TAG_POPULARITY = f"""
SELECT tag, row_number() OVER (ORDER BY sum(n) DESC, tag) AS tag_rank, CAST(sum(n) AS BIGINT) AS occurrences,
       count(*) AS artist_count, CAST(sum(l) AS BIGINT) AS listeners, CAST(sum(s) AS BIGINT) AS scrobbles
FROM (SELECT mbid, tag, count(*) AS n FROM ({TAGGED_ROWS}) GROUP BY ALL)
JOIN (SELECT mbid, max(listeners_lastfm) AS l, max(scrobbles_lastfm) AS s FROM artists GROUP BY ALL) USING (mbid)
GROUP BY tag
"""

TOP_TAGS_PER_COUNTRY = f"""
SELECT country_mb, tag, {place("country_mb", "artist_count DESC, tag")}, artist_count, top_mbid, top_scrobbles
FROM ({_COUNTRY_TAGS}) QUALIFY place <= 5
"""

DISTINCTIVE_COUNTRY_TAGS = f"""
SELECT country_mb, tag, {place("country_mb", "round(tf_idf, 12) DESC, tag")}, artist_count, tf_idf
FROM (
    SELECT *, artist_count / sum(artist_count) OVER (PARTITION BY country_mb)
              * ln(count(DISTINCT country_mb) OVER () / count(*) OVER (PARTITION BY tag)) AS tf_idf
    FROM ({_COUNTRY_TAGS})
)
QUALIFY place <= 10
"""

TAG_SOURCE_AGREEMENT = f"""
WITH mb AS (SELECT DISTINCT mbid, unnest({tags("lower(tags_mb)")}) AS tag, true AS in_mb FROM artists),
fm AS (SELECT DISTINCT mbid, unnest({tags("lower(tags_lastfm)")}) AS tag, true AS in_fm FROM artists)
SELECT tag, count(*) FILTER (in_mb AND in_fm) AS in_both, count(*) FILTER (in_fm IS NULL) AS only_mb,
       count(*) FILTER (in_mb IS NULL) AS only_lastfm, in_both / count(*) AS agreement
FROM mb FULL JOIN fm USING (mbid, tag)
WHERE mbid IN (SELECT mbid FROM mb INTERSECT SELECT mbid FROM fm) GROUP BY tag
"""

TAG_COOCCURRENCE = f"""
WITH {_PAIRS}
SELECT tag_a, tag_b, together, together / (a + b - together) AS jaccard,
       together * (SELECT count(DISTINCT mbid) FROM held) / (a * b) AS lift
FROM pairs WHERE tag_a < tag_b
"""

SUGGEST_MISSING_TAGS = f"""
WITH {_PAIRS},
reached AS (
    SELECT mbid, tag_b AS tag, max(together / a) AS confidence
    FROM held JOIN pairs ON held.tag = tag_a WHERE 4 * together >= a GROUP BY mbid, tag_b
)
SELECT mbid, tag, {place("mbid", "confidence DESC, tag")}, confidence
FROM reached ANTI JOIN held USING (mbid, tag) QUALIFY place <= 3
"""

TAG_FAMILIES = f"""
WITH RECURSIVE {_PAIRS},
reach(tag, relative) AS (
    SELECT DISTINCT tag, tag FROM held
    UNION
    SELECT tag_b, relative FROM reach JOIN pairs ON tag = tag_a
    WHERE 4 * together >= a + b - together AND relative < tag_b
)
SELECT *, count(*) OVER (PARTITION BY family) AS family_size
FROM (SELECT tag, min(relative) AS family FROM reach GROUP BY tag)
"""
