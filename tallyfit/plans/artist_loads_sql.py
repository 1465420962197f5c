"""DuckDB reference queries for the jobs in ``artist_loads``."""

from tallyfit.plans.shared_sql import ARTIST_COLUMNS, csv_records, file_halves, tags

_TEXT_FIELDS = (
    "f[1] AS mbid, f[2] AS artist_mb, f[3] AS artist_lastfm, f[4] AS country_mb, f[5] AS country_lastfm, "
    "f[6] AS tags_mb, f[7] AS tags_lastfm"
)

ARTISTS_TABLE_LOAD = rf"""
SELECT {_TEXT_FIELDS}, counts[1] AS listeners_lastfm, counts[2] AS scrobbles_lastfm, f[10] AS ambiguous_artist
FROM (
    SELECT f, [CASE WHEN regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?')
                    THEN TRY_CAST(split_part(x, '.', 1) AS INTEGER) END FOR x IN f[8:9]] AS counts
    FROM (SELECT [nullif(x, '\N') FOR x IN string_split(line, ',')] AS f FROM artist_lines)
)
"""

ARTISTS_REPORT_JOB = f"""
WITH loaded AS ({ARTISTS_TABLE_LOAD})
SELECT 'max_scrobbles' AS finding, artist_mb AS name, CAST(scrobbles_lastfm AS BIGINT) AS amount
FROM loaded WHERE scrobbles_lastfm = (SELECT max(scrobbles_lastfm) FROM loaded)
UNION ALL
(SELECT 'top_tag', piece, count(*) FROM (SELECT unnest(string_split(tags_lastfm, ';')) AS piece FROM loaded)
 WHERE piece <> '' GROUP BY piece ORDER BY count(*) DESC, piece LIMIT 1)
"""

ARTISTS_NEXT_EXPORT_JOB = rf"""
WITH exports AS (SELECT unnest([1, 2]) AS export_no),
held AS (
    SELECT export_no, half, f[7] AS tags, CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+(\.[0-9]+)?')
                                               THEN TRY_CAST(split_part(f[9], '.', 1) AS INTEGER) END AS scrobbles
    FROM (SELECT file_name, [nullif(x, '\N') FOR x IN string_split(line, ',')] AS f FROM artist_lines)
    JOIN ({file_halves("artist_lines")}) USING (file_name) JOIN exports ON half <= export_no
),
totals AS (
    SELECT export_no, count(half) FILTER (half = export_no) AS rows_added, count(half) AS table_rows,
           max(scrobbles) AS max_scrobbles
    FROM exports LEFT JOIN held USING (export_no) GROUP BY export_no
),
leaders AS (
    SELECT export_no, piece AS top_tag, count(*) AS top_tag_count
    FROM (SELECT export_no, unnest(string_split(tags, ';')) AS piece FROM held) WHERE piece <> ''
    GROUP BY export_no, piece QUALIFY row_number() OVER (PARTITION BY export_no ORDER BY count(*) DESC, piece) = 1
)
SELECT * FROM totals LEFT JOIN leaders USING (export_no)
"""

ARTISTS_CSV_LOAD = rf"""
SELECT line_id, {_TEXT_FIELDS}, CAST(f[8] AS BIGINT) AS listeners_lastfm,
       CAST(f[9] AS BIGINT) AS scrobbles_lastfm, f[10] AS ambiguous_artist
FROM (SELECT line_id, [nullif(x, '\N') FOR x IN fields] AS f FROM ({csv_records("artist_lines", 10)}))
WHERE f[1] IS NOT NULL
  AND regexp_full_match(coalesce(f[8], '0'), '[+-]?[0-9]{{1,18}}')
  AND regexp_full_match(coalesce(f[9], '0'), '[+-]?[0-9]{{1,18}}')
"""

ARTISTS_APPEND_LOAD = f"SELECT {ARTIST_COLUMNS} FROM artists UNION ALL SELECT {ARTIST_COLUMNS} FROM artist_updates"

ARTISTS_UPSERT = f"""
SELECT {ARTIST_COLUMNS}, update_id FROM artist_updates
QUALIFY row_number() OVER (PARTITION BY mbid ORDER BY fetched_at DESC, update_id DESC) = 1
UNION ALL
SELECT {ARTIST_COLUMNS}, NULL FROM artists ANTI JOIN artist_updates USING (mbid)
QUALIFY row_number() OVER (PARTITION BY mbid ORDER BY scrobbles_lastfm DESC, {ARTIST_COLUMNS}) = 1
"""

ARTIST_TAG_TABLE = f"""
WITH fields AS (
    SELECT mbid, 'mb' AS source, {tags("tags_mb")} AS tags FROM artists
    UNION ALL
    SELECT mbid, 'lastfm', {tags("tags_lastfm")} FROM artists
)
SELECT mbid, source, tag, CAST(min(position) AS INTEGER) AS first_position, count(*) AS occurrences
FROM (SELECT mbid, source, unnest(tags) AS tag, generate_subscripts(tags, 1) AS position FROM fields)
GROUP BY ALL
"""
