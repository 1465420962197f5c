"""DuckDB reference queries for the jobs in ``artist_reports``."""

TOP_SCROBBLED_ARTISTS = """
SELECT artist_mb, scrobbles_lastfm FROM artists QUALIFY scrobbles_lastfm = max(scrobbles_lastfm) OVER ()
"""

_COUNTRY_ARTISTS = """
SELECT country_mb, mbid, count(*) AS copies, max(listeners_lastfm) AS l, max(scrobbles_lastfm) AS s
FROM artists GROUP BY ALL
"""

COUNTRY_SUMMARY = f"""
SELECT country_mb, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS artist_count,
       CAST(sum(l) AS BIGINT) AS listeners, CAST(sum(s) AS BIGINT) AS scrobbles,
       scrobbles / nullif(listeners, 0) AS scrobbles_per_listener
FROM ({_COUNTRY_ARTISTS}) GROUP BY country_mb
"""

NAMESAKE_ARTISTS = """
SELECT name, count(*) AS artist_count, count(*) FILTER (is_flagged) AS flagged,
       max(s) AS page_scrobbles, CAST(sum(s) - max(s) AS BIGINT) AS double_counted
FROM (
    SELECT trim(lower(artist_lastfm), ' ') AS name, mbid,
           bool_or(lower(ambiguous_artist) = 'true') AS is_flagged, max(scrobbles_lastfm) AS s
    FROM artists GROUP BY ALL
)
WHERE name <> '' GROUP BY name HAVING count(*) >= 2
"""

ARTIST_POPULARITY_RANKS = """
SELECT mbid, country_mb, scrobbles_lastfm,
       rank() OVER (ORDER BY scrobbles_lastfm DESC) AS world_rank,
       rank() OVER (PARTITION BY country_mb ORDER BY scrobbles_lastfm DESC) AS country_rank,
       sum(scrobbles_lastfm) OVER (ORDER BY scrobbles_lastfm DESC)
           / nullif(sum(scrobbles_lastfm) OVER (), 0) AS cumulative_share
FROM (
    SELECT * FROM artists WHERE scrobbles_lastfm >= 0
    QUALIFY row_number() OVER (PARTITION BY mbid ORDER BY scrobbles_lastfm DESC, country_mb) = 1
)
"""

SCROBBLE_GROWTH = """
SELECT mbid, count(*) AS update_count,
       CAST(last(s ORDER BY fetched_at, update_id) AS BIGINT) - first(s ORDER BY fetched_at, update_id) AS gained,
       gained / nullif((epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 86400e6, 0) AS per_day,
       count(*) FILTER (s < previous) AS drops
FROM (
    SELECT *, lag(s) OVER (PARTITION BY mbid ORDER BY fetched_at, update_id) AS previous
    FROM (SELECT DISTINCT mbid, fetched_at, update_id, scrobbles_lastfm AS s FROM artist_updates WHERE s >= 0)
)
GROUP BY mbid HAVING count(*) >= 2
"""

PER_COUNTRY_SCROBBLE_MODELS = f"""
SELECT country_mb, count(*) AS artist_count,
       CASE WHEN count(*) >= 3 AND max(l) > min(l) THEN regr_slope(ln(s), ln(l)) END AS slope,
       CASE WHEN slope IS NOT NULL THEN regr_intercept(ln(s), ln(l)) END AS intercept,
       CASE WHEN slope IS NOT NULL AND max(s) > min(s) THEN regr_r2(ln(s), ln(l)) END AS r2
FROM ({_COUNTRY_ARTISTS}) WHERE country_mb <> '' AND l > 0 AND s > 0 GROUP BY country_mb
"""
