"""DuckDB reference queries for the jobs in ``raw_files``."""

from tallyfit.plans.shared_sql import csv_records, file_halves, is_decimal

DATASET_LAND_AND_COPY = """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no, line
FROM insurance_lines
"""

LANDING_FOLDER_JOB = f"""
SELECT CAST(unnest(range(half, 3)) AS INTEGER) AS run_no, file_name, half AS landed_in, line_count, byte_count
FROM (
    SELECT file_name, count(*) AS line_count, CAST(sum(strlen(line) + 1) AS BIGINT) AS byte_count
    FROM review_lines GROUP BY file_name
) JOIN ({file_halves("review_lines")}) USING (file_name)
"""

FILE_HEAD_AND_TAIL = """
WITH measured AS (
    SELECT file_name, line, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no,
           sum(strlen(line) + 1) OVER (PARTITION BY file_name ORDER BY line_id DESC) - strlen(line) - 1 AS after
    FROM review_lines
)
SELECT file_name, 'head' AS side, line_no, line FROM measured WHERE line_no <= 5
UNION ALL
SELECT file_name, 'tail', line_no, line FROM measured WHERE after < 1024
"""

POKES_OVERWRITE_LOAD = "SELECT foo, bar FROM pokes"

REVIEW_CSV_LOAD = f"""
SELECT line_id,
       CASE WHEN fields IS NULL THEN 'malformed'
            WHEN fields[1] IS NULL AND fields[2] IS NULL THEN 'empty'
            WHEN NOT regexp_full_match(fields[2], '[0-9]{{1,9}}') THEN 'bad_rating'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN fields[1] END AS review,
       CASE WHEN status = 'ok' THEN TRY_CAST(fields[2] AS INTEGER) END AS rating
FROM ({csv_records("review_lines", 2)})
"""

NUMERIC_CSV_VALIDATION = f"""
WITH kinds AS (
    SELECT *, CASE WHEN line_id = min(line_id) OVER (PARTITION BY file_name) THEN 'header'
                   WHEN line = '' THEN 'blank'
                   WHEN len(string_split(line, ',')) <> 6 THEN 'width'
                   WHEN list_bool_and([{is_decimal("f")} FOR f IN string_split(line, ',')]) THEN 'good'
                   ELSE 'text' END AS kind
    FROM insurance_lines
)
SELECT file_name,
       bool_or(kind = 'header' AND line = 'age,sex,bmi,children,smoker,charges') AS header_ok,
       count(*) FILTER (kind = 'blank') AS blank_lines,
       count(*) FILTER (kind = 'width') AS wrong_width,
       count(*) FILTER (kind = 'text') AS not_numeric,
       count(*) FILTER (kind = 'good') AS good_lines,
       min(line_id) FILTER (kind IN ('blank', 'width', 'text')) AS first_bad_line_id,
       header_ok AND first_bad_line_id IS NULL AND good_lines > 0 AS accepted
FROM kinds GROUP BY file_name
"""

CSV_TYPE_INFERENCE = f"""
WITH split AS (
    SELECT file_name, string_split(line, ',') AS fields,
           row_number() OVER (PARTITION BY file_name ORDER BY line_id) = 1 AS is_header
    FROM insurance_lines
),
cells AS (
    SELECT file_name, is_header, len(fields) AS width, unnest(fields) AS field,
           CAST(unnest(range(len(fields))) AS INTEGER) AS position
    FROM split
),
body AS (SELECT file_name, width, position, trim(field, ' ') AS v FROM cells WHERE NOT is_header)
SELECT file_name, position, field AS column_name,
       CASE WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]{{1,18}}')) FILTER (v <> '') THEN 'integer'
            WHEN bool_and({is_decimal("v")}) FILTER (v <> '') THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (v <> '') AS filled_values,
       count(*) FILTER (v = '') AS empty_values
FROM cells LEFT JOIN body USING (file_name, width, position)
WHERE is_header GROUP BY file_name, position, field
"""
