"""DuckDB reference query for the scoring job in ``charges``."""

from tallyfit.plans.shared_sql import (
    DEPLOYED_PREDICTION,
    MEASURES,
    lines_without_header,
    is_decimal,
    scale,
)

_FIELDS = ", ".join(
    f"CAST(fields[{i}] AS DOUBLE) AS {name}" for i, name in enumerate(MEASURES, 1)
)

NUMERIC_LINES = f"""
SELECT line_id, file_name, {_FIELDS}
FROM (SELECT *, string_split(line, ',') AS fields FROM ({lines_without_header("insurance_lines")}))
WHERE len(fields) = 6 AND list_bool_and([{is_decimal("f")} FOR f IN fields])
"""

INSURANCE_SCORE_JOB = f"""
SELECT line_id, file_name, {DEPLOYED_PREDICTION} AS prediction
FROM (
    SELECT * REPLACE (
        {scale("age", "min(age) OVER file", "max(age) OVER file")} AS age,
        {scale("bmi", "min(bmi) OVER file", "max(bmi) OVER file")} AS bmi
    )
    FROM ({NUMERIC_LINES}) WINDOW file AS (PARTITION BY file_name)
)
"""
