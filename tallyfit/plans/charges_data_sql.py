"""DuckDB reference queries for the jobs in ``charges_data`` that have exact results."""

from itertools import combinations

from tallyfit.plans.shared_sql import MEASURES, VALID_INSURANCE, held_out, scale, scaled

HOLDOUT_SPLIT = f"""
SELECT row_id, position, CASE WHEN validates THEN 'validation' ELSE 'train' END AS split
FROM ({held_out("insurance", "row_id")})
"""

SCALED_FEATURE_VECTORS = f"""
WITH usable AS ({VALID_INSURANCE})
SELECT row_id, [age, sex, bmi, children, smoker] AS features, charges AS targets FROM ({scaled("usable", "usable")})
"""

SCALING_DRIFT_BY_FILE = f"""
WITH trained AS (
    SELECT feature, min(x) AS train_min, max(x) AS train_max
    FROM (UNPIVOT insurance ON age, bmi INTO NAME feature VALUE x) WHERE isfinite(x) GROUP BY feature
),
readings AS (
    SELECT *, min(x) OVER file AS file_min, max(x) OVER file AS file_max
    FROM (UNPIVOT (SELECT DISTINCT * FROM applicants) ON age, bmi INTO NAME feature VALUE x) WHERE isfinite(x)
    WINDOW file AS (PARTITION BY file_name, feature)
)
SELECT file_name, feature, file_min, file_max, train_min, train_max,
       count(*) FILTER (x < train_min OR x > train_max) AS outside,
       max(abs({scale("x", "file_min", "file_max")} - {scale("x", "train_min", "train_max")}))
           FILTER (train_min IS NOT NULL) AS max_shift
FROM readings LEFT JOIN trained USING (feature) GROUP BY ALL
"""

FEATURE_CORRELATIONS = f"WITH usable AS ({VALID_INSURANCE})" + " UNION ALL ".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b,
           CASE WHEN max({a}) > min({a}) AND max({b}) > min({b}) THEN corr({a}, {b}) END AS correlation,
           count(*) AS rows_used
    FROM usable
    """ for a, b in combinations(MEASURES, 2))
