"""DuckDB reference queries for the non-iterative jobs in ``vector_models``."""

_ALL_FINITE = "len(features) = len([x FOR x IN features IF isfinite(x)])"

VALID_FEATURES = f"len(features) = 3 AND {_ALL_FINITE}"

PRESET_PREDICTION = (
    "features[1] * 1.0e0 + features[2] * 0.2e0 + features[3] * 0.6e0 + 1"
)

VECTOR_DIMENSION_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, vector_size, count(*) AS row_count,
           count(*) FILTER (NOT {_ALL_FINITE}) AS bad_features,
           count(*) FILTER (isfinite(targets) IS NOT TRUE) AS bad_targets,
           coalesce(vector_size = (SELECT arg_min(len(features), point_id) FROM {table}), false) AS is_first_size
    FROM (SELECT *, CAST(coalesce(len(features), -1) AS INTEGER) AS vector_size FROM {table}) GROUP BY vector_size
    """ for table in ("labelled_points", "wide_points"))

POINT_GRADIENTS = f"""
SELECT point_id, [-2 * (targets - ({PRESET_PREDICTION})) * x FOR x IN list_append(features, 1)] AS gradient
FROM labelled_points WHERE {VALID_FEATURES} AND isfinite(targets)
"""

GRADIENT_STEP = f"""
WITH model(position, coefficient) AS (VALUES (0, 1.0e0), (1, 0.2e0), (2, 0.6e0), (3, 1.0e0))
SELECT position, avg(own[position + 1]) AS gradient, coefficient - 0.01e0 * gradient AS updated,
       count(own) AS rows_used
FROM model LEFT JOIN (SELECT gradient AS own FROM ({POINT_GRADIENTS})) ON true GROUP BY position, coefficient
"""

SQL_MODEL_SCORING = f"""
SELECT point_id, CASE WHEN {VALID_FEATURES} THEN {PRESET_PREDICTION} END AS preds FROM labelled_points
"""
