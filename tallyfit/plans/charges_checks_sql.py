"""DuckDB reference queries for the jobs in ``charges_checks`` that do not train a model."""

from tallyfit.plans.shared_sql import DEPLOYED_PREDICTION, VALID_INSURANCE, r2, scaled

_SCORED = f"""
usable AS ({VALID_INSURANCE}),
scored AS (SELECT *, {DEPLOYED_PREDICTION} AS prediction FROM ({scaled("usable", "usable")}))
"""

MODEL_EVALUATION_BY_SEGMENT = f"""
WITH {_SCORED}
SELECT dimension, level, count(*) AS row_count, {r2("charges", "prediction")} AS r2,
       sqrt(avg((charges - prediction) ** 2)) AS rmse, avg(charges - prediction) AS mean_residual
FROM (UNPIVOT (SELECT *, 0e0 AS "all" FROM scored) ON "all", sex, smoker, children INTO NAME dimension VALUE level)
GROUP BY dimension, level
"""

PREDICTION_DECILES = f"""
WITH {_SCORED}
SELECT CAST(10 * place // n + 1 AS INTEGER) AS decile, count(*) AS row_count, avg(prediction) AS mean_prediction,
       avg(charges) AS mean_charges, avg(abs(charges - prediction)) AS mean_abs_error
FROM (
    SELECT *, row_number() OVER (ORDER BY round(prediction, 6), row_id) - 1 AS place, count(*) OVER () AS n
    FROM scored
)
GROUP BY decile
"""
