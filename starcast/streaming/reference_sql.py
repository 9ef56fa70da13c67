"""Reference SQL (DuckDB dialect) of what the streaming jobs hold once all input has arrived."""

from __future__ import annotations

from starcast.operators.metrics import EVALUATION_REPORT_SQL

STREAMING_ITEM_RATINGS_SQL = """
SELECT coalesce(asin, '') AS asin, count(*) AS item_review_count, avg(coalesce(overall, 0.0)) AS item_mean_rating
FROM reviews GROUP BY 1
"""

STREAMING_MONTHLY_ITEM_RATINGS_SQL = """
SELECT coalesce(asin, '') AS asin,
       date_trunc('month', to_timestamp(unix_review_time) AT TIME ZONE 'UTC') AS month_start,
       count(*) AS n, avg(coalesce(overall, 0.0)) AS mean_rating
FROM reviews WHERE unix_review_time IS NOT NULL GROUP BY 1, 2
"""

STREAMING_USER_BIAS_SQL = """
WITH r AS (SELECT coalesce(reviewer_id, '') AS reviewer_id, coalesce(overall, 0.0) AS rating FROM reviews),
     g AS (SELECT avg(rating) AS mu FROM r),
     u AS (SELECT reviewer_id, avg(rating) AS mu_u FROM r GROUP BY 1)
SELECT reviewer_id, mu_u AS user_mean_rating, CASE WHEN mu_u = 0 THEN NULL ELSE mu / mu_u END AS coefficient
FROM u, g
"""

STREAMING_MODEL_MONITOR_SQL = (
    "SELECT model_id, split, n, n_unscored, mad, rmse, accuracy_pct FROM (" + EVALUATION_REPORT_SQL + ")"
)

STREAMING_FIVE_CORE_SCREEN_SQL = """
SELECT 'reviewer' AS kind, coalesce(reviewer_id, '') AS id, count(*) AS n_rows, count(*) < 5 AS under_5 FROM reviews GROUP BY 2
UNION ALL
SELECT 'product', coalesce(asin, ''), count(*), count(*) < 5 FROM reviews GROUP BY 2
"""
