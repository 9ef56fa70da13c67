"""Reference SQL (DuckDB dialect) of what the text sinks read back."""

from __future__ import annotations

from starcast.operators.features import features_sql
from starcast.operators.ratings import GLOBAL_MEAN_RATING_SQL

WRITE_FEATURES_SQL = features_sql(
    "SELECT asin, reviewer_id, item_review_count, item_mean_rating, item_adjusted_rating, price, "
    "user_mean_rating, rating FROM f"
)

WRITE_GLOBAL_MEAN_SQL = "SELECT global_mean FROM (" + GLOBAL_MEAN_RATING_SQL + ")"
