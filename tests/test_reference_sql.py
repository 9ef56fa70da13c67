"""Every job with a reference SQL statement returns the same rows as DuckDB running it.

Runs on the sf0.01 dataset and on the small dataset of odd rows (NULL ids,
repeated rows and keys, zero ratings, sentinel prices).
"""

from __future__ import annotations

import pytest

from starcast.operators import features as feat
from starcast.operators import history, metrics, quality, ratings, reference_sql, scaling, split
from starcast.plans import features as F
from starcast.plans import models as M
from starcast.plans import quality as Q
from starcast.plans import ridge as R
from starcast.plans import streams as S
from starcast.plans import feeds as FD
from starcast.sources import feed_sql
from starcast.sources import reference_sql as sink_sql
from starcast.streaming import bursts
from starcast.streaming import reference_sql as stream_sql
from tests.conftest import approx_equal, rows_of, sql_rows

CASES = {
    "rating_triples": (F.rating_triples, ratings.RATING_TRIPLES_SQL),
    "user_rating_totals": (F.user_rating_totals, ratings.USER_RATING_TOTALS_SQL),
    "user_mean_rating": (F.user_mean_rating, ratings.USER_MEAN_RATING_SQL),
    "global_mean_rating": (F.global_mean_rating, ratings.GLOBAL_MEAN_RATING_SQL),
    "user_bias_coefficient": (F.user_bias_coefficient, ratings.USER_BIAS_COEFFICIENT_SQL),
    "adjusted_ratings": (F.adjusted_ratings, ratings.ADJUSTED_RATINGS_SQL),
    "item_review_count": (F.item_review_count, ratings.ITEM_REVIEW_COUNT_SQL),
    "item_mean_rating": (F.item_mean_rating, ratings.ITEM_MEAN_RATING_SQL),
    "item_adjusted_rating": (F.item_adjusted_rating, ratings.ITEM_ADJUSTED_RATING_SQL),
    "priced_products": (F.priced_products, feat.PRICED_PRODUCTS_SQL),
    "priced_review_count": (F.priced_review_count, feat.PRICED_REVIEW_COUNT_SQL),
    "item_features": (F.item_features, feat.ITEM_FEATURES_SQL),
    "reviews_with_user_mean": (F.reviews_with_user_mean, feat.REVIEWS_WITH_USER_MEAN_SQL),
    "prepare_features": (F.prepare_features, feat.PREPARE_FEATURES_SQL),
    "feature_range_stats": (F.feature_range_stats, scaling.FEATURE_RANGE_STATS_SQL),
    "feature_stddev_stats": (F.feature_stddev_stats, scaling.FEATURE_STDDEV_STATS_SQL),
    "mean_normalize": (F.mean_normalize, scaling.MEAN_NORMALIZE_SQL),
    "zscore_normalize": (F.zscore_normalize, scaling.ZSCORE_NORMALIZE_SQL),
    "zscore_normalize_train_stats": (F.zscore_normalize_train_stats, scaling.ZSCORE_NORMALIZE_TRAIN_STATS_SQL),
    "assemble_features": (F.assemble_features, scaling.ASSEMBLE_FEATURES_SQL),
    "train_validation_split": (F.train_validation_split, split.TRAIN_VALIDATION_SPLIT_SQL),
    "feature_label_correlation": (F.feature_label_correlation, scaling.FEATURE_LABEL_CORRELATION_SQL),
    "point_in_time_features": (F.point_in_time_features, history.POINT_IN_TIME_FEATURES_SQL),
    "helpfulness_report": (Q.helpfulness_report, quality.HELPFULNESS_REPORT_SQL),
    "streaming_five_core_screen": (S.streaming_five_core_screen, stream_sql.STREAMING_FIVE_CORE_SCREEN_SQL),
    "streaming_review_bursts": (S.streaming_review_bursts, bursts.REVIEW_BURSTS_SQL),
    "write_features": (F.write_features, sink_sql.WRITE_FEATURES_SQL),
    "write_global_mean": (F.write_global_mean, sink_sql.WRITE_GLOBAL_MEAN_SQL),
    "linear_predict": (M.linear_predict, reference_sql.LINEAR_PREDICT_SQL),
    "population_fitness": (M.population_fitness, reference_sql.POPULATION_FITNESS_SQL),
    "best_candidate": (M.best_candidate, reference_sql.BEST_CANDIDATE_SQL),
    "candidate_ranking": (M.candidate_ranking, reference_sql.CANDIDATE_RANKING_SQL),
    "candidate_evaluation_report": (M.candidate_evaluation_report, reference_sql.CANDIDATE_EVALUATION_REPORT_SQL),
    "bias_corrected_baseline_report": (M.bias_corrected_baseline_report,
                                       reference_sql.BIAS_CORRECTED_BASELINE_REPORT_SQL),
    "star_predictions": (M.star_predictions, metrics.STAR_PREDICTIONS_SQL),
    "evaluation_report": (M.evaluation_report, metrics.EVALUATION_REPORT_SQL),
    "rating_mad": (M.rating_mad, metrics.RATING_MAD_SQL),
    "rating_rmse": (M.rating_rmse, metrics.RATING_RMSE_SQL),
    "rating_accuracy": (M.rating_accuracy, metrics.RATING_ACCURACY_SQL),
    "error_distribution": (M.error_distribution, metrics.ERROR_DISTRIBUTION_SQL),
    "ridge_fit": (R.ridge_fit, reference_sql.RIDGE_FIT_SQL),
    "ridge_raw_fit": (R.ridge_raw_fit, reference_sql.RIDGE_RAW_FIT_SQL),
    "ridge_grid": (R.ridge_grid, reference_sql.RIDGE_GRID_SQL),
    "ridge_predict": (R.ridge_predict, reference_sql.RIDGE_PREDICT_SQL),
    "ridge_grid_report": (R.ridge_grid_report, reference_sql.RIDGE_GRID_REPORT_SQL),
    "review_quality_report": (Q.review_quality_report, quality.REVIEW_QUALITY_REPORT_SQL),
    "repeated_review_keys": (Q.repeated_review_keys, quality.REPEATED_REVIEW_KEYS_SQL),
    "five_core_check": (Q.five_core_check, quality.FIVE_CORE_CHECK_SQL),
    "five_core_extract": (Q.five_core_extract, quality.FIVE_CORE_EXTRACT_SQL),
    "streaming_item_ratings": (S.streaming_item_ratings, stream_sql.STREAMING_ITEM_RATINGS_SQL),
    "streaming_monthly_item_ratings": (S.streaming_monthly_item_ratings,
                                       stream_sql.STREAMING_MONTHLY_ITEM_RATINGS_SQL),
    "streaming_user_bias": (S.streaming_user_bias, stream_sql.STREAMING_USER_BIAS_SQL),
    "streaming_model_monitor": (S.streaming_model_monitor, stream_sql.STREAMING_MODEL_MONITOR_SQL),
    "quarantine_review_lines": (FD.quarantine_review_lines, feed_sql.QUARANTINE_REVIEW_LINES_SQL),
    "late_review_lines": (FD.late_review_lines, feed_sql.LATE_REVIEW_LINES_SQL),
    "append_review_lines": (FD.append_review_lines, feed_sql.APPEND_REVIEW_LINES_SQL),
    "streaming_review_ingest": (S.streaming_review_ingest, feed_sql.STREAMING_REVIEW_INGEST_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert approx_equal(rows_of(job(spark, sf001)), sql_rows(sf001, sql)), name


ODD_CASES = [
    "rating_triples", "user_bias_coefficient", "item_adjusted_rating", "priced_review_count", "prepare_features",
    "feature_range_stats", "zscore_normalize", "train_validation_split", "bias_corrected_baseline_report",
    "evaluation_report", "error_distribution", "review_quality_report", "repeated_review_keys", "five_core_check",
    "five_core_extract", "write_features", "streaming_user_bias", "quarantine_review_lines", "append_review_lines",
    "streaming_review_ingest", "point_in_time_features", "helpfulness_report", "streaming_five_core_screen",
]


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_rows_match_reference_sql(spark, odd, name):
    job, sql = CASES[name]
    assert approx_equal(rows_of(job(spark, odd)), sql_rows(odd, sql)), name
