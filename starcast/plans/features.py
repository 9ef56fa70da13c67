"""Jobs over the review and product tables: aggregates, features, scaling, split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast import runtime
from starcast.operators import features as feat
from starcast.operators import history, ratings, scaling, split
from starcast.sources import tables


def _triples(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.rating_triples(tables.reviews(spark, folder))


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table and write it to the shared folder; return the written table.

    Writing cuts the lineage for the jobs that scan the features many times
    (statistics then scaling, fits, reports) and keeps the result safe from
    executor loss. Every call reads the input tables as they are now.
    """
    plan = feat.prepare_features(tables.reviews(spark, folder), tables.products(spark, folder))
    return runtime.materialize(plan, "features")


def rating_triples(spark: SparkSession, folder: str) -> DataFrame:
    return _triples(spark, folder)


def user_rating_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.user_rating_totals(_triples(spark, folder))


def user_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.user_mean_rating(ratings.user_rating_totals(_triples(spark, folder)))


def global_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.global_mean_rating(ratings.user_rating_totals(_triples(spark, folder)))


def user_bias_coefficient(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.user_bias_coefficient(ratings.user_rating_totals(_triples(spark, folder)))


def adjusted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    reviews = tables.reviews(spark, folder)
    return feat.rated(reviews, feat.written_totals(reviews)).drop("user_mean_rating")


def item_review_count(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.item_review_count(_triples(spark, folder))


def item_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.item_mean_rating(_triples(spark, folder))


def item_adjusted_rating(spark: SparkSession, folder: str) -> DataFrame:
    reviews = tables.reviews(spark, folder)
    return ratings.item_adjusted_rating(feat.rated(reviews, feat.written_totals(reviews)))


def priced_products(spark: SparkSession, folder: str) -> DataFrame:
    return feat.priced_products(tables.products(spark, folder))


def priced_review_count(spark: SparkSession, folder: str) -> DataFrame:
    return feat.priced_review_count(tables.reviews(spark, folder), tables.products(spark, folder))


def item_features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.item_features(tables.reviews(spark, folder), tables.products(spark, folder))


def reviews_with_user_mean(spark: SparkSession, folder: str) -> DataFrame:
    return feat.reviews_with_user_mean(tables.reviews(spark, folder))


def prepare_features(spark: SparkSession, folder: str) -> DataFrame:
    return feature_table(spark, folder)


def feature_range_stats(spark: SparkSession, folder: str) -> DataFrame:
    return scaling.feature_range_stats(feature_table(spark, folder))


def feature_stddev_stats(spark: SparkSession, folder: str) -> DataFrame:
    return scaling.feature_stddev_stats(feature_table(spark, folder))


def mean_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return scaling.mean_normalize(feature_table(spark, folder))


def zscore_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return scaling.zscore_normalize(feature_table(spark, folder))


def zscore_normalize_train_stats(spark: SparkSession, folder: str) -> DataFrame:
    return scaling.zscore_normalize_train_stats(split.with_split(feature_table(spark, folder)))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    return scaling.assemble_features(feature_table(spark, folder))


def train_validation_split(spark: SparkSession, folder: str) -> DataFrame:
    return split.train_validation_split(feature_table(spark, folder))


def write_features(spark: SparkSession, folder: str) -> DataFrame:
    """Export the feature table as ';'-separated text and return the files read back."""
    from starcast.sources import sinks

    path = runtime.new_table_path(spark, "features_text")
    sinks.write_features(feature_table(spark, folder), path)
    return sinks.read_features(spark, path)


def write_global_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Save the global mean rating as a one-row dataset and return it read back."""
    from starcast.sources import sinks

    path = runtime.new_table_path(spark, "global_mean")
    sinks.write_global_mean(global_mean_rating(spark, folder), path)
    return sinks.read_global_mean(spark, path)


def feature_label_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each feature moves with the star rating, over the training rows."""
    return scaling.feature_label_correlation(split.training_rows(feature_table(spark, folder)))


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table without label leakage: each review sees earlier reviews only."""
    plan = history.point_in_time_features(tables.reviews(spark, folder), tables.products(spark, folder))
    return runtime.materialize(plan, "point-in-time-features")


def backtest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's ratings predicted by a ridge model of all earlier years."""
    return runtime.materialize(history.backtest_report(point_in_time_features(spark, folder)), "backtest-report")
