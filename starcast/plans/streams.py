"""Streaming jobs run to completion over a dataset folder.

Each job streams its table from the folder, drains it (``availableNow``),
and returns the current result read back from its sink. The checkpoint and
sink live in a fresh folder under the shared checkpoint folder; a caller
that wants to resume passes the same :class:`StreamRun` base again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import scaling
from starcast.plans.features import feature_table
from starcast.plans.ridge import zscore_fit
from starcast.sources import tables
from starcast.streaming import bursts, feed, ratings, scores, upkeep
from starcast.streaming import sink as sinks


def _reviews_stream(spark: SparkSession, folder: str) -> DataFrame:
    path = tables.table_path(folder, "reviews")
    return ratings.reviews_stream(spark, path, tables.reviews(spark, folder).schema)


def streaming_item_ratings(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    run = sinks.StreamRun(spark, "item_ratings", base)
    ratings.ingest(ratings.item_totals(_reviews_stream(spark, folder)), run.output(), run.checkpoint(), ["asin"])
    return ratings.read_item_ratings(spark, run.output())


def streaming_monthly_item_ratings(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    run = sinks.StreamRun(spark, "monthly_item_ratings", base)
    ratings.ingest(ratings.monthly_item_totals(_reviews_stream(spark, folder)), run.output(), run.checkpoint(), ["asin", "month_start"])
    return ratings.read_monthly_item_ratings(spark, run.output())


def streaming_user_bias(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    run = sinks.StreamRun(spark, "user_bias", base)
    ratings.ingest(ratings.user_totals(_reviews_stream(spark, folder)), run.output(), run.checkpoint(), ["reviewer_id"])
    return ratings.read_user_bias(spark, run.output())


def streaming_five_core_screen(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    run = sinks.StreamRun(spark, "five_core_screen", base)
    ratings.ingest(ratings.id_totals(_reviews_stream(spark, folder)), run.output(), run.checkpoint(), ["kind", "id"])
    return ratings.read_five_core_screen(spark, run.output())


def streaming_review_bursts(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Runs of reviews of one product, which may be campaigns."""
    run = sinks.StreamRun(spark, "review_bursts", base)
    ratings.ingest(bursts.daily_totals(_reviews_stream(spark, folder)), run.output(), run.checkpoint(), bursts.DAY_KEYS)
    return bursts.read_bursts(spark, run.output())


def streaming_review_ingest(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    run = sinks.StreamRun(spark, "review_ingest", base)
    feed.run_ingest(spark, tables.table_path(folder, "review_lines"), run)
    return feed.read_ingested(spark, run)


def streaming_feature_refresh(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    run = sinks.StreamRun(spark, "feature_refresh", base)
    feed.run_ingest(spark, tables.table_path(folder, "review_lines"), run)
    upkeep.refresh_features(spark, run, tables.reviews(spark, folder), tables.products(spark, folder))
    return upkeep.read_features(spark, run)


def streaming_rating_scores(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Each arriving review's predicted stars, by the ridge model of the stored reviews."""
    run = sinks.StreamRun(spark, "rating_scores", base)
    features = feature_table(spark, folder)
    stats = scaling.feature_statistics(features)
    scorer = scores.line_scorer(tables.reviews(spark, folder), tables.products(spark, folder), stats, zscore_fit(features, stats).model)
    feed.run_ingest(spark, tables.table_path(folder, "review_lines"), run, store=scorer)
    return scores.read_scores(spark, run)


def streaming_model_monitor(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    run = sinks.StreamRun(spark, "model_monitor", base)
    stream = spark.readStream.schema(feed.PREDICTIONS_SCHEMA).parquet(
        sinks.stream_path(tables.table_path(folder, "predictions")))
    sinks.run_to_end(feed.monitor_totals(stream), sinks.ChangelogSink(run.output(), keys=["model_id", "split"]), run.checkpoint(), "update")
    return feed.read_monitor(spark, run.output())
