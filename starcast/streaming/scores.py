"""Star predictions for reviews as they arrive.

A linear model scores every accepted line of the review feed with the features of its
product and reviewer as the stored tables have them, which the feed does not change. The
rating that the line gives is passed along and never takes part in its prediction.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast import FEATURES, runtime
from starcast.functions import stars
from starcast.operators import features as feat
from starcast.operators import ratings, scaling, skew
from starcast.operators.linear import LinearModel
from starcast.streaming import feed
from starcast.streaming import sink as sinks

SCORE_COLUMNS = ("line_no", "reviewer_id", "asin", "price", "rating", "prediction", "stars")


def line_scorer(reviews: DataFrame, products: DataFrame, stats: Sequence[scaling.FeatureStats],
                model: LinearModel | None) -> Callable[[DataFrame], DataFrame]:
    """A function that scores accepted lines with a model of z-scored features; without a model predictions are NULL.

    A line has one row per priced listing of its product, or one with NULL price. Lines of
    products and reviewers with many stored reviews are spread over several tasks.
    """
    totals = feat.written_totals(reviews)
    users = runtime.materialize(ratings.user_mean_rating(totals), "reviewer-means")
    items = runtime.materialize(feat.item_features(reviews, products), "product-features")
    hot_users = runtime.materialize(ratings.hot_reviewers(totals), "hot-reviewers")
    hot_items = runtime.materialize(
        skew.hot_keys(items, "asin", "item_review_count", totals.agg(F.sum("n")).scalar()).distinct(), "hot-products")
    scaled = scaling.zscore_columns(stats)
    prediction = F.lit(None).cast("double")
    if model is not None:
        prediction = reduce(add, [F.lit(w) * scaled[c] for w, c in zip(model.weights, FEATURES, strict=True)]) + F.lit(model.bias)

    def score(accepted: DataFrame) -> DataFrame:
        ids = [F.coalesce(c, F.lit("")).alias(c) for c in ("reviewer_id", "asin")]
        lines = accepted.select("line_hash", "line_no", *ids, F.col("overall").alias("rating"))
        lines = skew.salted_join(lines, items, "asin", hot_items, ["line_no"], "left")
        lines = skew.salted_join(lines, users, "reviewer_id", hot_users, ["line_no"], "left")
        return lines.withColumn("prediction", prediction).withColumn("stars", stars("prediction")).select("line_hash", *SCORE_COLUMNS)

    return score


def read_scores(spark: SparkSession, run: sinks.StreamRun) -> DataFrame:
    """The scores of each distinct line text's first delivery."""
    return feed.first_deliveries(spark, run).select(*SCORE_COLUMNS)
