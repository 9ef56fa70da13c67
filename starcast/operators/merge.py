"""Idempotent merges of feed rows into existing tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions import row_digest
from starcast.sources.tables import REVIEW_COLUMNS


def _row_digest() -> Column:
    """SHA-256 of a review row; rows have the same one when all nine columns are equal, NULL matching NULL."""
    number = {"overall": F.col("overall") + F.lit(0.0)}  # -0.0 equals 0.0
    return F.unhex(row_digest(*[number.get(c, F.col(c)) for c in REVIEW_COLUMNS]))


def new_reviews(reviews: DataFrame, feed: DataFrame) -> DataFrame:
    """Distinct feed reviews equal to no existing review row (all nine columns, NULL matching NULL).

    Rows are compared by their digests. Table and feed are read once each, and only
    digests of the table are shuffled, never its texts.
    """
    known = reviews.select(_row_digest().alias("_digest"))
    fresh = feed.select(*REVIEW_COLUMNS, _row_digest().alias("_digest")).dropDuplicates(["_digest"])
    return fresh.join(known, "_digest", "left_anti").select(*REVIEW_COLUMNS)


def append_reviews(reviews: DataFrame, feed: DataFrame) -> DataFrame:
    """The review table after the merge: every existing row plus the new feed rows."""
    return reviews.select(*REVIEW_COLUMNS).unionByName(new_reviews(reviews, feed))
