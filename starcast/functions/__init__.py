"""Column expressions shared by the jobs; all are Spark built-ins."""

from starcast.functions.columns import (
    calendar_seconds,
    feature_vector,
    linear_prediction,
    row_digest,
    split_label,
    split_hash,
    star_error,
    stars,
    whole_rating,
)

__all__ = [
    "calendar_seconds",
    "feature_vector",
    "linear_prediction",
    "row_digest",
    "split_label",
    "split_hash",
    "star_error",
    "stars",
    "whole_rating",
]
