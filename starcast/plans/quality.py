"""Data-quality jobs over the review table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import quality
from starcast.sources import tables


def review_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.review_quality_report(tables.reviews(spark, folder))


def repeated_review_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_review_keys(tables.reviews(spark, folder))


def five_core_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.five_core_check(tables.reviews(spark, folder))


def five_core_extract(spark: SparkSession, folder: str) -> DataFrame:
    return quality.five_core_extract(tables.reviews(spark, folder))


def approx_item_reviewer_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_item_reviewer_counts(tables.reviews(spark, folder))


def approx_user_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_user_item_counts(tables.reviews(spark, folder))


def helpfulness_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.helpfulness_report(tables.reviews(spark, folder))
