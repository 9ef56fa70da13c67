"""Parquet tables of a dataset folder.

A dataset folder holds one parquet table per name: ``reviews``, ``products``,
``product_lines``, ``review_lines``, ``candidate_models`` and ``predictions``.
Readers return lazy DataFrames; Catalyst prunes the columns each job uses
down into the parquet scan and pushes its filters there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REVIEW_COLUMNS = (
    "reviewer_id",
    "asin",
    "reviewer_name",
    "helpful",
    "review_text",
    "overall",
    "summary",
    "unix_review_time",
    "review_time",
)

REVIEWS_DDL = (
    "reviewer_id string, asin string, reviewer_name string, helpful array<int>, "
    "review_text string, overall double, summary string, unix_review_time bigint, "
    "review_time string"
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of the dataset folder."""
    return spark.read.parquet(table_path(folder, name))


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "reviews")


def products(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "products")


def product_lines(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "product_lines")


def review_lines(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "review_lines")


def candidate_models(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "candidate_models")


def predictions(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "predictions")
