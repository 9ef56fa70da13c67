"""Jobs over the raw feeds: validation, quarantine, fail-fast reading, merges, late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast import runtime
from starcast.operators import features as feat
from starcast.operators import merge
from starcast.sources import product_feed, review_feed, tables


def _parsed_review_lines(spark: SparkSession, folder: str) -> DataFrame:
    return review_feed.parse(tables.review_lines(spark, folder))


def read_review_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the clean feed with defaults; the job fails on the first malformed line."""
    return review_feed.read_review_lines(tables.load(spark, folder, "clean_review_lines"))


def split_review_feed(parsed: DataFrame, name: str = "review_feed") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write accepted reviews (defaults applied) and rejected lines to the shared folder.

    The parse is written once and both outputs are projections of it, so the
    feed is read and parsed a single time. Returns (verdicts, accepted,
    quarantine) read back from the written tables.
    """
    spark = parsed.sparkSession
    base = runtime.new_table_path(spark, name)
    verdicts = runtime.write_table(
        parsed.select("line_no", "received_at", "line", "accepted", "reason",
                      "reviewer_id", "asin", "reviewer_name", "helpful", "review_text", "overall", "summary",
                      "unix_review_time", "review_time"),
        f"{base}/parsed",
    )
    accepted = runtime.write_table(review_feed.with_defaults(verdicts.where("accepted")), f"{base}/accepted")
    quarantine = runtime.write_table(
        verdicts.where(~F.col("accepted")).select("line_no", "received_at", "reason", "line"), f"{base}/quarantine"
    )
    return verdicts, accepted, quarantine


def quarantine_review_lines(spark: SparkSession, folder: str) -> DataFrame:
    verdicts, _, _ = split_review_feed(_parsed_review_lines(spark, folder))
    return verdicts.select("line_no", "accepted", "reason")


def merge_review_feed(spark: SparkSession, table_path: str, lines: DataFrame) -> DataFrame:
    """Append the feed's new reviews to the review table at ``table_path``; return the table.

    Rejected lines go to a quarantine table. The new rows are computed
    against the table as it is, written to the shared folder first, and only
    then appended as new files of the table, so the table is never read and
    written by one job. Running the same feed again appends nothing.
    """
    verdicts, _, _ = split_review_feed(review_feed.parse(lines))
    table = spark.read.parquet(table_path)
    delta = runtime.materialize(merge.new_reviews(table, review_feed.feed_reviews(verdicts)), "review_delta")
    delta.write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)


def append_review_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The review table after merging the feed, written as a table of its own.

    The dataset's review table is copied once into the shared folder and the
    feed is merged into that copy.
    """
    target = runtime.new_table_path(spark, "reviews_merged")
    tables.reviews(spark, folder).write.parquet(target)
    return merge_review_feed(spark, target, tables.review_lines(spark, folder))


def late_review_lines(spark: SparkSession, folder: str) -> DataFrame:
    return review_feed.late_review_lines(_parsed_review_lines(spark, folder))


def read_product_lines(spark: SparkSession, folder: str) -> DataFrame:
    return product_feed.read_product_lines(tables.product_lines(spark, folder))


def valid_products(spark: SparkSession, folder: str) -> DataFrame:
    return product_feed.valid_products(tables.product_lines(spark, folder)).select("line_no", "asin", "price")


def upsert_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product table after applying the feed, written to the shared folder."""
    valid = product_feed.valid_products(tables.product_lines(spark, folder))
    merged = product_feed.upsert_products(tables.products(spark, folder), valid)
    return runtime.materialize(merged, "products_upserted")


def prepare_features_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table built from the two raw feeds instead of the prepared tables.

    Rejected review lines go to a quarantine table and do not stop the job;
    invalid product lines are left out; the feature table is written.
    """
    _, accepted, _ = split_review_feed(_parsed_review_lines(spark, folder), "review_feed_for_features")
    reviews = accepted.select(
        "reviewer_id", "asin", F.col("overall"),
    )
    listings = product_feed.priced_listings(product_feed.valid_products(tables.product_lines(spark, folder)))
    return runtime.materialize(feat.prepare_features(reviews, listings), "features_from_lines")


def features_from_json_files(spark: SparkSession, reviews_path: str, products_path: str,
                             fail_fast: bool = True) -> DataFrame:
    """The feature table from review and product metadata JSON-lines files.

    With ``fail_fast`` a malformed review line fails the job, as the original
    program did; otherwise bad review lines go to a quarantine table and the
    job goes on. Product lines that do not parse are always left out.
    """
    lines = review_feed.text_lines(spark, reviews_path)
    if fail_fast:
        reviews = review_feed.read_review_lines(lines)
    else:
        _, reviews, _ = split_review_feed(review_feed.parse(lines), "review_files")
    listings = product_feed.priced_listings(product_feed.valid_products(review_feed.text_lines(spark, products_path)))
    return runtime.materialize(feat.prepare_features(reviews, listings), "features_from_files")
