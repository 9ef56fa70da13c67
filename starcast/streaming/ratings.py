"""Streaming rating aggregates: per product, per product and month, per reviewer.

Each job keeps decomposable sums (count and rating sum) in Spark's state
store, keyed by the group, with no watermark: no row is dropped for
lateness, so a late review still counts in its own group or month. Means
and coefficients are derived from the sums when the table is read, which
makes the result independent of how arrivals are grouped into batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions import calendar_seconds
from starcast.operators.ratings import rating_triples
from starcast.streaming import sink as sinks


def reviews_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(sinks.stream_path(path))


def month_start(unix_seconds: Column) -> Column:
    """First instant of the UTC calendar month holding ``unix_seconds``, independent of the session time zone.

    It is NULL for times outside the years 1 to 9999; their rows are counted together.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(calendar_seconds(unix_seconds) / F.lit(86400)).cast("int"))
    first = F.trunc(day, "month")
    return F.timestamp_seconds(F.datediff(first, F.lit("1970-01-01").cast("date")).cast("bigint") * F.lit(86400))


def item_totals(reviews: DataFrame) -> DataFrame:
    return rating_triples(reviews).groupBy("asin").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"))


def monthly_item_totals(reviews: DataFrame) -> DataFrame:
    rows = reviews.where(F.col("unix_review_time").isNotNull()).select(
        F.coalesce("asin", F.lit("")).alias("asin"),
        month_start(F.col("unix_review_time")).alias("month_start"),
        F.coalesce("overall", F.lit(0.0)).alias("rating"),
    )
    return rows.groupBy("asin", "month_start").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"))


def user_totals(reviews: DataFrame) -> DataFrame:
    return rating_triples(reviews).groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"))


def id_totals(reviews: DataFrame) -> DataFrame:
    """Review rows of every reviewer and every product, in one aggregate."""
    ids = [F.struct(F.lit(kind).alias("kind"), F.coalesce(c, F.lit("")).alias("id")) for kind, c in (("reviewer", "reviewer_id"), ("product", "asin"))]
    return reviews.select(F.explode(F.array(*ids)).alias("_id")).select("_id.*").groupBy("kind", "id").agg(F.count(F.lit(1)).alias("n_rows"))


def ingest(stream_totals: DataFrame, out: str, checkpoint: str, keys: Sequence[str]) -> None:
    """Run an update-mode aggregate by ``keys`` into a changelog until the input is drained."""
    sinks.run_to_end(stream_totals, sinks.ChangelogSink(out, keys=keys), checkpoint, "update")


def read_item_ratings(spark: SparkSession, out: str) -> DataFrame:
    t = sinks.latest(spark, out, ["asin"], ["n", "rating_sum"])
    return t.select("asin", F.col("n").alias("item_review_count"),
                    (F.col("rating_sum") / F.col("n")).alias("item_mean_rating"))


def read_monthly_item_ratings(spark: SparkSession, out: str) -> DataFrame:
    t = sinks.latest(spark, out, ["asin", "month_start"], ["n", "rating_sum"])
    return t.select("asin", "month_start", "n", (F.col("rating_sum") / F.col("n")).alias("mean_rating"))


def read_user_bias(spark: SparkSession, out: str) -> DataFrame:
    t = sinks.latest(spark, out, ["reviewer_id"], ["n", "rating_sum"])
    mu = t.agg(F.try_divide(F.sum("rating_sum"), F.sum("n"))).scalar()
    mean = F.col("rating_sum") / F.col("n")
    return t.select("reviewer_id", mean.alias("user_mean_rating"), F.try_divide(mu, mean).alias("coefficient"))


def read_five_core_screen(spark: SparkSession, out: str, k: int = 5) -> DataFrame:
    """Each id's review count and whether it still falls short of the 5-core."""
    return sinks.latest(spark, out, ["kind", "id"], ["n_rows"]).withColumn("under_5", F.col("n_rows") < k)
