"""Bursts of reviews: runs of a product's reviews with no pause of more than a day.

All reviews of a product on one UTC day belong to one run, so the state store needs only one row
per product and day, and runs are put together from these rows when the table is read. No row is
dropped for lateness: a late review changes its own day, and with it may start a run, lengthen
one or join two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcast.operators.ratings import rating_triples
from starcast.streaming import sink as sinks

PAUSE = 86400
"""Seconds without a review after which a new run starts."""
DAY_KEYS = ["asin", "day"]
DAY_VALUES = ["first_time", "last_time", "n", "rating_sum", "least_reviewer", "greatest_reviewer"]


def daily_totals(reviews: DataFrame) -> DataFrame:
    """What a day of a product adds to its run; rows without a time are left out."""
    rows = rating_triples(reviews.where(F.col("unix_review_time").isNotNull()), "unix_review_time")
    return rows.groupBy("asin", F.expr(f"floor(unix_review_time / {PAUSE}D)").alias("day")).agg(
        F.min("unix_review_time").alias("first_time"), F.max("unix_review_time").alias("last_time"), F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("rating_sum"), F.min("reviewer_id").alias("least_reviewer"), F.max("reviewer_id").alias("greatest_reviewer"),
    )


def read_bursts(spark: SparkSession, out: str) -> DataFrame:
    """``(asin, first_time, last_time, n, mean_rating)`` of every run with at least two reviewers."""
    days = sinks.latest(spark, out, DAY_KEYS, DAY_VALUES)
    order = Window.partitionBy("asin").orderBy("day")
    pause = F.col("first_time") - F.lag("last_time").over(order)
    runs = days.withColumn("_starts", F.coalesce(pause > PAUSE, F.lit(True)).cast("int")).withColumn("_run", F.sum("_starts").over(order))
    found = runs.groupBy("asin", "_run").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"), F.sum("n").alias("n"), F.sum("rating_sum").alias("s"),
        F.min("least_reviewer").alias("least"), F.max("greatest_reviewer").alias("greatest"),
    )
    return found.where("least <> greatest").select("asin", "first_time", "last_time", "n", (F.col("s") / F.col("n")).alias("mean_rating"))


REVIEW_BURSTS_SQL = """
WITH r AS (SELECT coalesce(asin, '') AS asin, coalesce(reviewer_id, '') AS reviewer_id, coalesce(overall, 0.0) AS rating,
                  unix_review_time AS t FROM reviews WHERE unix_review_time IS NOT NULL),
c AS (SELECT *, CASE WHEN t - lag(t) OVER w <= 86400 THEN 0 ELSE 1 END AS starts FROM r WINDOW w AS (PARTITION BY asin ORDER BY t)),
b AS (SELECT *, sum(starts) OVER (PARTITION BY asin ORDER BY t) AS run FROM c)
SELECT asin, min(t) AS first_time, max(t) AS last_time, count(*) AS n, avg(rating) AS mean_rating
FROM b GROUP BY asin, run HAVING count(DISTINCT reviewer_id) >= 2
"""
