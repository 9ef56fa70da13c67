"""Reviewer and product rating aggregates.

Every review row counts, repeats included. A missing reviewer or product id
counts as the id '' and a missing rating as 0, so such rows form one group
and pull means down instead of silently dropping out of joins and averages.

Scale notes: each aggregate is a partial (map-side) aggregate followed by a
shuffle of one row per key and partition, so a reviewer or product holding a
large share of all rows never lands whole in one task. The one global value,
the mean over all reviews, is a scalar subquery over the per-reviewer totals
that Spark computes once and inlines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators import skew


def rating_triples(reviews: DataFrame, *more: str) -> DataFrame:
    """(reviewer_id, asin, rating) per review row with defaults applied, and the columns ``more`` as they are."""
    return reviews.select(
        F.coalesce(F.col("reviewer_id"), F.lit("")).alias("reviewer_id"),
        F.coalesce(F.col("asin"), F.lit("")).alias("asin"),
        F.coalesce(F.col("overall"), F.lit(0.0)).cast("double").alias("rating"),
        *more,
    )


RATING_TRIPLES_SQL = """
SELECT coalesce(reviewer_id, '') AS reviewer_id,
       coalesce(asin, '') AS asin,
       coalesce(overall, 0.0) AS rating
FROM reviews
"""


def user_rating_totals(triples: DataFrame) -> DataFrame:
    """Sum and count of ratings per reviewer."""
    return triples.groupBy("reviewer_id").agg(
        F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("n")
    )


USER_RATING_TOTALS_SQL = """
SELECT coalesce(reviewer_id, '') AS reviewer_id,
       sum(coalesce(overall, 0.0)) AS rating_sum,
       count(*) AS n
FROM reviews
GROUP BY 1
"""


def user_mean_rating(totals: DataFrame) -> DataFrame:
    """Mean rating per reviewer from the per-reviewer totals."""
    return totals.select("reviewer_id", (F.col("rating_sum") / F.col("n")).alias("user_mean_rating"))


USER_MEAN_RATING_SQL = """
SELECT coalesce(reviewer_id, '') AS reviewer_id,
       avg(coalesce(overall, 0.0)) AS user_mean_rating
FROM reviews
GROUP BY 1
"""


def global_mean_rating(totals: DataFrame) -> DataFrame:
    """One row: the mean over all review rows (not the mean of reviewer means) and n."""
    return totals.agg(
        F.try_divide(F.sum("rating_sum"), F.sum("n")).alias("global_mean"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"),
    )


GLOBAL_MEAN_RATING_SQL = """
SELECT avg(coalesce(overall, 0.0)) AS global_mean, count(*) AS n
FROM reviews
"""


def hot_reviewers(totals: DataFrame) -> DataFrame:
    """Reviewers holding more than a small share of all rows (a bounded list)."""
    return skew.hot_keys(totals, "reviewer_id", "n", totals.agg(F.sum("n")).scalar())


def global_mean_column(totals: DataFrame):
    """The global mean as a scalar-subquery column, usable in any plan."""
    return totals.agg(F.try_divide(F.sum("rating_sum"), F.sum("n"))).scalar()


def user_bias_coefficient(totals: DataFrame) -> DataFrame:
    """Reviewer mean and harshness coefficient mu / mu_u (NULL when mu_u is 0).

    The coefficient is above 1 for harsh reviewers and below 1 for generous
    ones; multiplying a rating by it moves the rating toward the global scale.
    """
    mu = global_mean_column(totals)
    mean = F.col("rating_sum") / F.col("n")
    return totals.select(
        "reviewer_id",
        mean.alias("user_mean_rating"),
        F.try_divide(mu, mean).alias("coefficient"),
    )


USER_BIAS_COEFFICIENT_SQL = """
WITH r AS (SELECT coalesce(reviewer_id, '') AS reviewer_id, coalesce(overall, 0.0) AS rating FROM reviews),
     g AS (SELECT avg(rating) AS mu FROM r),
     u AS (SELECT reviewer_id, avg(rating) AS mu_u FROM r GROUP BY 1)
SELECT reviewer_id, mu_u AS user_mean_rating,
       CASE WHEN mu_u = 0 THEN NULL ELSE mu / mu_u END AS coefficient
FROM u, g
"""


def rated_reviews(triples: DataFrame, users: DataFrame, hot_users: DataFrame | None = None) -> DataFrame:
    """Review rows with their reviewer's mean and harshness-corrected rating.

    ``users`` is the output of :func:`user_bias_coefficient`. This is a
    shuffle join on reviewer_id; adaptive execution broadcasts the reviewer
    side only when its measured size is under the broadcast threshold. With
    ``hot_users`` (see :func:`starcast.operators.skew.hot_keys`) the rows of
    very active reviewers are salted over several join tasks.
    """
    joined = (triples.join(users, "reviewer_id", "inner") if hot_users is None
              else skew.salted_join(triples, users, "reviewer_id", hot_users, spread=["asin", "rating"]))
    return joined.select(
        "reviewer_id",
        "asin",
        "rating",
        "user_mean_rating",
        (F.col("rating") * F.col("coefficient")).alias("adjusted_rating"),
    )


ADJUSTED_RATINGS_SQL = """
WITH r AS (SELECT coalesce(reviewer_id, '') AS reviewer_id, coalesce(asin, '') AS asin,
                  coalesce(overall, 0.0) AS rating FROM reviews),
     g AS (SELECT avg(rating) AS mu FROM r),
     u AS (SELECT reviewer_id, avg(rating) AS mu_u FROM r GROUP BY 1)
SELECT r.reviewer_id, r.asin, r.rating,
       r.rating * (CASE WHEN u.mu_u = 0 THEN NULL ELSE g.mu / u.mu_u END) AS adjusted_rating
FROM r JOIN u USING (reviewer_id), g
"""


def item_rating_stats(rated: DataFrame) -> DataFrame:
    """Features 1-3 per product in one aggregate over the rated review rows.

    item_review_count counts every row; item_mean_rating averages raw ratings;
    item_adjusted_rating averages the non-NULL corrected ratings, falling back
    to the raw mean when a product has none.
    """
    return rated.groupBy("asin").agg(
        F.count(F.lit(1)).cast("double").alias("item_review_count"),
        F.avg("rating").alias("item_mean_rating"),
        F.coalesce(F.avg("adjusted_rating"), F.avg("rating")).alias("item_adjusted_rating"),
    )


def item_review_count(triples: DataFrame) -> DataFrame:
    return triples.groupBy("asin").agg(F.count(F.lit(1)).cast("double").alias("item_review_count"))


ITEM_REVIEW_COUNT_SQL = """
SELECT coalesce(asin, '') AS asin, CAST(count(*) AS DOUBLE) AS item_review_count
FROM reviews GROUP BY 1
"""


def item_mean_rating(triples: DataFrame) -> DataFrame:
    return triples.groupBy("asin").agg(F.avg("rating").alias("item_mean_rating"))


ITEM_MEAN_RATING_SQL = """
SELECT coalesce(asin, '') AS asin, avg(coalesce(overall, 0.0)) AS item_mean_rating
FROM reviews GROUP BY 1
"""


def item_adjusted_rating(rated: DataFrame) -> DataFrame:
    return rated.groupBy("asin").agg(
        F.coalesce(F.avg("adjusted_rating"), F.avg("rating")).alias("item_adjusted_rating")
    )


ITEM_ADJUSTED_RATING_SQL = """
WITH r AS (SELECT coalesce(reviewer_id, '') AS reviewer_id, coalesce(asin, '') AS asin,
                  coalesce(overall, 0.0) AS rating FROM reviews),
     g AS (SELECT avg(rating) AS mu FROM r),
     u AS (SELECT reviewer_id, avg(rating) AS mu_u FROM r GROUP BY 1),
     a AS (SELECT r.asin, r.rating,
                  r.rating * (CASE WHEN u.mu_u = 0 THEN NULL ELSE g.mu / u.mu_u END) AS adj
           FROM r JOIN u USING (reviewer_id), g)
SELECT asin, coalesce(avg(adj), avg(rating)) AS item_adjusted_rating
FROM a GROUP BY asin
"""
