"""The per-review feature table.

One row per pair of a review row and a priced listing of its product:

====================  ==========================================================
item_review_count     review rows of the product, as a double
item_mean_rating      mean raw rating of the product
item_adjusted_rating  mean harshness-corrected rating of the product
price                 the listing's price
user_mean_rating      the reviewer's mean rating
rating                the row's own rating (the label)
====================  ==========================================================

Product and reviewer values use all review rows, before any price filter,
and include the row's own rating: the label leaks into features 2, 3 and 5,
so in-sample and held-out scores are both optimistic. Nothing is
deduplicated; a product listed twice with a price doubles its rows.

Plan shape: the reviews are scanned twice, for the reviewer totals and for the
one join with them. Its narrow result is written, so that the product
aggregate and the last join read it instead of joining again; the totals are
written too, since the joins and their lists of hot keys both need them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast import FEATURES, runtime
from starcast.operators import ratings, skew

FEATURE_COLUMNS = ("reviewer_id", "asin", *FEATURES, "rating")

PRICED_LISTINGS_CTE = """
priced AS (SELECT asin, price FROM products WHERE price IS NOT NULL AND price <> -1.0)
"""

_REVIEW_CTES = """
r AS (SELECT coalesce(reviewer_id, '') AS reviewer_id, coalesce(asin, '') AS asin,
             coalesce(overall, 0.0) AS rating FROM reviews),
g AS (SELECT avg(rating) AS mu FROM r),
u AS (SELECT reviewer_id, avg(rating) AS mu_u FROM r GROUP BY 1),
a AS (SELECT r.reviewer_id, r.asin, r.rating, u.mu_u,
             r.rating * (CASE WHEN u.mu_u = 0 THEN NULL ELSE g.mu / u.mu_u END) AS adj
      FROM r JOIN u USING (reviewer_id), g),
i AS (SELECT asin, CAST(count(*) AS DOUBLE) AS item_review_count, avg(rating) AS item_mean_rating,
             coalesce(avg(adj), avg(rating)) AS item_adjusted_rating
      FROM a GROUP BY asin)
"""


def priced_products(products: DataFrame) -> DataFrame:
    """Listings with a usable price: not NULL and not the -1.0 missing mark.

    Zero and other negative prices stay, and repeated listings stay repeated.
    """
    return products.where(F.col("price").isNotNull() & (F.col("price") != F.lit(-1.0))).select(
        "asin", "price"
    )


PRICED_PRODUCTS_SQL = """
SELECT asin, price FROM products WHERE price IS NOT NULL AND price <> -1.0
"""


def priced_review_count(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """One row: review rows whose product has a usable price (a listing twice counts once)."""
    counts = ratings.rating_triples(reviews).groupBy("asin").agg(F.count(F.lit(1)).alias("n"))
    priced = priced_products(products).select("asin")
    return counts.join(priced, "asin", "left_semi").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"))


PRICED_REVIEW_COUNT_SQL = """
SELECT count(*) AS n FROM reviews
WHERE coalesce(asin, '') IN (SELECT asin FROM products WHERE price IS NOT NULL AND price <> -1.0)
"""


def written_totals(reviews: DataFrame) -> DataFrame:
    """The reviewer totals as a written table."""
    return runtime.materialize(ratings.user_rating_totals(ratings.rating_triples(reviews)), "reviewer-totals")


def rated(reviews: DataFrame, totals: DataFrame) -> DataFrame:
    """Review rows with their reviewer's mean and harshness-corrected rating, from the reviewer totals."""
    users = ratings.user_bias_coefficient(totals)
    return ratings.rated_reviews(ratings.rating_triples(reviews), users, ratings.hot_reviewers(totals))


def item_features(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Features 1-4 for every priced listing whose product has reviews."""
    return _with_prices(ratings.item_rating_stats(rated(reviews, written_totals(reviews))), products)


def _with_prices(items: DataFrame, products: DataFrame) -> DataFrame:
    return items.join(priced_products(products), "asin", "inner").select(
        "asin", "item_review_count", "item_mean_rating", "item_adjusted_rating", "price"
    )


ITEM_FEATURES_SQL = "WITH " + _REVIEW_CTES + "," + PRICED_LISTINGS_CTE + """
SELECT i.asin, i.item_review_count, i.item_mean_rating, i.item_adjusted_rating, p.price
FROM i JOIN priced p USING (asin)
"""


def reviews_with_user_mean(reviews: DataFrame) -> DataFrame:
    """Each review row with its reviewer's mean rating (all rows of the reviewer)."""
    totals = written_totals(reviews)
    means = ratings.user_mean_rating(totals)
    joined = skew.salted_join(ratings.rating_triples(reviews), means, "reviewer_id", ratings.hot_reviewers(totals), spread=["asin", "rating"])
    return joined.select("reviewer_id", "asin", "rating", "user_mean_rating")


REVIEWS_WITH_USER_MEAN_SQL = """
WITH r AS (SELECT coalesce(reviewer_id, '') AS reviewer_id, coalesce(asin, '') AS asin,
                  coalesce(overall, 0.0) AS rating FROM reviews)
SELECT r.reviewer_id, r.asin, r.rating, u.user_mean_rating
FROM r JOIN (SELECT reviewer_id, avg(rating) AS user_mean_rating FROM r GROUP BY 1) u USING (reviewer_id)
"""


def prepare_features(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """The feature table from review rows and product listings.

    The final join brings product features to every review row; rows of
    products holding a large share of all reviews are salted over several
    join tasks (the hot products come from the product aggregate itself).
    """
    totals = written_totals(reviews)
    rows = runtime.materialize(rated(reviews, totals), "rated-reviews")
    items = runtime.materialize(ratings.item_rating_stats(rows), "product-ratings")
    hot = skew.hot_keys(items, "asin", "item_review_count", totals.agg(F.sum("n")).scalar())
    joined = skew.salted_join(rows, _with_prices(items, products), "asin", hot, spread=["reviewer_id", "rating"])
    return joined.select(*FEATURE_COLUMNS)


PREPARE_FEATURES_SQL = "WITH " + _REVIEW_CTES + "," + PRICED_LISTINGS_CTE + """
SELECT a.reviewer_id, a.asin, i.item_review_count, i.item_mean_rating, i.item_adjusted_rating,
       p.price, a.mu_u AS user_mean_rating, a.rating
FROM a JOIN i USING (asin) JOIN priced p USING (asin)
"""


def features_sql(select_sql: str) -> str:
    """Reference SQL over the feature table, which it names ``f``."""
    return "WITH f AS (" + PREPARE_FEATURES_SQL + ")\n" + select_sql
