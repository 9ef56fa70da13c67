"""Data-quality checks of the review table: repeats, defects, the 5-core.

Full-row comparisons (all nine columns, NULL matching NULL) are needed to
find exact repeats. Two rows can only be equal if they share their
(reviewer_id, asin) pair, so every job first finds the pairs that occur more
than once (a narrow two-column aggregate) and compares full rows only for
rows of those pairs, instead of shuffling the whole table with its text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast import runtime
from starcast.sources.tables import REVIEW_COLUMNS

_PAIR = ("reviewer_id", "asin")


def _keyed(reviews: DataFrame) -> DataFrame:
    """Reviews with the defaulted pair key (a NULL id counts as '')."""
    return reviews.withColumn("_rid", F.coalesce("reviewer_id", F.lit(""))).withColumn(
        "_aid", F.coalesce("asin", F.lit(""))
    )


def _repeated_pairs(keyed: DataFrame) -> DataFrame:
    return keyed.groupBy("_rid", "_aid").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def repeated_review_keys(reviews: DataFrame) -> DataFrame:
    """Pairs reviewed more than once, with row, distinct-row, rating and time ranges."""
    keyed = _keyed(reviews)
    pairs = _repeated_pairs(keyed)
    rows = keyed.join(pairs.select("_rid", "_aid"), ["_rid", "_aid"], "left_semi")
    distinct_rows = rows.groupBy("_rid", "_aid", *REVIEW_COLUMNS).agg(
        F.count(F.lit(1)).alias("c"),
        F.min(F.coalesce("overall", F.lit(0.0))).alias("lo"),
        F.max(F.coalesce("overall", F.lit(0.0))).alias("hi"),
    )
    return distinct_rows.groupBy("_rid", "_aid").agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows"),
        F.min("lo").alias("min_overall"),
        F.max("hi").alias("max_overall"),
        F.min("unix_review_time").alias("first_time"),
        F.max("unix_review_time").alias("last_time"),
    ).select(F.col("_rid").alias("reviewer_id"), F.col("_aid").alias("asin"), "n_rows", "n_distinct_rows",
             "min_overall", "max_overall", "first_time", "last_time")


REPEATED_REVIEW_KEYS_SQL = """
WITH r AS (SELECT *, coalesce(reviewer_id, '') AS rid, coalesce(asin, '') AS aid FROM reviews),
d AS (SELECT rid, aid, count(*) AS n_distinct_rows FROM
        (SELECT DISTINCT rid, aid, reviewer_id, asin, reviewer_name, helpful, review_text, overall, summary,
                unix_review_time, review_time FROM r) GROUP BY 1, 2)
SELECT rid AS reviewer_id, aid AS asin, count(*) AS n_rows, any_value(d.n_distinct_rows) AS n_distinct_rows,
       min(coalesce(overall, 0.0)) AS min_overall, max(coalesce(overall, 0.0)) AS max_overall,
       min(unix_review_time) AS first_time, max(unix_review_time) AS last_time
FROM r JOIN d USING (rid, aid)
GROUP BY rid, aid HAVING count(*) > 1
"""


def review_quality_report(reviews: DataFrame) -> DataFrame:
    """One row of defect counts over the whole review table."""
    keyed = _keyed(reviews)
    h = F.col("helpful")

    def count_if(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    basics = keyed.agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_if(F.col("reviewer_id").isNull()).alias("n_null_reviewer"),
        count_if(F.col("asin").isNull()).alias("n_null_asin"),
        count_if(F.col("overall").isNull()).alias("n_null_overall"),
        count_if(F.col("unix_review_time").isNull()).alias("n_null_time"),
        count_if(F.col("overall") == 0).alias("n_zero_overall"),
        count_if(h.isNull() | (F.size(h) != 2)).alias("n_bad_helpful"),
    )
    pairs = _repeated_pairs(keyed)
    repeats = keyed.join(pairs.select("_rid", "_aid"), ["_rid", "_aid"], "left_semi")
    groups = repeats.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    extra = groups.agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("bigint").alias("n_repeated_rows"))
    n_pairs = pairs.agg(F.count(F.lit(1)).cast("bigint").alias("n_repeated_pairs"))
    return basics.select(
        "*",
        extra.select("n_repeated_rows").scalar().alias("n_repeated_rows"),
        n_pairs.select("n_repeated_pairs").scalar().alias("n_repeated_pairs"),
    )


REVIEW_QUALITY_REPORT_SQL = """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE reviewer_id IS NULL) AS n_null_reviewer,
       count(*) FILTER (WHERE asin IS NULL) AS n_null_asin,
       count(*) FILTER (WHERE overall IS NULL) AS n_null_overall,
       count(*) FILTER (WHERE unix_review_time IS NULL) AS n_null_time,
       count(*) FILTER (WHERE overall = 0) AS n_zero_overall,
       count(*) FILTER (WHERE helpful IS NULL OR len(helpful) <> 2) AS n_bad_helpful,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT reviewer_id, asin, reviewer_name, helpful, review_text,
                                                  overall, summary, unix_review_time, review_time FROM reviews))
           AS n_repeated_rows,
       (SELECT count(*) FROM (SELECT coalesce(reviewer_id, ''), coalesce(asin, '') FROM reviews
                              GROUP BY 1, 2 HAVING count(*) > 1)) AS n_repeated_pairs
FROM reviews
"""


def five_core_check(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Whether every reviewer and product has at least ``k`` review rows."""
    keyed = _keyed(reviews)
    users = keyed.groupBy("_rid").agg(F.count(F.lit(1)).alias("n"))
    items = keyed.groupBy("_aid").agg(F.count(F.lit(1)).alias("n"))
    u = users.agg(F.count(F.lit(1)).alias("n_reviewers"),
                  F.sum(F.when(F.col("n") < k, 1).otherwise(0)).cast("bigint").alias("under"))
    i = items.agg(F.count(F.lit(1)).alias("n_products"),
                  F.sum(F.when(F.col("n") < k, 1).otherwise(0)).cast("bigint").alias("under"))
    under_u = F.coalesce(u.select("under").scalar(), F.lit(0)).cast("bigint")
    under_i = F.coalesce(i.select("under").scalar(), F.lit(0)).cast("bigint")
    return keyed.agg(F.count(F.lit(1)).alias("n_reviews")).select(
        "n_reviews",
        u.select("n_reviewers").scalar().cast("bigint").alias("n_reviewers"),
        i.select("n_products").scalar().cast("bigint").alias("n_products"),
        under_u.alias("n_reviewers_under_5"),
        under_i.alias("n_products_under_5"),
        ((under_u == 0) & (under_i == 0)).alias("is_five_core"),
    )


FIVE_CORE_CHECK_SQL = """
WITH r AS (SELECT coalesce(reviewer_id, '') AS rid, coalesce(asin, '') AS aid FROM reviews),
u AS (SELECT rid, count(*) AS n FROM r GROUP BY 1),
i AS (SELECT aid, count(*) AS n FROM r GROUP BY 1)
SELECT (SELECT count(*) FROM r) AS n_reviews,
       (SELECT count(*) FROM u) AS n_reviewers,
       (SELECT count(*) FROM i) AS n_products,
       (SELECT count(*) FROM u WHERE n < 5) AS n_reviewers_under_5,
       (SELECT count(*) FROM i WHERE n < 5) AS n_products_under_5,
       (SELECT count(*) FROM u WHERE n < 5) = 0 AND (SELECT count(*) FROM i WHERE n < 5) = 0 AS is_five_core
"""


def _with_rounds(pairs: DataFrame, gone: DataFrame) -> DataFrame:
    """``pairs`` with the rounds in which their reviewer and their product left, NULL for those still in."""
    for kind, c in (("reviewer", "_rid"), ("product", "_aid")):
        pairs = pairs.join(gone.where(F.col("kind") == kind).select(F.col("id").alias(c), F.col("round").alias(f"_{kind}_round")), c, "left")
    return pairs


def five_core_pairs(reviews: DataFrame, k: int = 5) -> DataFrame:
    """The (reviewer, product, rows) pairs of the k-core, by peeling.

    Reviewers and products with fewer than ``k`` rows leave. A round looks only at the pairs of those that left in the
    round before: what their other ends lose is written and taken from their row counts, and whoever falls below ``k``
    by it leaves next. A round reads the pairs but shuffles and writes only these losses; after rounds 1, 2, 4, 8 and so
    on the remaining pairs are written anew. The result is the unique largest k-core (possibly empty).
    """
    spark, key = reviews.sparkSession, ["kind", "id"]
    pairs = runtime.materialize(_keyed(reviews).groupBy("_rid", "_aid").agg(F.count(F.lit(1)).alias("n")), "review-pairs")
    ends = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("id")) for kind, c in (("reviewer", "_rid"), ("product", "_aid"))])
    counts = pairs.select("n", F.explode(ends).alias("_end")).groupBy("_end.kind", "_end.id").agg(F.sum("n").alias("n"))
    counts = runtime.materialize(counts, "row-counts")
    gone, losses = (runtime.new_table_path(spark, name) for name in ("gone", "losses"))
    all_gone = spark.read.schema("kind string, id string, round int")
    all_losses = spark.read.schema("kind string, id string, lost bigint, round int")
    leaving, peeled = runtime.write_table(counts.where(F.col("n") < k).select(*key), f"{gone}/round=0"), 0
    while not leaving.isEmpty():
        met = _with_rounds(pairs, all_gone.parquet(gone)).where(F.least("_reviewer_round", "_product_round") == peeled)
        stays = F.when(F.col("_reviewer_round").isNull(), ends[0]).when(F.col("_product_round").isNull(), ends[1])
        lost = met.select("n", stays.alias("_end")).where("_end is not null").groupBy("_end.kind", "_end.id").agg(F.sum("n").alias("lost"))
        lost = runtime.write_table(lost, f"{losses}/round={peeled}")
        touched = all_losses.parquet(losses).join(lost.select(*key), key, "left_semi").groupBy(*key).agg(F.sum("lost").alias("lost"))
        below = counts.join(touched, key).where(F.col("n") - F.col("lost") < k).select(*key)
        peeled += 1
        if peeled & (peeled - 1) == 0:
            pairs = runtime.materialize(_remaining(pairs, all_gone.parquet(gone)), "review-pairs")
        leaving = runtime.write_table(below, f"{gone}/round={peeled}")
    return _remaining(pairs, all_gone.parquet(gone))


def _remaining(pairs: DataFrame, gone: DataFrame) -> DataFrame:
    return _with_rounds(pairs, gone).where("_reviewer_round is null and _product_round is null").select("_rid", "_aid", "n")


def five_core_extract(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Review rows of the k-core (repeats kept), with the nine columns as stored."""
    core = five_core_pairs(reviews, k).select("_rid", "_aid")
    return _keyed(reviews).join(core, ["_rid", "_aid"], "left_semi").select(*REVIEW_COLUMNS)


FIVE_CORE_EXTRACT_SQL = """
WITH RECURSIVE r AS (SELECT coalesce(reviewer_id, '') AS rid, coalesce(asin, '') AS aid, count(*) AS n
                     FROM reviews GROUP BY 1, 2),
it(step, rid, aid, n) AS (
  SELECT 0, rid, aid, n FROM r
  UNION ALL
  SELECT step + 1, rid, aid, n FROM (
    SELECT step, rid, aid, n, sum(n) OVER (PARTITION BY rid) AS du, sum(n) OVER (PARTITION BY aid) AS di,
           count(*) OVER () AS cnt_before
    FROM it) x
  WHERE du >= 5 AND di >= 5 AND step < 200
),
sizes AS (SELECT step, count(*) AS c FROM it GROUP BY step),
fin AS (SELECT min(s1.step) AS step FROM sizes s1 JOIN sizes s2 ON s2.step = s1.step + 1 WHERE s1.c = s2.c)
SELECT reviewer_id, asin, reviewer_name, helpful, review_text, overall, summary, unix_review_time, review_time
FROM reviews
WHERE (coalesce(reviewer_id, ''), coalesce(asin, '')) IN
      (SELECT (rid, aid) FROM it WHERE step = (SELECT step FROM fin))
"""


def approx_item_reviewer_counts(reviews: DataFrame, lg_size: int = 14) -> DataFrame:
    """Estimated distinct non-NULL reviewers per product (HyperLogLog sketch of ``2 ** lg_size`` cells, small for small groups)."""
    return reviews.groupBy(F.coalesce("asin", F.lit("")).alias("asin")).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("reviewer_id", F.lit(lg_size))), F.lit(0)).cast("bigint").alias("reviewers_estimate")
    )


def approx_user_item_counts(reviews: DataFrame, lg_size: int = 14) -> DataFrame:
    """Estimated distinct non-NULL products per reviewer (HyperLogLog sketch of ``2 ** lg_size`` cells, small for small groups)."""
    return reviews.groupBy(F.coalesce("reviewer_id", F.lit("")).alias("reviewer_id")).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("asin", F.lit(lg_size))), F.lit(0)).cast("bigint").alias("products_estimate")
    )


def helpfulness_report(reviews: DataFrame) -> DataFrame:
    """Per product the share of helpful votes, and mean ratings of its reviews with and without votes."""
    helpful, total = F.get("helpful", F.lit(0)), F.get("helpful", F.lit(1))
    rows = reviews.select(
        F.coalesce("asin", F.lit("")).alias("asin"), F.coalesce("overall", F.lit(0.0)).alias("rating"), helpful.alias("helpful"),
        total.alias("total"), F.coalesce(helpful.isNotNull() & (total > 0), F.lit(False)).alias("voted"),
    )
    voted = F.col("voted")
    sums = rows.groupBy("asin").agg(
        F.count_if(voted).alias("n_with_votes"),
        F.count_if(~voted).alias("n_without_votes"),
        F.coalesce(F.sum(F.when(voted, F.col("helpful"))), F.lit(0)).alias("helpful_votes"),
        F.coalesce(F.sum(F.when(voted, F.col("total"))), F.lit(0)).alias("total_votes"),
        F.avg(F.when(voted, F.col("rating"))).alias("mean_rating_with_votes"),
        F.avg(F.when(~voted, F.col("rating"))).alias("mean_rating_without_votes"),
    )
    return sums.select(
        "asin", "n_with_votes", "n_without_votes", "helpful_votes", "total_votes",
        F.try_divide("helpful_votes", "total_votes").alias("helpful_share"), "mean_rating_with_votes", "mean_rating_without_votes",
        (F.col("mean_rating_with_votes") - F.col("mean_rating_without_votes")).alias("rating_difference"),
    )


HELPFULNESS_REPORT_SQL = """
WITH r AS (SELECT coalesce(asin, '') AS asin, coalesce(overall, 0.0) AS rating, helpful[1] AS h, helpful[2] AS t,
                  coalesce(helpful[1] IS NOT NULL AND helpful[2] > 0, false) AS voted FROM reviews),
s AS (SELECT asin, count(*) FILTER (voted) AS n_with_votes, count(*) FILTER (NOT voted) AS n_without_votes,
             coalesce(sum(h) FILTER (voted), 0) AS helpful_votes, coalesce(sum(t) FILTER (voted), 0) AS total_votes,
             avg(rating) FILTER (voted) AS with_votes, avg(rating) FILTER (NOT voted) AS without_votes
      FROM r GROUP BY asin)
SELECT asin, n_with_votes, n_without_votes, helpful_votes, total_votes, helpful_votes / nullif(total_votes, 0) AS helpful_share,
       with_votes, without_votes, with_votes - without_votes AS rating_difference
FROM s
"""
