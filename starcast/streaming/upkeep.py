"""A feature table that is kept current as reviews arrive.

A new review changes its reviewer's mean, with it the corrected ratings of every product that this
reviewer rated, and the global mean, which scales all corrected ratings. The table therefore
holds corrected ratings without the global mean, which readers multiply in, and a refresh
rewrites only the products that new reviews or their reviewers touch.

Each refresh adds a version of four tables:

==============  ============================================================================
``features``    every review row of the touched products, with the products' usable prices
``touched``     the touched products; a product's rows are those of its last version
``reviewers``   rating totals of the reviewers with new reviews
``progress``    the last ingested batch that went in, and the totals of all ratings
==============  ============================================================================

``progress`` is written last. A version that it does not name was not finished; readers ignore
it and the next refresh writes it anew. Every ``REWRITE_EVERY`` versions all products are
rewritten, so that reading does not slow down. Prices are those of the last rewrite of a product.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starcast import runtime
from starcast.operators import features as feat
from starcast.operators import ratings, skew
from starcast.sources.tables import REVIEW_COLUMNS
from starcast.streaming import feed
from starcast.streaming import sink as sinks

REWRITE_EVERY = 100
ROWS = ("reviewer_id", "asin", "rating", "user_mean_rating")


def _progress(spark: SparkSession, run: sinks.StreamRun) -> Row | None:
    """The last finished version, or None before the first one."""
    try:
        return spark.read.parquet(run.output("progress")).orderBy(F.desc("version")).first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _versions(spark: SparkSession, run: sinks.StreamRun, table: str, done: Row) -> DataFrame:
    """The finished versions of a table since the last rewrite of all products."""
    return spark.read.parquet(run.output(table)).where(F.col("version").between(done.since, done.version))


def _current(spark: SparkSession, run: sinks.StreamRun, done: Row) -> DataFrame:
    """The stored rows of every product's last version."""
    last = _versions(spark, run, "touched", done).groupBy("asin").agg(F.max("version").alias("version"))
    return _versions(spark, run, "features", done).join(last, ["asin", "version"], "left_semi")


def _reviewer_totals(spark: SparkSession, run: sinks.StreamRun, done: Row) -> DataFrame:
    totals = _versions(spark, run, "reviewers", done).groupBy("reviewer_id")
    return totals.agg(F.max_by(F.struct("rating_sum", "n"), "version").alias("_t")).select("reviewer_id", "_t.*")


def _new_reviews(spark: SparkSession, run: sinks.StreamRun, done: Row) -> DataFrame:
    """Reviews ingested since the last refresh whose text had not arrived before."""
    accepted = spark.read.parquet(run.output("accepted"))
    new, old = accepted.where(F.col("batch_id") > done.batch), accepted.where(F.col("batch_id") <= done.batch).select("line_hash")
    repeated = old.join(new.select("line_hash"), "line_hash", "left_semi").distinct()
    return new.join(repeated, "line_hash", "left_anti").dropDuplicates(["line_hash"]).select(*REVIEW_COLUMNS)


def _last_batch(spark: SparkSession, run: sinks.StreamRun) -> int:
    return spark.read.parquet(run.output("accepted")).agg(F.max("batch_id")).first()[0] or 0


def _write(run: sinks.StreamRun, version: int, since: int, batch: int, rows: DataFrame, products: DataFrame, reviewers: DataFrame,
           totals: Row) -> None:
    """Writes a version from the review rows of its products and the totals of its reviewers."""
    spark = rows.sparkSession
    share = F.try_divide("rating", "user_mean_rating")
    items = runtime.materialize(rows.groupBy("asin").agg(
        F.count(F.lit(1)).cast("double").alias("item_review_count"), F.avg("rating").alias("item_mean_rating"), F.avg(share).alias("item_share"),
    ), "touched-products")
    prices = feat.priced_products(products).groupBy("asin").agg(F.collect_list("price").alias("prices"))
    hot = skew.hot_keys(items, "asin", "item_review_count", F.lit(max(totals.n, 1)))
    joined = skew.salted_join(rows, items.join(prices, "asin", "left"), "asin", hot, spread=["reviewer_id", "rating"])
    joined.write.mode("overwrite").parquet(f"{run.output('features')}/version={version}")
    items.select("asin").write.mode("overwrite").parquet(f"{run.output('touched')}/version={version}")
    reviewers.select("reviewer_id", "rating_sum", "n").write.mode("overwrite").parquet(f"{run.output('reviewers')}/version={version}")
    done = spark.createDataFrame([(since, batch, totals.rating_sum, totals.n)], "since int, batch bigint, rating_sum double, n bigint")
    done.write.mode("overwrite").parquet(f"{run.output('progress')}/version={version}")


def _sum_up(totals: DataFrame) -> Row:
    return totals.agg(F.coalesce(F.sum("rating_sum"), F.lit(0.0)).alias("rating_sum"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()


def refresh_features(spark: SparkSession, run: sinks.StreamRun, reviews: DataFrame, products: DataFrame,
                     rewrite_every: int = REWRITE_EVERY) -> int:
    """Brings the feature table up to everything ingested so far and returns its version.

    The first refresh builds the table from ``reviews`` and what is ingested; later ones read only new lines and the
    stored table.
    """
    done, batch = _progress(spark, run), _last_batch(spark, run)
    if done is None:
        whole = reviews.select(*REVIEW_COLUMNS).unionByName(feed.read_ingested(spark, run).select(*REVIEW_COLUMNS))
        totals = feat.written_totals(whole)
        rows = runtime.materialize(feat.rated(whole, totals).select(*ROWS), "rated-reviews")
        _write(run, 0, 0, batch, rows, products, totals, _sum_up(totals))
        return 0
    new = runtime.materialize(ratings.rating_triples(_new_reviews(spark, run, done)), "new-reviews")
    added = runtime.materialize(ratings.user_rating_totals(new), "new-totals")
    more = _sum_up(added)
    version = done.version + 1
    rewrite = version - done.since >= rewrite_every
    if not more.n and not rewrite:
        return done.version
    old = _reviewer_totals(spark, run, done)
    changed = runtime.materialize(
        old.join(added.select("reviewer_id"), "reviewer_id", "left_semi").unionByName(added).groupBy("reviewer_id")
        .agg(F.sum("rating_sum").alias("rating_sum"), F.sum("n").alias("n")), "changed-reviewers")
    means = ratings.user_mean_rating(changed).withColumnRenamed("user_mean_rating", "_mean")
    stored = _current(spark, run, done)
    if not rewrite:
        rated = stored.join(changed.select("reviewer_id"), "reviewer_id", "left_semi").select("asin")
        touched = runtime.materialize(rated.unionByName(new.select("asin")).distinct(), "touched-ids")
        stored = stored.join(touched, "asin", "left_semi")
    both = stored.select(*ROWS).unionByName(new.withColumn("user_mean_rating", F.lit(None).cast("double")))
    rows = both.join(means, "reviewer_id", "left").withColumn("user_mean_rating", F.coalesce("_mean", "user_mean_rating")).select(*ROWS)
    reviewers = changed.unionByName(old.join(changed, "reviewer_id", "left_anti")) if rewrite else changed
    totals = Row(rating_sum=done.rating_sum + more.rating_sum, n=done.n + more.n)
    _write(run, version, version if rewrite else done.since, batch, runtime.materialize(rows, "touched-rows"), products, reviewers, totals)
    return version


def read_features(spark: SparkSession, run: sinks.StreamRun) -> DataFrame:
    """The feature table of the last finished refresh."""
    done = _progress(spark, run)
    mean = done.rating_sum / done.n if done.n else None
    adjusted = F.coalesce(F.col("item_share") * F.lit(mean), F.col("item_mean_rating")).alias("item_adjusted_rating")
    priced = _current(spark, run, done).withColumn("price", F.explode("prices")).withColumn("item_adjusted_rating", adjusted)
    return priced.select(*feat.FEATURE_COLUMNS)
