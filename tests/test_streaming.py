"""Streaming jobs: equal to the batch result, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from starcast.operators import features as feat
from starcast.sources import review_feed, tables
from starcast.streaming import feed, ratings, upkeep
from starcast.streaming import sink as sinks
from tests.conftest import approx_equal, rows_of


def _write_parts(df, base: str, n: int) -> list[str]:
    """Split ``df`` into ``n`` parquet folders by row position (arrival order)."""
    paths = []
    numbered = df.withColumn("_pos", F.monotonically_increasing_id())
    cuts = numbered.approxQuantile("_pos", [i / n for i in range(1, n)], 0.0)
    bounds = [None, *cuts, None]
    for i in range(n):
        part = numbered
        if bounds[i] is not None:
            part = part.where(F.col("_pos") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("_pos") <= bounds[i + 1])
        path = f"{base}/part{i}"
        part.drop("_pos").write.parquet(path)
        paths.append(path)
    return paths


def test_item_ratings_survive_restart(spark, sf001):
    reviews = tables.reviews(spark, sf001)
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    landing = f"{scratch}/landing"
    parts = _write_parts(reviews, f"{scratch}/parts", 3)
    run = sinks.StreamRun(spark, "restart", f"{scratch}/run")

    def drain():
        stream = ratings.reviews_stream(spark, landing, reviews.schema, max_files_per_trigger=1)
        ratings.ingest(ratings.item_totals(stream), run.output(), run.checkpoint(), ["asin"])

    spark.read.parquet(parts[0]).write.mode("append").parquet(landing)
    drain()
    for p in parts[1:]:
        spark.read.parquet(p).write.mode("append").parquet(landing)
    drain()
    drain()
    got = ratings.read_item_ratings(spark, run.output())
    want = reviews.groupBy(F.coalesce("asin", F.lit("")).alias("asin")).agg(
        F.count(F.lit(1)).alias("item_review_count"), F.avg(F.coalesce("overall", F.lit(0.0))).alias("item_mean_rating"))
    assert approx_equal(rows_of(got), rows_of(want))


def test_changelog_replay_is_idempotent(spark):
    scratch = tempfile.mkdtemp(prefix="sink-test-")
    sink = sinks.ChangelogSink(f"{scratch}/out")
    batch = spark.createDataFrame([("a", 1)], "k string, v int")
    sink(batch, 0)
    sink(batch, 0)
    sink(spark.createDataFrame([("a", 2)], "k string, v int"), 1)
    assert spark.read.parquet(f"{scratch}/out").count() == 2
    assert [tuple(r) for r in sinks.latest(spark, f"{scratch}/out", ["k"], ["v"]).collect()] == [("a", 2)]


def test_compacted_changelog_reads_the_same(spark):
    path = tempfile.mkdtemp(prefix="compact-test-") + "/out"
    sink = sinks.ChangelogSink(path, keys=["k"], compact_every=3)
    want = {}
    for batch_id in range(8):
        rows = [(k, 10 * batch_id + k) for k in range(batch_id % 4 + 1)]
        want |= dict(rows)
        sink(spark.createDataFrame(rows, "k int, v int"), batch_id)
        assert dict(map(tuple, sinks.latest(spark, path, ["k"], ["v"]).collect())) == want
    assert sinks.changes(spark, path).count() == 4 + 3 + 4  # the compacted keys and two batches
    spark.createDataFrame([(0, -1, 99)], "k int, v int, batch_id int").write.parquet(f"{path}-compacted/unfinished")
    sink(spark.createDataFrame(rows, "k int, v int"), 7)  # a replayed batch
    assert dict(map(tuple, sinks.latest(spark, path, ["k"], ["v"]).collect())) == want


def test_ingest_keeps_first_copy_and_matches_batch_features(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="ingest-test-")
    lines = tables.review_lines(spark, sf001)
    parts = _write_parts(lines, f"{scratch}/parts", 2)
    landing = f"{scratch}/landing"
    run = sinks.StreamRun(spark, "ingest", f"{scratch}/run")
    for p in parts:
        spark.read.parquet(p).write.mode("append").parquet(landing)
        feed.run_ingest(spark, landing, run, max_files_per_trigger=1)
        upkeep.refresh_features(spark, run, tables.reviews(spark, sf001), tables.products(spark, sf001))
    ingested = feed.read_ingested(spark, run)
    parsed = review_feed.parse(lines).where("accepted")
    firsts = parsed.groupBy("line").agg(F.min("line_no").alias("line_no"))
    assert sorted(r["line_no"] for r in ingested.collect()) == sorted(r["line_no"] for r in firsts.collect())
    quarantined = spark.read.parquet(run.output("quarantine")).count()
    assert quarantined == review_feed.parse(lines).where("not accepted").count()
    extra = firsts.join(parsed, ["line", "line_no"]).select(*tables.REVIEW_COLUMNS)
    want = feat.prepare_features(tables.reviews(spark, sf001).unionByName(extra), tables.products(spark, sf001))
    assert approx_equal(rows_of(upkeep.read_features(spark, run)), rows_of(want))


def test_crash_inside_a_batch_then_restart(spark, sf001):
    reviews = tables.reviews(spark, sf001)
    scratch = tempfile.mkdtemp(prefix="crash-test-")
    parts = _write_parts(reviews, f"{scratch}/parts", 3)
    landing = f"{scratch}/landing"
    for p in parts:
        spark.read.parquet(p).write.mode("append").parquet(landing)
    run = sinks.StreamRun(spark, "crash", f"{scratch}/run")
    crashed = []

    def crash_once(batch, batch_id):
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("simulated stop after writing batch 1")

    def drain():
        stream = ratings.reviews_stream(spark, landing, reviews.schema, max_files_per_trigger=1)
        sinks.run_to_end(ratings.user_totals(stream), sinks.ChangelogSink(run.output(), crash_once),
                         run.checkpoint(), "update")

    try:
        drain()
    except Exception:  # the simulated stop surfaces as a failed streaming query
        pass
    assert crashed == [1]
    drain()
    got = ratings.read_user_bias(spark, run.output())
    from starcast.operators import ratings as batch

    totals = batch.user_rating_totals(batch.rating_triples(reviews))
    assert approx_equal(rows_of(got), rows_of(batch.user_bias_coefficient(totals)))


def _line(reviewer, asin, stars, n):
    return (n, None, f'{{"reviewerID": "{reviewer}", "asin": "{asin}", "overall": {stars}}}')


def test_refresh_rewrites_only_touched_products(spark):
    """Rows are made up: reviewers a and b share product p, c is alone with q, and r has no price."""
    reviews = spark.createDataFrame(
        [("a", "p", 5.0), ("a", "p", 1.0), ("b", "p", 4.0), ("c", "q", 2.0), ("b", "r", 3.0), ("z", "s", 0.0), (None, None, None)],
        "reviewer_id string, asin string, overall double")
    reviews = reviews.select(*[F.col(c) if c in reviews.columns else F.lit(None).cast(t).alias(c) for c, t in
                               (f.split(" ") for f in tables.REVIEWS_DDL.split(", "))])
    products = spark.createDataFrame([("p", 3.0), ("p", 4.0), ("q", 1.0), ("r", None), ("s", 0.0), ("t", 9.0)], "asin string, price double")
    run = sinks.StreamRun(spark, "upkeep", tempfile.mkdtemp(prefix="upkeep-test-"))
    landing, seen = f"{run.base}/landing", []
    arrivals = [[], [_line("c", "q", 5, 1), _line("c", "q", 5, 2)], [_line("z", "t", 3, 3), _line("c", "q", 5, 4)], [_line("a", "r", 2, 5)], []]
    touched = [{"", "p", "q", "r", "s"}, {"q"}, {"s", "t"}, {"p", "r"}, set()]
    for lines, names in zip(arrivals, touched):
        spark.createDataFrame(lines, feed.LINES_SCHEMA).write.mode("append").parquet(landing)
        feed.run_ingest(spark, landing, run)
        version = upkeep.refresh_features(spark, run, reviews, products)
        seen += [r for r in lines if r[2] not in {s[2] for s in seen}]
        lines_so_far = review_feed.parse(spark.createDataFrame(seen, feed.LINES_SCHEMA)).dropDuplicates(["line"]).select(*tables.REVIEW_COLUMNS)
        want = rows_of(feat.prepare_features(reviews.unionByName(lines_so_far), products))
        assert approx_equal(rows_of(upkeep.read_features(spark, run)), want)
        written = {r.asin for r in spark.read.parquet(run.output("touched")).where(F.col("version") == version).collect()} if names else set()
        assert written == names
        # A version that was not finished is ignored.
        spark.createDataFrame([("p",)], "asin string").write.mode("overwrite").parquet(f"{run.output('touched')}/version={version + 1}")
    upkeep.refresh_features(spark, run, reviews, products, rewrite_every=1)
    assert approx_equal(rows_of(upkeep.read_features(spark, run)), want)
