"""Raw feed parsing: product metadata lines, review lines, merges and late arrivals."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from starcast.operators import merge
from starcast.sources import product_feed, review_feed, tables

# Made-up metadata lines covering every accepted and rejected shape.
PRODUCT_LINES = [
    ('{"asin":"A","price":1.5}', "A", 1.5, True),
    ("{'asin': 'B', 'price': 2.5}", "B", 2.5, True),
    ('{"asin":"C","price":"3.5"}', "C", 3.5, True),
    ('{asin:"H",price:1}', "H", 1.0, True),
    ('{"asin":"D"}', "D", None, True),
    ('{"asin":"D","price":-1}', "D", -1.0, True),
    ('{"asin":"E","price":null}', None, None, False),
    ('{"asin":"F","price":"$3"}', None, None, False),
    ('{"asin":"G","price":', None, None, False),
    ("", None, None, False),
    ('[{"asin":"K","price":1}]', None, None, False),
    ('{"asin":7,"price":1}', None, None, False),
    ('{"asin":"I","price":1,"price":2}', None, None, False),
    ('{"asin":"J","price":1,}', "J", 1.0, True),
    ("{'asin': 'M', 'x': True, 'price': 1}", "M", 1.0, True),
    ('{"asin":"Invalid","price":1}', "Invalid", 1.0, True),
    ('{"asin": null, "price": 3}', None, None, False),
    ('{"price": 3}', "", 3.0, True),
    ('{"asin": "N", "title": "café ☃", "price": 0, "related": {"also_bought": ["N"]}}', "N", 0.0, True),
]


@pytest.fixture(scope="module")
def product_lines(spark):
    return spark.createDataFrame([(i, line) for i, (line, *_) in enumerate(PRODUCT_LINES)],
                                 "line_no bigint, line string")


def test_product_lines(product_lines):
    got = {r["line_no"]: (r["asin"], r["price"], r["is_valid"])
           for r in product_feed.read_product_lines(product_lines).collect()}
    for i, (line, asin, price, valid) in enumerate(PRODUCT_LINES):
        assert got[i] == (asin, price, valid), line


def test_valid_products_drop_the_invalid_marker(product_lines):
    ids = [r["asin"] for r in product_feed.valid_products(product_lines).collect()]
    assert "Invalid" not in ids and "" in ids and ids.count("D") == 2


def test_upsert_is_idempotent(spark, product_lines):
    products = spark.createDataFrame([("A", "old", 9.0), ("A", "old", 9.5), ("Z", "keep", 1.0)],
                                     "asin string, title string, price double")
    valid = product_feed.valid_products(product_lines)
    once = product_feed.upsert_products(products, valid)
    rows = {(r["asin"], r["price"]) for r in once.collect()}
    assert ("Z", 1.0) in rows and ("A", 1.5) in rows and ("A", 9.0) not in rows
    assert once.where("asin = 'D'").collect()[0]["price"] == -1.0
    assert once.where("asin = 'N'").collect()[0]["title"] == "café ☃"
    twice = product_feed.upsert_products(once, valid)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


# Made-up review lines: a clean one, defaults, quoted numbers and each rejection.
REVIEW_LINES = [
    ('{"reviewerID":"U1","asin":"A","reviewerName":"N","helpful":[2,3],"reviewText":"t","overall":5.0,'
     '"summary":"s","unixReviewTime":1388534400,"reviewTime":"01 1, 2014"}', True),
    ("{}", True),
    ('{"overall":"3.0","unixReviewTime":"1388534400","reviewerID":null}', True),
    ('{"helpful":[1],"overall":4}', False),
    ('{"reviewerID":"U2","overall":"great"}', False),
    ('{"reviewerID":"U3","unixReviewTime":"soon"}', False),
    ('{"reviewerID":"U4","reviewText":"cut', False),
    ("", False),
    ('[{"reviewerID":"U5"}]', False),
    ('{"reviewerID":"U6","extra":{"a":1},"helpful":[0,0,1]}', True),
    ('{"reviewerID":"U7"} trailing words', False),
]


@pytest.fixture(scope="module")
def review_lines(spark):
    return spark.createDataFrame(
        [(i, "2014-07-01 00:00:00", line) for i, (line, _) in enumerate(REVIEW_LINES)],
        "line_no bigint, received_at string, line string",
    ).withColumn("received_at", F.to_timestamp("received_at"))


def test_quarantine_verdicts(review_lines):
    got = {r["line_no"]: (r["accepted"], r["reason"])
           for r in review_feed.quarantine_review_lines(review_lines).collect()}
    for i, (line, ok) in enumerate(REVIEW_LINES):
        assert got[i][0] == ok, line
        assert (got[i][1] is None) == ok


def test_defaults_on_accepted_lines(review_lines):
    parsed = review_feed.parse(review_lines).where("accepted")
    rows = {r["line_no"]: r for r in review_feed.with_defaults(parsed).collect()}
    empty = rows[1]
    assert (empty["reviewer_id"], empty["overall"], empty["helpful_votes"], empty["total_votes"]) == ("", 0.0, 0, 0)
    quoted = rows[2]
    assert quoted["overall"] == 3.0 and quoted["unix_review_time"] == 1388534400 and quoted["reviewer_id"] == ""
    assert (rows[0]["helpful_votes"], rows[0]["total_votes"]) == (2, 3)


def test_fail_fast_reader(spark, review_lines):
    with pytest.raises(Exception, match="malformed review line"):
        review_feed.read_review_lines(review_lines).collect()
    clean = review_lines.where(F.col("line_no").isin(0, 1, 2, 9))
    assert review_feed.read_review_lines(clean).count() == 4


def python_accepts(text: str) -> bool:
    """The feed acceptance rule, restated with Python's json module."""
    try:
        obj = json.loads(text)
    except ValueError:
        return False
    if not isinstance(obj, dict):
        return False
    h = obj.get("helpful")
    if h is not None and not (isinstance(h, list) and len(h) >= 2 and all(
            isinstance(v, int) and not isinstance(v, bool) for v in h)):
        return False
    for key in ("overall", "unixReviewTime"):
        v = obj.get(key)
        if v is None:
            continue
        if isinstance(v, bool) or not isinstance(v, (int, float, str)):
            return False
        try:
            float(v)
        except ValueError:
            return False
    return True


def test_quarantine_matches_python_json(spark, sf001):
    lines = tables.review_lines(spark, sf001)
    got = {r["line_no"]: r["accepted"] for r in review_feed.quarantine_review_lines(lines).collect()}

    want = {r["line_no"]: python_accepts(r["line"]) for r in lines.collect()}
    assert got == want


def test_append_adds_each_new_review_once(spark, sf001):
    reviews = tables.reviews(spark, sf001)
    feed = review_feed.feed_reviews(review_feed.parse(tables.review_lines(spark, sf001)))
    merged = merge.append_reviews(reviews, feed)
    added = merged.count() - reviews.count()
    assert added == feed.distinct().subtract(reviews).count() > 0
    again = merge.append_reviews(merged, feed)
    assert again.count() == merged.count()


def test_new_reviews_are_compared_in_all_columns(spark):
    """Missing values equal each other but no text, and -0.0 equals 0.0; rows made up for the test."""
    row = ("U", "P", None, [1, 2], "good: 5:x", 0.0, None, 5, "t")
    changed = [(*row[:i], v, *row[i + 1 :]) for i, v in enumerate((None, "", "good: 5:x", [1, None], None, float("nan"), "", None, "T"))]
    shifted = (None, "U", "P", [1, 2], "good: 5:x", 0.0, None, 5, "t")
    table = spark.createDataFrame([row, row, changed[5], (None,) * 9], tables.REVIEWS_DDL)
    feed = spark.createDataFrame([(*row[:5], -0.0, *row[6:]), (None,) * 9, *changed, *changed, shifted], tables.REVIEWS_DDL)
    new = merge.new_reviews(table, feed)
    assert sorted(map(str, new.collect())) == sorted(map(str, spark.createDataFrame([*changed[:5], *changed[6:], shifted], tables.REVIEWS_DDL).collect()))
    assert merge.new_reviews(table.limit(0), feed.limit(0)).count() == 0


def test_merging_reads_each_side_once_and_shuffles_no_text_of_the_table(spark, sf0001):
    table = tables.reviews(spark, sf0001)
    feed = table.where("overall = 5")
    plan = merge.new_reviews(table, feed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2
    assert plan.count("Exchange") == 2


def test_late_lines_boundary(spark):
    day = 86400
    rows = [(1, 1_000_000 + 7 * day, '{"unixReviewTime": 1000000}'),
            (2, 1_000_000 + 7 * day + 1, '{"unixReviewTime": "1000000", "asin": "A"}'),
            (3, 1_000_000 + 30 * day, '{"asin": "B"}')]
    df = spark.createDataFrame(rows, "line_no bigint, t bigint, line string").select(
        "line_no", F.timestamp_seconds("t").alias("received_at"), "line")
    got = review_feed.late_review_lines(review_feed.parse(df)).collect()
    assert [r["line_no"] for r in got] == [2]
    assert got[0]["asin"] == "A" and got[0]["lag_days"] == pytest.approx(7 + 1 / day)


def test_feed_tables_exist(sf001):
    assert os.path.exists(tables.table_path(sf001, "review_lines"))


def test_merging_the_same_feed_twice_appends_once(spark, sf0001):
    import tempfile

    from starcast.plans import feeds

    target = tempfile.mkdtemp(prefix="merge-test-") + "/reviews"
    tables.reviews(spark, sf0001).write.parquet(target)
    lines = tables.review_lines(spark, sf0001)
    once = feeds.merge_review_feed(spark, target, lines).count()
    twice = feeds.merge_review_feed(spark, target, lines).count()
    assert once == twice > tables.reviews(spark, sf0001).count()


def test_features_from_lines_match_python_parsed_reviews(spark, sf001):
    from starcast.operators import features as feat
    from starcast.plans import feeds
    from tests.conftest import approx_equal, rows_of

    reviews = []
    for r in tables.review_lines(spark, sf001).collect():
        if python_accepts(r["line"]):
            obj = json.loads(r["line"])
            overall = obj.get("overall")
            reviews.append((obj.get("reviewerID") or "", obj.get("asin") or "",
                            0.0 if overall is None else float(overall)))
    review_df = spark.createDataFrame(reviews, "reviewer_id string, asin string, overall double")
    listings = product_feed.priced_listings(product_feed.valid_products(tables.product_lines(spark, sf001)))
    want = feat.prepare_features(review_df, listings)
    assert approx_equal(rows_of(feeds.prepare_features_from_lines(spark, sf001)), rows_of(want))


def test_json_files_round_trip_to_the_same_features(spark, sf001):
    import tempfile

    from starcast.operators import features as feat
    from starcast.plans import feeds
    from tests.conftest import approx_equal, rows_of

    base = tempfile.mkdtemp(prefix="json-files-")
    reviews = tables.reviews(spark, sf001)
    # helpful arrays of the wrong length would fail the strict reader; they do not enter the features
    helpful = F.when(F.size("helpful") == 2, F.col("helpful"))
    reviews.select(
        F.col("reviewer_id").alias("reviewerID"), "asin", F.col("reviewer_name").alias("reviewerName"),
        helpful.alias("helpful"), F.col("review_text").alias("reviewText"), "overall", "summary",
        F.col("unix_review_time").alias("unixReviewTime"), F.col("review_time").alias("reviewTime"),
    ).write.json(f"{base}/reviews")
    products = tables.products(spark, sf001)
    products.select("asin", "title", "price").write.json(f"{base}/products")
    got = feeds.features_from_json_files(spark, f"{base}/reviews", f"{base}/products")
    want = feat.prepare_features(reviews, products)
    assert approx_equal(rows_of(got), rows_of(want))


def test_fail_fast_reader_on_the_clean_part_of_the_feed(spark, sf001):
    lines = tables.review_lines(spark, sf001)
    kept = [r for r in lines.collect() if python_accepts(r["line"])]
    clean = lines.where(F.col("line_no").isin([r["line_no"] for r in kept]))
    got = {r["line_no"]: r for r in review_feed.read_review_lines(clean).collect()}
    assert len(got) == len(kept)
    for r in kept:
        obj = json.loads(r["line"])
        row = got[r["line_no"]]
        assert row["reviewer_id"] == (obj.get("reviewerID") or "")
        assert row["overall"] == float(obj.get("overall") or 0.0)
        helpful = obj.get("helpful") or [0, 0]
        assert (row["helpful_votes"], row["total_votes"]) == (helpful[0], helpful[1])
        assert row["review_text"] == (obj.get("reviewText") or "")
        assert row["unix_review_time"] == int(float(obj.get("unixReviewTime") or 0))
