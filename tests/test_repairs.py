"""Malformed feed lines, lossless text files, fresh features and exact stream sources, on made-up rows."""

from __future__ import annotations

import pytest

from starcast.operators import history, quality, skew
from starcast.plans.features import feature_table
from starcast.sources import product_feed, review_feed, sinks
from starcast.streaming.ratings import monthly_item_totals
from starcast.streaming.sink import stream_path

LINES = {
    '{"reviewerID":"U1"} {"reviewerID":"U2"}': False,
    "{'reviewerID':'U1'}": False,
    '{"reviewerID":"U1"} trailing': False,
    '\t{"reviewerID":"U1"}\r': True,
    '{"reviewerID":"U1"}, {"a":1}': False,
    '{"helpful":"[1,2]"}': False,
    '{"helpful":[1,2]}': True,
    '{"helpful":null}': True,
    '{"helpful":[3000000000,1]}': False,
    '{"overall":"NaN"}': False,
    '{"overall":"Infinity"}': False,
    '{"overall":"5d"}': False,
    '{"overall":"4.5"}': True,
    '{"unixReviewTime":1404172800000000}': True,
    "{}": True,
    "[]": False,
    "": False,
}


def test_review_lines_are_one_object_with_real_numbers(spark):
    lines = spark.createDataFrame([(i, text) for i, text in enumerate(LINES)], "line_no long, line string").selectExpr("*", "timestamp_seconds(1404172800) AS received_at")
    parsed = review_feed.parse(lines)
    assert {r.line: r.accepted for r in parsed.select("line", "accepted").collect()} == LINES
    assert review_feed.late_review_lines(parsed).count() == 0


PRODUCTS = {
    '{"asin":"A","title":"Phone Case, Color: Black, Size: L","price":3}': ("A", 3.0, True),
    '{"asin":"A","x":{"k":1},"y":{"k":2}}': ("A", None, True),
    '{"asin":"A","x":{"k":1,"k":2}}': (None, None, False),
    '{"asin":"A","x":[one, two]}': ("A", None, True),
    '\t{"asin":"A"}': ("A", None, True),
    '{"asin":"A"} trailing': (None, None, False),
    '{"asin":"A","price":"NaN"}': (None, None, False),
    '{"asin":"A","price":"3d"}': (None, None, False),
    '{"asin":"A","price":"3.5"}': ("A", 3.5, True),
    '{"asin":"A","price":null}': (None, None, False),
    '{"asin":null}': (None, None, False),
    '{"asin":7}': (None, None, False),
    "{'asin': 'B\\'s \"x\"', price: 1e2, 'new': True,}": ("B's \"x\"", 100.0, True),
    "{'asin': 'A', 'title': 'a \\\\\" b'}": ("A", None, True),
    "{'asin': 'A', 'x': {'k': [1, 'two',], }, }": ("A", None, True),
    "{'asin': 'A', 'x': [,]}": (None, None, False),
    "{'asin': 'A', 'x': [1,,]}": (None, None, False),
    '{"asin":"A","x":"' + "long \\\\ " * 20_000 + '"}': ("A", None, True),
    '{"asin":"A"': (None, None, False),
    "[1]": (None, None, False),
    "": (None, None, False),
}


def test_product_lines_take_loose_syntax_outside_strings(spark):
    lines = spark.createDataFrame([(i, text) for i, text in enumerate(PRODUCTS)], "line_no long, line string")
    found = {r.line: (r.asin, r.price, r.is_valid) for r in product_feed.parse(lines).collect()}
    assert found == PRODUCTS


def test_times_that_no_timestamp_holds_do_not_fail_a_job(spark):
    far_past, micros, usual = -99999999999999, 1404172800000000, 1404172800
    lines = spark.createDataFrame([(1, f'{{"unixReviewTime":{far_past}}}')], "line_no long, line string").selectExpr("*", "timestamp_seconds(1404172800) AS received_at")
    assert [(r.line_no, r.review_ts) for r in review_feed.late_review_lines(review_feed.parse(lines)).collect()] == [(1, None)]
    reviews = spark.createDataFrame([("P", t, 4.0) for t in (far_past, micros, usual)], "asin string, unix_review_time long, overall double")
    found = monthly_item_totals(reviews).selectExpr("unix_seconds(month_start)", "n").collect()
    assert {tuple(r) for r in found} == {(None, 2), (1404172800, 1)}
    rows = [("U", "P", t + i, 2.0, 3.0, 3.0, 1.0, 3.0, 4.0) for i, t in enumerate((far_past, micros, usual, usual - 86400 * 400))]
    report = history.backtest_report(spark.createDataFrame(rows, ", ".join(f"{c} {'string' if i < 2 else 'long' if i == 2 else 'double'}" for i, c in enumerate(history.COLUMNS))))
    assert [(r.year, r.n_train, r.n) for r in report.collect()] == [(2014, 1, 1)]


@pytest.mark.parametrize("hot_share", [0.001, 0.3, 1.0])
def test_earlier_features_are_the_same_however_many_keys_are_busy(spark, monkeypatch, hot_share):
    """Missing keys and ratings, repeated rows and listings, and the earliest time there is, against plain sums."""
    monkeypatch.setattr(skew, "HOT_SHARE", hot_share)
    times = (-(2**63), -(2**63) + 1, -1, 0, 5, 86399, 86400, 2**63 - 1, None)
    reviews = [((None, "", "U", "V")[i % 4], (None, "P", "P", "Q", "R")[i % 5], times[i * 7 % 9], (None, 0.0, 4.5, 5.0)[i * 5 % 11 % 4]) for i in range(60)] + [("U", "P", 5, 1.0)] * 3
    listings = [("", 1.0), ("P", 2.0), ("P", 2.0), ("P", 3.0), ("Q", -1.0), ("R", None), ("Z", 4.0)]
    rows = [(u or "", p or "", t, r or 0.0) for u, p, t, r in reviews if t is not None]
    mean = lambda values: sum(values) / len(values) if values else None

    def adjusted(user, time, rating):
        own = mean([r for u, _, t, r in rows if u == user and t <= time])
        return rating * mean([r for _, _, t, r in rows if t <= time]) / own if own else None

    expected = []
    for user, item, time, rating in rows:
        past = [(u, t, r) for u, p, t, r in rows if p == item and t < time]
        values = [float(len(past)), mean([r for *_, r in past]), mean([a for x in past if (a := adjusted(*x)) is not None])]
        user_mean = mean([r for u, _, t, r in rows if u == user and t < time])
        expected += [(user, item, time, *values, price, user_mean, rating) for p, price in listings if p == item and price not in (None, -1.0)]
    found = history.point_in_time_features(
        spark.createDataFrame(reviews, "reviewer_id string, asin string, unix_review_time long, overall double"),
        spark.createDataFrame(listings, "asin string, price double"),
    )
    in_order = lambda some: sorted(([None if v is None else round(v, 9) if isinstance(v, float) else v for v in r] for r in some), key=str)
    assert in_order(found.collect()) == in_order(expected)


def test_feature_files_keep_every_id(spark, tmp_path):
    ids = ["a\rb", "a\r\nb", "a\nb", 'a;"b"', "\\N", "", None, " x "]
    rows = spark.createDataFrame([(i, f"U{n}", *[float(n)] * 6) for n, i in enumerate(ids)], sinks.FEATURE_FILE_SCHEMA)
    sinks.write_features(rows.coalesce(1), str(tmp_path / "features"))
    assert sorted(sinks.read_features(spark, str(tmp_path / "features")).collect(), key=lambda r: r.rating) == rows.collect()


def test_features_follow_their_input(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([("P", 2.0)], "asin string, price double").write.parquet(f"{folder}/products.parquet")
    for count in (1, 2):
        spark.createDataFrame([("U", "P", 5.0)], "reviewer_id string, asin string, overall double").write.mode("append").parquet(f"{folder}/reviews.parquet")
        assert feature_table(spark, folder).count() == count


def test_streams_read_only_the_named_table(spark, tmp_path):
    for name, n in (("t.parquet", 3), ("t.parquet_old", 5)):
        spark.range(n).write.parquet(str(tmp_path / name))
    assert spark.read.schema("id long").parquet(stream_path(str(tmp_path / "t.parquet"))).count() == 3


def test_reviewer_estimates_stay_within_five_percent(spark):
    rows = spark.range(20_000 * 39).selectExpr("cast(id % 20000 AS string) AS reviewer_id", "cast(id AS string) AS asin")
    assert quality.approx_user_item_counts(rows).where("abs(products_estimate - 39) > 1.95").count() == 0
