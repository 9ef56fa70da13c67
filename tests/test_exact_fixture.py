"""Exact values on a hand-made eight-review table.

Products A (price 10), B (20) and E (0) are priced; C has no price, D is not
listed and F is listed but never reviewed. The expected numbers follow from
the definitions by hand.
"""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starcast import FEATURES
from starcast.operators import features as feat
from starcast.operators import genetic, ratings, ridge, scaling
from starcast.operators.linear import LinearModel

REVIEWS = [("U1", "A", 5.0), ("U1", "B", 3.0), ("U1", "C", 4.0), ("U2", "A", 2.0), ("U2", "B", 1.0),
           ("U2", "D", 3.0), ("U3", "A", 5.0), ("U3", "E", 5.0)]
PRODUCTS = [("A", 10.0), ("B", 20.0), ("C", None), ("E", 0.0), ("F", 7.0)]


@pytest.fixture(scope="module")
def reviews(spark):
    return spark.createDataFrame([(u, i, r) for u, i, r in REVIEWS], "reviewer_id string, asin string, overall double")


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame(PRODUCTS, "asin string, price double")


@pytest.fixture(scope="module")
def features(reviews, products):
    return feat.prepare_features(reviews, products).cache()


def test_global_mean_is_over_rows_not_users(reviews):
    totals = ratings.user_rating_totals(ratings.rating_triples(reviews))
    row = ratings.global_mean_rating(totals).collect()[0]
    assert row["global_mean"] == pytest.approx(3.5) and row["n"] == 8


def test_coefficients(reviews):
    totals = ratings.user_rating_totals(ratings.rating_triples(reviews))
    got = {r["reviewer_id"]: r["coefficient"] for r in ratings.user_bias_coefficient(totals).collect()}
    assert got == pytest.approx({"U1": 0.875, "U2": 1.75, "U3": 0.7})


def test_adjusted_mean_is_not_clamped(reviews):
    triples = ratings.rating_triples(reviews)
    users = ratings.user_bias_coefficient(ratings.user_rating_totals(triples))
    got = {r["asin"]: r["item_adjusted_rating"]
           for r in ratings.item_adjusted_rating(ratings.rated_reviews(triples, users)).collect()}
    assert got["D"] == pytest.approx(5.25)


def test_feature_rows(features):
    got = sorted((r["reviewer_id"], r["asin"], *[r[c] for c in FEATURES], r["rating"]) for r in features.collect())
    want = sorted([
        ("U1", "A", 3, 4, 91 / 24, 10, 4, 5), ("U1", "B", 2, 2, 35 / 16, 20, 4, 3),
        ("U2", "A", 3, 4, 91 / 24, 10, 2, 2), ("U2", "B", 2, 2, 35 / 16, 20, 2, 1),
        ("U3", "A", 3, 4, 91 / 24, 10, 5, 5), ("U3", "E", 1, 5, 7 / 2, 0, 5, 5),
    ])
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:2] == w[:2] and g[2:] == pytest.approx(w[2:])


def test_listing_twice_doubles_rows(spark, reviews):
    products = spark.createDataFrame(PRODUCTS + [("A", 10.0)], "asin string, price double")
    assert feat.prepare_features(reviews, products).count() == 9
    assert feat.priced_review_count(reviews, products).collect()[0]["n"] == 6


def test_scaling_statistics(features):
    stats = {s.feature: s for s in scaling.feature_statistics(features)}
    assert stats["item_review_count"].mean == pytest.approx(7 / 3)
    assert stats["item_adjusted_rating"].range == pytest.approx(1.604167, abs=1e-6)
    assert stats["price"].stddev == pytest.approx(6.871843, abs=1e-6)
    row = scaling.mean_normalize(features).where("reviewer_id = 'U1' AND asin = 'A'").collect()[0]
    assert [row[c] for c in FEATURES] == pytest.approx([1 / 3, 1 / 6, 0.363636, -0.083333, 0.111111], abs=1e-6)
    row = scaling.zscore_normalize(features).where("reviewer_id = 'U1' AND asin = 'A'").collect()[0]
    assert [row[c] for c in FEATURES] == pytest.approx([0.894427, 0.447214, 0.8, -0.242536, 0.267261], abs=1e-6)


def test_constant_feature_scales_to_zero(features):
    flat = features.withColumn("price", F.lit(9.0))
    assert {r["price"] for r in scaling.mean_normalize(flat).collect()} == {0.0}
    assert {r["price"] for r in scaling.zscore_normalize(flat).collect()} == {0.0}


def test_population_fitness_and_best(features):
    models = [(0, [0, 1, 0, 0, 0], 0.0), (1, [0, 0, 0, 0, 1], 0.0), (2, [0, 0.5, 0, 0, 0.5], 0.0),
              (3, [0, 0, 0, 0, 0], 7.0)]
    got = {r["model_id"]: (r["mae"], r["fitness"])
           for r in genetic.fitness_of_population(features, models).collect()}
    assert got[0] == pytest.approx((1.0, 1.0))
    assert got[1] == pytest.approx((0.5, 8.0))
    assert got[2] == pytest.approx((0.583333, 5.037901), abs=1e-6)
    assert got[3] == pytest.approx((3.5, 0.023324), abs=1e-6)
    table = features.sparkSession.createDataFrame(
        [(i, [float(v) for v in w], b) for i, w, b in models], "model_id bigint, weights array<double>, bias double")
    best = genetic.best_candidate(genetic.population_fitness(features, table), table).collect()
    assert [r["model_id"] for r in best] == [1]


def test_ridge_on_zscored_rows(features):
    z = scaling.zscore_normalize(features)
    m = ridge.moments(z, {"x": [F.col(c) for c in FEATURES]})["x"]
    one = ridge.descend(m, 1, 0.1)
    assert one.iterations == 1
    assert list(one.weights) == pytest.approx([0, 0.111803, 0.1, -0.109141, 0.146994], abs=1e-6)
    assert one.bias == pytest.approx(0.35)
    fit = ridge.descend(m, 100, 0.5)
    assert fit.iterations == 30
    assert list(fit.weights) == pytest.approx([0.205439, 0.175747, 0.249068, -0.126996, 1.260933], abs=1e-6)
    assert fit.bias == pytest.approx(3.484576, abs=1e-6)


def test_ridge_on_raw_rows_diverges(features):
    m = ridge.moments(features, {"x": [F.col(c) for c in FEATURES]})["x"]
    fit = ridge.descend(m, 1000, 1.0)
    assert fit.diverged and fit.weights is None and fit.bias is None and fit.model is None


def test_linear_model_roundtrip():
    assert LinearModel.of([1, 2, 3, 4, 5], 6).weights == (1.0, 2.0, 3.0, 4.0, 5.0)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(*[st.integers(-10**6, 10**6).map(lambda v: v / 100) for _ in range(5)]),
                min_size=2, max_size=25))
def test_scaling_laws(spark, values):
    rows = [("u", "a", *v, 3.0) for v in values]
    schema = "reviewer_id string, asin string, " + ", ".join(f"{c} double" for c in FEATURES) + ", rating double"
    df = spark.createDataFrame(rows, schema)
    for scaled, spread_of in ((scaling.mean_normalize(df), lambda xs: max(xs) - min(xs)),
                              (scaling.zscore_normalize(df), lambda xs: float(np.std(xs)))):
        got = scaled.collect()
        for c in FEATURES:
            xs = [r[c] for r in got]
            raw = [r[c] for r in df.collect()]
            if max(raw) == min(raw):
                assert set(xs) == {0.0}
                continue
            assert float(np.mean(xs)) == pytest.approx(0.0, abs=1e-9)
            assert spread_of(xs) == pytest.approx(1.0, rel=1e-9)
        assert [r["rating"] for r in got] == [3.0] * len(values)
