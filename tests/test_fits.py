"""Fits against direct solutions on small tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcast import FEATURES
from starcast.operators import biases
from starcast.operators.least_absolute import least_absolute_fit
from starcast.plans import fits, models
from starcast.sources import tables


def test_least_absolute_fit_of_a_constant_is_the_median(spark):
    rows = spark.createDataFrame([(1.0, 7.0, y) for y in (1.0, 1.0, 2.0, 5.0, 50.0)], ["a", "b", "y"])
    fit = least_absolute_fit(rows, ["a", "b"], "y")
    assert abs(fit.mae - 10.6) < 0.01 and fit.bound <= 10.6 + 1e-9


def test_least_absolute_fit_ignores_outliers(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 2)) * [1, 1000] + [5, 0]
    y = x @ [2.0, -0.003] + 1 + np.where(np.arange(400) % 5 == 0, rng.normal(size=400) * 50, 0)
    rows = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], ["a", "b", "y"])
    fit = least_absolute_fit(rows, ["a", "b"], "y")
    assert np.allclose([*fit.model.weights, fit.model.bias], [2, -0.003, 1], atol=0.02)


def test_no_candidate_beats_the_least_absolute_fit(spark, sf001):
    row = fits.least_absolute_fit(spark, sf001).first()
    assert row.mae <= 1.001 * models.population_fitness(spark, sf001).agg(F.min("mae")).first()[0]
    assert len(row.weights) == len(FEATURES)


@pytest.mark.parametrize("folder_fixture", ["sf0001", "odd"])
def test_levels_match_a_direct_solution(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    levels, report = fits.rating_bias_levels(tables.reviews(spark, folder))
    found = {(r.kind, r.id): r for r in levels.collect()}
    from starcast.operators import ratings, split
    rows = split.with_split(ratings.rating_triples(tables.reviews(spark, folder))).where("split = 'train'").collect()
    names = {key: i for i, key in enumerate(sorted({("reviewer", r.reviewer_id) for r in rows} | {("product", r.asin) for r in rows}))}
    mean = np.mean([r.rating for r in rows])
    design = np.zeros((len(rows), len(names)))
    for i, r in enumerate(rows):
        design[i, names["reviewer", r.reviewer_id]] = design[i, names["product", r.asin]] = 1
    want = np.linalg.solve(design.T @ design + 3 * np.eye(len(names)), design.T @ np.array([r.rating - mean for r in rows]))
    assert found.keys() == names.keys()
    assert max(abs(found[key].level - mean - want[i]) for key, i in names.items()) < 5e-6
    assert all(found[key].n == design[:, i].sum() for key, i in names.items())
    assert {r.split for r in report.collect()} == {"train", "validation"}


def test_best_products_rank_by_level(spark):
    levels = spark.createDataFrame([("product", a, 3, v) for a, v in (("a", 4.0), ("b", 4.5), ("c", 4.5), ("d", 1.0))] + [("reviewer", "d", 1, 5.0)],
                                   "kind string, id string, n long, level double")
    products = spark.createDataFrame([("a", ["x", "x", None]), ("a", ["x", "y"]), ("b", ["x"]), ("c", ["x"]), ("d", []), ("e", ["x"]), ("f", None)],
                                     "asin string, categories array<string>")
    found = {(r.category, r["rank"], r.asin) for r in biases.best_by_category(levels, products, best=2).collect()}
    assert found == {("x", 1, "b"), ("x", 2, "c"), ("y", 1, "a")}


def test_levels_of_no_rows(spark):
    assert biases.rating_levels(spark.createDataFrame([], "reviewer_id string, asin string, rating double")).collect() == []
