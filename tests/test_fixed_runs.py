"""Jobs whose every random choice is recorded, and streamed scores, against plain calculations."""

from __future__ import annotations

import tempfile
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from starcast import FEATURES
from starcast.operators import genetic, scaling
from starcast.plans import experiments, features, ridge, streams
from starcast.sources import review_feed, tables
from tests.conftest import approx_equal, rows_of


def _impurity(stars: Counter) -> Fraction:
    n = sum(stars.values())
    return 1 - sum(Fraction(c, n) ** 2 for c in stars.values())


def _grow(cells: list[tuple[tuple, Counter]], depth_left: int):
    """A leaf's star, or (left, right), in exact arithmetic over counted feature combinations."""
    whole = sum((c for _, c in cells), Counter())
    leaf = min(whole, key=lambda star: (-whole[star], star))
    n, best, cut = sum(whole.values()), Fraction(0), None
    for feature in range(len(FEATURES)) if depth_left else ():
        for value in sorted({x[feature] for x, _ in cells})[:-1]:
            sides = [[c for c in cells if (c[0][feature] <= value) is left] for left in (True, False)]
            stars = [sum((c for _, c in side), Counter()) for side in sides]
            gain = _impurity(whole) - sum(Fraction(sum(s.values()), n) * _impurity(s) for s in stars)
            if gain > best:
                best, cut = gain, sides
    if cut is None:
        return leaf
    left, right = (_grow(side, depth_left - 1) for side in cut)
    return leaf if not isinstance(left, tuple) and left == right else (left, right)


def _shape(node) -> tuple[int, int]:
    if not isinstance(node, tuple):
        return 0, 1
    (a, m), (b, n) = map(_shape, node)
    return 1 + max(a, b), 1 + m + n


def test_recorded_search_equals_a_plain_loop(spark, sf0001):
    train = tables.load(spark, sf0001, "coarse_features").where("split = 'train'").select(*FEATURES, "rating")
    models = tables.candidate_models(spark, sf0001).where("model_id < 20")
    draws = tables.load(spark, sf0001, "search_draws").where("generation <= 4 and child < 20")
    rows = [(tuple(r)[:5], r.rating, r["count"]) for r in train.groupBy(*FEATURES, "rating").count().collect()]
    n = sum(r[2] for r in rows)

    def mae(genes):
        return sum(c * abs(sum(w * x for w, x in zip(genes, xs)) + genes[5] - y) for xs, y, c in rows) / n

    pop = [[2.0 * w for w in [*r.weights, r.bias]] for r in models.orderBy("model_id").collect()]
    by_generation: dict[int, list] = {}
    for r in draws.orderBy("generation", "child").collect():
        by_generation.setdefault(r.generation, []).append(r)
    for drawn in by_generation.values():
        fitness = [mae(g) ** -3 for g in pop]
        children = []
        for d in drawn:
            at = 0
            while sum(fitness[: at + 1]) < d.parent_draw * sum(fitness):
                at += 1
            children.append(list(pop[at]))
        for k in range(0, len(children), 2):
            a, b, cut = children[k], children[k + 1], drawn[k].swap_from
            a[cut:], b[cut:] = b[cut:], a[cut:]
        pop = [[old if new == -1 else 2.0 * new for old, new in zip(child, d.new_genes)] for child, d in zip(children, drawn)]
    best = min(pop, key=mae)
    found = genetic.repeat_search(train, genetic.recorded_search(models, draws), gene_range=2.0)
    assert approx_equal([(*found.model.weights, found.model.bias, found.mae)], [(*best, mae(best))])


def test_fixed_comparison_does_not_depend_on_row_order(spark, sf0001):
    reports = []
    for order in ("row_id", "-row_id"):
        folder = tempfile.mkdtemp(prefix="fixed-test-")
        tables.load(spark, sf0001, "coarse_features").orderBy(F.expr(order)).write.parquet(f"{folder}/coarse_features.parquet")
        tables.candidate_models(spark, sf0001).write.parquet(f"{folder}/candidate_models.parquet")
        tables.load(spark, sf0001, "search_draws").where("generation <= 3").write.parquet(f"{folder}/search_draws.parquet")
        reports.append(experiments.model_comparison_fixed(spark, folder))
    keys = ["scaling", "model_family", "iterations_cap", "step_size", "max_depth", "split"]
    assert reports[0].count() == 102 == reports[0].select(*keys).distinct().count()
    assert approx_equal(*map(rows_of, reports))


def test_streamed_scores_equal_a_plain_calculation(spark, sf001):
    got = streams.streaming_rating_scores(spark, sf001)
    parsed = review_feed.parse(tables.review_lines(spark, sf001)).where("accepted").orderBy("line_no").collect()
    firsts = {r.line: r for r in reversed(parsed)}.values()
    fit = ridge.ridge_fit(spark, sf001).first()
    stats = {s.feature: s for s in scaling.feature_statistics(features.feature_table(spark, sf001))}
    items: dict[str, list] = {}
    for r in features.item_features(spark, sf001).collect():
        items.setdefault(r.asin, []).append(r)
    users = {r.reviewer_id: r.user_mean_rating for r in features.user_mean_rating(spark, sf001).collect()}
    want = []
    for line in firsts:
        reviewer, asin = line.reviewer_id or "", line.asin or ""
        for item in items.get(asin, [None]):
            prediction = stars = None
            if item and reviewer in users:
                x = {**item.asDict(), "user_mean_rating": users[reviewer]}
                prediction = fit.bias + sum(w * (x[f] - stats[f].mean) / stats[f].stddev for w, f in zip(fit.weights, FEATURES))
                stars = int(min(max(prediction, 1.0), 5.0) + 0.5)
            want.append((line.line_no, reviewer, asin, item and item.price, line.overall, prediction, stars))
    assert sum(row[5] is not None for row in want) > 10
    assert approx_equal(rows_of(got), rows_of(spark.createDataFrame(want, got.schema)))
