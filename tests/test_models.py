"""Genetic search, split and trees."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcast import FEATURES
from starcast.operators import genetic, split
from starcast.plans.features import feature_table


@pytest.fixture(scope="module")
def train(spark, sf0001):
    return split.training_rows(feature_table(spark, sf0001)).select(*FEATURES, "rating").cache()


def test_seeded_search_repeats_and_genes_stay_in_range(train):
    cfg = genetic.GeneticSettings(population=40, generations=4, gene_range=10.0, seed=7)
    a = genetic.genetic_fit(train, cfg)
    b = genetic.genetic_fit(train.repartition(3), cfg)
    assert a.model == b.model and a.mae == pytest.approx(b.mae)
    genes = [*a.model.weights, a.model.bias]
    assert all(0.0 <= g < 10.0 for g in genes)
    assert a.scans == 5
    plain = genetic.fitness_of_population(train, [(0, list(a.model.weights), a.model.bias)]).collect()[0]
    assert a.mae == pytest.approx(plain["mae"], rel=1e-9)


def test_fitness_scan_matches_numpy(train):
    rng = np.random.default_rng(3)
    models = [(i, rng.random(5).tolist(), float(rng.random())) for i in range(50)]
    got = {r["model_id"]: r["mae"] for r in genetic.fitness_of_population(train, models).collect()}
    data = np.array([[r[c] for c in (*FEATURES, "rating")] for r in train.collect()])
    for i, w, b in models:
        want = np.mean(np.abs(data[:, :5] @ np.array(w) + b - data[:, 5]))
        assert got[i] == pytest.approx(want, rel=1e-9)


def test_fitness_of_empty_rows_is_null(train):
    got = genetic.fitness_of_population(train.limit(0), [(0, [0.0] * 5, 1.0)]).collect()
    assert got[0]["mae"] is None and got[0]["fitness"] is None
    with pytest.raises(ValueError):
        genetic.genetic_fit(train.limit(0), genetic.GeneticSettings(population=4, generations=1))


def test_split_is_a_function_of_the_pair(spark, sf0001):
    features = feature_table(spark, sf0001)
    a = {(r["reviewer_id"], r["asin"], r["split"]) for r in split.with_split(features).collect()}
    b = {(r["reviewer_id"], r["asin"], r["split"]) for r in split.with_split(features.repartition(5)).collect()}
    assert a == b
    sides = {}
    for rid, asin, side in a:
        assert sides.setdefault((rid, asin), side) == side
    share = sum(1 for *_, s in a if s == "train") / len(a)
    assert 0.55 < share < 0.85


def test_selection_follows_fitness_and_crossover_swaps_tails():
    rng = np.random.default_rng(0)
    pop = rng.random((10, 6))
    only = np.zeros(10)
    only[3] = 1.0
    frozen = genetic.GeneticSettings(population=10, crossover_rate=0.0, mutation_rate=0.0)
    assert np.array_equal(genetic._next_generation(pop, only, frozen, rng), np.repeat(pop[[3]], 10, axis=0))
    two = np.array([[0.0] * 6, [1.0] * 6])
    fit = np.array([1.0, 1.0])
    crossing = genetic.GeneticSettings(population=2, crossover_rate=1.0, mutation_rate=0.0)
    for _ in range(20):
        a, b = genetic._next_generation(two, fit, crossing, rng)
        assert np.array_equal(a + b, np.array(a + b)) and set(np.unique(np.concatenate([a, b]))) <= {0.0, 1.0}
        cut = int(np.argmax(a != a[0])) if (a != a[0]).any() else 6
        assert np.all(a[:cut] == a[0]) and np.all(a[cut:] == a[-1])


def test_mutation_redraws_within_range():
    rng = np.random.default_rng(1)
    pop = np.full((50, 6), 5.0)
    cfg = genetic.GeneticSettings(population=50, crossover_rate=0.0, mutation_rate=1.0, gene_range=10.0)
    out = genetic._next_generation(pop, np.ones(50), cfg, rng)
    assert np.all((out >= 0) & (out < 10)) and not np.any(out == 5.0)


def test_ridge_matches_mllib_sgd(spark, sf0001):
    from pyspark.mllib.regression import LabeledPoint, RidgeRegressionWithSGD

    from starcast.operators import ridge, scaling

    features = feature_table(spark, sf0001)
    z = split.training_rows(scaling.zscore_normalize(features))
    rows = z.select(*FEATURES, "rating").collect()
    points = spark.sparkContext.parallelize(
        [LabeledPoint(r["rating"], [*(r[c] for c in FEATURES), 1.0]) for r in rows], 4)
    for iterations, step in ((100, 0.5), (50, 0.1)):
        ours = ridge.descend(ridge.moments(z, {"x": [F.col(c) for c in FEATURES]})["x"], iterations, step)
        theirs = RidgeRegressionWithSGD.train(points, iterations=iterations, step=step, regParam=0.0,
                                              miniBatchFraction=1.0, intercept=False)
        assert [*ours.weights, ours.bias] == pytest.approx(list(theirs.weights), abs=1e-9)


def test_search_works_out_few_rows_and_scores_repeated_candidates_once(spark, monkeypatch):
    """Packed blocks give each candidate's plain error, also with counts, a short last block and a missing value."""
    rng = np.random.default_rng(5)
    rows = np.column_stack([rng.normal(size=(5000, 5)), rng.integers(1, 6, 5000), rng.integers(1, 4, 5000)]).astype(float)
    population = np.vstack([rng.normal(size=(20, 6)), [[0, 0, 0, 0, 0, 9.0]]])
    plain = rows[:, 6] @ np.abs(rows[:, :5] @ population[:, :5].T + population[:, 5] - rows[:, 5:6]) / rows[:, 6].sum()
    table = spark.createDataFrame(rows.tolist(), [*FEATURES, "rating", genetic.WEIGHT]).repartition(3)
    blocks = table.mapInArrow(genetic._pack_blocks, "block binary").cache()
    assert genetic._mean_errors(blocks, population) == pytest.approx(plain, rel=1e-10)
    missing = table.limit(1).withColumn("price", F.lit(None).cast("double"))
    assert np.isnan(genetic._mean_errors(missing.mapInArrow(genetic._pack_blocks, "block binary"), population[:20])).all()
    scored = []
    mean_errors = genetic._mean_errors
    monkeypatch.setattr(genetic, "_mean_errors", lambda b, p: scored.append(len(p)) or mean_errors(b, p))
    known = genetic._errors_by_genes(blocks, population[:10], {})
    genetic._errors_by_genes(blocks, np.vstack([population[5:15], population[12:15]]), known)
    assert scored == [10, 5]


def test_near_rows_share_blocks():
    """Most blocks of a search lie on one side of a model, so few rows are worked out one by one."""
    rows = np.random.default_rng(6).normal(size=(1 << 15, 3))
    order = genetic._near_rows_first(rows)
    assert np.array_equal(np.sort(order), np.arange(len(rows)))
    side = rows[order].sum(axis=1).reshape(-1, genetic.NEAR_ROWS) > 0
    assert (side.all(axis=1) | ~side.any(axis=1)).mean() > 0.6


def test_blocks_from_all_tasks_hold_one_label(spark):
    """Similar rows meet in a block wherever they were stored, and no row or count is lost."""
    values = F.array(*[F.rand(i) for i in range(5)])
    rows = spark.range(0, 40000, 1, 8).select(values.alias("v"), (F.col("id") % 5 + 1.0).alias("rating"), F.lit(2).alias(genetic.WEIGHT))
    rows = rows.select(*[F.col("v")[i].alias(name) for i, name in enumerate(FEATURES)], "rating", genetic.WEIGHT)
    packed = genetic.near_blocks(rows, 3).collect()
    blocks = np.array([np.frombuffer(r.block) for r in packed]).reshape(len(packed), genetic.NEAR_ROWS, -1)
    assert blocks[:, :, -1].sum() == 80000
    # Four borders between labels fall into at most 4 of the 12 ranges; the others hold one label each.
    assert (np.ptp(blocks[:, :, -2], axis=1) == 0).mean() > 0.6


def test_a_generation_is_one_task_for_each_partition(spark):
    """Nothing but the scan runs in a generation: no shuffle, and no part of the blocks is made again."""
    rows = spark.range(2000).select(*[(F.hash("id", F.lit(i)) % 100 / 100.0).alias(name) for i, name in enumerate(FEATURES)], (F.col("id") % 5 + 1.0).alias("rating"))
    tracker = spark.sparkContext.statusTracker()

    def tasks(generations: int) -> int:
        group = f"search of {generations}"
        spark.sparkContext.setJobGroup(group, group)
        genetic.genetic_fit(rows, genetic.GeneticSettings(population=20, generations=generations, partitions=3))
        while tracker.getActiveJobsIds():
            time.sleep(0.05)
        stages = {stage for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds}
        return sum(found.numCompletedTasks for stage in stages if (found := tracker.getStageInfo(stage)))

    assert tasks(6) - tasks(2) == 4 * 3
