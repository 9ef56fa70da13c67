"""Intervals against plain resampling, and sketched quantiles against exact ranks."""

from __future__ import annotations

import numpy as np

from starcast.operators import uncertainty
from starcast.sources import tables
from tests.conftest import rows_of

SCHEMA = "model_id long, split string, prediction double, rating double"


def made_up(spark, n=300):
    rng = np.random.default_rng(5)
    stars = rng.integers(1, 6, n)
    rows = [(1, "train", float(s + e), float(s)) for s, e in zip(stars, rng.normal(size=n))]
    return spark.createDataFrame([*rows, (2, "train", 3.0, 5.0), (2, "train", 3.2, 5.0), (3, "train", None, 4.0), (3, "train", float("nan"), 4.0)], SCHEMA)


def test_intervals_match_plain_resampling(spark):
    rows = made_up(spark)
    found = {r.model_id: r for r in uncertainty.error_intervals(rows).collect()}
    own = np.array([(abs(r.rating - r.stars), int(r.rating) == r.stars) for r in uncertainty.metrics.with_stars(rows).where("model_id = 1").collect()], float)
    drawn = own[np.random.default_rng(9).integers(0, len(own), (20000, len(own)))]
    plain = {"mad": drawn[:, :, 0].mean(1), "rmse": np.sqrt((drawn[:, :, 0] ** 2).mean(1)), "accuracy_pct": 100 * drawn[:, :, 1].mean(1)}
    for name, values in plain.items():
        low, high = np.quantile(values, [0.025, 0.975])
        assert abs(found[1][f"{name}_low"] - low) < 0.08 * (high - low) and abs(found[1][f"{name}_high"] - high) < 0.08 * (high - low)
        assert found[2][f"{name}_low"] == found[2][name] == found[2][f"{name}_high"]
        assert found[3][name] is None is found[3][f"{name}_low"] and found[3].n == 0
    again = uncertainty.error_intervals(rows.repartition(7))
    assert rows_of(again) == rows_of(uncertainty.error_intervals(rows))


def test_merged_sketches_keep_ranks(spark, sf001):
    rows = tables.predictions(spark, sf001).select("model_id", "split", "prediction", "rating")
    extra = spark.createDataFrame([(99, "train", None, 1.0), (98, "train", float("inf"), 1.0), (98, "train", float("-inf"), 1.0)], SCHEMA)
    halves = [rows.where("rating > 3"), rows.where("rating <= 3 or rating is null").unionByName(extra)]
    merged = uncertainty.merge_sketches(*map(uncertainty.error_sketches, halves))
    errors: dict = {}
    for r in rows.unionByName(extra).collect():
        scored = errors.setdefault((r.model_id, r.split), [])
        if r.prediction is not None and not np.isnan(r.prediction):
            scored.append(r.rating - r.prediction)
    for summary in (merged, uncertainty.error_sketches(rows.unionByName(extra))):
        found = {(r.model_id, r.split): r for r in uncertainty.sketched_quantiles(summary).collect()}
        assert found.keys() == errors.keys()
        for key, own in errors.items():
            own, row = np.array(own), found[key]
            assert row.n == len(own)
            for name, share in uncertainty.QUANTILES.items():
                if len(own) == 0:
                    assert row[name] is None
                else:
                    assert (own <= row[name]).mean() >= share - 0.01 and (own >= row[name]).mean() >= 1 - share - 0.01
