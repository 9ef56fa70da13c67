"""Stars, errors and metrics on a small scored table, and their laws on generated data."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.operators import metrics

SCORED = [(0.2, 1.0), (1.5, 1.0), (2.5, 3.0), (3.49, 5.0), (4.5, 4.0), (7.0, 5.0), (-3.0, 5.0), (9.0, 1.0)]


def _scored(spark, rows):
    return spark.createDataFrame([(1, "train", p, r) for p, r in rows],
                                 "model_id bigint, split string, prediction double, rating double")


def test_stars_round_half_up_and_clamp(spark):
    df = _scored(spark, SCORED + [(None, 3.0), (float("nan"), 3.0)])
    got = [r["stars"] for r in metrics.with_stars(df).orderBy("rating", "prediction").collect()]
    by_pred = {p: s for (p, _), s in zip(sorted(SCORED + [(None, 3.0), (float("nan"), 3.0)],
                                                 key=lambda x: (x[1], -1e9 if x[0] is None else x[0])), got)}
    assert by_pred[2.5] == 3 and by_pred[1.5] == 2 and by_pred[4.5] == 5
    assert by_pred[0.2] == 1 and by_pred[-3.0] == 1 and by_pred[9.0] == 5 and by_pred[7.0] == 5
    assert by_pred[None] is None


def test_nan_and_null_are_unscored(spark):
    df = _scored(spark, [(None, 3.0), (float("nan"), 3.0), (3.0, 3.0)])
    row = metrics.evaluation_report(df).collect()[0]
    assert row["n"] == 1 and row["n_unscored"] == 2 and row["accuracy_pct"] == 100.0


def test_report_values(spark):
    row = metrics.evaluation_report(_scored(spark, SCORED)).collect()[0]
    assert row["mad"] == pytest.approx(1.5)
    assert row["rmse"] == pytest.approx(2.179449, abs=1e-6)
    assert row["accuracy_pct"] == pytest.approx(37.5)
    counts = [row[c] * row["n"] for c in metrics.ERROR_SHARE_COLUMNS]
    assert counts == pytest.approx([1, 0, 0, 2, 3, 0, 1, 0, 1])


def test_error_distribution_has_empty_bins(spark):
    rows = metrics.error_distribution(_scored(spark, SCORED)).collect()
    assert sorted(r["error"] for r in rows) == list(range(-4, 5))
    assert sum(r["share"] for r in rows) == pytest.approx(1.0)


def test_empty_group_metrics_are_null(spark):
    row = metrics.evaluation_report(_scored(spark, [(None, 2.0)])).collect()[0]
    assert row["n"] == 0 and row["mad"] is None and row["rmse"] is None and row["accuracy_pct"] is None


def test_out_of_range_errors_stay_in_n(spark):
    row = metrics.evaluation_report(_scored(spark, [(4.0, 0.0), (1.0, 1.0)])).collect()[0]
    assert row["n"] == 2 and row["n_out_of_range"] == 0
    row = metrics.evaluation_report(_scored(spark, [(1.0, 7.0), (1.0, 1.0)])).collect()[0]
    assert row["n"] == 2 and row["n_out_of_range"] == 1 and row["err_0"] == 0.5


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.floats(-10, 10, allow_nan=False), st.sampled_from([0.0, 1.0, 2.0, 3.0, 4.0, 5.0])),
                min_size=1, max_size=30))
def test_laws(spark, rows):
    row = metrics.evaluation_report(_scored(spark, rows)).collect()[0]
    assert row["rmse"] >= row["mad"] - 1e-12
    shares = sum(row[c] for c in metrics.ERROR_SHARE_COLUMNS)
    assert shares == pytest.approx(1 - row["n_out_of_range"] / row["n"])
    want_mad = sum(abs(r - min(5, max(1, math.floor(p + 0.5)))) for p, r in rows) / len(rows)
    assert row["mad"] == pytest.approx(want_mad)


def test_batched_kernel_equals_column_metrics(spark, sf0001):
    from pyspark.sql import functions as F

    from starcast import FEATURES
    from starcast.functions import linear_prediction
    from starcast.operators import batch_scoring, split
    from starcast.plans.features import feature_table

    rows = split.with_split(feature_table(spark, sf0001))
    rng = __import__("numpy").random.default_rng(5)
    models = [(i, (rng.random(5) * [0.01, 0.5, 0.5, 0.01, 0.5]).tolist(), float(rng.random() * 2)) for i in range(6)]
    models.append((6, [float("nan")] * 5, float("nan")))
    batched = batch_scoring.finish(batch_scoring.star_metric_sums(rows, FEATURES, models),
                                   ["model_id", "split"], metrics.REPORT_METRICS)
    scored = None
    for i, w, b in models:
        pred = F.lit(None).cast("double") if i == 6 else linear_prediction(w, b)
        part = rows.select(F.lit(i).cast("bigint").alias("model_id"), "split", "rating", pred.alias("prediction"))
        scored = part if scored is None else scored.unionByName(part)
    column = metrics.evaluate(scored, ["model_id", "split"])
    got = {(r["model_id"], r["split"]): r for r in batched.collect()}
    want = {(r["model_id"], r["split"]): r for r in column.collect()}
    assert got.keys() == want.keys()
    for key, w in want.items():
        for m in metrics.REPORT_METRICS:
            if w[m] is None:
                assert got[key][m] is None, (key, m)
            else:
                assert got[key][m] == pytest.approx(w[m], rel=1e-9, abs=1e-12), (key, m)
