"""Model comparison, tree sweep and backtest: complete reports whose figures match a direct calculation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starcast import FEATURES
from starcast.operators import genetic, history
from starcast.plans import experiments, features, ridge
from tests.conftest import approx_equal, rows_of

SMALL_SEARCH = genetic.GeneticSettings(population=12, generations=2)


def test_comparison_reports_51_models_on_both_splits(spark, sf0001):
    report = experiments.compare_models(features.feature_table(spark, sf0001), SMALL_SEARCH)
    rows = report.collect()
    assert len(rows) == 102 and len({r.model_id for r in rows}) == 51
    sizes = {r.split: r["count"] for r in features.train_validation_split(spark, sf0001).groupBy("split").count().collect()}
    assert all(r.n + r.n_unscored == sizes[r.split] for r in rows)
    keys = ["scaling", "iterations_cap", "step_size", "split", "n", "n_unscored", "mad", "rmse", "accuracy_pct"]
    alone = ridge.ridge_grid_report(spark, sf0001).select(*keys)
    assert approx_equal(rows_of(report.where("model_family = 'ridge'").select(*keys)), rows_of(alone))


def test_comparison_from_lines_has_one_row_per_setting(spark, sf001):
    report = experiments.model_comparison_from_lines(spark, sf001, SMALL_SEARCH)
    keys = ["scaling", "model_family", "iterations_cap", "step_size", "max_depth", "split"]
    assert report.count() == 102 == report.select(*keys).distinct().count()
    assert report.select(*keys).where(" or ".join(f"{k} is null" for k in keys)).count() == 0


@pytest.mark.parametrize("block_models", [1, 2, 100])
def test_candidates_score_alike_in_any_block_size(spark, block_models):
    rows = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0, 5.0, 3.0)], [*FEATURES, "rating"])
    models = spark.createDataFrame([(i, [float(i), 0.0, 0.0, 0.0, 0.0], 0.5) for i in range(3)], "model_id long, weights array<double>, bias double")
    found = genetic.population_fitness(rows, models, block_models)
    assert {r.model_id: r.mae for r in found.collect()} == {0: 2.5, 1: 1.5, 2: 0.5}
    assert genetic.population_fitness(rows, models.limit(0), block_models).count() == 0


def test_backtest_ignores_later_years(spark, sf001):
    """The report of a year is the same with and without the reviews of later years, and equals a plain fit."""
    written = features.point_in_time_features(spark, sf001)
    report = {r.year: r for r in history.backtest_report(written).collect()}
    cut = 1325376000  # 2012-01-01
    earlier = {r.year: r for r in history.backtest_report(written.where(F.col("unix_review_time") < cut)).collect()}
    assert earlier and max(earlier) == 2011
    for year, row in earlier.items():
        assert approx_equal([tuple(row)], [tuple(report[year])])
    from starcast.operators import ridge as fits
    from starcast.operators import scaling
    past = written.where(F.col("unix_review_time") < cut).dropna(subset=list(FEATURES))
    columns = scaling.zscore_columns(scaling.feature_statistics(past))
    model = fits.descend(fits.moments(past, {"z": [columns[c] for c in FEATURES]})["z"], 100, 0.5).model
    prediction = sum((F.lit(w) * columns[c] for w, c in zip(model.weights, FEATURES)), F.lit(model.bias))
    year = written.where(f"unix_review_time >= {cut} and unix_review_time < 1356998400").dropna(subset=list(FEATURES))
    stars = F.round(F.least(F.greatest(prediction, F.lit(1.0)), F.lit(5.0)))
    n, mad = year.agg(F.count(F.lit(1)), F.avg(F.abs(F.col("rating") - stars))).first()
    assert (report[2012].n, report[2012].n_train) == (n, past.count())
    assert abs(report[2012].mad - mad) < 1e-3
