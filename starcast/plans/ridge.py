"""Ridge jobs: single fits, the grid over both scalings, scoring and the grid report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast import FEATURES, runtime
from starcast.operators import batch_scoring, ridge, scaling, split
from starcast.plans.features import feature_table

SCALINGS = ("mean", "zscore")


def _scaled_columns(stats, kind: str):
    cols = scaling.mean_normalized_columns(stats) if kind == "mean" else scaling.zscore_columns(stats)
    return [cols[c] for c in FEATURES]


def _fit_frame(spark: SparkSession, fit: ridge.RidgeFit) -> DataFrame:
    return spark.createDataFrame([ridge.fit_row(fit)], ridge.FIT_SCHEMA)


def zscore_fit(features: DataFrame, stats, iterations: int = 100, step: float = 0.5) -> ridge.RidgeFit:
    train = split.training_rows(features)
    m = ridge.moments(train, {"z": _scaled_columns(stats, "zscore")})["z"]
    return ridge.descend(m, iterations, step)


def ridge_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Cap 100, step 0.5, lambda 0 on z-scored training rows."""
    features = feature_table(spark, folder)
    return _fit_frame(spark, zscore_fit(features, scaling.feature_statistics(features)))


def ridge_raw_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Cap 1000, step 1, lambda 0 on unscaled training rows; expected to diverge."""
    train = split.training_rows(feature_table(spark, folder))
    return _fit_frame(spark, ridge.ridge_fit(train, iterations=1000, step=1.0))


def grid_fits(features: DataFrame, stats) -> list[tuple[str, int, float, ridge.RidgeFit]]:
    """All 30 cells: both scalings' summaries come from one aggregate over the training rows."""
    train = split.training_rows(features)
    summaries = ridge.moments(train, {k: _scaled_columns(stats, k) for k in SCALINGS})
    return [(k, cap, step, fit) for k in SCALINGS for cap, step, fit in ridge.grid(summaries[k])]


GRID_SCHEMA = ("scaling string, iterations_cap int, step_size double, iterations int, "
               "weights array<double>, bias double, diverged boolean")


def ridge_grid(spark: SparkSession, folder: str) -> DataFrame:
    features = feature_table(spark, folder)
    fits = grid_fits(features, scaling.feature_statistics(features))
    return spark.createDataFrame([(k, cap, float(step), *ridge.fit_row(f)) for k, cap, step, f in fits], GRID_SCHEMA)


def ridge_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Z-scored rows of both splits scored with the fitted ridge model."""
    features = feature_table(spark, folder)
    stats = scaling.feature_statistics(features)
    fit = zscore_fit(features, stats)
    rows = split.with_split(features)
    if fit.model is None:
        pred = F.lit(None).cast("double")
    else:
        pred = None
        for w, c in zip(fit.model.weights, _scaled_columns(stats, "zscore"), strict=True):
            pred = F.lit(w) * c if pred is None else pred + F.lit(w) * c
        pred = pred + F.lit(fit.model.bias)
    return rows.select("reviewer_id", "asin", "split", "rating", pred.alias("prediction"))


def grid_report(features: DataFrame, stats, fits) -> DataFrame:
    """Star metrics of every grid model on its scaling's rows, both splits, one scan.

    Both scalings' features are projected side by side; each model's weights
    cover its own scaling's five columns and are zero on the other's, so all
    30 models are scored by one batched pass. Diverged models carry NaN
    coefficients and score every row as unscored.
    """
    spark = features.sparkSession
    kinds = sorted({k for k, *_ in fits})
    names = [f"{k}_{name}" for k in kinds for name in FEATURES]
    rows = split.with_split(features).select(
        "split", "rating",
        *[c.alias(f"{k}_{name}") for k in kinds for name, c in zip(FEATURES, _scaled_columns(stats, k), strict=True)],
    )
    models, tags = [], []
    for i, (k, cap, step, fit) in enumerate(fits):
        w = [0.0] * len(names)
        if fit.model is None:
            w, bias = [float("nan")] * len(names), float("nan")
        else:
            offset = kinds.index(k) * len(FEATURES)
            w[offset:offset + len(FEATURES)] = fit.model.weights
            bias = fit.model.bias
        models.append((i, w, bias))
        tags.append((i, k, int(cap), float(step)))
    sums = batch_scoring.star_metric_sums(rows, names, models)
    cells = spark.createDataFrame(tags, "model_id bigint, scaling string, iterations_cap int, step_size double")
    return batch_scoring.finish(sums.join(cells, "model_id"), ["scaling", "iterations_cap", "step_size", "split"],
                                ["n", "n_unscored", "mad", "rmse", "accuracy_pct"])


def ridge_grid_report(spark: SparkSession, folder: str) -> DataFrame:
    features = feature_table(spark, folder)
    stats = scaling.feature_statistics(features)
    report = grid_report(features, stats, grid_fits(features, stats))
    return runtime.materialize(report, "ridge_grid_report")
