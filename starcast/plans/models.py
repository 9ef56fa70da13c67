"""Jobs that score, select and fit linear rating models, and the metric reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast import runtime
from starcast.operators import genetic, linear, metrics, split, uncertainty
from starcast.plans.features import feature_table
from starcast.sources import tables


def _training_rows(spark: SparkSession, folder: str) -> DataFrame:
    return split.training_rows(feature_table(spark, folder))


def linear_predict(spark: SparkSession, folder: str, model_id: int = 0) -> DataFrame:
    model = linear.candidate(tables.candidate_models(spark, folder), model_id)
    return linear.linear_predict(feature_table(spark, folder), model)


def population_fitness(spark: SparkSession, folder: str) -> DataFrame:
    return genetic.population_fitness(_training_rows(spark, folder), tables.candidate_models(spark, folder))


def best_candidate(spark: SparkSession, folder: str) -> DataFrame:
    models = tables.candidate_models(spark, folder)
    return genetic.best_candidate(genetic.population_fitness(_training_rows(spark, folder), models), models)


def candidate_ranking(spark: SparkSession, folder: str) -> DataFrame:
    models = tables.candidate_models(spark, folder)
    return genetic.candidate_ranking(genetic.population_fitness(_training_rows(spark, folder), models))


def candidate_evaluation_report(spark: SparkSession, folder: str) -> DataFrame:
    rows = split.with_split(feature_table(spark, folder))
    return genetic.score_in_blocks(
        tables.candidate_models(spark, folder), lambda block: genetic.candidate_star_metrics(rows, block), "candidate-report"
    )


def bias_corrected_baseline_report(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out quality of the no-training baseline: predict the corrected product mean."""
    rows = split.with_split(feature_table(spark, folder)).withColumn("prediction", F.col("item_adjusted_rating"))
    report = metrics.evaluate(rows, ["split"], ["n", "n_unscored", "mad", "rmse", "accuracy_pct"])
    return runtime.materialize(report, "baseline_report")


def star_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.star_predictions(tables.predictions(spark, folder))


def evaluation_report(spark: SparkSession, folder: str) -> DataFrame:
    return runtime.materialize(metrics.evaluation_report(tables.predictions(spark, folder)), "evaluation_report")


def rating_mad(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.rating_mad(tables.predictions(spark, folder))


def rating_rmse(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.rating_rmse(tables.predictions(spark, folder))


def rating_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.rating_accuracy(tables.predictions(spark, folder))


def error_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.error_distribution(tables.predictions(spark, folder))


def model_error_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """The star metrics of every model with 95% confidence intervals, written to the shared folder."""
    return runtime.materialize(uncertainty.error_intervals(tables.predictions(spark, folder)), "error-intervals")


def model_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """How far and in which direction every model misses, from stored sketches that later rows can update."""
    return uncertainty.sketched_quantiles(runtime.materialize(uncertainty.error_sketches(tables.predictions(spark, folder)), "error-sketches"))
