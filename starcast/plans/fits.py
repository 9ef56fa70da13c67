"""Jobs that fit a model and write its report on both splits: the least absolute fit and reviewer and product biases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast import runtime
from starcast.functions import linear_prediction
from starcast.operators import biases, metrics, ratings, split
from starcast.operators.least_absolute import AbsoluteFit, least_absolute_fit as fit_least_absolute
from starcast.plans.features import feature_table
from starcast.sources import tables


def error_report(scored: DataFrame, name: str) -> DataFrame:
    """The star metrics of ``scored(split, rating, prediction)`` on each split, written to the shared folder."""
    return runtime.materialize(metrics.evaluate(scored, ["split"]), f"{name}-report")


def least_absolute_model(features: DataFrame) -> tuple[AbsoluteFit, DataFrame]:
    """The fit on the training rows and its written error report."""
    fit = fit_least_absolute(split.training_rows(features))
    scored = split.with_split(features).withColumn("prediction", linear_prediction(fit.model.weights, fit.model.bias))
    return fit, error_report(scored, "least-absolute")


def least_absolute_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The linear model with the least mean absolute error on the training rows."""
    features = feature_table(spark, folder)
    fit, _ = least_absolute_model(features)
    prediction = linear_prediction(fit.model.weights, fit.model.bias)
    mae = split.training_rows(features).agg(F.avg(F.abs(prediction - F.col("rating")))).first()[0]
    return spark.createDataFrame([(fit.n, list(fit.model.weights), fit.model.bias, mae)], "n_train bigint, weights array<double>, bias double, mae double")


def rating_bias_levels(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The written levels of reviewers and products from the training rows, and the model's written error report."""
    rows = split.with_split(ratings.rating_triples(reviews))
    train = rows.where(F.col("split") == "train")
    levels = runtime.materialize(biases.rating_levels(train), "rating-levels")
    return levels, error_report(biases.predict(rows, levels, train), "rating-bias")


def rating_bias_model(spark: SparkSession, folder: str) -> DataFrame:
    """How harsh each reviewer and how good each product is, fitted together."""
    return rating_bias_levels(tables.reviews(spark, folder))[0]


def best_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best products of every category, corrected for their reviewers and for few reviews."""
    levels = biases.rating_levels(ratings.rating_triples(tables.reviews(spark, folder)))
    return runtime.materialize(biases.best_by_category(levels, tables.products(spark, folder)), "best-products")
