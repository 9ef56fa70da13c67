"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def bounded_sample(rows: DataFrame, id_col: str, label: Column, most: int) -> DataFrame:
    """At most ``most`` rows with a label, the same ones in every run: those whose id has the smallest hash.

    Only ids are ranked; the list of chosen ids, which ``most`` bounds, is broadcast to fetch the rows.
    """
    ids = rows.where(label.isNotNull()).select(F.col(id_col).alias("_chosen")).where("_chosen is not null")
    chosen = ids.orderBy(F.xxhash64("_chosen"), "_chosen").limit(most)
    return rows.where(label.isNotNull()).join(F.broadcast(chosen), F.col(id_col) == F.col("_chosen"), "left_semi")


def sample_per_label(rows: DataFrame, id_col: str, label: Column, most: int) -> DataFrame:
    """At most ``most`` rows of each label, so that rare labels are not crowded out; the same rows in every run.

    For labels that are few whatever the number of rows, such as the classes of a model: the list of
    chosen ids, ``most`` for each label, is broadcast, so that the rows themselves are not shuffled.
    """
    ids = rows.where(label.isNotNull()).select(F.col(id_col).alias("_chosen"), label.alias("_label")).where("_chosen is not null")
    place = F.row_number().over(Window.partitionBy("_label").orderBy(F.xxhash64("_chosen"), "_chosen"))
    chosen = ids.withColumn("_place", place).where(F.col("_place") <= most)
    return rows.join(F.broadcast(chosen), (F.col(id_col) == F.col("_chosen")) & (label == F.col("_label")), "left_semi")
