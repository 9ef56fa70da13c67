"""Reproducible 70/30 train/validation assignment.

The side of a row is a pure function of its (reviewer_id, asin) pair, so the
split needs no shuffle, does not depend on partitioning or row order, and
puts every repeat of a pair on the same side. All scalings share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions import split_label
from starcast.functions.columns import SPLIT_SEED, TRAIN_SHARE
from starcast.operators.features import features_sql


def with_split(features: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """Add the ``split`` column ('train' or 'validation')."""
    return features.withColumn("split", split_label("reviewer_id", "asin", train_share, seed))


def train_validation_split(features: DataFrame) -> DataFrame:
    return with_split(features).select("reviewer_id", "asin", "rating", "split")


def training_rows(features: DataFrame) -> DataFrame:
    """Rows on the training side (the filter is pushed into the scan's stage)."""
    return with_split(features).where(F.col("split") == "train")


SPLIT_CASE_SQL = """
CASE WHEN CAST(concat('0x', substr(md5(concat('42:', reviewer_id, '|', asin)), 1, 8)) AS UBIGINT)
          / 4294967296.0 < 0.7 THEN 'train' ELSE 'validation' END
"""

TRAIN_VALIDATION_SPLIT_SQL = features_sql(
    "SELECT reviewer_id, asin, rating, " + SPLIT_CASE_SQL + " AS split FROM f"
)
