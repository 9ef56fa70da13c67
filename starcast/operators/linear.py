"""Scoring with linear rating models.

A linear model is five weights (one per feature, in feature order) and a
bias. One model is scored with column arithmetic; many models at once are
scored in Arrow batches (see :mod:`starcast.operators.batch_scoring`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast import FEATURES
from starcast.functions import linear_prediction


@dataclass(frozen=True)
class LinearModel:
    weights: tuple[float, ...]
    bias: float

    @staticmethod
    def of(weights: Sequence[float], bias: float) -> "LinearModel":
        return LinearModel(tuple(float(w) for w in weights), float(bias))


def candidate(models: DataFrame, model_id: int) -> LinearModel:
    """Fetch one model's parameters from a table of (model_id, weights, bias)."""
    rows = models.where(F.col("model_id") == F.lit(model_id)).select("weights", "bias").limit(1).collect()
    if not rows:
        raise ValueError(f"no candidate model with model_id {model_id}")
    return LinearModel.of(rows[0]["weights"], rows[0]["bias"])


def linear_predict(features: DataFrame, model: LinearModel, keep: Sequence[str] = ("reviewer_id", "asin", "rating"),
                   names: Sequence[str] = FEATURES) -> DataFrame:
    """Rows of ``keep`` plus the unclamped, unrounded ``prediction``."""
    return features.select(*keep, linear_prediction(model.weights, model.bias, names).alias("prediction"))
