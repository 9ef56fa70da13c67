"""Feature scaling: mean normalization and z-scores.

Statistics are taken over feature rows, so popular products weigh more, and
the variance divides by n. Computing statistics and applying them are
separate calls: :func:`feature_statistics` runs one aggregate and brings five
small rows of numbers to the driver; :func:`apply_mean_normalization` and
:func:`apply_zscore` are narrow projections with those numbers as literals.
Statistics taken before the split leak validation rows into the scaling,
as the original jobs did; pass training rows to avoid that.

A feature whose minimum equals its maximum scales to 0.0 rather than
dividing by zero (a computed standard deviation need not be exactly 0).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast import FEATURES
from starcast.operators.features import PREPARE_FEATURES_SQL, features_sql
from starcast.operators.split import SPLIT_CASE_SQL


@dataclass(frozen=True)
class FeatureStats:
    feature: str
    total: float | None
    n: int
    min: float | None
    max: float | None
    mean: float | None
    stddev: float | None

    @property
    def range(self) -> float | None:
        return None if self.max is None or self.min is None else self.max - self.min

    @property
    def constant(self) -> bool:
        return self.min is not None and self.min == self.max


def _stats_row(features: DataFrame, names: Sequence[str]) -> DataFrame:
    exprs = []
    for i, c in enumerate(names):
        x = F.col(c)
        exprs += [
            F.sum(x).alias(f"s{i}"), F.count(x).alias(f"n{i}"), F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"), F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"sd{i}"),
        ]
    return features.agg(*exprs)


def feature_statistics(features: DataFrame, names: Sequence[str] = FEATURES) -> list[FeatureStats]:
    """Total, count, min, max, mean and population stddev of each feature, one scan."""
    row = _stats_row(features, names).collect()[0]
    return [
        FeatureStats(c, row[f"s{i}"], int(row[f"n{i}"] or 0), row[f"lo{i}"], row[f"hi{i}"],
                     row[f"m{i}"], row[f"sd{i}"])
        for i, c in enumerate(names)
    ]


def feature_range_stats(features: DataFrame, names: Sequence[str] = FEATURES) -> DataFrame:
    """Long form: one row per feature with total, n, min, max, mean and range."""
    agg = features.agg(*[
        F.struct(
            F.lit(c).alias("feature"), F.sum(c).alias("total"), F.count(c).alias("n"),
            F.min(c).alias("min"), F.max(c).alias("max"),
            F.try_divide(F.sum(c), F.count(c)).cast("double").alias("mean"),
            (F.max(c) - F.min(c)).alias("range"),
        ).alias(f"f{i}")
        for i, c in enumerate(names)
    ])
    return agg.select(F.inline(F.array(*[F.col(f"f{i}") for i in range(len(names))])))


def feature_stddev_stats(features: DataFrame, names: Sequence[str] = FEATURES) -> DataFrame:
    """Long form: one row per feature with mean and population stddev."""
    agg = features.agg(*[
        F.struct(F.lit(c).alias("feature"), F.avg(c).alias("mean"),
                 F.stddev_pop(c).alias("stddev")).alias(f"f{i}")
        for i, c in enumerate(names)
    ])
    return agg.select(F.inline(F.array(*[F.col(f"f{i}") for i in range(len(names))])))


def _replace(features: DataFrame, scaled: dict[str, Column]) -> DataFrame:
    return features.select(*[scaled[c].alias(c) if c in scaled else F.col(c) for c in features.columns])


def _zero_like(name: str) -> Column:
    return F.when(F.col(name).isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))


def mean_normalized_columns(stats: Sequence[FeatureStats]) -> dict[str, Column]:
    """(x - mean) / (max - min) per feature; constant features give 0.0."""
    return {
        s.feature: _zero_like(s.feature) if s.n == 0 or s.constant
        else (F.col(s.feature) - F.lit(s.mean)) / F.lit(s.range)
        for s in stats
    }


def zscore_columns(stats: Sequence[FeatureStats]) -> dict[str, Column]:
    """(x - mean) / stddev_pop per feature; constant features give 0.0."""
    return {
        s.feature: _zero_like(s.feature) if s.n == 0 or s.constant or not s.stddev
        else (F.col(s.feature) - F.lit(s.mean)) / F.lit(s.stddev)
        for s in stats
    }


def apply_mean_normalization(features: DataFrame, stats: Sequence[FeatureStats]) -> DataFrame:
    return _replace(features, mean_normalized_columns(stats))


def apply_zscore(features: DataFrame, stats: Sequence[FeatureStats]) -> DataFrame:
    return _replace(features, zscore_columns(stats))


def mean_normalize(features: DataFrame) -> DataFrame:
    return apply_mean_normalization(features, feature_statistics(features))


def zscore_normalize(features: DataFrame) -> DataFrame:
    return apply_zscore(features, feature_statistics(features))


def zscore_normalize_train_stats(features_with_split: DataFrame) -> DataFrame:
    """Z-score all rows with statistics of the training rows only."""
    stats = feature_statistics(features_with_split.where(F.col("split") == "train"))
    if stats[0].n == 0:
        return features_with_split.limit(0)
    return apply_zscore(features_with_split, stats)


def assemble_features(features: DataFrame) -> DataFrame:
    """(reviewer_id, asin, label, features) with features = [f1..f5, 1.0]."""
    from starcast.functions import feature_vector

    return features.select("reviewer_id", "asin", F.col("rating").alias("label"),
                           feature_vector().alias("features"))


def _long_sql(per_feature: str) -> str:
    parts = [per_feature.format(c=c) for c in FEATURES]
    return features_sql(" UNION ALL ".join(parts))


FEATURE_RANGE_STATS_SQL = _long_sql(
    "SELECT '{c}' AS feature, sum({c}) AS total, count({c}) AS n, min({c}) AS min, max({c}) AS max, "
    "sum({c}) / count({c}) AS mean, max({c}) - min({c}) AS range FROM f"
)

FEATURE_STDDEV_STATS_SQL = _long_sql(
    "SELECT '{c}' AS feature, avg({c}) AS mean, stddev_pop({c}) AS stddev FROM f"
)


def _scaled_sql(expr: str) -> str:
    stats = ", ".join(
        f"avg({c}) AS m_{c}, min({c}) AS lo_{c}, max({c}) AS hi_{c}, stddev_pop({c}) AS sd_{c}" for c in FEATURES
    )
    cols = ", ".join(
        f"CASE WHEN lo_{c} = hi_{c} THEN 0.0 ELSE ({c} - m_{c}) / ({expr.format(c=c)}) END AS {c}"
        for c in FEATURES
    )
    return features_sql(
        f"SELECT f.reviewer_id, f.asin, {cols}, f.rating FROM f, (SELECT {stats} FROM f) st"
    )


MEAN_NORMALIZE_SQL = _scaled_sql("hi_{c} - lo_{c}")
ZSCORE_NORMALIZE_SQL = _scaled_sql("sd_{c}")

ASSEMBLE_FEATURES_SQL = features_sql(
    "SELECT reviewer_id, asin, rating AS label, "
    "[item_review_count, item_mean_rating, item_adjusted_rating, price, user_mean_rating, 1.0] AS features "
    "FROM f"
)


def feature_label_correlation(rows: DataFrame, names: Sequence[str] = FEATURES, label: str = "rating") -> DataFrame:
    """Pearson correlation of each feature with the label, one aggregate; NULL for a constant feature."""
    agg = rows.agg(*[
        F.struct(
            F.lit(c).alias("feature"), F.count(c).alias("n"),
            F.when(F.min(c) != F.max(c), F.corr(c, label)).alias("correlation"),
        ).alias(f"f{i}")
        for i, c in enumerate(names)
    ])
    return agg.select(F.inline(F.array(*[F.col(f"f{i}") for i in range(len(names))])))


FEATURE_LABEL_CORRELATION_SQL = (
    "WITH f AS (" + PREPARE_FEATURES_SQL + "),\n"
    f"t AS (SELECT * FROM f WHERE {SPLIT_CASE_SQL} = 'train')\n"
    + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, count({c}) AS n, "
        f"CASE WHEN min({c}) <> max({c}) THEN corr({c}, rating) END AS correlation FROM t"
        for c in FEATURES
    )
)


def _train_scaled_sql() -> str:
    stats = ", ".join(
        f"avg({c}) AS m_{c}, min({c}) AS lo_{c}, max({c}) AS hi_{c}, stddev_pop({c}) AS sd_{c}" for c in FEATURES
    )
    cols = ", ".join(
        f"CASE WHEN lo_{c} = hi_{c} THEN 0.0 ELSE ({c} - m_{c}) / sd_{c} END AS {c}" for c in FEATURES
    )
    return (
        "WITH f AS (" + PREPARE_FEATURES_SQL + "),\n"
        f"s AS (SELECT *, {SPLIT_CASE_SQL} AS split FROM f),\n"
        f"st AS (SELECT {stats}, count(*) AS n FROM s WHERE split = 'train')\n"
        f"SELECT s.reviewer_id, s.asin, {cols}, s.rating, s.split FROM s, st WHERE st.n > 0"
    )


ZSCORE_NORMALIZE_TRAIN_STATS_SQL = _train_scaled_sql()
