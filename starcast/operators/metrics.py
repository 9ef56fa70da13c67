"""Star error metrics of scored rows.

Raw outputs become whole stars (clamped to [1, 5], rounded half up). Rows
whose output is NULL or NaN get NULL stars: they are left out of every metric
and counted in ``n_unscored``. The error bins use the rating truncated toward
zero after adding 1e-6, while MAD and RMSE use the rating whole, as the
original reports did. Rows whose binned error falls outside -4..4 stay in
``n`` and are counted in ``n_out_of_range``.

Every metric of a group comes from one aggregate, so a report over any
number of models and splits is one scan with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions import star_error, stars

ERROR_BINS = tuple(range(-4, 5))
ERROR_SHARE_COLUMNS = tuple(
    ("err_m" if e < 0 else ("err_p" if e > 0 else "err_")) + str(abs(e)) for e in ERROR_BINS
)

REPORT_METRICS = (
    "n",
    "n_unscored",
    "n_out_of_range",
    "mad",
    "rmse",
    "accuracy_pct",
    *ERROR_SHARE_COLUMNS,
)


def with_stars(scored: DataFrame, prediction: str = "prediction", rating: str = "rating") -> DataFrame:
    """Add ``stars`` and the binned ``error`` to scored rows."""
    return scored.withColumn("stars", stars(prediction)).withColumn(
        "error", star_error(rating, "stars")
    )


def star_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        "model_id", "split", "reviewer_id", "asin", "prediction", "rating",
        stars("prediction").alias("stars"),
    )


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def metric_columns(rating: str = "rating") -> dict[str, Column]:
    """Aggregate expressions of every metric over rows carrying stars and error."""
    s = F.col("stars")
    err = F.col("error")
    diff = F.col(rating) - s
    n = F.count(s)
    cols: dict[str, Column] = {
        "n": n,
        "n_unscored": _count_if(s.isNull()),
        "n_out_of_range": _count_if(s.isNotNull() & ((err < -4) | (err > 4))),
        "mad": F.avg(F.abs(diff)),
        "rmse": F.sqrt(F.avg(diff * diff)),
        "accuracy_pct": F.lit(100.0) * F.try_divide(_count_if(err == 0), n),
    }
    for e, name in zip(ERROR_BINS, ERROR_SHARE_COLUMNS, strict=True):
        cols[name] = F.try_divide(_count_if(err == e), n)
    return cols


def evaluate(scored: DataFrame, group_by: Sequence[str], metrics: Sequence[str] = REPORT_METRICS,
             prediction: str = "prediction", rating: str = "rating") -> DataFrame:
    """One row per group with the requested metrics, from one aggregate."""
    exprs = metric_columns(rating)
    starred = with_stars(scored, prediction, rating)
    return starred.groupBy(*group_by).agg(*[exprs[m].alias(m) for m in metrics])


def evaluation_report(predictions: DataFrame) -> DataFrame:
    return evaluate(predictions, ["model_id", "split"])


def rating_mad(predictions: DataFrame) -> DataFrame:
    return evaluate(predictions, ["model_id", "split"], ["n", "mad"])


def rating_rmse(predictions: DataFrame) -> DataFrame:
    return evaluate(predictions, ["model_id", "split"], ["n", "rmse"])


def rating_accuracy(predictions: DataFrame) -> DataFrame:
    return evaluate(predictions, ["model_id", "split"], ["n", "accuracy_pct"])


def error_distribution(scored: DataFrame, group_by: Sequence[str] = ("model_id", "split")) -> DataFrame:
    """Nine rows per group, errors -4 to 4, empty bins included."""
    starred = with_stars(scored)
    err = F.col("error")
    counts = [_count_if(err == e).alias(f"c{i}") for i, e in enumerate(ERROR_BINS)]
    agg = starred.groupBy(*group_by).agg(F.count("stars").alias("n"), *counts)
    bins = F.array(*[
        F.struct(F.lit(e).alias("error"), F.col(f"c{i}").alias("n_at_error"))
        for i, e in enumerate(ERROR_BINS)
    ])
    return (
        agg.select(*group_by, "n", F.inline(bins))
        .select(*group_by, "error", "n_at_error",
                F.try_divide(F.col("n_at_error"), F.col("n")).cast("double").alias("share"))
    )


STARS_SQL = """
CASE WHEN prediction IS NULL OR isnan(prediction) THEN NULL
     ELSE CAST(round(least(greatest(prediction, 1.0), 5.0)) AS INTEGER) END
"""

ERROR_SQL = "(CAST(trunc(rating + 1e-6) AS BIGINT) - stars)"


def metrics_sql(source_sql: str, group_cols: str) -> str:
    """Reference SQL of every metric over ``source_sql`` rows (prediction, rating)."""
    shares = ",\n".join(
        f"CASE WHEN count(stars) = 0 THEN NULL ELSE "
        f"count(*) FILTER (WHERE err = {e}) / count(stars) END AS {name}"
        for e, name in zip(ERROR_BINS, ERROR_SHARE_COLUMNS, strict=True)
    )
    return f"""
WITH s0 AS ({source_sql}),
s1 AS (SELECT *, {STARS_SQL} AS stars FROM s0),
s AS (SELECT *, {ERROR_SQL} AS err FROM s1)
SELECT {group_cols},
       count(stars) AS n,
       count(*) FILTER (WHERE stars IS NULL) AS n_unscored,
       count(*) FILTER (WHERE stars IS NOT NULL AND (err < -4 OR err > 4)) AS n_out_of_range,
       avg(abs(rating - stars)) AS mad,
       sqrt(avg((rating - stars) * (rating - stars))) AS rmse,
       CASE WHEN count(stars) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE err = 0) / count(stars) END
           AS accuracy_pct,
{shares}
FROM s GROUP BY {group_cols}
"""


EVALUATION_REPORT_SQL = metrics_sql("SELECT * FROM predictions", "model_id, split")

RATING_MAD_SQL = (
    "SELECT model_id, split, n, mad FROM (" + EVALUATION_REPORT_SQL + ")"
)
RATING_RMSE_SQL = (
    "SELECT model_id, split, n, rmse FROM (" + EVALUATION_REPORT_SQL + ")"
)
RATING_ACCURACY_SQL = (
    "SELECT model_id, split, n, accuracy_pct FROM (" + EVALUATION_REPORT_SQL + ")"
)

STAR_PREDICTIONS_SQL = (
    "SELECT model_id, split, reviewer_id, asin, prediction, rating, " + STARS_SQL + " AS stars FROM predictions"
)

ERROR_DISTRIBUTION_SQL = f"""
WITH s1 AS (SELECT *, {STARS_SQL} AS stars FROM predictions),
s AS (SELECT *, {ERROR_SQL} AS err FROM s1),
g AS (SELECT model_id, split, count(stars) AS n FROM s GROUP BY 1, 2),
b AS (SELECT unnest(range(-4, 5)) AS error)
SELECT g.model_id, g.split, CAST(b.error AS INTEGER) AS error,
       (SELECT count(*) FROM s WHERE s.model_id = g.model_id AND s.split = g.split AND s.err = b.error)
           AS n_at_error,
       CASE WHEN g.n = 0 THEN NULL ELSE
           (SELECT count(*) FROM s WHERE s.model_id = g.model_id AND s.split = g.split AND s.err = b.error)
           / g.n END AS share
FROM g, b
"""
