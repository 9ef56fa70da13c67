"""Features as they stood when each review was written, and a backtest on them.

The plain feature table uses all reviews of a product and a reviewer, the labelled one and
later ones included. Here every value comes from reviews of strictly earlier times, so a
model fitted on past years can be judged on the next one as it would have performed.

A key's sums are carried forward in one window over its rows. Reviewers and products that
hold much of the table are cut into days: their few daily totals are carried forward apart,
and a window holds one of their days only.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starcast import FEATURES, runtime
from starcast.functions import calendar_seconds
from starcast.operators import metrics, ridge, skew
from starcast.operators.features import PRICED_LISTINGS_CTE, priced_products
from starcast.operators.ratings import rating_triples

TIME = "unix_review_time"
COLUMNS = ("reviewer_id", "asin", TIME, *FEATURES, "rating")
CONSTANT_RANGE = 1e-9
"""A feature whose values span less than this is constant and scales to 0."""


def _day(time: Column | str = TIME) -> Column:
    return F.floor((F.col(time) if isinstance(time, str) else time) / F.lit(86400))


def with_earlier_sums(rows: DataFrame, keys: Sequence[str], values: Sequence[str], busy: Column,
                      about: DataFrame | None = None) -> DataFrame:
    """``rows(*keys, time, *values)`` with the key's totals over strictly earlier times and over all times so far.

    They are named ``<value>_before`` and ``<value>_so_far``. ``busy`` selects the rows of keys that
    are too large for one task. ``about(*keys, ...)`` is joined to the rows on the way, when they
    are already gathered by key.
    """
    part = [*keys, "_part"]
    cut = rows.withColumn("_part", F.when(busy, _day()).otherwise(F.lit(0)))
    past_parts = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = cut.where(busy).groupBy(*part).agg(*[F.sum(v).alias(v) for v in values])
    parts = parts.select(*part, *[F.sum(v).over(past_parts).alias(f"_{v}") for v in values])
    if about is not None:
        parts = about.join(parts, list(keys), "left").withColumn("_part", F.coalesce("_part", F.lit(0)))
    # As a decimal, since one less than the earliest time must not overflow.
    times = Window.partitionBy(*part).orderBy(F.col(TIME).cast("decimal(20,0)"))
    frames = {"before": times.rangeBetween(Window.unboundedPreceding, -1), "so_far": times.rangeBetween(Window.unboundedPreceding, Window.currentRow)}
    within = {f"{v}_{name}": F.sum(v).over(frame) for name, frame in frames.items() for v in values}
    total = {f"{v}_{name}": F.coalesce(F.col(f"_{v}"), F.lit(0)) + F.coalesce(F.col(f"{v}_{name}"), F.lit(0)) for name in frames for v in values}
    joined = cut.withColumns(within).join(parts, part, "left" if about is None else "inner")
    return joined.withColumns(total).drop("_part", *[f"_{v}" for v in values])


def point_in_time_features(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """One row per timed review row and priced listing, with features from earlier reviews only.

    A mean over no reviews is NULL and a count 0. A review's adjusted value corrects it by
    the reviewer's harshness as known at its own time.
    """
    rows = rating_triples(reviews.where(F.col(TIME).isNotNull()), TIME).withColumn("n", F.lit(1))
    # At most 1 / HOT_SHARE of each. Ids that are listed without need cost little and change no result.
    reviewers, items = rows.freqItems(["reviewer_id", "asin"], skew.HOT_SHARE).first()
    by_time = rows.groupBy(TIME).agg(F.sum("rating").alias("rating"), F.sum("n").alias("n"))
    by_time = with_earlier_sums(by_time, [], ["rating", "n"], F.lit(True))
    overall_mean = runtime.materialize(by_time.select(TIME, (F.col("rating_so_far") / F.col("n_so_far")).alias("mu")), "mean-by-time")
    own_mean = F.col("rating_so_far") / F.col("n_so_far")
    users = with_earlier_sums(rows, ["reviewer_id"], ["rating", "n"], F.col("reviewer_id").isin(reviewers)).join(overall_mean, TIME)
    rated = runtime.materialize(
        users.select(
            "reviewer_id", "asin", TIME, "rating", F.try_divide("rating_before", "n_before").alias("user_mean_rating"),
            (F.col("rating") * F.try_divide("mu", own_mean)).alias("adjusted"),
        ),
        "rated-history",
    )
    rated = rated.withColumns({"n": F.lit(1), "k": F.col("adjusted").isNotNull().cast("int")})
    listed = with_earlier_sums(rated, ["asin"], ["rating", "n", "adjusted", "k"], F.col("asin").isin(items), priced_products(products))
    return listed.withColumns({
        "item_review_count": F.col("n_before").cast("double"),
        "item_mean_rating": F.try_divide("rating_before", "n_before"),
        "item_adjusted_rating": F.try_divide("adjusted_before", "k_before"),
    }).select(*COLUMNS)


POINT_IN_TIME_FEATURES_SQL = "WITH " + PRICED_LISTINGS_CTE + """,
r AS (SELECT coalesce(reviewer_id, '') AS reviewer_id, coalesce(asin, '') AS asin, coalesce(overall, 0.0) AS rating,
             unix_review_time AS t FROM reviews WHERE unix_review_time IS NOT NULL),
u AS (SELECT *, avg(rating) OVER (ORDER BY t) AS mu, avg(rating) OVER (PARTITION BY reviewer_id ORDER BY t) AS m,
             avg(rating) OVER (PARTITION BY reviewer_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS user_mean_rating
      FROM r),
i AS (SELECT *, CAST(count(*) OVER past AS DOUBLE) AS item_review_count, avg(rating) OVER past AS item_mean_rating,
             avg(CASE WHEN m <> 0 THEN rating * mu / m END) OVER past AS item_adjusted_rating
      FROM u WINDOW past AS (PARTITION BY asin ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT reviewer_id, asin, t AS unix_review_time, item_review_count, item_mean_rating, item_adjusted_rating, price,
       user_mean_rating, rating
FROM i JOIN priced USING (asin)
"""


def _yearly_models(complete: DataFrame, years: Sequence[int], iterations: int, step: float) -> list[tuple]:
    """For each year a ridge model of all earlier years: (year, n_train, means, inverse deviations, weights, bias).

    One aggregate gives every year's sums of products; the sums of earlier years add up, and
    scaling is applied to the sums. Features are centred first, so that little is cancelled.
    """
    centre = [v or 0.0 for v in complete.agg(*[F.avg(c) for c in FEATURES]).first()]
    x = [*[F.col(c) - F.lit(m) for c, m in zip(FEATURES, centre)], F.lit(1.0)]
    pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]
    sums = [F.sum(x[i] * x[j]) for i, j in pairs] + [F.sum(c * F.col("rating")) for c in x]
    ends = [f(c) for f in (F.min, F.max) for c in FEATURES]
    found = {r[0]: np.array(r[1:], float) for r in complete.groupBy("year").agg(*sums, *ends).collect()}  # one row a year
    models = []
    for year in years:
        past = [v for y, v in found.items() if y < year]
        if not past:
            continue
        k, d = len(pairs), len(FEATURES)
        total = np.sum([v[: k + d + 1] for v in past], axis=0)
        spread = np.max([v[k + 2 * d + 1 :] for v in past], axis=0) - np.min([v[k + d + 1 : k + 2 * d + 1] for v in past], axis=0)
        n = total[k - 1]
        gram = np.zeros((d + 1, d + 1))
        for (i, j), v in zip(pairs, total[:k] / n):
            gram[i, j] = gram[j, i] = v
        mean = gram[:d, d]
        deviation = np.sqrt(np.maximum(np.diag(gram)[:d] - mean**2, 0))
        inverse = np.where((spread < CONSTANT_RANGE) | (deviation == 0), 0.0, 1 / np.where(deviation == 0, 1, deviation))
        scale = np.eye(d + 1)
        scale[:d, :d] = np.diag(inverse)
        scale[:d, d] = -mean * inverse
        fit = ridge.descend(ridge.Moments(scale @ gram @ scale.T, scale @ (total[k:] / n), int(n)), iterations, step)
        weights = [None] * d if fit.model is None else [float(w) for w in fit.weights]
        models.append((year, int(n), (mean + centre).tolist(), inverse.tolist(), weights, fit.bias))
    return models


def backtest_report(history: DataFrame, iterations: int = 100, step: float = 0.5) -> DataFrame:
    """Per year, how well a ridge model fitted on all earlier years predicts its ratings.

    ``history`` is :func:`point_in_time_features`, written before, as it is read three times.
    Rows that lack a feature are neither fitted nor scored and count in ``n_unscored``. Rows
    timed outside the years 1 to 9999 belong to no year and are left out.
    """
    rows = history.withColumn("year", F.year(F.date_add(F.lit("1970-01-01").cast("date"), _day(calendar_seconds(TIME)).cast("int")))).where("year is not null")
    is_complete = F.lit(True)
    for name in FEATURES:
        is_complete = is_complete & F.col(name).isNotNull()
    years = sorted(r.year for r in rows.select("year").distinct().collect())
    models = history.sparkSession.createDataFrame(
        _yearly_models(rows.where(is_complete), years, iterations, step),
        "year int, n_train bigint, mean array<double>, inverse array<double>, weights array<double>, bias double",
    )
    prediction = F.col("bias")
    for i, name in enumerate(FEATURES):
        prediction = prediction + F.col("weights")[i] * (F.col(name) - F.col("mean")[i]) * F.col("inverse")[i]
    scored = rows.join(F.broadcast(models), "year").withColumn("prediction", F.when(is_complete, prediction))
    report = metrics.evaluate(scored, ["year", "n_train"], ["n", "n_unscored", "mad", "rmse", "accuracy_pct"])
    return report.select("year", "n_train", "n", "n_unscored", "mad", "rmse", "accuracy_pct")
