"""How sure reported errors are, and how raw errors are spread.

Confidence intervals come from the bootstrap. A row enters a metric only through its rating and
its stars, so each model's rows are first counted by these two. A resample of all rows is then
one multinomial draw over the counts: the rows are read once, however many resamples are drawn.
Draws are seeded by the model and split, so every run gives the same intervals.

Quantiles of raw errors come from KLL sketches. A sketch is a small summary that can be stored and
merged with those of later rows (``error_sketches``, ``merge_sketches``), without the old rows.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators import metrics

RESAMPLES = 4000
DRAWN_AT_ONCE = 1 << 20
CONFIDENCE = 0.95
SKETCH_SIZE = 2000
"""Items of the largest level of a sketch: ranks are off by less than 0.2% of the rows."""
QUANTILES = {"q05": 0.05, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95}
METRICS = ("mad", "rmse", "accuracy_pct")

_ENDS = ", ".join(f"{m}_low double, {m}_high double" for m in METRICS)


def _intervals(key: tuple, cells: pd.DataFrame, resamples: int) -> pd.DataFrame:
    """The ends of every metric's interval for one model and split, from its counted kinds of rows."""
    cells = cells.sort_values(["miss", "hit"])
    counts, miss, hit = cells["n"].to_numpy(np.int64), cells["miss"].to_numpy(float), cells["hit"].to_numpy(float)
    rng = np.random.default_rng(zlib.crc32(repr(key).encode()))
    n, found = counts.sum(), []
    for _ in range(0, resamples, block := max(1, DRAWN_AT_ONCE // len(counts))):
        drawn = rng.multinomial(n, counts / n, size=min(block, resamples)) / n
        found.append(np.stack([drawn @ miss, np.sqrt(drawn @ miss**2), 100 * (drawn @ hit)], axis=1))
    tails = [(1 - CONFIDENCE) / 2, (1 + CONFIDENCE) / 2]
    ends = np.quantile(np.concatenate(found), tails, axis=0, method="inverted_cdf")
    if len(counts) == 1:  # rounding aside, every resample is the same
        ends[:] = [miss[0], miss[0], 100 * hit[0]]
    return pd.DataFrame([[*key, *ends.T.reshape(-1)]])


def error_intervals(predictions: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """Per model and split the star metrics with both ends of their 95% confidence intervals; NULL without scored rows."""
    keys = ["model_id", "split"]
    report = metrics.evaluate(predictions, keys, ["n", *METRICS])
    starred = metrics.with_stars(predictions).where("stars is not null")
    # Ratings are stars; rounding keeps the kinds of rows few where a table holds other values.
    miss = F.round(F.abs(F.col("rating") - F.col("stars")), 3)
    cells = starred.groupBy(*keys, miss.alias("miss"), (F.col("error") == 0).cast("int").alias("hit")).agg(F.count(F.lit(1)).alias("n"))

    def draw(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        return _intervals(key, cells, resamples)

    ends = cells.where("miss is not null").groupBy(*keys).applyInPandas(draw, f"model_id bigint, split string, {_ENDS}")
    columns = [c for m in METRICS for c in (m, f"{m}_low", f"{m}_high")]
    return report.join(ends, keys, "left").select(*keys, "n", *columns)


def error_sketches(predictions: DataFrame) -> DataFrame:
    """``(model_id, split, n_unscored, sketch)``: the spread of ``rating - prediction`` as a summary that can be stored."""
    scored = F.col("prediction").isNotNull() & ~F.isnan("prediction")
    error = F.when(scored, F.col("rating") - F.col("prediction"))
    return predictions.groupBy("model_id", "split").agg(
        F.count_if(~scored).alias("n_unscored"), F.kll_sketch_agg_double(error, F.lit(SKETCH_SIZE)).alias("sketch"))


def merge_sketches(*stored: DataFrame) -> DataFrame:
    """Summaries of several sets of rows as one."""
    every = stored[0]
    for more in stored[1:]:
        every = every.unionByName(more)
    return every.groupBy("model_id", "split").agg(F.sum("n_unscored").alias("n_unscored"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))


def sketched_quantiles(sketches: DataFrame) -> DataFrame:
    """Per model and split the number of scored and unscored rows and five quantiles of the error, NULL without scored rows."""
    n = F.coalesce(F.kll_sketch_get_n_double("sketch"), F.lit(0))
    counted = sketches.withColumn("n", n)
    values = [F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(share))).alias(name) for name, share in QUANTILES.items()]
    return counted.select("model_id", "split", "n", "n_unscored", *values)
