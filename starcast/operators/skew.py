"""Joins that spread hot keys over several tasks.

A key holding a large share of all rows (one product with a third of all
reviews) would otherwise put that share into one join task. A key is hot
when its row count is above ``hot_share`` of all rows, so there are at most
``1 / hot_share`` hot keys: that bound is what makes broadcasting the hot-key
list safe at any data size. A hot key gets one salt for each ``hot_share`` of
rows that it holds, at most ``2 / hot_share`` salts over all keys, so no salt
holds much more than that share. A hash of other columns picks a row's salt
(deterministic, so a retried task sees the same salts); the small side's rows
of hot keys are copied once per salt. The join on (key, salt) returns exactly
the rows of the plain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.001


def hot_keys(counts: DataFrame, key: str, count_col: str, total: Column, hot_share: float = HOT_SHARE) -> DataFrame:
    """``(key, _salts)`` for keys whose count exceeds ``hot_share`` of ``total`` (at most 1 / hot_share keys)."""
    share = F.col(count_col) / total
    return counts.where(share > F.lit(hot_share)).select(key, F.ceil(share / F.lit(hot_share)).cast("int").alias("_salts"))


def salted_join(big: DataFrame, small: DataFrame, key: str, hot: DataFrame, spread: Sequence[str],
                how: str = "inner") -> DataFrame:
    """Join of ``big`` and ``small`` on ``key`` with hot keys spread over several tasks.

    ``hot`` holds the hot keys (see :func:`hot_keys`); ``spread`` names columns
    of ``big`` whose hash picks a row's salt. A "left" join keeps rows of ``big`` without a match.
    """
    hot_list = F.broadcast(hot)
    salt = F.coalesce(F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.col("_salts")), F.lit(0))
    big_s = big.join(hot_list, key, "left").withColumn("_salt", salt.cast("int")).drop("_salts")
    copies = F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)
    small_s = small.join(hot_list, key, "left").withColumn("_salt", F.explode(copies)).drop("_salts")
    return big_s.join(small_s, [key, "_salt"], how).drop("_salt")
