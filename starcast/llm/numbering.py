"""Consecutive numbers for the rows of a distributed, sorted table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.runtime import materialize


def numbered(rows: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """``rows`` plus ``place``, counted from 0 within each ``group`` in ascending ``order``, NULL first.

    Rows are range-sorted over all tasks and written. Each task's share of a group is then counted, and the running
    total of those counts (one row per task and group) shifts the row numbers that the tasks gave on their own. Rows
    must differ in ``order``, or may be swapped, for numbers to be repeatable.
    """
    keys = [group, *order]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    table = materialize(ranged, name).withColumn("_task", F.shiftright("_at", 33))
    shares = table.groupBy(group, "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(group).orderBy("_task")) - F.col("_n")
    shifts = shares.select(group, "_task", (F.col("_first") - before).alias("_shift"))
    return table.join(shifts, [group, "_task"]).withColumn("place", F.col("_at") - F.col("_shift")).drop("_at", "_task", "_shift")
