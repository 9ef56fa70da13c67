"""Connected components of a link table, by alternating large-star and small-star steps.

Every step is a grouped minimum and a join, written to shared storage; the links never
reach the driver. Inputs that are already stars, as the near-duplicate search emits
them, settle in a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.runtime import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; root is the smallest node of its component.

    Self-links and repeated links are allowed; a link with a NULL end is ignored.
    """
    pairs = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lowest")
        large = materialize(
            both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "large-star"
        )
        lowest = materialize(large.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        moved = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = materialize(lowest.select("a", F.col("low").alias("b")).unionByName(moved).distinct(), "small-star")
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
