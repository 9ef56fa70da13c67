"""A Bloom filter of hashes that occur more than once, built and read by Spark SQL.

Pass one counts how often each filter position is hit and keeps the positions hit
at least twice. A hash can only be repeated if all its positions were kept, so a
second pass sends just those rows through a shuffle. False positives cost a little
extra shuffling and never a wrong result.

The filter has a fixed number of bits, so the table that is broadcast never exceeds
``bits / 8`` bytes of bitmaps, however large the data. Past about ``bits / 10``
distinct hashes it fills up and more rows are shuffled; raise ``bits`` for such data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27
BLOCK_BITS = 32768
"""Bits in one bitmap of Spark's ``bitmap_construct_agg``."""


def _positions(digest: Column, bits: int, probes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(bits)) for i in range(probes)]


def repeated_positions(rows: DataFrame, digest: str, bits: int = BITS, probes: int = 2) -> DataFrame:
    """Bitmaps ``(block, bitmap)`` of the positions that at least two rows hit; NULL digests count as a value."""
    hits = rows.select(F.explode(F.array(*_positions(F.col(digest), bits, probes))).alias("position"))
    twice = hits.groupBy("position").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return (
        twice.groupBy(F.expr(f"position div {BLOCK_BITS}").alias("block"))
        .agg(F.call_function("bitmap_construct_agg", F.pmod("position", F.lit(BLOCK_BITS))).alias("bitmap"))
    )


def flag_repeated(rows: DataFrame, digest: str, filter_blocks: DataFrame, flag: str, bits: int = BITS,
                  probes: int = 2) -> DataFrame:
    """``rows`` with a boolean ``flag`` that is false only where the digest surely occurs once."""
    columns = rows.columns
    found = F.lit(True)
    for i, position in enumerate(_positions(F.col(digest), bits, probes)):
        block = filter_blocks.select(F.col("block").alias(f"_block_{i}"), F.col("bitmap").alias(f"_bitmap_{i}"))
        rows = rows.withColumn(f"_position_{i}", position)
        rows = rows.join(F.broadcast(block), F.expr(f"_position_{i} div {BLOCK_BITS}") == F.col(f"_block_{i}"), "left")
        byte = F.expr(f"conv(hex(substring(_bitmap_{i}, cast(_position_{i} % {BLOCK_BITS} div 8 as int) + 1, 1)), 16, 10)")
        bit = F.expr(f"cast(_position_{i} % 8 as int)")
        found = found & (F.coalesce(F.call_function("getbit", byte.cast("int"), bit), F.lit(0)) == 1)
    return rows.select(*[F.col(f"`{c}`") for c in columns], found.alias(flag))
