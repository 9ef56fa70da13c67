"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

A fingerprint has 64 bits; a bit is 1 when it is set in more than half of the hashes of
the document's word shingles. Documents are linked when their fingerprints differ in at
most ``max_bits`` bits, and components of links are the near-duplicate groups.

The search splits the distinct fingerprints by their Hamming distance to vantage points.
By the triangle inequality, two linked fingerprints can only lie on different sides of a
sphere when the inner one is within ``max_bits`` of it, so just those are copied across.
A tree built from a bounded sample deals the fingerprints into shards; each task goes on
splitting its shard in the same way and compares what is left exactly. Equal fingerprints
are one entry, so a group of copies of any size costs as much as one document.

Defined cases: NULL and empty texts have the fingerprint zero and are linked like any
other; a text with fewer words than a shingle is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.batches import small_batches
from starcast.llm.components import connected_components
from starcast.runtime import materialize

SEED = 42
SAMPLE = 1 << 17
"""Fingerprints at most that the driver sees to place vantage points: 1 MB."""
SHARD_SAMPLE = 128
"""Sampled fingerprints per shard at which splitting stops."""
LEAF = 512
"""Fingerprints that a task compares directly."""


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Unsigned 64-bit SimHash of a UTF-8 text."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    length = np.fromiter(map(len, words), np.int64, len(words)) + 1
    end = np.cumsum(length) - 1
    start = end - length + 1
    k = min(shingle_words, len(words))
    digest, seed = xxhash.xxh64_intdigest, SEED
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(start[: len(words) - k + 1].tolist(), end[k - 1 :].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, bits)`` for every row, the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def mark(batch: pa.RecordBatch) -> pa.RecordBatch:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64).view(np.int64)
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["id", "bits"])

        return map(mark, small_batches(batches))

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return source.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, bits long")


class Sphere:
    """An inner node: fingerprints within ``radius`` of ``point`` go inside, the rest outside."""

    def __init__(self, point, radius, inside, outside):
        self.point, self.radius, self.inside, self.outside = point, radius, inside, outside


def _split(points: np.ndarray, reach: int, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """The vantage point and radius that leave the least pairs to compare, or None if none helps."""
    best, found = 0.9 * len(points) ** 2, None
    for point in rng.choice(points, min(12, len(points)), replace=False):
        within = np.cumsum(np.bincount(np.bitwise_count(points ^ point), minlength=65))
        for radius in range(reach, 64 - reach):
            copied = within[radius] - within[radius - reach]
            work = float(within[radius]) ** 2 + float(len(points) - within[radius] + copied) ** 2
            if work < best:
                best, found = work, (point, radius)
    return found


def _sides(points: np.ndarray, point: np.uint64, radius: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    distance = np.bitwise_count(points ^ point)
    return distance <= radius, distance > radius - reach


def plan_shards(sample: np.ndarray, reach: int) -> tuple[Sphere | int, int]:
    """A vantage-point tree whose leaves are shard numbers, and how many there are."""
    rng, count = np.random.default_rng(0), 0

    def build(points: np.ndarray) -> Sphere | int:
        nonlocal count
        cut = _split(points, reach, rng) if len(points) > SHARD_SAMPLE else None
        if cut is None:
            count += 1
            return count - 1
        inside, outside = _sides(points, *cut, reach)
        return Sphere(*cut, build(points[inside]), build(points[outside]))

    return build(sample), count


def _route(node: Sphere | int, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    if isinstance(node, Sphere):
        inside, outside = _sides(points, node.point, node.radius, reach)
        yield from _route(node.inside, points[inside], reach)
        yield from _route(node.outside, points[outside], reach)
    elif len(points):
        yield node, points


def near_links(points: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join every group of ``points`` that steps of at most ``reach`` bits connect."""
    rng, waiting = np.random.default_rng(0), [points]
    while waiting:
        points = waiting.pop()
        cut = _split(points, reach, rng) if len(points) > LEAF else None
        if cut:
            inside, outside = _sides(points, *cut, reach)
            waiting += [points[inside], points[outside]]
            continue
        rest = points
        while len(rest) > 1:  # grow one group at a time; each point is compared once with those not yet reached
            root, rest, reached = rest[0], rest[1:], [rest[:1]]
            while reached and len(rest):
                near = np.bitwise_count(reached.pop()[:1] ^ rest) <= reach
                if near.any():
                    found, rest = rest[near], rest[~near]
                    yield np.full(len(found), root), found
                    reached += np.split(found, len(found))


def near_groups(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``(id_col, fingerprint, component_id)`` per row; component_id is the smallest id in its group."""
    spark = docs.sparkSession
    marked = materialize(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = materialize(marked.groupBy("bits").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    sample = distinct.select("bits").where(F.pmod(F.xxhash64("bits"), F.lit(8)) == 0).limit(SAMPLE).toPandas()["bits"]
    tree, shards = plan_shards(np.sort(sample.to_numpy(np.int64)).view(np.uint64), max_bits)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                shard, own = zip(*_route(tree, batch.column(0).to_numpy().view(np.uint64), max_bits))
                shards = np.repeat(np.array(shard, np.int32), [len(o) for o in own])
                yield pa.RecordBatch.from_arrays([pa.array(shards), pa.array(np.concatenate(own).view(np.int64))], ["shard", "bits"])

    def search(table: pa.Table) -> pa.Table:
        found = list(near_links(table["bits"].to_numpy().view(np.uint64), max_bits))
        a, b = (np.concatenate([x[i] for x in found]).view(np.int64) if found else np.empty(0, np.int64) for i in (0, 1))
        return pa.table({"a": a, "b": b})

    dealt = distinct.select("bits").mapInArrow(deal, "shard int, bits long")
    links = dealt.groupBy("shard").applyInArrow(search, "a long, b long")
    roots = connected_components(links).withColumnRenamed("node", "bits")
    rooted = materialize(distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits")), "rooted-fingerprints")
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = materialize(rooted.join(lowest, "root").select("bits", "component_id"), "fingerprint-groups")
    return marked.join(groups, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group, all columns unchanged.

    The row with the smallest id stays. Rows without an id come last, and rows that share an id
    are told apart, so exactly one row of a group is left whatever its ids are.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.monotonically_increasing_id().alias("row"))
    rows = materialize(rows, "rows-to-screen")  # fixes the row numbers
    own_id = F.col(f"doc.`{id_col}`")
    keyed = rows.select(F.struct(own_id.isNull().alias("no_id"), own_id.alias("id"), "row").alias("key"), F.col(f"doc.`{text_col}`").alias("text"))
    groups = near_groups(keyed, shingle_words, max_bits, "key", "text")
    dropped = groups.where(F.col("key.row") != F.col("component_id.row")).select(F.col("key.row").alias("row"))
    return rows.join(dropped, "row", "left_anti").select("doc.*")
