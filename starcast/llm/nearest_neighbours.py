"""Approximate nearest neighbours by cosine, with multiprobe p-stable hashing.

Every vector, scaled to unit length, is projected on a few random normal directions per table;
``floor((a . v + b) / WIDTH)`` of each gives its bucket. Rows are shuffled by table and bucket,
so a query meets only the buckets that it visits. There are as many hashes as it takes for an
average bucket to hold ``bucket_rows`` rows, however large the table.

Which buckets a query visits follows from its own neighbourhood. It first searches its own
bucket. The cosine of the ``k``-th best found there tells how far away a neighbour may lie, and
hence how likely each bucket is to hold one, as projections of a vector at a known angle are
normally distributed. The query then visits the likeliest buckets of each table, until a
neighbour is missed by all tables with a chance of ``1 - recall`` at most. So a vector inside a
cluster visits few buckets and an isolated one many. Candidates of all tables are merged and
ranked by their exact cosine. A query that still has fewer than ``k`` is compared with all rows.

Buckets with more rows, or more visits, than a task should hold are split into parts that meet
pairwise.

Defined cases: vectors that are NULL, zero or hold NULL or non-finite components take no
part, nor do pairs of different length; equal cosines are ranked by smaller id; rows that repeat
an id count once, with their best cosine; an empty table, or one without queries, gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from starcast.runtime import materialize

TABLES, WIDTH = 2, 1.25
CELLS = 5
"""Values of one hash; the outer two reach to infinity."""
PART_ROWS, PART_QUERIES = 16384, 4096
"""Rows and visits of one bucket that meet in a task at most, on average."""
KEYS = ["size", "tab", "bucket"]

_normal = np.vectorize(lambda x: 0.5 * math.erfc(-x / math.sqrt(2)), otypes=[float])


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(whole), -1)


def directions(size: int, hashes: int) -> tuple[np.ndarray, np.ndarray]:
    """Projections ``(TABLES, size, hashes)`` and offsets ``(TABLES, hashes)``, the same in every task."""
    rng = np.random.default_rng(size)
    return rng.standard_normal((TABLES, size, hashes)), rng.uniform(0, WIDTH, (TABLES, hashes))


def buckets(unit: np.ndarray, hashes: int) -> np.ndarray:
    """``(TABLES, rows)``: the bucket of each unit vector in each table."""
    normals, offsets = directions(unit.shape[1], hashes)
    cell = np.floor((unit @ normals + offsets[:, None]) / WIDTH) + CELLS // 2
    return np.clip(cell, 0, CELLS - 1).astype(np.int64) @ CELLS ** np.arange(hashes)[::-1]


def likely_buckets(chances: np.ndarray, share: float) -> np.ndarray:
    """The fewest buckets that hold a neighbour with a chance of ``share``, the likeliest first.

    ``chances`` has a row per hash with the chance of each cell. Buckets are built hash by hash;
    beginnings that cannot reach the least chance of interest are left out, and that least
    chance falls until the buckets suffice.
    """
    best_after = np.append(np.cumprod(chances.max(axis=1)[::-1])[::-1][1:], 1.0)
    least = chances.max(axis=1).prod()
    while True:
        least /= 4
        bucket, chance = np.zeros(1, np.int64), np.ones(1)
        for row, after in zip(chances, best_after):
            longer = chance[:, None] * row
            kept = longer * after >= least
            bucket, chance = (bucket[:, None] * CELLS + np.arange(CELLS))[kept], longer[kept]
        if chance.sum() >= share:
            order = np.argsort(-chance, kind="stable")
            return bucket[order[: np.searchsorted(np.cumsum(chance[order]), share) + 1]]


def visits(query: np.ndarray, cosine: float, hashes: int, recall: float) -> Iterator[tuple[int, np.ndarray]]:
    """``(table, buckets)`` where a unit vector at ``cosine`` from the query lies with a chance of ``recall``."""
    normals, offsets = directions(len(query), hashes)
    walls = (np.arange(1, CELLS) - CELLS // 2) * WIDTH
    for table in range(TABLES):
        along = query @ normals[table]
        across = np.sqrt(np.maximum((normals[table] ** 2).sum(axis=0) - along**2, 0) / max(len(query) - 1, 1))
        spread = np.maximum(across * math.sqrt(max(1 - cosine**2, 0)), 1e-9)
        below = _normal((walls - (cosine * along + offsets[table])[:, None]) / spread[:, None])
        chances = np.diff(below, prepend=0, append=1, axis=1)
        yield table, likely_buckets(chances, 1 - (1 - recall) ** (1 / TABLES))


def nearest_neighbours(table: DataFrame, is_query: str, k: int = 5, recall: float = 0.95, id_col: str = "vec_id",
                       vector_col: str = "embedding", bucket_rows: int = 16384) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest found for each row that the SQL condition ``is_query`` selects."""
    kind = "array<float>" if table.schema[vector_col].dataType.simpleString() == "array<float>" else "array<double>"
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(kind).alias("vector"), F.expr(is_query).alias("asks"))
    rows = rows.where(usable).withColumn("size", F.size("vector"))
    hashes = max(2, round(math.log(max(rows.count(), 1) / bucket_rows, 4)))

    def by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in batch["size"].unique():
                yield batch.filter(pc.equal(batch["size"], size))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            own = buckets(_unit(_vectors(batch["vector"])), hashes)
            yield batch.append_column("buckets", pa.array(own.T.tolist(), pa.list_(pa.int64())))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            for at, (query, cosine) in enumerate(zip(_unit(_vectors(batch["vector"])), batch["cosine"].to_pylist())):
                for number, found in visits(query, cosine, hashes, recall):
                    one = batch.select(["id", "vector", "size"]).take(pa.array([at] * len(found)))
                    yield one.append_column("tab", pa.array([number] * len(found), pa.int32())).append_column("bucket", pa.array(found))

    def compare(found: pa.Table, asked: pa.Table) -> pa.Table:
        parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(found) and len(asked):
            ids, query_ids = found["id"].to_numpy(), asked["id"].to_numpy()
            unit, queries = _unit(_vectors(found["vector"])), _unit(_vectors(asked["vector"]))
            for first in range(0, len(queries), 256):
                for query, rough in enumerate(queries[first : first + 256] @ unit.T, first):
                    rough[ids == query_ids[query]] = -np.inf
                    least = np.partition(rough, -k)[-k] - 1e-12 if len(rough) > k else -2
                    near = np.flatnonzero(rough >= max(least, -2))
                    score = np.clip((unit[near] * queries[query]).sum(axis=1), -1, 1)
                    best = np.lexsort((ids[near], -score))[:k]
                    parts.append((np.full(len(best), query_ids[query]), ids[near[best]], score[best]))
        return pa.table([np.concatenate(column) for column in zip(*parts)], ["query_id", "vec_id", "score"])

    def search(index: DataFrame, asked: DataFrame) -> DataFrame:
        """The nearest of each bucket ``(*KEYS, id, vector)`` for each query that visits it."""
        counts = index.groupBy(*KEYS).agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("parts"))
        counts = materialize(counts.join(asked.groupBy(*KEYS).agg(F.ceil(F.count(F.lit(1)) / PART_QUERIES).alias("query_parts")), KEYS), "visited-buckets")

        def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
            part = F.pmod(F.xxhash64("id"), F.col(own)).alias(f"{own}_at")
            whole = side.join(counts, KEYS).select(*KEYS, "id", "vector", part, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(f"{other}_at"))
            return whole.toDF(*whole.columns)  # both sides come from one table; new names tell their columns apart

        keys = [*KEYS, "parts_at", "query_parts_at"]
        pairs = dealt(index, "parts", "query_parts").groupBy(*keys).cogroup(dealt(asked, "query_parts", "parts").groupBy(*keys))
        return pairs.applyInArrow(compare, "query_id long, vec_id long, score double")

    def ranked(found: DataFrame) -> DataFrame:
        """The ``k`` best of each query; what several tables found counts once."""
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    placed = materialize(rows.mapInArrow(place, f"id long, vector {kind}, asks boolean, size int, buckets array<long>"), "placed-vectors")
    queries = placed.where("asks")
    index = placed.select("id", "vector", "size", F.posexplode("buckets").alias("tab", "bucket"))
    own = [F.lit(0).alias("tab"), F.col("buckets")[0].alias("bucket")]
    nearby = materialize(ranked(search(placed.select("id", "vector", "size", *own), queries.select("id", "vector", "size", *own))), "own-buckets")
    # A query that found fewer than k nearby may have its neighbours at a right angle, where most vectors lie.
    reach = nearby.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.greatest("score", F.lit(0.0)).alias("cosine"))
    asked = queries.select("id", "vector", "size").join(reach, "id", "left").withColumn("cosine", F.coalesce("cosine", F.lit(0.0)))
    visited = materialize(asked.mapInArrow(visit, f"id long, vector {kind}, size int, tab int, bucket long"), "visits")
    found = materialize(ranked(search(index, visited).unionByName(nearby.drop("rank"))), "neighbours")

    others = placed.groupBy("size").agg((F.count_distinct("id") - 1).alias("others"))
    counted = found.groupBy(F.col("query_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    short = queries.join(others, "size").join(counted, "id", "left").where(F.coalesce("n", F.lit(0)) < F.least(F.lit(k), "others"))
    short = materialize(short.select("id", "vector", "size", F.lit(0).alias("tab"), F.lit(0).cast("long").alias("bucket")), "short-queries")
    if not short.isEmpty():
        everything = placed.select("id", "vector", "size", F.lit(0).alias("tab"), F.lit(0).cast("long").alias("bucket"))
        found = ranked(search(everything, short).unionByName(found.drop("rank")))
    return found.select("query_id", "rank", "vec_id", "score")
