"""Ranked search for texts by their terms, with buckets of document vectors sorted by length.

A term's weight falls with the number of documents that hold it, and a document gains less from
every further occurrence of a term and from being long. Both are integers, so that scores are
exact and equal on every machine. A document's score for a query is the inner product of two
vectors over the queries' terms: the roots of the weights, and the document's gains times them.

Queries are taken in blocks of bounded size. For each block the documents are read once, and what
they hold of the block's terms is written as a small table. The search then works as LEMP does.
Vectors are sorted by length and cut into buckets. A bucket, and every shorter one after it, is
skipped once the longest vector in it times the query's length cannot reach the query's tenth best
score (Cauchy-Schwarz). Inside a bucket, the query's heaviest terms are summed first; the
lengths of the two rests bound what a document can still gain. Only documents that may
reach the tenth best score are scored exactly. The longest vectors of the whole table are searched
first, so that every task starts with good scores to beat.

Defined cases: a NULL text has no terms; documents without terms count neither in the number of
documents nor in their mean length; queries without terms find nothing; rows that repeat an id are
ranked one by one, queries as well as documents; NULL document ids come last among equal scores;
an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from starcast.runtime import materialize, new_table_path

TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
"""Maps A-Z to a-z, and every other ASCII byte that is no letter or digit to a space."""
BLOCK_QUERIES = 1000
BLOCK_TERMS = 200_000
BUCKET = 1024
FOCUS = 8
"""Terms of a query that are summed before a document is judged."""
SEED_DOCUMENTS = 20_000
"""About how many of the longest vectors are searched first."""
SLACK = 1 + 1e-9
"""Keeps rounding from shrinking a bound."""


def terms(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters of a UTF-8 text; only A-Z are lower-cased."""
    return text.translate(TERM_BYTES).split()


@dataclass
class Block:
    """Some queries: their ids, their distinct terms as numbers, and what the numbers stand for."""

    ids: list
    terms: list[np.ndarray]
    numbers: dict[bytes, int]


def query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[Block]:
    """The queries in blocks of at most ``BLOCK_QUERIES`` queries, and few terms beyond ``BLOCK_TERMS``."""
    block = Block([], [], {})
    for query_id, text in queries.select(id_col, F.col(text_col).cast("binary")).toLocalIterator():
        found = dict.fromkeys(terms(bytes(text or b"")))
        block.ids.append(query_id)
        block.terms.append(np.array([block.numbers.setdefault(t, len(block.numbers)) for t in found], np.int64))
        if len(block.ids) >= BLOCK_QUERIES or len(block.numbers) >= BLOCK_TERMS:
            yield block
            block = Block([], [], {})
    if block.ids:
        yield block


def term_counts(docs: DataFrame, numbers: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``(id, n, terms, counts)``: all terms of each document counted, and those in ``numbers`` with their occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        many = pa.list_(pa.int32())
        for batch in batches:
            sizes, found, counts = [], [], []
            for text in batch.column(1):
                words = terms(text.as_py() or b"")
                known = np.array([n for n in map(numbers.get, words) if n is not None], np.int32)
                held, times = np.unique(known, return_counts=True)
                sizes.append(len(words))
                found.append(held)
                counts.append(times)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, many), pa.array(counts, many)], ["id", "n", "terms", "counts"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return source.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, n long, terms array<int>, counts array<int>")


def term_weights(counted: DataFrame, size: int, documents: int) -> np.ndarray:
    """The integer weight of each term of a block."""
    held = np.zeros(size, np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per term
        held[term] = n
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)


def impact_vectors(counted: DataFrame, weights: np.ndarray, documents: int, tokens: int) -> DataFrame:
    """``(id, terms, gains, length)`` for documents that hold a term of positive weight."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, counts = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (1, 2))
            sizes = pa.compute.list_value_length(batch.column(1)).to_numpy()
            slowness = np.repeat(batch.column(3).to_numpy(), sizes)
            gains = 1_000_000_000 * counts // (1000 * counts + 8 * slowness)
            squares = np.bincount(np.repeat(np.arange(len(sizes)), sizes), weights[held] * gains.astype(float) ** 2, len(sizes))
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            columns = [batch.column(0), batch.column(1), pa.ListArray.from_arrays(offsets, pa.array(gains)), pa.array(np.sqrt(squares))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "terms", "gains", "length"])

    slowness = F.expr(f"10 + cast((cast(90 * n as decimal(38,0)) * {documents}) div {max(tokens, 1)} as long)")
    rows = counted.where(F.size("terms") > 0).select("id", "terms", "counts", slowness.alias("slowness"))
    kind = counted.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, terms array<int>, gains array<long>, length double").where("length > 0")


class Bucket:
    """Vectors of similar length, by document and by term."""

    def __init__(self, lengths: np.ndarray, offsets: np.ndarray, held: np.ndarray, gains: np.ndarray, weights: np.ndarray):
        self.lengths, self.offsets, self.held, self.gains = lengths, offsets, held, gains
        order = np.argsort(held, kind="stable")
        self.sorted_terms = held[order]
        self.docs = np.repeat(np.arange(len(lengths)), np.diff(offsets))[order]
        self.products = (weights[held] * gains)[order].astype(float)
        self.squares = self.products * gains[order]

    def hopeful(self, focus: np.ndarray, rest: float, need: int) -> np.ndarray:
        """Documents whose score for a query with these heaviest terms and this length of the rest may reach ``need``."""
        low, high = (np.searchsorted(self.sorted_terms, focus, side) for side in ("left", "right"))
        found = np.concatenate([np.arange(a, b) for a, b in zip(low, high)])
        summed, used = (np.bincount(self.docs[found], values[found], len(self.lengths)) for values in (self.products, self.squares))
        left = np.sqrt(np.maximum(self.lengths**2 * SLACK - used, 0))
        return np.flatnonzero((summed + rest * left) * SLACK >= need)

    def scores(self, docs: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact scores of some documents, for a query given as the weight of every term."""
        sizes = self.offsets[docs + 1] - self.offsets[docs]
        starts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.offsets[docs] - starts, sizes)
        return np.add.reduceat(query[self.held[at]] * self.gains[at], starts)


def _buckets(batch: pa.RecordBatch, weights: np.ndarray, most: int) -> Iterator[tuple[list, Bucket]]:
    """The documents of a batch from the longest vector to the shortest, ``most`` at a time, with their ids."""
    order = np.argsort(-batch.column(3).to_numpy(), kind="stable")
    for start in range(0, len(order), most):
        some = batch.take(pa.array(order[start : start + most]))
        sizes = pa.compute.list_value_length(some.column(1)).to_numpy()
        held, gains = (some.column(i).flatten().to_numpy().astype(np.int64) for i in (1, 2))
        yield some.column(0).to_pylist(), Bucket(some.column(3).to_numpy(), np.concatenate([[0], np.cumsum(sizes)]), held, gains, weights)


def search_vectors(vectors: DataFrame, queries: list[np.ndarray], weights: np.ndarray, floors: np.ndarray, k: int) -> DataFrame:
    """``(query, id, score)``: each task's ``k`` best documents of every query, if they reach the query's floor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaviest = [terms[np.argsort(-weights[terms], kind="stable")] for terms in queries]
        lengths, rests = (np.array([np.sqrt(weights[terms[skip:]].sum()) for terms in heaviest]) for skip in (0, FOCUS))
        need, best, query = floors.copy(), [[] for _ in queries], np.zeros(len(weights), np.int64)
        for batch in batches:
            for ids, bucket in _buckets(batch, weights, BUCKET):
                open_queries = np.flatnonzero(lengths * bucket.lengths[0] * SLACK >= need)
                if not len(open_queries):
                    break
                for q in open_queries.tolist():
                    docs = bucket.hopeful(heaviest[q][:FOCUS], rests[q], need[q])
                    if len(docs):
                        query[heaviest[q]] = weights[heaviest[q]]
                        scores = bucket.scores(docs, query)
                        query[heaviest[q]] = 0
                        good = scores >= need[q]
                        found = [(-s, ids[d] is None, ids[d]) for s, d in zip(scores[good].tolist(), docs[good].tolist())]
                        best[q] = sorted(best[q] + found, key=lambda row: row[:2] if row[1] else row)[:k]
                        if len(best[q]) == k:
                            need[q] = max(need[q], -best[q][-1][0])
        rows = [(q, row[2], -row[0]) for q, found in enumerate(best) for row in found]
        if rows:
            numbers, ids, scores = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(ids, id_type), pa.array(scores, pa.int64())], ["query", "id", "score"])

    kind = vectors.schema["id"].dataType
    id_type = to_arrow_type(kind)
    return vectors.mapInArrow(run, f"query int, id {kind.simpleString()}, score long")


def _search_block(docs: DataFrame, block: Block, k: int, id_col: str, text_col: str) -> DataFrame:
    """``(query, id, score, rank)`` of the ``k`` best documents of every query of a block."""
    counted = materialize(term_counts(docs, block.numbers, id_col, text_col), "term-counts")
    documents, tokens = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = term_weights(counted, len(block.numbers), documents)
    vectors = materialize(impact_vectors(counted, weights, documents, tokens), "impact-vectors")
    share = 1 - min(1.0, SEED_DOCUMENTS / max(documents, 1))
    cut = vectors.agg(F.percentile_approx("length", F.lit(share))).first()[0] or 0.0
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    floors = np.ones(len(block.terms), np.int64)
    first = materialize(search_vectors(vectors.where(F.col("length") >= cut), block.terms, weights, floors, k), "first-candidates")
    ranked = first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k)
    for query, score in ranked.select("query", "score").collect():  # one row per query of the block
        floors[query] = score
    rest = search_vectors(vectors.where(F.col("length") < cut), block.terms, weights, floors, k)
    return first.unionByName(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """``(query_id_col, rank, id_col, score)``: the ``k`` documents with the highest positive scores for every query."""
    spark, path = docs.sparkSession, new_table_path(docs.sparkSession, "search-results")
    id_field = StructField("query_id", queries.schema[query_id_col].dataType)
    schema = StructType([id_field, StructField("rank", IntegerType()), StructField("id", docs.schema[id_col].dataType), StructField("score", LongType())])
    spark.createDataFrame([], schema).write.parquet(path)
    for block in query_blocks(queries, query_id_col, query_text_col):
        names = spark.createDataFrame(list(enumerate(block.ids)), StructType([StructField("query", IntegerType()), id_field]))
        found = _search_block(docs, block, k, id_col, text_col).join(F.broadcast(names), "query")  # a block's ids are few
        found.select("query_id", "rank", "id", "score").write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path).select(F.col("query_id").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
