"""Removal of word passages that occur more than once, by sorting passages in prefix partitions.

A passage of ``window`` consecutive words is repeated when the same words also start
anywhere else, in another document or the same one. Every word of a repeated passage goes.

Shuffling a suffix for each word would multiply the corpus. Instead every passage is
filed under one short word run inside it, its prefix: the run of ``PREFIX_WORDS`` words
with the smallest hash. Equal passages hold the same words, so they choose the same prefix.
Neighbouring passages mostly share one, and travel together as one stretch of text.

1. Prefixes are counted into a fixed-size filter of those that occur more than once
   (``repeat_filter``); a passage with any other prefix occurs once and is never shipped.
2. Stretches with possibly repeated prefixes are written out. Equal stretches become one
   with a count, so a passage that many documents share is shipped once per task.
3. Stretches are dealt by prefix. A prefix that holds too large a share of the text to fit
   one task is lengthened: its passages are dealt by all their words.
4. Each task sorts the passages of its stretches, all ``window`` words long; equal neighbours
   are repeated passages.

Words are compared as text, never by hash alone.

Defined cases: a NULL text has no words; texts shorter than ``window`` words lose nothing;
rows that repeat each other are copies and lose all passages. ``id_col`` must be unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm import repeat_filter
from starcast.runtime import materialize

PREFIX_WORDS = 8
LONG_SHARE = 1e-4
"""Share of all stretches above which a prefix is lengthened; at most ``1 / LONG_SHARE`` prefixes are."""
STRETCHES = 20_000
"""Stretches whose suffixes a task sorts at once; a prefix is never divided."""


def _words(text: bytes | None) -> tuple[list[bytes], np.ndarray]:
    words = (text or b"").split()
    return words, np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _stretches(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prefix hash, first passage and end passage of every stretch of passages that share a prefix."""
    runs = len(hashes) - PREFIX_WORDS + 1
    mixed = np.zeros(runs, np.uint64)
    for i in range(PREFIX_WORDS):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + runs]
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    inside = window - PREFIX_WORDS + 1
    chosen = np.arange(len(hashes) - window + 1)
    chosen += np.lib.stride_tricks.sliding_window_view(mixed, inside).argmin(axis=1)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    return mixed[chosen[first]], first, np.append(first[1:], len(chosen))


def _prefixes(docs: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                _, hashes = _words(text.as_py())
                if len(hashes) >= window:
                    yield pa.RecordBatch.from_arrays([pa.array(_stretches(hashes, window)[0].view(np.int64))], ["prefix"])

    return docs.select("text").mapInArrow(_gathered(run), "prefix long")


def _gathered(run, rows: int = 50_000, size: int = 16 << 20):
    """``run`` with its small output batches joined into larger ones."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        weight = 0
        for batch in run(batches):
            held.append(batch)
            weight += batch.nbytes
            if len(held) >= 2000 or weight > size:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches(max_chunksize=rows)
                held, weight = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches(max_chunksize=rows)

    return gather


def _in_filter(prefixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    at = prefixes % np.uint64(len(bits) * 8)
    return (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _shipped(docs: DataFrame, window: int, bits, long_prefixes: np.ndarray) -> DataFrame:
    """``(prefix, words, id, at)``: stretches of text that may hold repeated passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                words, hashes = _words(text.as_py())
                if len(words) < window:
                    continue
                prefix, first, end = _stretches(hashes, window)
                keep = _in_filter(prefix, bits.value)
                prefix, first, end = prefix[keep], first[keep], end[keep]
                if not len(prefix):
                    continue
                long = np.isin(prefix, long_prefixes)
                out = [(p, a, b" ".join(words[a : b + window - 1])) for p, a, b in zip(prefix[~long].tolist(), first[~long].tolist(), end[~long].tolist())]
                for a, b in zip(first[long].tolist(), end[long].tolist()):
                    for i in range(a, b):
                        passage = b" ".join(words[i : i + window])
                        out.append((xxhash.xxh3_64_intdigest(passage), i, passage))
                prefixes, starts, texts = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(prefixes, np.uint64).view(np.int64)), pa.array(texts, pa.binary()),
                     pa.array([key.as_py()] * len(out), batch.column(0).type), pa.array(starts, pa.int64())],
                    ["prefix", "words", "id", "at"],
                )

    return docs.select("id", "text").mapInArrow(_gathered(run), f"prefix long, words binary, id {docs.schema['id'].dataType.simpleString()}, at long")


def deep_passages(stretches: list[bytes], copies: list[int], window: int) -> list[list[int]]:
    """For each stretch the first words of its passages that occur again, in it or in another."""
    leaves = []
    for owner, stretch in enumerate(stretches):
        ends = np.flatnonzero(np.frombuffer(stretch + b" ", np.uint8) == 32).tolist()
        starts = [0, *(end + 1 for end in ends)]
        leaves += [(stretch[starts[i] : ends[i + window - 1]], owner, i) for i in range(len(ends) - window + 1)]
    leaves.sort()
    found: list[list[int]] = [[] for _ in stretches]
    for i, (words, owner, at) in enumerate(leaves):
        if copies[owner] > 1 or (i and leaves[i - 1][0] == words) or (i + 1 < len(leaves) and leaves[i + 1][0] == words):
            found[owner].append(at)
    return found


def _subtrees(stretches: DataFrame, window: int) -> DataFrame:
    """``(prefix, digest, marks)``: the repeated passages of each stretch, as first words."""

    def mark(held: list[tuple]) -> pa.RecordBatch:
        prefix, digest, words, copies = zip(*held)
        return pa.RecordBatch.from_arrays(
            [pa.array(prefix, pa.int64()), pa.array(digest, pa.int64()), pa.array(deep_passages(words, copies, window), pa.list_(pa.int64()))],
            ["prefix", "digest", "marks"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if len(held) >= STRETCHES and held[-1][0] != row[0]:
                    yield mark(held)
                    held = []
                held.append(row)
        if held:
            yield mark(held)

    dealt = stretches.select("prefix", "digest", "words", "copies").repartition("prefix").sortWithinPartitions("prefix")
    return dealt.mapInArrow(run, "prefix long, digest long, marks array<long>").where(F.size("marks") > 0)


def repeated_words(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text",
                   filter_bits: int = repeat_filter.BITS) -> DataFrame:
    """``(id, cuts)``: for each document with repeated passages, the first words of all of them."""
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    counts = materialize(_prefixes(source, window).groupBy("prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-prefixes")
    position = F.expr(f"pmod(prefix, {filter_bits})")
    blocks = (
        counts.select(position.alias("position")).groupBy(F.expr(f"position div {repeat_filter.BLOCK_BITS}").alias("block"))
        .agg(F.call_function("bitmap_construct_agg", F.pmod("position", F.lit(repeat_filter.BLOCK_BITS))).alias("bitmap"))
    )
    bits = np.zeros((filter_bits // repeat_filter.BLOCK_BITS, repeat_filter.BLOCK_BITS // 8), np.uint8)
    for block, bitmap in blocks.toLocalIterator():  # filter_bits / 8 bytes in all, whatever the data
        bits[block] = np.frombuffer(bitmap, np.uint8)
    total = counts.agg(F.sum("n")).first()[0] or 0
    long = counts.where(F.col("n") > total * LONG_SHARE).where(F.col("n") > STRETCHES).select("prefix").toPandas()["prefix"]
    sent = spark.sparkContext.broadcast(bits.ravel())

    shipped = materialize(
        _shipped(source, window, sent, long.to_numpy(np.int64).view(np.uint64)).withColumn("digest", F.xxhash64("words")), "stretches"
    )
    distinct = shipped.groupBy("prefix", "digest", "words").agg(F.count(F.lit(1)).alias("copies"))
    marked = materialize(_subtrees(distinct, window), "marked-stretches")
    cuts = shipped.select("prefix", "digest", "id", "at").join(marked, ["prefix", "digest"])
    return cuts.groupBy("id").agg(F.flatten(F.collect_list(F.transform("marks", lambda m: m + F.col("at")))).alias("cuts"))


def drop_repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text",
                           filter_bits: int = repeat_filter.BITS) -> DataFrame:
    """``(id_col, n_words, n_removed, kept_text)`` per row; kept words are joined by single spaces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, texts = [], [], []
            for text, cuts in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or b"").split()
                edges = np.zeros(len(words) + 1, np.int64)
                if cuts.is_valid:
                    starts = cuts.values.to_numpy()
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + window, -1)
                    left = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
                    kept = [words[i] for i in left.tolist()]
                else:
                    kept = words
                total.append(len(words))
                removed.append(len(words) - len(kept))
                texts.append(b" ".join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary())],
                ["id", "n_words", "n_removed", "kept"],
            )

    cuts = materialize(repeated_words(docs, window, id_col, text_col, filter_bits), "repeated-passages")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    done = source.join(cuts, "id", "left").mapInArrow(run, f"id {kind}, n_words long, n_removed long, kept binary")
    return done.select(F.col("id").alias(id_col), "n_words", "n_removed", F.col("kept").cast("string").alias("kept_text"))
