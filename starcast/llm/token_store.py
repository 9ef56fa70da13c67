"""Token ids of a corpus in compressed files that can be read at any token.

Documents are sorted by id over all tasks and encoded; every task cuts its documents into shards
of about ``SHARD_TOKENS`` ids. A shard is compressed by Re-Pair: frequent pairs of neighbouring
ids are replaced by new symbols, again and again, until no round shortens the shard by much. One
round replaces many pairs at once; where two of them overlap, the more frequent one is kept. No
pair reaches beyond a document.

File format: a Parquet table with one row per shard.

====================  =========================================================================
``task``, ``shard``   the order of shards
``start``             ids in earlier shards of the task
``doc_ids``           the documents, ascending
``doc_tokens``        ids of each, the closing one included
``doc_symbols``       symbols of each
``terminals``         symbols below this number are ids, symbol ``terminals + r`` stands for rule r
``rules``             two symbols for each rule, each below the rule's own number
``rule_tokens``       how many ids each rule stands for
``symbols``           the compressed documents, one after another
====================  =========================================================================

The last three columns are little-endian unsigned 32-bit numbers. The lengths in ``rule_tokens``
tell which symbols hold a wanted stretch of a document, so only those are expanded.

Defined cases: a NULL text is empty and has only the closing id; NULL document ids come first;
rows that repeat an id are stored one by one; a document longer than a shard has one of its own;
an empty table gives an empty store.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcast.llm.tokens import open_tokenizer, shown_bytes, token_ids

SHARD_TOKENS = 1 << 20
MIN_USES = 8
"""A pair is replaced if a round can replace it this often."""
LEAST_GAIN = 0.02
"""The share of symbols that a round must save for another one to follow."""
HASH_BITS = 20
CACHED_WORDS = 500_000
WORDS_AT_ONCE = 4096
MARK = re.compile(rb"([!-/:-@\[-`{-~])(?<=[a-z0-9].)")
"""A mark right after a letter or digit."""
PLAIN = re.compile("[a-zà-öø-þ]+")
"""Words of small letters that have a capital of the same length in UTF-8."""
LEAD = 0xC3
"""The first of the two bytes of an accented letter."""
SMALL = {*range(ord("a"), ord("z") + 1), *range(0xA0, 0xBF)}
"""The last bytes of small letters."""
GROUP_BYTES = 1 << 23

SHARD_COLUMNS = (
    "task int, shard int, start long, doc_ids array<{}>, doc_tokens array<long>, doc_symbols array<long>, terminals long, "
    "rules binary, rule_tokens binary, symbols binary"
)


def letter_model(path: str) -> tuple[tiktoken.Encoding, np.ndarray] | None:
    """An encoder of ``PLAIN`` words for byte-level BPE files that mark word ends, and which of its ids end a word.

    It reads words written one after another with their last letter as a capital, whose last byte is that of the small
    letter less 32. Merges by rank give the ids of the file's merges, as every token of a trained BPE also results from
    its own letters alone.
    """
    with open(os.path.expandvars(path), encoding="utf-8") as file:
        spec = json.load(file)
    model, shown = spec["model"], shown_bytes()
    end = model.get("end_of_word_suffix")
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model.get("merges", [])]
    if not end or merged != sorted(merged):
        return None
    ranks, last = {}, np.zeros(max(model["vocab"].values()) + 1, bool)
    for token, i in model["vocab"].items():
        letters = [shown.get(letter) for letter in token.removesuffix(end)]
        if letters and SMALL.issuperset(letters[-1:] if token.endswith(end) else ()) and {*SMALL, LEAD}.issuperset(letters):
            last[i] = token.endswith(end)
            ranks[bytes([*letters[:-1], letters[-1] - 32 * int(last[i])])] = i
    single = {bytes([byte]) for small in SMALL for byte in (small, small - 32)} | {bytes([LEAD])}
    if "ByteLevel" not in json.dumps(spec.get("pre_tokenizer")) or not single <= ranks.keys():
        return None
    return tiktoken.Encoding("letters", pat_str="[a-zà-öø-þ]*[A-ZÀ-ÖØ-Þ]", mergeable_ranks=ranks, special_tokens={}), last


class WordIds:
    """Packed ids of texts, for tokenizers that ignore case and white space and join nothing across it, or letters and marks."""

    def __init__(self, path: str):
        self.model, self.letters, self.known = open_tokenizer(path), letter_model(path), {"": b""}
        self.special = [token.content.encode() for token in self.model.model.get_added_tokens_decoder().values()]

    def spaced(self, text: bytes) -> bytes:
        """The text with white space between all parts that are encoded on their own."""
        return text if any(token in text for token in self.special) else MARK.sub(rb" \1", text.lower())

    def learn(self, words: list[str]) -> None:
        """Adds words by the tokenizer library."""
        ids, ends = self.model.encode(" ".join(words))
        self._add(words, ids, np.searchsorted(ends, np.cumsum([len(word) + 1 for word in words]) - 1, "right"))

    def learn_letters(self, words: list[str]) -> None:
        """Adds ``PLAIN`` words."""
        encoder, last = self.letters
        ids = encoder.encode_to_numpy("".join([w[:-1] + w[-1].upper() for w in words]))
        self._add(words, ids, np.flatnonzero(last[ids]) + 1)

    def _add(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        packed, ends = ids.astype("<u4").tobytes(), (4 * ends).tolist()
        self.known.update(zip(words, map(packed.__getitem__, map(slice, [0, *ends], ends))))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        split = pc.ascii_split_whitespace(pa.array(map(self.spaced, texts), pa.large_string()))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        new = [word for word in distinct if word not in self.known]
        plain = set(filter(PLAIN.fullmatch, new)) if self.letters else set()
        for learn, unknown in ((self.learn_letters, list(plain)), (self.learn, [word for word in new if word not in plain])):
            for start in range(0, len(unknown), WORDS_AT_ONCE):
                learn(unknown[start : start + WORDS_AT_ONCE])
        # The ids of the distinct words stand one after another; each word of the texts copies its own.
        packed = [self.known[word] for word in distinct]
        sizes, at = np.array([len(ids) // 4 for ids in packed], np.int64), words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[at])])
        places = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[at] - ends[:-1], sizes[at])
        ids = np.frombuffer(b"".join(packed), "<u4")[places].tobytes()
        bounds = (4 * ends[np.concatenate([[0], np.cumsum(split.value_lengths().to_numpy())])]).tolist()
        return [ids[start:end] for start, end in pairwise(bounds)]


@functools.cache
def text_encoder(path: str) -> Callable[[list[bytes]], list[bytes]]:
    """A function from UTF-8 texts to packed ids, equal to the tokenizer library's on each whole text.

    If the tokenizer ignores case and splits texts at white space and marks, each distinct word is encoded only once.
    """
    model = open_tokenizer(path)
    whole, parts = (np.concatenate([model.encode(t)[0] for t in texts]) for texts in (["a.\t B\n'c, "], ["a", ".", "b", "'c", ","]))
    if np.array_equal(whole, parts):
        return WordIds(path).encode
    return lambda texts: [token_ids(model, text.decode()).astype("<u4").tobytes() for text in texts]


def text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and texts of consecutive rows, about ``GROUP_BYTES`` of text at a time."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= GROUP_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


def compress(ids: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(symbols, last, rules, rule_tokens)`` for ids, of which ``last`` marks the closing one of each document."""
    symbols, terminals = ids.astype(np.int64), int(ids.max(initial=0)) + 1
    rules, tokens = np.empty((0, 2), np.int64), np.empty(0, np.int64)
    while len(symbols) > MIN_USES:
        size = terminals + len(rules)
        pairs = symbols[:-1] * size + symbols[1:]
        slots = (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS)
        slots = slots.astype(np.int64)
        slots[last[:-1]] = 1 << HASH_BITS
        counts = np.bincount(slots, minlength=(1 << HASH_BITS) + 1).astype(np.int32)
        counts[-1] = 0
        uses = np.concatenate([[0], counts[slots], [0]])
        best = np.flatnonzero((uses[1:-1] >= MIN_USES) & (uses[1:-1] >= uses[:-2]) & (uses[1:-1] >= uses[2:]))
        new_run = np.diff(best, prepend=-2) > 1  # of equally frequent neighbours, every other one
        best = best[(best - best[np.maximum.accumulate(np.where(new_run, np.arange(len(best)), 0))]) % 2 == 0]
        found, rule, often = np.unique(pairs[best], return_inverse=True, return_counts=True)
        kept = often >= MIN_USES
        at = best[kept[rule]]
        if len(at) < LEAST_GAIN * len(symbols):
            break
        number = np.cumsum(kept) - 1 + size
        added = np.stack([found[kept] // size, found[kept] % size], axis=1)
        lengths = np.concatenate([np.ones(terminals, np.int64), tokens])
        rules, tokens = np.concatenate([rules, added]), np.concatenate([tokens, lengths[added].sum(axis=1)])
        symbols[at] = number[rule[kept[rule]]]
        last[at] = last[at + 1]
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols, last = symbols[stays], last[stays]
    return symbols, last, rules, tokens


def expand(symbols: np.ndarray, rules: np.ndarray, terminals: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while True:
        ruled = symbols >= terminals
        if not ruled.any():
            return symbols
        at = np.arange(len(symbols)) + np.cumsum(ruled) - ruled
        pair = rules[symbols[ruled] - terminals]
        wider = np.empty(len(symbols) + len(pair), symbols.dtype)
        wider[at] = symbols
        wider[at[ruled]], wider[at[ruled] + 1] = pair[:, 0], pair[:, 1]
        symbols = wider


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                 shard_tokens: int = SHARD_TOKENS) -> None:
    """Encodes every document, closes it with ``end_id`` and writes the store to the new folder ``path``."""
    kind = docs.schema[id_col].dataType.simpleString()

    def shard(docs: list[tuple], at: tuple[int, int, int]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(packed for _, packed in docs), "<u4")
        sizes = np.array([len(packed) // 4 for _, packed in docs], np.int64)
        last = np.zeros(len(ids), bool)
        last[np.cumsum(sizes) - 1] = True
        symbols, last, rules, tokens = compress(ids, last)
        ends = np.flatnonzero(last) + 1
        packed = [x.astype("<u4").tobytes() for x in (rules, tokens, symbols)]
        values = [*at, [i for i, _ in docs], sizes, np.diff(ends, prepend=0), int(ids.max()) + 1, *packed]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        task, number, start, waiting, tokens = TaskContext.get().partitionId(), 0, 0, [], 0
        for ids, texts in text_groups(batches):
            for doc_id, packed in zip(ids, encode(texts)):
                waiting.append((doc_id, packed + end))
                tokens += len(waiting[-1][1]) // 4
                if tokens >= shard_tokens:
                    yield shard(waiting, (task, number, start))
                    number, start, waiting, tokens = number + 1, start + tokens, [], 0
        if waiting:
            yield shard(waiting, (task, number, start))

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), F.monotonically_increasing_id().alias("row"))
    ordered = source.repartitionByRange("id", "row").sortWithinPartitions("id", "row").select("id", "text")
    schema = SHARD_COLUMNS.format(kind)
    names = [column.split()[0] for column in schema.split(", ")]
    many = pa.list_(pa.int64())
    id_type = {"string": pa.string(), "int": pa.int32()}.get(kind, pa.int64())
    types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(id_type), many, many, pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    ordered.mapInArrow(run, schema).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str, begin: int = 0, length: int | None = None) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` for every document of a store.

    ``start`` counts the ids of all documents before it and ``n_tokens`` those of the document. ``ids`` are packed as
    little-endian unsigned 32-bit numbers: all of them, or at most ``length`` from ``begin`` on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, doc_tokens, doc_symbols = (batch.column(i)[row].values for i in range(3))
                start, terminals = batch.column(3)[row].as_py(), batch.column(4)[row].as_py()
                rules, rule_tokens, symbols = (np.frombuffer(batch.column(i)[row].as_py(), "<u4").astype(np.int64) for i in (5, 6, 7))
                sizes, parts = doc_tokens.to_numpy(), doc_symbols.to_numpy()
                starts = np.cumsum(sizes) - sizes
                low = starts + np.minimum(begin, sizes)
                high = starts + sizes if length is None else np.minimum(low + length, starts + sizes)
                if begin or length is not None:  # only symbols that reach into a wanted stretch
                    wide = np.concatenate([np.ones(terminals, np.int64), rule_tokens])[symbols]
                    ends, doc = np.cumsum(wide), np.repeat(np.arange(len(sizes)), parts)
                    wanted = (ends > low[doc]) & (ends - wide < high[doc])
                    symbols, wide, ends, doc = symbols[wanted], wide[wanted], ends[wanted], doc[wanted]
                    held = np.bincount(doc, wide, len(sizes)).astype(np.int64)
                    first = np.full(len(sizes), 0, np.int64)
                    first[doc[::-1]] = (ends - wide)[::-1]
                    shift = np.cumsum(held) - held - first
                    low, high = np.where(held > 0, low + shift, 0), np.where(held > 0, high + shift, 0)
                ids = expand(symbols, rules.reshape(-1, 2), terminals).astype("<u4").tobytes()
                packed = [ids[4 * a : 4 * b] for a, b in zip(low.tolist(), high.tolist())]
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(start + starts), doc_tokens, pa.array(packed, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    store = spark.read.parquet(path)
    size = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    tasks = store.groupBy("task").agg(F.sum(size).alias("tokens"))  # one small row per writing task
    before = F.sum("tokens").over(Window.partitionBy(F.lit(0)).orderBy("task")) - F.col("tokens")
    placed = store.join(F.broadcast(tasks.select("task", before.alias("before"))), "task")
    kind = store.schema["doc_ids"].dataType.elementType.simpleString()
    return placed.select(
        "doc_ids", "doc_tokens", "doc_symbols", F.col("start") + F.col("before"), "terminals", "rules", "rule_tokens", "symbols"
    ).mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids binary")
