"""Packing of documents into fixed-length token sequences along a space-filling curve.

A document's character trigrams are hashed into a count vector, which a fixed random
projection brings down to ``DIMENSIONS`` coordinates. Documents are range-sorted by their
place on the Hilbert curve through that space, so neighbours along the curve have similar
text, and each sequence holds related documents. Equal places are ordered by id, so that
Spark can also divide a place that a third of all documents share.

Every task packs its own stretch of the curve without gaps: a sequence is cut where it is
full and the document goes on in the next one. Only the last sequence of a task can be short.

A row that repeats the one before it, as a corpus with repeated documents has them, is held back
and packed later, never in a sequence that holds the end of its first use. If few rows are left to
come in between, a sequence is closed early for it.

Defined cases: a NULL text is empty; an empty text still has its closing token; rows that
repeat each other are all packed; an empty table gives no sequences.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starcast.llm.batches import release_memory, small_batches
from starcast.llm.tokens import open_tokenizer, token_ids

DIMENSIONS = 3
BITS = 16
"""Bits of each coordinate."""
BUCKETS = 4096
WAITING_BYTES = 1 << 24
"""Ids of repeated rows that a task holds back before it packs the first of them."""
NAMES = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
SPREAD = 6.0
"""Brings projected vectors of unit length to the middle of the grid."""


def hilbert_key(grid: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of ``(points, dimensions)`` grid cells with ``bits`` bits each.

    Cells are read from the top bit down. At each level the quadrant's bits, taken in Gray
    code order, extend the key; then the lower bits are reflected or swapped into the
    orientation that the curve has inside that quadrant.
    """
    x = [grid[:, d].astype(np.int64) for d in range(grid.shape[1])]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for d in range(len(x)):
            upper = (x[d] >> level) & 1 == 1
            swapped = np.where(upper, 0, (x[0] ^ x[d]) & low)
            x[0] = np.where(upper, x[0] ^ low, x[0] ^ swapped)
            if d:
                x[d] = x[d] ^ swapped
    key = np.zeros(len(grid), np.int64)
    parity = np.zeros(len(grid), np.int64)
    for level in range(bits - 1, -1, -1):
        for column in x:
            parity = parity ^ ((column >> level) & 1)
            key = key << 1 | parity
    return key


def text_vector(text: bytes) -> np.ndarray:
    """Unit-length counts of the hashed trigrams of a UTF-8 text."""
    counts = np.zeros(BUCKETS, np.float32)
    for at in range(0, len(text), 1 << 20):
        b = np.frombuffer(text[at : at + (1 << 20) + 2], np.uint8).astype(np.uint32)
        counts += np.bincount(((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(20), minlength=BUCKETS) if len(b) > 2 else 0
    return counts / max(1.0, float(np.sqrt(counts @ counts)))


def curve_keys(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The place of each text on the curve."""
    projection = np.random.default_rng(0).standard_normal((BUCKETS, DIMENSIONS)).astype(np.float32)
    for batch in texts:
        places = np.array([text_vector(t.as_py() or b"") @ projection for t in batch], np.float32).reshape(-1, DIMENSIONS)
        grid = ((1 + np.tanh(places / SPREAD * 2)) / 2 * ((1 << BITS) - 1)).astype(np.int64)
        yield pa.array(hilbert_key(grid), pa.int64())
        del batch
        release_memory()


class Sequences:
    """The pieces of documents in one task's sequences."""

    def __init__(self, number: int, length: int):
        self.number, self.length, self.filled, self.pieces = number, length, 0, []

    def add(self, doc_id: object, packed: bytes, apart_from: int | None = None) -> None:
        """Appends a document's ids, in a new sequence if the open one is ``apart_from``."""
        if self.number == apart_from and self.filled:
            self.number, self.filled = self.number + 1, 0
        start, size = 0, len(packed) // 4
        ids = memoryview(packed)
        while start < size:
            taken = min(self.length - self.filled, size - start)
            self.pieces.append((doc_id, start, taken, zlib.crc32(ids[4 * start : 4 * (start + taken)]), size, self.number, self.filled))
            start, self.filled = start + taken, self.filled + taken
            if self.filled == self.length:
                self.number, self.filled = self.number + 1, 0

    def taken(self, id_type: pa.DataType) -> pa.RecordBatch:
        """The pieces since the last call."""
        doc_ids, *columns = zip(*self.pieces)
        self.pieces = []
        return pa.RecordBatch.from_arrays([pa.array(doc_ids, id_type), *(pa.array(c, pa.int64()) for c in columns)], NAMES)


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence.

    ``id_col``, start (the document's tokens before the piece), length, ids_crc32 (of the
    piece's ids as little-endian 32-bit numbers), doc_tokens (with the closing ``end_id``),
    sequence_id, offset (the piece's place in its sequence).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = open_tokenizer(tokenizer)
        sequences = Sequences(TaskContext.get().partitionId() << 40, length)
        before, repeats, waiting = None, deque(), 0
        for batch in small_batches(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(token_ids(model, text.as_py() or ""), end_id).astype("<u4").tobytes()
                if before == (doc_id, ids):
                    repeats.append((doc_id, ids, sequences.number))
                    waiting += len(ids)
                else:
                    sequences.add(doc_id, ids)
                    before = (doc_id, ids)
                while waiting > WAITING_BYTES:
                    waiting -= len(repeats[0][1])
                    sequences.add(*repeats.popleft())
            if sequences.pieces:
                yield sequences.taken(id_type)
        while repeats:
            sequences.add(*repeats.popleft())
        if sequences.pieces:
            yield sequences.taken(id_type)

    id_type = to_arrow_type(docs.schema[id_col].dataType)
    key = F.arrow_udf(curve_keys, "long")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    placed = source.withColumn("key", key(F.col("text").cast("binary")))
    ordered = placed.repartitionByRange("key", "id").sortWithinPartitions("key", "id").select("id", "text")
    kind = docs.schema[id_col].dataType.simpleString()
    return ordered.mapInArrow(run, ", ".join([f"id {kind}", *(f"{n} long" for n in NAMES[1:])])).withColumnRenamed("id", id_col)
