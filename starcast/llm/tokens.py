"""Token ids and token counts of whole texts, as a public tokenizer's own library gives them.

``open_tokenizer`` reads a ``tokenizers`` file (``.json``) or a ``sentencepiece`` model
(``.model``). Environment variables in the path are resolved on the machine that opens it.

Huge texts are encoded in overlapping chunks, so that memory stays bounded. Two chunks are
spliced where both have a token boundary at the start of a word and the same tokens on
either side of it; if the overlap holds no such place, it is doubled.

Byte-level BPE files whose merges are in id order run on ``tiktoken``, which gives the same
ids several times faster, one word at a time with a cache of words seen. A cut before a
space is safe there, as the pattern that splits words lets no piece run into a space,
except inside a run of white space; texts with a space inside such a run are encoded whole.

Defined cases: a NULL text is empty and has no tokens; special tokens inside a text are
recognised as the library does by default; none are added.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer


CHUNK = 1 << 16
"""Characters of a text that are encoded at once."""
OVERLAP = 1 << 9
AGREE = 4
"""Equal tokens on either side of a splice."""
CACHED_WORDS = 400_000

WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How byte-level BPE files split a text into words before merging."""

SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class LibraryTokenizer:
    """Ids and the character at which each token ends, from ``tokenizers`` or ``sentencepiece``."""

    def __init__(self, path: str):
        self.pieces = path.endswith(".model")
        self.model = sentencepiece.SentencePieceProcessor(model_file=path) if self.pieces else Tokenizer.from_file(path)
        if not self.pieces:
            self.model.no_truncation()
            self.model.no_padding()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        if self.pieces:
            found = self.model.encode(text, return_type="proto").pieces
            ids, ends = [p.id for p in found], [p.end for p in found]
        else:
            found = self.model.encode(text, add_special_tokens=False)
            ids, ends = found.ids, [end for _, end in found.offsets]
        return np.array(ids, np.uint32), np.array(ends, np.int64)

    def size(self, text: str) -> int:
        return len(text)

    def word_starts(self, text: str) -> np.ndarray:
        return np.array([m.start() for m in SINGLE_SPACE.finditer(text)], np.int64)


class ByteTokenizer(dict):
    """A byte-level BPE with a cache from words to their packed ids. Tokens end at bytes."""

    inner_space = re.compile(r"\s (?:\s|\Z)")

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        super().__init__()
        self.model = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.lengths = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self.lengths[i] = len(token)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids = np.array(self.model.encode_ordinary(" " + word), "<u4").tobytes()
        return ids

    def packed(self, text: str) -> bytes:
        """The ids as little-endian 32-bit numbers."""
        if self.special.search(text) or self.inner_space.search(text):
            return np.array(self.model.encode(text, allowed_special="all"), "<u4").tobytes()
        first, *words = text.split(" ")
        return np.array(self.model.encode_ordinary(first), "<u4").tobytes() + b"".join(map(self.__getitem__, words))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(self.packed(text), "<u4")
        return ids, np.cumsum(self.lengths[ids])

    def size(self, text: str) -> int:
        return len(text.encode())

    def word_starts(self, text: str) -> np.ndarray:
        return np.array([m.start() for m in re.finditer(rb"(?<=[!-~\x80-\xff]) (?=[!-~\x80-\xff])", text.encode())], np.int64)


def shown_bytes() -> dict[str, int]:
    """Byte-level files show each byte as a printable character: itself, or the next free one from 256 on."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [byte for byte in range(256) if byte not in set(shown)]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


def _byte_ranks(path: str) -> tuple[dict[bytes, int], dict[str, int]] | None:
    """Ranks and special tokens of a plain byte-level BPE file, or None for any other file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    plain = model.get("type", "BPE") == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
    if not plain or split.get("add_prefix_space") or spec.get("normalizer") or model.get("ignore_merges") or model.get("dropout"):
        return None
    byte_of = shown_bytes()
    added = spec.get("added_tokens", [])
    special = {t["content"]: t["id"] for t in added}
    if any(t.get("lstrip") or t.get("rstrip") or t.get("single_word") for t in added):
        return None
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    return {bytes(byte_of[c] for c in t): i for t, i in model["vocab"].items() if t not in special}, special


@functools.cache
def open_tokenizer(path: str) -> LibraryTokenizer | ByteTokenizer:
    path = os.path.expandvars(path)
    ranks = None if path.endswith(".model") else _byte_ranks(path)
    return ByteTokenizer(*ranks) if ranks else LibraryTokenizer(path)


def _splice(left: np.ndarray, left_ends: np.ndarray, right: np.ndarray, right_ends: np.ndarray,
            word_starts: np.ndarray) -> tuple[int, int] | None:
    """How many tokens end before a boundary that both chunks prove stable, in the left and in the right one."""
    common = np.intersect1d(np.intersect1d(left_ends, right_ends), word_starts)
    for end in common[np.argsort(np.abs(common - np.median(common)))] if len(common) else ():
        i, j = (int(np.searchsorted(ends, end, "right")) for ends in (left_ends, right_ends))
        before, after = (ids[max(0, k - AGREE) : k + AGREE] for ids, k in ((left, i), (right, j)))
        if min(i, j) >= AGREE and len(before) == 2 * AGREE and np.array_equal(before, after):
            return i, j
    return None


def token_ids(tokenizer: LibraryTokenizer | ByteTokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> np.ndarray:
    """The ids of a whole text, equal to encoding it at once. A text without spaces between words is encoded whole."""
    begin, end = 0, min(chunk, len(text))
    ids, ends = tokenizer.encode(text[:end])
    done, skip = [], 0
    while end < len(text):
        shared, cut = overlap, None
        while cut is None and shared < min(chunk, end - begin):
            start, stop = end - shared, min(len(text), end - shared + chunk)
            right, right_ends = tokenizer.encode(text[start:stop])
            shift = tokenizer.size(text[begin:start])
            cut = _splice(ids, ends, right, right_ends + shift, tokenizer.word_starts(text[start:end]) + shift)
            shared *= 2
        if cut:
            done.append(ids[: cut[0]])
            skip = int(right_ends[cut[1] - 1])
            ids, ends, begin, end = right, right_ends, start, stop
        else:  # no common boundary: the chunk itself grows
            end = min(len(text), end + chunk)
            ids, ends = tokenizer.encode(text[begin:end])
        first = int(np.searchsorted(ends, skip, "right")) if skip else 0
        ids, ends = ids[first:], ends[first:]
    return np.concatenate([*done, ids])


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_bytes, n_tokens, over_limit)`` for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = open_tokenizer(tokenizer)
        for batch in batches:
            counts = [len(token_ids(model, text.as_py() or "")) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    text = F.col(text_col)
    source = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    counted = source.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
