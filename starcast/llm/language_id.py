"""Language identification for texts that may mix languages.

Every word gets a score per language from hashed character n-grams. The script of a word
narrows the languages it may belong to. A Viterbi path through the words, which pays a
penalty for each change of language, labels spans; the language with the most words is the
document's.

Defined cases: a NULL text or one without letters is ``und`` with score 0 and no spans. Of
languages with equally many words, the first in alphabetical order wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.sampling import sample_per_label

BUCKETS = 1 << 16
SAMPLE_DOCS = 2000
SWITCH = 25.0
"""Log-likelihood that another language must gain before a span changes."""
BLOCK = 1 << 20
"""Characters scored at once."""

SCRIPTS = {
    "Greek": [(0x370, 0x3FF)], "Cyrillic": [(0x400, 0x52F)], "Armenian": [(0x530, 0x58F)], "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x77F)], "Devanagari": [(0x900, 0x97F)], "Bengali": [(0x980, 0x9FF)], "Tamil": [(0xB80, 0xBFF)],
    "Thai": [(0xE00, 0xE7F)], "Georgian": [(0x10A0, 0x10FF)], "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)], "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}
"""Code point ranges of scripts; all other letters count as Latin."""


class LanguageModel(NamedTuple):
    languages: list[str]
    scores: np.ndarray
    """Log probability of each hashed n-gram by language."""
    scripts: np.ndarray
    """Whether a language is written in a script."""


@cache
def _letters() -> np.ndarray:
    """For each code point 0 if it is no letter, else 1 + the number of its script."""
    script = np.array([chr(c).isalpha() for c in range(0x110000)], np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), 2):
        for low, high in ranges:
            script[low : high + 1] *= number
    return script


def _grams(text: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of whole words: each word's first letter, its script, and the n-gram buckets ``(2, letters)`` with 0 outside words."""
    at = 0
    while at < len(text):
        end = at + BLOCK
        if end < len(text):
            end = max(text.rfind(" ", at + 1, end), text.rfind("\n", at + 1, end)) + 1 or end
        code = np.frombuffer(("  " + text[at:end].lower() + "  ").encode("utf-32-le", "replace"), np.uint32)
        at = end
        script = _letters()[code]
        inside = script > 0
        first = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        if len(first):
            x = np.where(inside, code, 0).astype(np.uint32)
            three = (x[:-3] * np.uint32(0x9E3779B1) + x[1:-2]) * np.uint32(0x85EBCA6B) + x[2:-1]
            four = (three * np.uint32(0xC2B2AE35) + x[3:]) * np.uint32(0x9E3779B1)
            three = three * np.uint32(0xC2B2AE35)
            grams = np.zeros((2, len(code)), np.uint32)
            grams[0, 1:-2] = np.where(inside[1:-2], 1 + (three >> np.uint32(16)) % np.uint32(BUCKETS - 1), 0)
            grams[1, 1:-2] = np.where(inside[1:-2] & inside[2:-1], 1 + (four >> np.uint32(16)) % np.uint32(BUCKETS - 1), 0)
            yield first, script[first], grams


def fit_languages(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
                  sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learns from at most ``sample_docs`` rows of each language; n-gram counts are summed in Spark."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                grams, scripts = seen.setdefault(lang, (np.zeros(BUCKETS, np.int64), np.zeros(len(SCRIPTS) + 2, np.int64)))
                for _, script, found in _grams(text.as_py() or ""):
                    grams += np.bincount(found.ravel(), minlength=BUCKETS)
                    scripts += np.bincount(script, minlength=len(scripts))
        for lang, (grams, scripts) in seen.items():
            both = np.concatenate([grams, scripts])
            at = np.flatnonzero(both)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(both[at])], ["lang", "bucket", "n"])

    sample = sample_per_label(docs, id_col, F.col(lang_col), sample_docs).select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    counts = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), BUCKETS + len(SCRIPTS) + 2))
    table[np.searchsorted(languages, counts["lang"]), counts["bucket"]] = counts["n"]
    grams, scripts = table[:, :BUCKETS] + 0.5, table[:, BUCKETS:]
    scores = np.log(grams / grams[:, 1:].sum(axis=1, keepdims=True)).astype(np.float32)
    scores[:, 0] = 0
    return LanguageModel(languages, np.ascontiguousarray(scores.T), scripts > 0.01 * scripts.sum(axis=1, keepdims=True))


def _word_scores(text: str, model: LanguageModel) -> np.ndarray:
    blocks = [np.empty((0, len(model.languages)), np.float32)]
    for first, script, grams in _grams(text):
        scores = np.add.reduceat(model.scores[grams[0]] + model.scores[grams[1]], first, axis=0) / 2
        known = model.scripts[:, script].T
        blocks.append(np.where(known | ~known.any(axis=1, keepdims=True), scores, scores.min(axis=1, keepdims=True) - SWITCH))
    return np.concatenate(blocks)


def best_path(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The labels with the highest total score, less ``switch`` for each change."""
    best = int(scores.sum(axis=0, dtype=np.float64).argmax())
    # If no stretch of words gains more than half a switch with another language, no change can pay.
    gain = np.cumsum(scores - scores[:, best : best + 1], axis=0, dtype=np.float64)
    lowest = np.minimum.accumulate(np.vstack([np.zeros(scores.shape[1]), gain[:-1]]), axis=0)
    if (gain - lowest).max() <= switch / 2:
        return np.full(len(scores), best)
    total, came = scores[0].tolist(), []
    for row in scores[1:].tolist():
        top = max(total)
        at = total.index(top)
        came.append([i if t >= top - switch else at for i, t in enumerate(total)])
        total = [s + max(t, top - switch) for s, t in zip(row, total)]
    path = [total.index(max(total))]
    for step in reversed(came):
        path.append(step[path[-1]])
    return np.array(path[::-1])


def label_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, lang_pred, score, spans)`` per row; score is the share of words in ``lang_pred``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, shares, spans = [], [], []
            for text in batch.column(1):
                scores = _word_scores(text.as_py() or "", model) if model.languages else ()
                if not len(scores):
                    langs.append("und"), shares.append(0.0), spans.append([])
                    continue
                path = best_path(scores)
                words = np.bincount(path, minlength=len(model.languages))
                langs.append(model.languages[words.argmax()])
                shares.append(float(words.max() / len(path)))
                edges = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
                spans.append([{"first_word": a, "words": b - a, "lang": model.languages[path[a]]} for a, b in zip(edges, edges[1:])])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, span)], ["id", "lang", "score", "spans"])

    span = pa.list_(pa.struct([("first_word", pa.int64()), ("words", pa.int64()), ("lang", pa.string())]))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    found = source.mapInArrow(run, f"id {kind}, lang string, score double, spans array<struct<first_word:bigint,words:bigint,lang:string>>")
    return found.select(F.col("id").alias(id_col), F.col("lang").alias("lang_pred"), "score", "spans")
