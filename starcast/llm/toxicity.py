"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds whole words and word stems that labelled toxic texts use in many different
contexts and clean ones hardly ever. It is kept as a trie. A Levenshtein automaton runs along
the trie, so one pass over a word finds every term within the allowed number of edits; its
states are built when first met and remembered, up to a bound. Digits and symbols between letters
count as letters, so that ``bl0ckhead`` is a misspelling too, and a listed word is also found with
separators between its letters (``b-lock.head``). Spellings that clean labelled texts use are
never taken for misspellings.

A hit that is quoted weighs little. What tells quotation from abuse is the context window around
the hit: whether it lies inside a pair of quotation marks, and its neighbouring words, whose
weights are learned from the hits in clean and in toxic labelled texts. The densest stretch of ``STRETCH`` words speaks for the whole text, so neither do
chance hits add up over a long text nor does clean text around an abusive passage hide it. A
logistic model turns that stretch's weighted hits into a probability; its odds are divided by
the number of stretches, because the more of them there are, the denser the densest is by chance.

Defined cases: a NULL or empty text scores like any text without hits; without labelled rows
the lexicon is empty and every text gets the same low score.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.batches import small_batches
from starcast.llm.sampling import bounded_sample

SAMPLE_TOXIC = 2000
SAMPLE_CLEAN = 8000
EVIDENCE = 12.0
"""Log-likelihood ratio from which a term tells toxic from clean texts."""
STEM = 4
"""Letters of the shortest stem."""
END = "."
"""Closes a term that is a whole word; other terms are stems."""
MISSPELLED, QUOTED = 0.5, 0.2
"""Weights of a misspelled and of a quoted hit."""
CONTEXT = 4
"""Words on either side of a hit that tell whether it is quoted."""
CUE_TEXTS = 4
"""Clean texts that must use a word near a hit before it is a sign of quotation."""
SURE = 2.0
"""Log odds of quotation from which a context counts as one; a pair of quotation marks is enough."""
STRETCH = 100
"""Words within which hits add up."""
CACHED_WORDS = 400_000
CACHED_STATES = 20_000
"""States of the automaton that a worker remembers; they take about 3 KB each."""

WORD = re.compile(r"[^\W\d_]+")
CHAIN = re.compile(r"[^\W\d_]+(?:(?:[^\w\s]|[\d_]){1,2}[^\W\d_]+)*")
"""Words with at most two digits or symbols between them, which may be one word in disguise."""
QUOTATION = re.compile(r"(?<!\w)\"[^\"\n]{1,300}\"(?!\w)|“[^“”\n]{1,300}”|„[^„“”\n]{1,300}[“”]|«[^«»\n]{1,300}»|‘[^‘’\n]{1,300}’(?!\w)")
"""Text between a pair of quotation marks."""


class ToxicityModel(NamedTuple):
    terms: list[str]
    clean: frozenset[str]
    """Spellings near a term that clean texts use."""
    cues: dict[str, float]
    """Log odds that a hit next to a word is quoted."""
    slope: float
    intercept: float


def allowed_edits(term: str) -> int:
    """Short words and all stems must match exactly; the whole words under a stem are terms of their own."""
    return (len(term) >= 6) + (len(term) >= 10) if term.endswith(END) else 0


class Lexicon(dict):
    """Weight of each word met so far: 1 for a term, less for a misspelled one, 0 for any other word; a chain has the sum of its hits."""

    def __init__(self, terms: list[str], clean: frozenset[str], cues: dict[str, float] | None = None):
        super().__init__()
        self.clean, self.cues = clean, cues or {}
        self.longest = max(map(len, terms), default=0) + 1  # no longer spelling is within the allowed edits
        self.children: list[dict[str, int]] = [{}]
        self.limit: dict[int, int] = {}
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children.append({})
                    self.children[node][letter] = len(self.children) - 1
                node = self.children[node][letter]
            self.limit[node] = allowed_edits(term)
        self.reach = [0] * len(self.children)  # edits that any term below a node allows
        for node in range(len(self.children) - 1, -1, -1):
            self.reach[node] = max([self.limit.get(node, 0), *(self.reach[c] for c in self.children[node].values())])
        self._forget_states()

    def _forget_states(self) -> None:
        self.states: dict[frozenset, int] = {}
        self.positions: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.start = self._state({(0, 0)})

    def _state(self, positions: set[tuple[int, int]]) -> int:
        """The number of a set of (trie node, edits) positions, once letters missing from the word are allowed for."""
        waiting, best = list(positions), {}
        while waiting:
            node, edits = waiting.pop()
            if edits <= self.reach[node] and edits < best.get(node, 99):
                best[node] = edits
                waiting += [(child, edits + 1) for letter, child in self.children[node].items() if letter != END]
        key = frozenset(best.items())
        if key not in self.states:
            self.states[key] = len(self.positions)
            self.positions.append(key)
            self.steps.append({})
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        moved = set()
        for node, edits in self.positions[state]:
            if letter != END:
                moved.add((node, edits + 1))
            for known, child in self.children[node].items():
                if known == letter or END not in (known, letter):
                    moved.add((child, edits + (known != letter)))
        self.steps[state][letter] = found = self._state(moved)
        return found

    def _weigh(self, word: str) -> float:
        if len(self.positions) >= CACHED_STATES:
            self._forget_states()
        state, best = self.start, 99
        for letter in word.replace(END, "*") + END:
            after = self.steps[state].get(letter)
            state = self._step(state, letter) if after is None else after
            if not self.positions[state]:
                break
            for node, edits in self.positions[state]:
                if edits < best and edits <= self.limit.get(node, -1):
                    best = edits
        return 0.0 if best == 99 or (best and word in self.clean) else MISSPELLED if best else 1.0

    def hits(self, chain: str) -> Iterator[tuple[int, int, int, float]]:
        """``(part, start, end, weight)`` of each hit in a chain; parts are joined only where the first alone is no hit."""
        # Parts joined with what stands between them may be a misspelling, and without it a listed word.
        parts = [m.span() for m in WORD.finditer(chain)]
        at = 0
        while at < len(parts):
            start, after = parts[at][0], at + 1
            split = self._split_word(chain, parts, at)
            for last in range(at, len(parts)):
                if last > at and parts[last][1] - start > self.longest and (split is None or last > split):
                    break
                weight = MISSPELLED if last == split else self._weigh(chain[start : parts[last][1]])
                if weight:
                    yield at, start, parts[last][1], weight
                    after = last + 1
                    break
            at = after

    def _split_word(self, chain: str, parts: list[tuple[int, int]], at: int) -> int | None:
        """The part that completes a listed whole word begun at part ``at``, if it takes several parts."""
        node = 0
        for last in range(at, len(parts)):
            for letter in chain[slice(*parts[last])]:
                node = self.children[node].get(letter)
                if node is None:
                    return None
            if last > at and END in self.children[node]:
                return last
        return None

    def __missing__(self, word: str) -> float:
        weight = self._weigh(word) if word.isalpha() else sum(weight for *_, weight in self.hits(word))
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = weight
        return weight


def _cues(text: str, start: int, end: int) -> set[str]:
    """The words next to a hit; they are looked for within a bounded distance."""
    return {*WORD.findall(text[max(0, start - 80) : start])[-CONTEXT:], *WORD.findall(text[end : end + 80])[:CONTEXT]}


def _places(text: str, lexicon: Lexicon) -> Iterator[tuple[int, int, int, float]]:
    """``(word number, start, end, weight)`` of each hit in a lower-case text."""
    words = 0
    for m in CHAIN.finditer(text):
        if lexicon[m[0]]:
            for part, start, end, weight in lexicon.hits(m[0]):
                yield words + part, m.start() + start, m.start() + end, weight
        words += 1 if m[0].isalpha() else len(WORD.findall(m[0]))
    yield words, len(text), len(text), 0.0


def densest_stretch(text: str, lexicon: Lexicon) -> tuple[float, float]:
    """The highest summed weight of hits within ``STRETCH`` words, and the log of how many such stretches a text with hits holds."""
    text = text.lower()
    if not any(map(lexicon.__getitem__, CHAIN.findall(text))):
        return 0.0, 0.0
    best, near, quotations, quoted_to = 0.0, deque(), QUOTATION.finditer(text), (0, 0)
    for word, start, end, weight in _places(text, lexicon):
        while quoted_to[1] < end:
            quoted_to = next((m.span() for m in quotations), (len(text) + 1, len(text) + 1))
        odds = SURE * (quoted_to[0] <= start) + sum(lexicon.cues.get(w, 0.0) for w in _cues(text, start, end))
        near.append((word, weight * (QUOTED if odds >= SURE else 1)))
        while near[0][0] <= word - STRETCH:
            near.popleft()
        best = max(best, sum(w for _, w in near))
    return best, math.log(max(1.0, word / STRETCH))


def toxic_weight(text: str, lexicon: Lexicon) -> float:
    """The summed weights of the hits in a text's densest stretch."""
    return densest_stretch(text, lexicon)[0]


def _contexts(texts: DataFrame) -> DataFrame:
    """Distinct ``(toxic, word, context)``; the context is a hash of the neighbouring words, so that copies count once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = WORD.findall((text.as_py() or "").lower())
                found = {(w, xxhash.xxh3_64_intdigest(f"{a} {b}") >> 1) for a, w, b in zip(["", *words], words, [*words[1:], ""])}
                if found:
                    own, context = zip(*found)
                    yield pa.RecordBatch.from_arrays([pa.array([toxic] * len(own)), pa.array(own), pa.array(context)], ["toxic", "word", "context"])

    return texts.select("toxic", "text").mapInArrow(run, "toxic long, word string, context long").distinct()


def choose_terms(counts: dict[str, int]) -> list[str]:
    """All telling whole words, and the shortest telling beginnings, each lengthened while one continuation makes up nearly all its uses."""
    chosen, ordered = {term for term in counts if term.endswith(END)}, sorted(counts)
    for at, term in enumerate(ordered):
        if term[:-1] not in counts:
            following = ordered[at + 1 : bisect_left(ordered, term + "\U0010ffff")]
            for longer in sorted(following, key=len):
                if len(longer) == len(term) + 1 and longer.startswith(term) and counts[longer] >= 0.9 * counts[term]:
                    term = longer
            chosen.add(term)
    return sorted(chosen)


def fit_toxicity(docs: DataFrame, toxic_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
                 sample_toxic: int = SAMPLE_TOXIC, sample_clean: int = SAMPLE_CLEAN) -> ToxicityModel:
    """Learns from at most ``sample_toxic`` and ``sample_clean`` of the rows labelled 1 and 0."""
    label = F.col(toxic_col).cast("long")
    chosen = [bounded_sample(docs, id_col, F.when(label == value, label), most) for value, most in ((1, sample_toxic), (0, sample_clean))]
    texts = chosen[0].unionByName(chosen[1]).select(label.alias("toxic"), F.col(text_col).alias("text")).cache()
    contexts = _contexts(texts).cache()
    totals = dict(contexts.groupBy("toxic").count().collect())
    terms: list[str] = []
    clean: frozenset[str] = frozenset()
    cues: dict[str, float] = {}
    if len(totals) == 2:
        share = totals[1] / (totals[0] + totals[1])
        lengths = F.when(F.length("word") >= STEM, F.sequence(F.lit(STEM), F.greatest(F.length("word"), F.lit(STEM)))).otherwise(F.array().cast("array<int>"))
        starts = F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))
        uses = contexts.select("toxic", F.explode(F.concat(starts, F.array(F.concat("word", F.lit(END))))).alias("term"))
        counts = uses.groupBy("term").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
        t, c, n = F.col("t"), F.col("c"), F.col("t") + F.col("c")
        evidence = t * F.log(t / (n * share)) + F.when(c > 0, c * F.log(c / (n * (1 - share)))).otherwise(0.0)
        telling = counts.where((t >= 4) & (t > 4 * c)).withColumn("evidence", evidence).where(F.col("evidence") > EVIDENCE)
        terms = choose_terms({r.term: r.t for r in telling.collect()})  # the bounded sample bounds them

        def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lexicon = Lexicon(terms, frozenset())
            for batch in batches:
                yield batch.filter(pa.array([lexicon[w] == MISSPELLED for w in batch.column(0).to_pylist()], pa.bool_()))

        words = contexts.where("toxic = 0").select("word").distinct()
        clean = frozenset(r.word for r in words.mapInArrow(near, "word string").collect())

        def signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lexicon = Lexicon(terms, clean)
            for batch in batches:
                for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    lower = (text.as_py() or "").lower()
                    found = {"", *(w for _, start, end, weight in _places(lower, lexicon) if weight for w in _cues(lower, start, end))}
                    if len(found) > 1:
                        yield pa.RecordBatch.from_arrays([pa.array([toxic] * len(found)), pa.array(list(found))], ["toxic", "cue"])

        near_hits = texts.select("toxic", "text").mapInArrow(signs, "toxic long, cue string").groupBy("cue")
        uses_near = {r.cue: (r.t, r.c) for r in near_hits.agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).where((F.col("c") >= CUE_TEXTS) | (F.col("cue") == "")).collect()}
        all_toxic, all_clean = uses_near.pop("", (0, 0))
        odds = {w: math.log((c + 0.5) / (all_clean + 1)) - math.log((t + 0.5) / (all_toxic + 1)) for w, (t, c) in uses_near.items()}
        cues = {w: value for w, value in odds.items() if value > 1}
    weighed = _weights(texts, ToxicityModel(terms, clean, cues, 0.0, 0.0), "toxic").select(F.col("id").cast("double").alias("label"), "weight", "stretches")
    # Two rows that hold at any data: a text with many hits is toxic, one without is not.
    weighed = weighed.unionByName(docs.sparkSession.createDataFrame([(1.0, 5.0, 0.0), (0.0, 0.0, 0.0)], "label double, weight double, stretches double"))
    least, most = (Matrices.dense(1, 2, [slope, -1.0]) for slope in (0.0, math.inf))  # the number of stretches divides the odds
    logistic = LogisticRegression(regParam=0.001, lowerBoundsOnCoefficients=least, upperBoundsOnCoefficients=most)
    fit = logistic.fit(weighed.select("label", array_to_vector(F.array(F.log1p("weight"), "stretches")).alias("features")))
    texts.unpersist(), contexts.unpersist()
    return ToxicityModel(terms, clean, cues, float(fit.coefficients[0]), float(fit.intercept))


def _weights(texts: DataFrame, model: ToxicityModel, id_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(model.terms, model.clean, model.cues)

        def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [densest_stretch(text.as_py() or "", lexicon) for text in batch.column(1)]
            columns = [pa.array([pair[i] for pair in found], pa.float64()) for i in (0, 1)]
            return pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "weight", "stretches"])

        return map(weigh, small_batches(batches))

    return texts.select(F.col(id_col).alias("id"), "text").mapInArrow(run, f"id {texts.schema[id_col].dataType.simpleString()}, weight double, stretches double")


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)`` for every row; score is the probability that the text is toxic."""
    weights = _weights(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")), model, "_id")
    score = 1 / (1 + F.exp(-(F.lit(model.intercept) + F.lit(model.slope) * F.log1p("weight") - F.col("stretches"))))
    return weights.select(F.col("id").alias(id_col), score.alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more, all columns unchanged."""
    least = math.log(threshold / (1 - threshold)) - model.intercept

    def passes(text: str, lexicon: Lexicon) -> bool:
        weight, stretches = densest_stretch(text, lexicon)
        return model.slope * math.log1p(weight) - stretches < least

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(model.terms, model.clean, model.cues)

        def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
            return batch.filter(pa.array([passes(text.as_py() or "", lexicon) for text in batch.column(text_col)], pa.bool_()))

        return map(keep, small_batches(batches))

    return docs.mapInArrow(run, docs.schema)
