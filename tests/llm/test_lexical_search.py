"""The ranked search against scoring every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from starcast.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(docs, queries, k):
    held = [(i, Counter(TERM.findall((t or "").translate(CAPITALS)))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    found = set()
    for query, text in queries:
        terms, scored = set(TERM.findall((text or "").translate(CAPITALS))), []
        for i, c in held:
            m = 10 + 90 * c.total() * n_docs // max(n_terms, 1)
            weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in terms}
            score = sum(weights[t] * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms)
            if score > 0:
                scored.append((-score, i is None, i or 0))
        found |= {(query, rank, None if none else i, -s) for rank, (s, none, i) in enumerate(sorted(scored)[:k], 1)}
    return found


@pytest.mark.parametrize(("bucket", "focus", "seeds", "queries"), [(1024, 8, 20_000, 1000), (4, 2, 15, 7)])
def test_search_is_exhaustive(spark, texts, monkeypatch, bucket, focus, seeds, queries):
    for name, value in (("BUCKET", bucket), ("FOCUS", focus), ("SEED_DOCUMENTS", seeds), ("BLOCK_QUERIES", queries)):
        monkeypatch.setattr(lexical_search, name, value)
    docs = [*texts.items(), (None, texts[3]), (None, texts[4]), (4, texts[4]), (300, "Straße É9 ÄB_c"), (301, "...")]
    items = [(i, " ".join((texts[i] or "").upper().split()[:12])) for i in range(1, 20)]
    items += [(30, None), (31, "é9 É9 äb"), (32, texts[97]), (1, texts[96]), (None, "c straße")]
    found = lexical_search.search(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string"), k=5
    )
    assert {tuple(r) for r in found.collect()} == plain_search(docs, items, 5)


def test_empty_tables(spark, docs, empty):
    none = spark.createDataFrame([], "item_id int, text string")
    some = spark.createDataFrame([(1, "one more")], "item_id int, text string")
    assert lexical_search.search(docs, none).collect() == []
    assert lexical_search.search(empty, some).collect() == []
    assert [r.doc_id for r in lexical_search.search(docs, some).collect()]
