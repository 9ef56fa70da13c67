"""Repeats, the 5-core and approximate distinct counts against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from starcast.operators import quality
from starcast.sources import tables


def _brute_core(pairs: list[tuple[str, str]], k: int = 5) -> Counter:
    rows = Counter(pairs)
    while True:
        du, di = Counter(), Counter()
        for (u, i), n in rows.items():
            du[u] += n
            di[i] += n
        keep = Counter({(u, i): n for (u, i), n in rows.items() if du[u] >= k and di[i] >= k})
        if keep == rows:
            return rows
        rows = keep


@pytest.mark.parametrize("folder_fixture", ["sf0001", "odd"])
def test_five_core_matches_brute_force(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    reviews = tables.reviews(spark, folder)
    pairs = [(r["reviewer_id"] or "", r["asin"] or "") for r in reviews.select("reviewer_id", "asin").collect()]
    want = _brute_core(pairs)
    got = Counter((r["reviewer_id"] or "", r["asin"] or "") for r in quality.five_core_extract(reviews).collect())
    assert got == want


def test_five_core_of_made_up_chain(spark):
    # made-up table: reviewer R1 has 5 rows but product P5 has one, so the core unravels completely
    rows = [("R1", f"P{i}") for i in range(5)] + [(f"R{j}", "P0") for j in range(2, 6)]
    df = spark.createDataFrame(rows, "reviewer_id string, asin string")
    assert quality.five_core_pairs(df).count() == 0


def test_approx_counts_within_bound(spark, sf001):
    reviews = tables.reviews(spark, sf001)
    exact = defaultdict(set)
    for r in reviews.select("reviewer_id", "asin").collect():
        if r["reviewer_id"] is not None:
            exact[r["asin"] or ""].add(r["reviewer_id"])
    est = {r["asin"]: r["reviewers_estimate"] for r in quality.approx_item_reviewer_counts(reviews).collect()}
    for asin, n in est.items():
        true = len(exact.get(asin, ()))
        assert abs(n - true) <= max(1, 0.05 * true), asin


def test_approx_user_counts_within_bound(spark, odd):
    reviews = tables.reviews(spark, odd)
    exact = defaultdict(set)
    for r in reviews.select("reviewer_id", "asin").collect():
        if r["asin"] is not None:
            exact[r["reviewer_id"] or ""].add(r["asin"])
    for r in quality.approx_user_item_counts(reviews).collect():
        true = len(exact.get(r["reviewer_id"], ()))
        assert abs(r["products_estimate"] - true) <= max(1, 0.05 * true)
