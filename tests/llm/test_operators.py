"""Every corpus operator against a brute-force version, an exact round trip or held-out accuracy."""

from __future__ import annotations

import hashlib
import itertools
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from starcast.llm import (
    exact_dedup, language_id, mixing, nearest_neighbours, packing, sampling, simhash_dedup, substring_dedup, tokens, toxicity, url_filter,
)

TOKENIZER = "$TOKENIZER_DIR/byte_bpe_50k.json"


def test_exact_groups_match_a_dictionary(docs, texts):
    groups: dict[str, list[int]] = {}
    for i, text in texts.items():
        groups.setdefault(hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest(), []).append(i)
    expected = {i: (min(ids), len(ids), i == min(ids), digest) for digest, ids in groups.items() for i in ids}
    assert {r[0]: tuple(r)[1:] for r in exact_dedup.exact_groups(docs).collect()} == expected
    crowded = exact_dedup.exact_groups(docs, filter_bits=1 << 15)
    assert {r[0]: tuple(r)[1:] for r in crowded.collect()} == expected


def test_drop_exact_copies_keeps_one_of_repeated_rows(docs, texts, empty):
    kept = exact_dedup.drop_exact_copies(docs.union(docs))
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and 96 not in ids and 95 not in ids and 91 not in ids
    assert exact_dedup.drop_exact_copies(empty).count() == 0


def _fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> i & 1 for h in hashes) > len(hashes)) << i for i in range(64)) if hashes else 0


def test_near_groups_match_all_pairs(docs, texts):
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    found = simhash_dedup.near_groups(docs, 3, 2).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in found} == {i: (prints[i], group[i]) for i in prints}
    kept = simhash_dedup.drop_near_copies(docs, 3, 2)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())


def test_near_links_join_the_same_groups_as_all_pairs():
    rng = np.random.default_rng(5)
    centres = rng.integers(1 << 63, size=300, dtype=np.uint64)
    points = np.unique(np.concatenate([centres, *[centres ^ (np.uint64(1) << rng.integers(64, size=300, dtype=np.uint64)) for _ in range(9)]]))
    pairs = {(int(a), int(b)) for x, y in simhash_dedup.near_links(points, 2) for a, b in zip(x, y)}
    root = {int(p): int(p) for p in points}

    def top(p: int) -> int:
        while root[p] != p:
            p = root[p]
        return p

    for a, b in pairs:
        root[top(a)] = top(b)
    for i, p in enumerate(points):
        for q in points[i + 1 :][np.bitwise_count(points[i + 1 :] ^ p) <= 2]:
            assert top(int(p)) == top(int(q))


@pytest.mark.parametrize("long_share", [1e-4, 0.0])
def test_repeated_passages_match_counting_all_windows(docs, texts, long_share, monkeypatch):
    monkeypatch.setattr(substring_dedup, "LONG_SHARE", long_share)
    monkeypatch.setattr(substring_dedup, "STRETCHES", 20_000 if long_share else 1)
    window = 35
    words = {i: (t or "").split() for i, t in texts.items()}
    seen = Counter(tuple(w[i : i + window]) for w in words.values() for i in range(len(w) - window + 1))
    expected = {}
    for key, w in words.items():
        cut = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        expected[key] = (len(w), len(cut), " ".join(x for i, x in enumerate(w) if i not in cut))
    assert any(n for _, n, _ in expected.values())
    assert {r[0]: tuple(r)[1:] for r in substring_dedup.drop_repeated_passages(docs, window).collect()} == expected


def test_token_counts_and_packing_round_trip(docs, texts, empty):
    import os

    library = Tokenizer.from_file(os.path.expandvars(TOKENIZER))
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in tokens.token_counts(docs, TOKENIZER).collect()} == {i: (len((texts[i] or "").encode()), len(v)) for i, v in ids.items()}
    pieces = packing.pack(docs, TOKENIZER, length=256).collect()
    filled: dict[int, list[tuple[int, int]]] = {}
    covered: dict[int, int] = Counter()
    for p in pieces:
        part = [*ids[p.doc_id], 0][p.start : p.start + p.length]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == p.ids_crc32 and p.doc_tokens == len(ids[p.doc_id]) + 1
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
        covered[p.doc_id] += p.length
    assert covered == {i: len(v) + 1 for i, v in ids.items()}
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert packing.pack(empty, TOKENIZER).count() == 0


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_spliced_chunks_equal_the_whole_text(texts, file):
    model = tokens.open_tokenizer(f"$TOKENIZER_DIR/{file}")
    text = texts[97] + "\n\n  é 日本 <|endoftext|> don't " + texts[1]
    whole = model.encode(text)[0]
    for chunk, overlap in ((700, 20), (5000, 100)):
        assert np.array_equal(tokens.token_ids(model, text, chunk, overlap), whole)


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = cells[np.argsort(packing.hilbert_key(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_mix_meets_its_weights_and_leaves_no_document_out(docs, texts, empty):
    uses = mixing.mix(docs, max_repeats=2.0).select("doc.doc_id", "source", "weight", "repeats").collect()
    assert {u.doc_id for u in uses} == set(texts)
    per_source = {u.source: u for u in uses}
    assert math.isclose(sum(u.weight for u in per_source.values()), 1)
    assert max(u.repeats for u in per_source.values()) <= 2.0001 and min(u.repeats for u in per_source.values()) == 1
    assert max(Counter(u.doc_id for u in uses).values()) == 2
    assert mixing.mix(empty).count() == 0


def test_language_spans_and_held_out_accuracy(spark):
    words = {"en": "the and of with this that from have".split(), "fr": "les des une dans pour est avec nous".split(), "ru": "это что как для они был все".split()}
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(words[l], 12)), l) for i, l in enumerate(list(words) * 40)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(known.where("doc_id % 4 > 0"))
    found = language_id.label_languages(known.where("doc_id % 4 = 0"), model).join(known, "doc_id")
    assert found.where("lang_pred <> lang").count() == 0
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "the and of this " * 9 + "это что как " * 9)], "doc_id long, text string")
    result = {r.doc_id: (r.lang_pred, [(s.first_word, s.lang) for s in r.spans]) for r in language_id.label_languages(odd, model).collect()}
    assert result == {1: ("und", []), 2: ("und", []), 3: ("en", [(0, "en"), (36, "ru")])}


def test_best_path_matches_all_paths():
    rng = np.random.default_rng(1)
    for _ in range(60):
        scores, switch = rng.normal(size=(6, 3)) * 2, rng.uniform(0, 4)
        value = lambda path: sum(scores[i, s] for i, s in enumerate(path)) - switch * sum(a != b for a, b in zip(path, path[1:]))
        assert math.isclose(max(map(value, itertools.product(range(3), repeat=6))), value(language_id.best_path(scores, switch).tolist()))


def test_lexicon_finds_misspellings_and_spares_clean_words():
    lexicon = toxicity.Lexicon(["stinker.", "blorp"], frozenset({"tinker"}))
    assert [lexicon[w] for w in ("stinker", "stinkr", "stiinker", "tinker", "blorpish", "blrp", "stone")] == [1, 0.5, 0.5, 0, 1, 0, 0]
    assert toxicity.toxic_weight('they said "stinker" once', lexicon) < toxicity.toxic_weight("you stinker", lexicon)


def test_words_under_a_stem_keep_their_own_tolerance():
    terms = toxicity.choose_terms({"stink": 30, "stinker.": 10, "stinking.": 10, "stinky.": 10, "zob.": 9})  # made-up insults
    assert terms == ["stink", "stinker.", "stinking.", "stinky.", "zob."]
    lexicon = toxicity.Lexicon(terms, frozenset())
    assert [lexicon[w] for w in ("stinkers", "stonker", "st1nker", "st.nking", "you-st*nker,stinky", "zob", "zab", "a-b-c")] == [1, 0.5, 0.5, 0.5, 1.5, 1, 0, 0]
    assert toxicity.toxic_weight("you st1nker and st*nky", lexicon) == 1


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_lexicon_matches_plain_edit_distance_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(toxicity, "CACHED_STATES", 300)
    monkeypatch.setattr(toxicity, "CACHED_WORDS", 500)
    rng = np.random.default_rng(11)
    word = lambda least, most: "".join(rng.choice(list("abc"), rng.integers(least, most)))
    terms = sorted({word(3, 14) + "." for _ in range(25)})
    lexicon = toxicity.Lexicon(terms, frozenset())
    for _ in range(4000):
        own = word(1, 15)
        edits = [n for t in terms if (n := _edits(own, t[:-1])) <= toxicity.allowed_edits(t)]
        assert lexicon[own] == (0 if not edits else 0.5 if min(edits) else 1)
        assert len(lexicon.positions) < 320 and len(lexicon) <= 500


def test_abuse_near_quotations_and_in_pieces_is_no_quotation():
    lexicon = toxicity.Lexicon(["stinker."], frozenset(), {"slur": 2.5})  # made-up insult
    weigh = lambda text: toxicity.toxic_weight(text, lexicon)
    assert weigh('"yes" you stinker "no"') == weigh("I said you stinker") == weigh('a 5" stinker and 6" more') == 1
    assert weigh("you st-ink-er") == weigh("you s-t-i-n-k-e-r") == weigh("you stink.er,bye") == 0.5
    assert weigh('they wrote "you stinker" there') == weigh("« stinker »") == weigh("the slur stinker") == 0.2


def test_toxicity_learns_terms(spark):
    rng = np.random.default_rng(4)  # invented insults in invented text
    plain = [f"w{''.join(rng.choice(list('abcdefgh'), 5))}" for _ in range(80)]
    rows = [(i, " ".join([*rng.choice(plain, 15), *(["stinker", rng.choice(plain), "blorpface"] if i % 4 == 0 else []), *rng.choice(plain, 5)]), int(i % 4 == 0)) for i in range(240)]
    docs = spark.createDataFrame([*rows, (999, None, 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id % 5 > 0"))
    scored = toxicity.score_toxicity(docs, model).join(docs, "doc_id").collect()
    assert len(scored) == 241 and all((r.score >= 0.5) == (r.toxic == 1) for r in scored)
    assert toxicity.drop_toxic(docs, model).where("toxic = 1").count() == 0
    short = docs.where("toxic is not null").selectExpr("doc_id", "replace(text, 'stinker', 'zob') as text", "toxic")
    assert "zob." in toxicity.fit_toxicity(short).terms
    # Made-up long texts: one insult in every 3,000 words is chance, an abusive passage is not.
    plenty = rng.choice(plain, 30_000).tolist()
    scattered = [w if i % 3000 else "stinker" for i, w in enumerate(plenty)]
    long = spark.createDataFrame([(1, " ".join(scattered)), (2, " ".join([*plenty, *["stinker", "blorpface"] * 10, *plenty]))], "doc_id long, text string")
    assert {r.doc_id: r.score >= 0.5 for r in toxicity.score_toxicity(long, model).collect()} == {1: False, 2: True}
    assert [r.doc_id for r in toxicity.drop_toxic(long, model).collect()] == [1]


def test_neighbours_reach_the_recall_and_rank_exactly(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((1500, 16))
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16)]
    found = nearest_neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 50 = 0").collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        cosine = unit @ unit[query]
        cosine[query] = -2
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5] and np.allclose([r.score for r in own], cosine[[r.vec_id for r in own]])
        hits += len({r.vec_id for r in own} & set(np.argsort(-cosine)[:5]))
    assert hits >= 0.9 * 150 and {r.query_id for r in found} == set(range(0, 1500, 50))


def test_clustered_and_isolated_vectors_are_both_found(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((12, 24))
    clustered = np.repeat(centres, 250, axis=0) + 0.05 * rng.standard_normal((3000, 24))
    vectors = np.vstack([clustered, rng.standard_normal((300, 24))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours.nearest_neighbours(table, "vec_id % 10 = 0", bucket_rows=16).collect()
    for first, last in ((0, 3000), (3000, 3300)):
        hits = 0
        for query in range(first, last, 10):
            cosine = unit @ unit[query]
            cosine[query] = -2
            hits += len({r.vec_id for r in found if r.query_id == query} & set(np.argsort(-cosine)[:5]))
        assert hits >= 0.9 * 5 * (last - first) / 10


def test_small_tables_return_every_candidate(spark):
    rows = [(i, [1.0, 0.01 * i, 0.0]) for i in range(4)] + [(50, [-1.0, 0.0, 0.0]), (51, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours.nearest_neighbours(table, "vec_id >= 50").collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == [(50, 1, 3), (50, 2, 2), (50, 3, 1), (50, 4, 0)]
    assert nearest_neighbours.nearest_neighbours(table.limit(0), "vec_id >= 50").count() == 0


def test_likely_buckets_are_the_fewest_that_suffice():
    rng = np.random.default_rng(9)
    for share in (0.3, 0.8, 0.99):
        chances = rng.dirichlet(np.full(5, 0.5), 4)
        every = np.array([math.prod(row[c] for row, c in zip(chances, cells)) for cells in itertools.product(range(5), repeat=4)])
        found = nearest_neighbours.likely_buckets(chances, share)
        assert every[found].sum() >= share > every[found[:-1]].sum() and np.allclose(every[found], np.sort(every)[::-1][: len(found)])


def test_url_rules_come_before_the_classifier(spark):
    urls = [(1, None), (2, "no scheme"), (3, "HTTP://A.EXAMPLE.org/es/x?y"), (4, "https://notexample.org/es/x"), (5, "https://big-casino-bets.example.net/win"), (6, "https://gardening.example.net/roses")]
    rules = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "example.org", "/es/")]
    judged = url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules, url_filter.train_url_model(spark))
    assert {r.page_id: tuple(r)[1:5] for r in judged.collect()} == {
        1: ("", "", None, "allow"), 2: ("", "", None, "allow"), 3: ("a.example.org", "/es/x", "example.org/es/", "block"),
        4: ("notexample.org", "/es/x", "org/", "allow"), 5: ("big-casino-bets.example.net", "/win", None, "block"), 6: ("gardening.example.net", "/roses", None, "allow"),
    }


def test_url_classifier_reads_past_numbers_and_the_whole_host(spark):
    pages = spark.createDataFrame([(1, "https://gardening.example.net/2024/05/free-casino-bonus"), (2, "https://gardening.example.net/2024/05/roses")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_filter.judge_urls(pages, [], url_filter.train_url_model(spark)).collect()} == {1: "block", 2: "allow"}
    labelled = [(f"http://{name}.{end}/", float(end == "zzz")) for name in ("roses", "tulips", "bread", "soup") for end in ("zzz", "org")]
    pages = spark.createDataFrame([(1, "http://maps.zzz/"), (2, "http://maps.org/")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_filter.judge_urls(pages, [], url_filter.train_url_model(spark, labelled)).collect()} == {1: "block", 2: "allow"}


def test_url_classifier_judges_sites_that_it_has_not_seen(spark):
    rows = url_filter.labelled_urls()
    site = lambda url: re.search(r"([^./]+)\.example", url)[1]
    held_out = lambda url: zlib.crc32(site(url).encode()) % 4 == 0
    model = url_filter.train_url_model(spark, [r for r in rows if not held_out(r[0])])
    unseen = [(i, url, "block" if label else "allow") for i, (url, label) in enumerate(rows) if held_out(url)]
    judged = url_filter.judge_urls(spark.createDataFrame(unseen, "page_id long, url string, expected string"), [], model)
    right = sum(r.verdict == unseen_verdict for r, unseen_verdict in ((r, {i: v for i, _, v in unseen}[r.page_id]) for r in judged.collect()))
    print("held-out sites:", right, "of", len(unseen))
    assert right >= 0.85 * len(unseen)


def test_one_row_of_each_near_group_stays_whatever_its_ids(spark):
    rows = [(None, "a b c d", 1), (None, "a b c d", 2), (7, "a b c d", 3), (8, "q r s t u", 4), (8, "q r s t u", 5), (8, "other words than those", 6), (None, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    kept = simhash_dedup.drop_near_copies(docs, 3, 2)
    found = {r.row for r in kept.collect()}
    assert kept.columns == docs.columns and {3, 6, 7} <= found and len(found) == 4 and len(found & {4, 5}) == 1


def test_rare_languages_are_learned(spark):
    rows = [(i, "the and of with this", "en") for i in range(300)] + [(900, "это что как для они был", "ru")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language_id.fit_languages(docs, sample_docs=5).languages == ["en", "ru"]


def test_sampling_by_label_shuffles_no_texts(spark):
    """Repeated ids come along whole; rows without an id or a label are never chosen."""
    rows = [(i, f"text {i}", "en") for i in range(40)] + [(7, "again", "en"), (7, "other", "ru"), (None, "no id", "ru"), (8, "no label", None), (9, None, "ru")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        sample = sampling.sample_per_label(docs, "doc_id", sampling.F.col("lang"), 41)
        plan = sample._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, sample.collect())) == sorted(str(r) for r in docs.collect() if r.doc_id is not None and r.lang)
        assert sampling.sample_per_label(docs, "doc_id", sampling.F.col("lang"), 1).groupBy("lang").count().count() == 2
    finally:
        spark.conf.set(setting, before)
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["_label"]
