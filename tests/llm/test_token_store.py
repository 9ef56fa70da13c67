"""The token store against the tokenizer library, by exact round trips."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from starcast.llm import token_store
from starcast.runtime import new_table_path

FILES = {"word_bpe_49k.json": 1, "byte_bpe_50k.json": 50256}


def packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("file", FILES)
def test_round_trip(spark, texts, file):
    rows = [(i, None if i is None else t) for i, t in texts.items()]
    rows += [(200, "A b\x1cc\x85d ΑΣ é é ́x"), (201, "it's<|endoftext|>IT'S  don't\r\n1234"), (7, texts[7]), (None, "no id"), (202, "ab " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    path, end = new_table_path(spark, "store-test"), FILES[file]
    token_store.write_tokens(docs, path, f"$TOKENIZER_DIR/{file}", end, shard_tokens=3000)
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    expected = sorted(((i is not None, i or 0), packed([*model.encode(t or "", add_special_tokens=False).ids, end])) for i, t in rows)
    found = sorted(token_store.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [((r.doc_id is not None, r.doc_id or 0), bytes(r.ids)) for r in found] == expected
    assert [r.start for r in found] == np.cumsum([0, *(len(ids) // 4 for _, ids in expected)])[:-1].tolist()
    for begin, length in ((0, 5), (3, 40), (70, None)):
        part = sorted(token_store.read_tokens(spark, path, begin, length).collect(), key=lambda r: r.start)
        stop = None if length is None else 4 * (begin + length)
        assert [bytes(r.ids) for r in part] == [ids[4 * begin : stop] for _, ids in expected]


def test_small_letters_need_no_library_call(monkeypatch):
    """Words of plain and accented small letters run on the fast encoder, whatever letters their tokens cut apart."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = token_store.WordIds(path)
    monkeypatch.setattr(encoder, "learn", lambda words: pytest.fail(f"by the library: {words}") if words else None)
    rng = np.random.default_rng(2)
    letters = list("abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ")
    texts = [" ".join("".join(rng.choice(letters, rng.integers(1, 12))) for _ in range(400)) for _ in range(5)]
    texts += ["  élève  à la\nforêt\t", "", "déjà déjà vu"]
    model = Tokenizer.from_file(path)
    assert encoder.encode([text.encode() for text in texts]) == [packed(model.encode(text, add_special_tokens=False).ids) for text in texts]


def test_compress_shortens_and_keeps_documents_apart():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 500, (60, 5))
    ids = words[rng.integers(0, 60, 4000)].reshape(-1)
    last = np.zeros(len(ids), bool)
    last[[*range(99, len(ids), 100)]] = last[-1] = True
    symbols, ends, rules, tokens = token_store.compress(ids, last.copy())
    terminals = int(ids.max()) + 1
    assert len(symbols) + 3 * len(rules) < len(ids) / 2 and ends.sum() == last.sum()
    assert np.array_equal(token_store.expand(symbols, rules, terminals), ids)
    assert all(len(token_store.expand(np.array([terminals + r]), rules, terminals)) == n for r, n in enumerate(tokens))
    first = symbols[: int(np.flatnonzero(ends)[0]) + 1]
    assert np.array_equal(token_store.expand(first, rules, terminals), ids[:100])
    same = np.full(1000, 7)
    symbols, _, rules, _ = token_store.compress(same, np.arange(1000) == 999)
    assert np.array_equal(token_store.expand(symbols, rules, 8), same) and len(symbols) < 100


def test_empty_table(spark, empty):
    path = new_table_path(spark, "store-test")
    token_store.write_tokens(empty, path, "$TOKENIZER_DIR/word_bpe_49k.json", 1)
    assert token_store.read_tokens(spark, path).collect() == []
