"""Documents that a mix uses twice stay apart in packed sequences."""

from __future__ import annotations

from collections import defaultdict

from starcast.llm import mixing, packing

TOKENIZER = "$TOKENIZER_DIR/byte_bpe_50k.json"


def test_two_uses_never_share_a_sequence(docs):
    mixed = mixing.mix(docs.where("doc_id < 97"), max_repeats=2.0).select("doc.*").cache()
    uses = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert max(uses.values()) == 2
    found = defaultdict(list)
    for piece in packing.pack(mixed, TOKENIZER, length=128).collect():
        found[piece.doc_id].append(piece)
    for doc_id, pieces in found.items():
        assert sum(p.length for p in pieces) == uses[doc_id] * pieces[0].doc_tokens
        assert len({p.sequence_id for p in pieces}) == len(pieces)


def test_many_equal_rows_are_all_packed(spark):
    rows = spark.createDataFrame([(1, "same words")] * 500 + [(None, None)] * 3, "doc_id long, text string")
    pieces = packing.pack(rows, TOKENIZER, length=64).collect()
    assert sum(p.length for p in pieces if p.doc_id == 1) == 500 * next(p.doc_tokens for p in pieces if p.doc_id == 1)
    assert sum(p.doc_id is None for p in pieces) == 3
