"""The manifest against a plain hash tree."""

from __future__ import annotations

import hashlib

import pytest

from starcast.llm import manifest


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and, for each leaf, the digests beside it level by level."""
    proofs, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(above):
            start = at - at % fanout
            proofs[i].append(("".join(nodes[start:at]), "".join(nodes[at + 1 : start + fanout])))
        above = [at // fanout for at in above]
        nodes = [digest("".join(nodes[at : at + fanout])) for at in range(0, len(nodes), fanout)]
    return nodes[0], proofs


@pytest.mark.parametrize(("fanout", "levels"), [(2, 1), (3, 2), (8, 4)])
def test_manifest_is_the_plain_tree(spark, fanout, levels):
    sizes = {None: 1, "": 2, "a": 37, "b": 9, "é": 16}
    rows = [(100 * g + i, lang, None if i % 5 == 0 else f"Text {i}é", True) for g, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "id long, tree string, leaf string, size boolean").repartition(5)
    found = {r.id: r for r in manifest.build_manifest(docs, ["id", "leaf"], "id", "tree", fanout=fanout, levels=levels).collect()}
    assert len(found) == len(rows)

    def leaf(row):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2])))

    groups = {lang: [r for r in rows if r[1] == lang] for lang in sizes}
    trees = {lang: plain_tree([leaf(r) for r in members], fanout) for lang, members in groups.items()}
    root, tops = plain_tree([subroot for subroot, _ in trees.values()], fanout)
    for (subroot, proofs), members, top in zip(trees.values(), groups.values(), tops):
        for row, proof in zip(members, proofs):
            got = found[row[0]]
            assert (got.leaf, got.subroot, got.root) == (leaf(row), subroot, root)
            assert [tuple(beside) for beside in got.proof] == proof + top


def test_fold_finds_changed_rows(spark, docs, texts):
    copied = {"copied": manifest.row_digest(manifest.F.upper("text"))}
    rows = manifest.build_manifest(docs, ["text"], "doc_id", "source", copied, fanout=2, levels=2)
    held = rows.select("doc_id", (manifest.fold(rows.leaf, rows.proof) == rows.root).alias("same"), (manifest.fold(rows.copied, rows.proof) == rows.root).alias("upper"))
    for row in held.collect():
        text = texts[row.doc_id]
        assert row.same and row.upper == (text is None or text == text.upper())


def test_repeated_and_missing_ids_and_empty_tables(spark, empty):
    rows = spark.createDataFrame([(None, "x"), (None, "x"), (3, None), (3, "y"), (3, "y")], "id long, text string")
    found = manifest.build_manifest(rows, ["id", "text"], "id", "text", fanout=2, levels=1)
    assert found.where(manifest.fold(found.leaf, found.proof) == found.root).count() == 5
    assert manifest.build_manifest(empty, ["text"], "doc_id", "lang").collect() == []
