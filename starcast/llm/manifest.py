"""Merkle manifest of a table: a digest tree per group of rows, and a proof for every row.

A row's digest (its leaf) covers the columns that the manifest protects. Leaves of one group, in
order of their id, are hashed together ``fanout`` at a time, level by level, up to the group's
root; the groups' roots are hashed in the same way up to the root of the table. A row's proof
holds the digests beside it on every level. Whoever has a row, its proof and the root can check
the row without the rest of the table (``fold``).

Leaves are dealt to aligned blocks of ``fanout ** levels`` rows, which build their subtrees on
their own. The blocks then exchange digests as in a butterfly network: in each round, aligned
sets of up to ``fanout`` blocks swap the roots of the subtrees that they have reached, and every
block hashes the next ancestor for itself. After the last round each block knows all digests
above it, so nothing is passed down the tree again. Where the last subtree of a level has fewer
blocks than its neighbours, its blocks stand in for the missing ones.

Texts are hashed where they are read; only digests and ids are shuffled, and no task holds more
than one block at a time, whichever group holds most rows.

Defined cases: a NULL value differs from every text; a NULL group is a group of its own and comes
first; NULL ids come first; rows that repeat an id are ordered by their digest; an empty table
gives an empty manifest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions import row_digest
from starcast.llm.numbering import numbered
from starcast.runtime import materialize

FANOUT = 8
LEVELS = 4
"""Levels of the tree inside one block: 4096 leaves."""
PROOF = "array<struct<left:string,right:string>>"


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside.left, node, beside.right), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside.left, beside.right)), ""), 256)


def _beside(run: Column, place: Column) -> Column:
    """The digests left and right of the one at ``place`` (from 0) in its run."""
    left, right = F.slice(run, F.lit(1), place), F.slice(run, place + 2, F.size(run))
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def _swap(blocks: DataFrame, span: int, fanout: int) -> DataFrame:
    """One round of the exchange between subtrees of ``span`` blocks each."""
    keys = ["tree", "parent", "inside"]
    placed = blocks.where(F.col("size") > span).select(
        "*", F.expr(f"member div {span * fanout}").alias("parent"), F.expr(f"cast(member div {span} % {fanout} as int)").alias("child"),
        F.expr(f"member % {span}").alias("inside"), F.expr(f"size - 1 - (size - 1) % {span}").alias("last"),
    )
    short = (F.col("member") >= F.col("last")) & (F.col("child") > 0)
    step = F.when(short, F.col("size") - F.col("last")).otherwise(F.lit(span).cast("long"))
    sent = placed.select("tree", "parent", "child", "digest", F.explode(F.sequence("inside", F.lit(span - 1).cast("long"), step)).alias("inside"))
    runs = sent.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("child", "digest"))).alias("run"))
    met = placed.join(runs, keys).withColumn("run", F.col("run.digest"))
    return met.select(
        "tree", "member", "size", F.sha2(F.array_join("run", ""), 256).alias("digest"),
        F.concat("proof", F.array(_beside(F.col("run"), F.col("child")))).alias("proof"),
    ).unionByName(blocks.where(F.col("size") <= span))


def exchange(blocks: DataFrame, fanout: int) -> DataFrame:
    """``blocks(tree, member, size, digest)`` with ``digest`` raised to the root of the tree, and the ``proof`` up to it."""
    blocks = materialize(blocks.withColumn("proof", F.array().cast(PROOF)), "manifest-blocks")
    span, largest = 1, blocks.agg(F.max("size")).first()[0] or 0
    while span < largest:
        blocks = materialize(_swap(blocks, span, fanout), "manifest-round")
        span *= fanout
    return blocks


def build_manifest(rows: DataFrame, columns: Sequence[str], id_col: str, group_col: str, carry: dict[str, Column] | None = None,
                   fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """One row per row of ``rows``: ``id_col``, leaf, proof, subroot (of its group), root, and the columns of ``carry``."""
    carry = carry or {}
    group = F.col(group_col).cast("string")
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("-")).alias("tree"), F.col(id_col).alias("id"),
        row_digest(*[F.col(c) for c in columns]).alias("leaf"),
        F.struct(*[value.alias(name) for name, value in carry.items()]).alias("carried") if carry else F.lit(0).alias("carried"),
        F.monotonically_increasing_id().alias("row"),
    )
    span = fanout**levels
    leaves = materialize(leaves, "manifest-rows")  # so that sorting does not hash the rows again
    placed = numbered(leaves, "tree", ["id", "leaf", "row"], "manifest-leaves")
    member = F.struct("place", "id", "leaf", "carried")
    blocks = placed.groupBy("tree", F.expr(f"place div {span}").alias("member")).agg(F.sort_array(F.collect_list(member)).alias("leaves"))
    sizes = placed.groupBy("tree").agg((F.floor((F.count(F.lit(1)) - 1) / span) + 1).alias("size"))
    blocks = blocks.join(sizes, "tree").withColumn("nodes", F.col("leaves.leaf")).withColumn("hashed", F.lit(0))
    for level in range(levels):
        goes_on = (F.col("size") > 1) | (F.size("nodes") > 1)  # a tree of one block ends where one node is left
        starts = F.sequence(F.lit(1), F.size("nodes"), F.lit(fanout))
        blocks = blocks.withColumn(f"runs{level}", F.transform(starts, lambda start: F.slice("nodes", start, F.lit(fanout))))
        parents = F.transform(f"runs{level}", lambda run: F.sha2(F.array_join(run, ""), 256))
        blocks = blocks.withColumns({"nodes": F.when(goes_on, parents).otherwise(F.col("nodes")), "hashed": F.col("hashed") + goes_on.cast("int")})
    blocks = materialize(blocks, "manifest-subtrees")

    above = exchange(blocks.select("tree", "member", "size", F.col("nodes")[0].alias("digest")), fanout)
    subroots = numbered(above.where("member = 0").select(F.lit("").alias("all"), "tree", "digest"), "all", ["tree"], "manifest-groups")
    groups = subroots.select(F.col("all").alias("tree"), F.col("place").alias("member"), F.lit(subroots.count()).cast("long").alias("size"), "digest")
    top = exchange(groups, fanout).select(F.col("member").alias("place"), F.col("digest").alias("root"), F.col("proof").alias("top"))
    top = subroots.join(top, "place").select("tree", "root", "top")
    above = above.join(top, "tree").select("tree", "member", F.col("digest").alias("subroot"), "root", F.concat("proof", "top").alias("above"))

    def prove(leaf: Column, at: Column) -> Column:
        beside = []
        for level in range(levels):
            run = F.get(F.col(f"runs{level}"), F.floor(at / fanout ** (level + 1)).cast("int"))
            beside.append(_beside(run, F.pmod(F.floor(at / fanout**level), F.lit(fanout)).cast("int")))
        return F.struct(leaf.id.alias("id"), leaf.leaf.alias("leaf"), leaf.carried.alias("carried"), F.slice(F.array(*beside), F.lit(1), F.col("hashed")).alias("inner"))

    proved = blocks.join(above, ["tree", "member"]).select(F.explode(F.transform("leaves", prove)).alias("row"), "subroot", "root", "above")
    return proved.select(
        F.col("row.id").alias(id_col), F.col("row.leaf").alias("leaf"), F.concat("row.inner", "above").alias("proof"), "subroot", "root",
        *[F.col(f"row.carried.`{name}`").alias(name) for name in carry],
    )
