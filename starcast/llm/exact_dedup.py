"""Exact deduplication of texts, entirely in Spark SQL functions.

Two texts are equal when they are identical after every run of ASCII white space has
become one space. A Bloom filter of repeated digests (``repeat_filter``) splits the rows:
those whose digest surely occurs once pass straight through, only the others shuffle.
Groups are summed up before the shuffle, so a text that a third of all rows share sends
one partial result per task.

Defined cases: a NULL text is the empty text. Of equal texts the row with the smallest
id stays, NULL ids last; of fully repeated rows exactly one stays. An empty table gives
an empty result, and any further columns, whatever their names, are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm import repeat_filter
from starcast.runtime import materialize


def text_digest(text: Column) -> Column:
    """SHA-256 (binary) of a text with its white-space runs replaced by single spaces."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(plain, 256))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 filter_bits: int = repeat_filter.BITS) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, keep_id, group_size, kept, text_sha256."""
    digests = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            text_digest(F.col(text_col)).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "text-digests",
    )
    blocks = materialize(repeat_filter.repeated_positions(digests, "digest", filter_bits), "repeat-filter")
    flagged = repeat_filter.flag_repeated(digests, "digest", blocks, "maybe", filter_bits)
    single = flagged.where(~F.col("maybe")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    maybe = flagged.where("maybe").select("id", "digest", "row")
    # Written first, so that the join below reads two plain shuffles, which Spark can split where a digest is hot.
    groups = materialize(
        maybe.groupBy("digest").agg(
            F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first"),
            F.count(F.lit(1)).alias("group_size"),
        ),
        "text-groups",
    )
    grouped = maybe.join(groups, "digest").select(
        "id", F.col("first.id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "digest"
    )
    return single.unionByName(grouped).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      filter_bits: int = repeat_filter.BITS) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                        text_digest(F.col(text_col)).alias("digest"))
    blocks = materialize(repeat_filter.repeated_positions(keyed.select("digest"), "digest", filter_bits), "repeat-filter")
    flagged = repeat_filter.flag_repeated(keyed, "digest", blocks, "maybe", filter_bits)
    single = flagged.where(~F.col("maybe")).select("doc.*")
    order = F.struct(F.col(f"doc.`{id_col}`").isNull(), F.col(f"doc.`{id_col}`"))
    first = flagged.where("maybe").groupBy("digest").agg(F.min_by("doc", order).alias("doc")).select("doc.*")
    return single.unionByName(first)
