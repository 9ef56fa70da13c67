"""Mixing of document sources to target weights, entirely in Spark SQL functions.

A source's weight is its share of all tokens raised to an exponent between 0 and 1 and
normalised: 1 keeps the natural mix, 0 gives all sources equal weight. The exponent is found
by bisection, as the flattest mix in which no source is repeated more than ``max_repeats``
times, or as the one nearest to the natural mix whose weights reach ``target_entropy`` bits.

The token budget is, unless given, the smallest at which every source is used in full at
least once, so no document is left out. A source fills its budget with random permutations
of its documents, one block after another; the last block is cut where the budget ends.

The cut of a source is found from sums over slots of its permutation and then inside one
slot, so that no task holds a whole source. What is joined to the documents is one row per
source, which Spark broadcasts only if it measures it as small.

Defined cases: tokens are words of non-white-space characters, at least 1 per document, so
that empty and NULL texts count too; a NULL source is the empty source; rows that repeat an
id share its places; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from starcast.runtime import materialize

SLOTS = 4096
STEPS = 16
"""Exponents tried in one aggregate; five rounds narrow the exponent to 16**-5."""


def _place(doc_id: Column, block: Column) -> Column:
    """A document's place in the random permutation of a block, uniform in [0, 1)."""
    return F.pmod(F.xxhash64(doc_id, block), F.lit(1 << 52)) / float(1 << 52)


def fit_exponent(totals: DataFrame, max_repeats: float, target_entropy: float | None = None,
                 budget: float | None = None) -> float:
    """The exponent for ``totals(source, tokens)`` that meets the entropy target or the repetition limit."""
    whole, largest = totals.agg(F.sum("tokens"), F.max("tokens")).first()
    if not whole:
        return 1.0

    def measures(a: float) -> list[Column]:
        share = F.col("tokens") / float(whole)
        norm, spread = F.sum(F.pow(share, F.lit(a))), F.sum(F.pow(share, F.lit(a)) * F.log2(share) * a)
        flattest = F.max(F.pow(share, F.lit(a - 1.0)))
        natural = (largest / whole) ** (a - 1.0)
        repeats = flattest / natural if budget is None else flattest / norm * (budget / whole)
        return [F.log2(norm) - spread / norm, repeats]

    low, high = 0.0, 1.0
    for _ in range(5):
        tried = [low + (high - low) * i / STEPS for i in range(STEPS + 1)]
        found = totals.agg(*[m.alias(f"m{i}_{j}") for i, a in enumerate(tried) for j, m in enumerate(measures(a))]).first()
        if target_entropy is not None:  # entropy falls as the exponent grows
            good = [i for i in range(STEPS + 1) if found[2 * i] >= target_entropy]
            low, high = (tried[max(good)], tried[min(max(good) + 1, STEPS)]) if good else (0.0, 0.0)
        else:  # so do repetitions
            good = [i for i in range(STEPS + 1) if found[2 * i + 1] <= max_repeats * (1 + 1e-9)]
            low, high = (tried[max(min(good) - 1, 0)], tried[min(good)]) if good else (1.0, 1.0)
    return low if target_entropy is not None else high


def plan_mix(docs: DataFrame, max_repeats: float, target_entropy: float | None, budget: float | None, id_col: str,
             text_col: str, source_col: str) -> DataFrame:
    """``(source, weight, repeats, full_blocks, cut)``: what each source contributes."""
    words = F.greatest(F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(1))
    sizes = materialize(
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"), words.cast("long").alias("tokens")),
        "document-sizes",
    )
    totals = materialize(sizes.groupBy("source").agg(F.sum("tokens").alias("tokens")), "source-tokens")
    exponent = fit_exponent(totals, max_repeats, target_entropy, budget)
    powered = totals.withColumn("power", F.pow(F.col("tokens").cast("double"), F.lit(exponent)))
    norm, most = powered.agg(F.sum("power"), F.max(F.col("tokens") / F.col("power"))).first()
    whole = budget if budget is not None else (most or 0.0) * (norm or 0.0)
    repeats = F.round(F.col("power") / F.lit(norm or 1.0) * whole / F.col("tokens"), 9)
    plan = materialize(
        powered.select("source", "tokens", (F.col("power") / F.lit(norm or 1.0)).alias("weight"), repeats.alias("repeats"))
        .withColumn("full_blocks", F.floor("repeats").cast("int"))
        .withColumn("left_over", (F.col("repeats") - F.col("full_blocks")) * F.col("tokens")),
        "source-plan",
    )
    placed = sizes.join(plan.select("source", "full_blocks", "left_over"), "source").withColumn("place", _place(F.col("id"), F.col("full_blocks")))
    placed = placed.withColumn("slot", F.floor(F.col("place") * SLOTS))
    slots = placed.groupBy("source", "slot", "left_over").agg(F.sum("tokens").alias("tokens"))
    upto = F.sum("tokens").over(Window.partitionBy("source").orderBy("slot"))
    last = slots.withColumn("before", upto - F.col("tokens")).where("before <= left_over and before + tokens > left_over")
    inside = placed.join(last.select("source", "slot", "before"), ["source", "slot"])
    reached = F.sum("tokens").over(Window.partitionBy("source").orderBy("place")) + F.col("before")
    cuts = inside.withColumn("reached", reached).where("reached > left_over").groupBy("source").agg(F.min("place").alias("cut"))
    return plan.join(cuts, "source", "left").select("source", "weight", "repeats", "full_blocks", F.coalesce("cut", F.lit(0.0)).alias("cut"))


def mix(docs: DataFrame, max_repeats: float = 2.0, target_entropy: float | None = None, budget: float | None = None,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``(doc, source, weight, repeats, block, position)``: one row per use of a document.

    ``doc`` is the document's row as a struct. Reading the mix in order of ``position``,
    which runs from 0 to about 1 in every source, meets the target weights all along the way.
    """
    plan = materialize(plan_mix(docs, max_repeats, target_entropy, budget, id_col, text_col, source_col), "mix-plan")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"))
    doc_id = F.col(f"doc.`{id_col}`")
    uses = F.col("full_blocks") + (_place(doc_id, F.col("full_blocks")) < F.col("cut")).cast("int")
    used = rows.join(plan, "source").withColumn("uses", uses).where("uses > 0")
    blocks = used.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("uses") - 1)))
    position = (F.col("block") + _place(doc_id, F.col("block"))) / F.col("repeats")
    return blocks.select("doc", "source", "weight", "repeats", "block", position.alias("position"))
