"""Reviewer and product biases, fitted together.

A rating is predicted as the mean rating plus a bias of its reviewer plus one of its product. The
biases minimise the squared errors plus ``PENALTY`` times their own squares, so that an id with
few reviews stays near the mean.

Given the products' biases the reviewers' follow directly, and the other way round. Alternating
between the two converges slowly where reviewers and products are closely linked, so conjugate
gradients choose the products' next biases instead. Each step joins the pairs of reviewers and
products twice, once from either side, and keeps its state as a written table; only a few sums
reach the driver. Rounds end when the remaining residual proves every bias exact to ``EXACT``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast import runtime

PENALTY = 3.0
EXACT = 1e-6
BEST = 10


def _reviewer_side(pairs: DataFrame, products: DataFrame, value: str) -> DataFrame:
    """Per reviewer the sum of ``n * value`` over its products, divided by its own rows plus the penalty."""
    sums = pairs.join(products.select("asin", value), "asin").groupBy("reviewer_id").agg(F.sum(F.col("n") * F.col(value)).alias("s"), F.sum("n").alias("n"))
    return sums.select("reviewer_id", (F.col("s") / (F.col("n") + PENALTY)).alias("back"))


def _passed_back(pairs: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Per product the sum of ``n * back`` over its reviewers."""
    return pairs.join(reviewers, "reviewer_id").groupBy("asin").agg(F.sum(F.col("n") * F.col("back")).alias("q"))


def _product_biases(pairs: DataFrame, reviewers: DataFrame) -> DataFrame:
    """``(asin, n, bias)``, by conjugate gradients on the equations left once the reviewers' biases are inserted."""
    products = pairs.groupBy("asin").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    inserted = _passed_back(pairs, reviewers.select("reviewer_id", (F.col("s") / (F.col("n") + PENALTY)).alias("back")))
    start = products.join(inserted, "asin").select(
        "asin", "n", F.lit(0.0).alias("bias"), (F.col("s") - F.col("q")).alias("rest"), ((F.col("s") - F.col("q")) / (F.col("n") + PENALTY)).alias("move"))
    state = runtime.materialize(start, "product-biases")
    own, rest, q = F.col("n") + PENALTY, F.col("rest"), F.col("q")
    fit, left = state.agg(F.sum(rest * rest / own), F.sum(rest * rest)).first()
    # No equation's own weight is below the penalty, so no bias is further off than the residual's length over it.
    while left is not None and left**0.5 > EXACT * PENALTY:
        passed = _passed_back(pairs, _reviewer_side(pairs, state, "move"))
        moved = state.join(passed, "asin").withColumn("q", own * F.col("move") - q)
        moved = runtime.materialize(moved, "product-steps")
        along, cross, square, cross_plain, square_plain = moved.agg(
            F.sum(F.col("move") * q), F.sum(rest * q / own), F.sum(q * q / own), F.sum(rest * q), F.sum(q * q)).first()
        length = fit / along
        new_fit = max(fit - 2 * length * cross + length**2 * square, 0.0)
        new_left = left - 2 * length * cross_plain + length**2 * square_plain
        state = moved.withColumns({"bias": F.col("bias") + length * F.col("move"), "rest": rest - length * q}).drop("q")
        state = state.withColumn("move", rest / own + (new_fit / fit) * F.col("move"))
        if new_left < 1e-6 * left:  # such differences lose digits
            new_fit, new_left = state.agg(F.sum(rest * rest / own), F.sum(rest * rest)).first()
        fit, left = new_fit, new_left
    return state.select("asin", "n", "bias")


def rating_levels(rows: DataFrame) -> DataFrame:
    """``(kind, id, n, level)`` of every reviewer and product of ``rows(reviewer_id, asin, rating)``: the mean plus its bias."""
    mean = F.lit(rows.agg(F.avg("rating")).first()[0]).cast("double")
    pairs = rows.groupBy("reviewer_id", "asin").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating") - mean).alias("s"))
    pairs = runtime.materialize(pairs, "rated-pairs")
    reviewers = runtime.materialize(pairs.groupBy("reviewer_id").agg(F.sum("n").alias("n"), F.sum("s").alias("s")), "reviewer-sums")
    products = runtime.materialize(_product_biases(pairs, reviewers), "product-levels")
    back = _reviewer_side(pairs, products, "bias")
    levels = reviewers.join(back, "reviewer_id").select(
        F.lit("reviewer").alias("kind"), F.col("reviewer_id").alias("id"), "n", (mean + F.col("s") / (F.col("n") + PENALTY) - F.col("back")).alias("level"))
    return levels.unionByName(products.select(F.lit("product").alias("kind"), F.col("asin").alias("id"), "n", (mean + F.col("bias")).alias("level")))


def predict(rows: DataFrame, levels: DataFrame, train: DataFrame) -> DataFrame:
    """``rows`` with the ``prediction`` of levels fitted on ``train``; an id without a level counts as the mean."""
    mean = F.lit(train.agg(F.avg("rating")).first()[0]).cast("double")
    for kind, c in (("reviewer", "reviewer_id"), ("product", "asin")):
        rows = rows.join(levels.where(F.col("kind") == kind).select(F.col("id").alias(c), F.col("level").alias(f"_{kind}")), c, "left")
    both = F.coalesce("_reviewer", mean) + F.coalesce("_product", mean) - mean
    return rows.withColumn("prediction", both).drop("_reviewer", "_product")


def best_by_category(levels: DataFrame, products: DataFrame, best: int = BEST) -> DataFrame:
    """``(category, rank, asin, level, n_reviews)``: the products of the highest levels in each of their categories."""
    named = products.select("asin", F.explode("categories").alias("category")).where("category is not null").distinct()
    rated = levels.where("kind = 'product'").select(F.col("id").alias("asin"), "level", F.col("n").alias("n_reviews"))
    order = Window.partitionBy("category").orderBy(F.desc("level"), "asin")
    ranked = named.join(rated, "asin").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("category", "rank", "asin", "level", "n_reviews")
