"""Reusable column expressions.

Everything here compiles to JVM expressions inside whole-stage code
generation; none of it calls Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast import FEATURES

TRAIN_SHARE = 0.7
SPLIT_SEED = 42


FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799
"""First and last second of the years 1 to 9999, which dates and timestamps can hold."""


def calendar_seconds(unix_seconds: Column | str) -> Column:
    """The time itself, or NULL where no date or timestamp can hold it (such as one given in microseconds)."""
    t = F.col(unix_seconds) if isinstance(unix_seconds, str) else unix_seconds
    return F.when(t.between(FIRST_SECOND, LAST_SECOND), t)


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row, as lowercase hex: of each value its bytes' count, a colon and the value; of NULL a hyphen."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def stars(prediction: Column | str) -> Column:
    """Whole stars from a raw model output.

    The output is clamped to [1, 5] and rounded half up (2.5 gives 3). A NULL
    or NaN output has NULL stars: an unguarded clamp would turn NaN into 5
    and NULL into 1.
    """
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    clamped = F.least(F.greatest(p, F.lit(1.0)), F.lit(5.0))
    return F.when(p.isNull() | F.isnan(p), F.lit(None).cast("int")).otherwise(
        F.round(clamped).cast("int")
    )


def whole_rating(rating: Column | str) -> Column:
    """The rating truncated toward zero after adding 1e-6, as the error bins use it."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return (r + F.lit(1e-6)).try_cast("bigint")


def star_error(rating: Column | str, star_col: Column | str) -> Column:
    """Binned star error: truncated rating minus stars (NULL when stars is NULL)."""
    s = F.col(star_col) if isinstance(star_col, str) else star_col
    return (whole_rating(rating) - s).cast("int")


def split_hash(reviewer_id: Column | str = "reviewer_id", asin: Column | str = "asin",
               seed: int = SPLIT_SEED) -> Column:
    """A number in [0, 1) from the MD5 of ``'<seed>:' || reviewer_id || '|' || asin``.

    The first 8 hex digits of the digest, read as an unsigned integer, are
    divided by 2^32. The value depends only on the row's keys, so the split is
    independent of partitioning and row order, and repeats of one
    (reviewer, product) pair land on the same side.
    """
    rid = F.col(reviewer_id) if isinstance(reviewer_id, str) else reviewer_id
    aid = F.col(asin) if isinstance(asin, str) else asin
    digest = F.md5(F.concat(F.lit(f"{seed}:"), rid, F.lit("|"), aid))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def split_label(reviewer_id: Column | str = "reviewer_id", asin: Column | str = "asin",
                train_share: float = TRAIN_SHARE, seed: int = SPLIT_SEED) -> Column:
    """'train' when the split hash is below ``train_share``, else 'validation'."""
    return F.when(split_hash(reviewer_id, asin, seed) < F.lit(train_share), F.lit("train")).otherwise(
        F.lit("validation")
    )


def linear_prediction(weights: Sequence[float], bias: float,
                      features: Sequence[str] = FEATURES) -> Column:
    """``w1*f1 + ... + w5*f5 + bias``, summed left to right, then the bias."""
    total = None
    for w, name in zip(weights, features, strict=True):
        term = F.lit(float(w)) * F.col(name)
        total = term if total is None else total + term
    return total + F.lit(float(bias))


def feature_vector(features: Sequence[str] = FEATURES, constant: bool = True) -> Column:
    """The features as ``array<double>``, optionally with a trailing constant 1.0."""
    cols = [F.col(c).cast("double") for c in features]
    if constant:
        cols.append(F.lit(1.0))
    return F.array(*cols)
