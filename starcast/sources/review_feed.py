"""The raw review feed: one JSON object per line, as received.

Each line is parsed once by Spark's JSON reader into a string map (every
value as its JSON text), which makes key presence, quoted numbers and the
shape of ``helpful`` checkable with column expressions. A line is accepted
when it is one JSON object, a present non-null ``helpful`` is an array of at
least two integers, and a present non-null ``overall`` or ``unixReviewTime``
is a number or text holding one, and helpful votes fit an integer. Keys other than the nine review keys are
ignored. Everything stays JVM-side; there is no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions import calendar_seconds

REVIEW_KEYS = {
    "reviewer_id": "reviewerID",
    "asin": "asin",
    "reviewer_name": "reviewerName",
    "helpful": "helpful",
    "review_text": "reviewText",
    "overall": "overall",
    "summary": "summary",
    "unix_review_time": "unixReviewTime",
    "review_time": "reviewTime",
}

TEXT_FIELDS = ("reviewer_id", "asin", "reviewer_name", "review_text", "summary", "review_time")

REJECT_NOT_OBJECT = "not_json_object"
REJECT_HELPFUL = "bad_helpful"
REJECT_OVERALL = "bad_overall"
REJECT_TIME = "bad_unix_review_time"


NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
"""Text that holds a number; casts alone would also take NaN, Infinity and type suffixes."""


def _number(raw: Column) -> Column:
    return F.when(raw.rlike(NUMBER), raw.try_cast("double"))


def _whole_number(raw: Column) -> Column:
    return F.when(raw.rlike(NUMBER), F.coalesce(raw.try_cast("bigint"), raw.try_cast("double").try_cast("bigint")))


def parse(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed fields, ``accepted`` and ``reason`` to every feed line.

    Added columns: ``_m`` (the parsed map, NULL when the line is not one
    object), the nine review fields with NULL for absent or null keys
    (``helpful`` as ``array<int>``, numbers parsed from numbers or numeric
    text), ``accepted`` and ``reason``.
    """
    m = F.from_json(F.col(line_col), "map<string,string>")
    # Read as the only element of an array, a line shows text after its object, which a plain read ignores.
    element = F.try_parse_json(F.concat(F.lit("["), F.col(line_col), F.lit("]")))
    one_object = F.col(line_col).rlike(r"^\s*\{") & element.isNotNull() & F.try_variant_get(element, "$[1]", "variant").isNull()
    df = lines.withColumn("_m", F.when(one_object, m))
    listed = F.schema_of_variant(F.try_variant_get(element, "$[0].helpful", "variant")).startswith("ARRAY")
    raw = {name: F.col("_m").getItem(key) for name, key in REVIEW_KEYS.items()}
    helpful = F.from_json(raw["helpful"], "array<bigint>")
    helpful_ok = raw["helpful"].isNull() | (
        listed & helpful.isNotNull() & (F.size(helpful) >= 2) & F.forall(helpful, lambda v: v.try_cast("int").isNotNull())
    )
    overall_ok = raw["overall"].isNull() | _number(raw["overall"]).isNotNull()
    time_ok = raw["unix_review_time"].isNull() | _whole_number(raw["unix_review_time"]).isNotNull()
    reason = (
        F.when(F.col("_m").isNull(), F.lit(REJECT_NOT_OBJECT))
        .when(~helpful_ok, F.lit(REJECT_HELPFUL))
        .when(~overall_ok, F.lit(REJECT_OVERALL))
        .when(~time_ok, F.lit(REJECT_TIME))
    )
    fields = [raw[name].alias(name) for name in TEXT_FIELDS]
    return df.select(
        "*",
        *fields,
        F.transform(helpful, lambda v: v.try_cast("int")).alias("helpful"),
        _number(raw["overall"]).alias("overall"),
        _whole_number(raw["unix_review_time"]).alias("unix_review_time"),
        reason.alias("reason"),
    ).withColumn("accepted", F.col("reason").isNull())


def quarantine_review_lines(lines: DataFrame) -> DataFrame:
    """(line_no, accepted, reason) per feed line; reason is NULL when accepted."""
    return parse(lines).select("line_no", "accepted", "reason")


def feed_reviews(parsed: DataFrame) -> DataFrame:
    """Accepted lines as review rows in the review table's nine columns (absent keys NULL)."""
    return parsed.where("accepted").select(
        "reviewer_id", "asin", "reviewer_name", "helpful", "review_text", "overall", "summary",
        "unix_review_time", "review_time",
    )


def with_defaults(parsed: DataFrame) -> DataFrame:
    """Typed review rows with defaults: '' for absent text, 0 for numbers, [0, 0] for helpful."""
    h = F.col("helpful")
    return parsed.select(
        "line_no",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("reviewer_id", "asin", "reviewer_name")],
        F.coalesce(h.getItem(0), F.lit(0)).cast("int").alias("helpful_votes"),
        F.coalesce(h.getItem(1), F.lit(0)).cast("int").alias("total_votes"),
        F.coalesce(F.col("review_text"), F.lit("")).alias("review_text"),
        F.coalesce(F.col("overall"), F.lit(0.0)).alias("overall"),
        F.coalesce(F.col("summary"), F.lit("")).alias("summary"),
        F.coalesce(F.col("unix_review_time"), F.lit(0)).cast("bigint").alias("unix_review_time"),
        F.coalesce(F.col("review_time"), F.lit("")).alias("review_time"),
    )


def read_review_lines(lines: DataFrame) -> DataFrame:
    """Typed review rows with defaults, failing the whole job on the first malformed line.

    The check is a ``raise_error`` inside the projection, so the failure
    happens in the task that meets the bad line and no partial result is
    returned.
    """
    parsed = parse(lines)
    guard = F.when(
        ~F.col("accepted"),
        F.raise_error(F.concat(F.lit("malformed review line "), F.col("line_no").cast("string"),
                               F.lit(": "), F.col("reason"))),
    )
    checked = parsed.withColumn("_guard", guard).where(F.col("_guard").isNull() | F.col("accepted"))
    return with_defaults(checked)


def late_review_lines(parsed: DataFrame, max_lag_seconds: int = 7 * 86400) -> DataFrame:
    """Accepted lines that arrive more than ``max_lag_seconds`` after their review time.

    ``review_ts`` is NULL for a time before the year 1, which no timestamp can hold.
    """
    # As doubles: a time given in microseconds lies far in the future and must not overflow.
    lag_micros = F.unix_micros(F.col("received_at")) - F.col("unix_review_time") * F.lit(1e6)
    return parsed.where(F.col("accepted") & F.col("unix_review_time").isNotNull()).where(
        lag_micros > F.lit(max_lag_seconds * 1_000_000)
    ).select(
        "line_no", "reviewer_id", "asin",
        F.timestamp_seconds(calendar_seconds("unix_review_time")).alias("review_ts"),
        "received_at",
        (lag_micros / F.lit(86400.0 * 1_000_000)).alias("lag_days"),
    )


def text_lines(spark, path: str) -> DataFrame:
    """Lines of JSON-lines text files as (line_no, received_at, line).

    ``line_no`` is a unique id that increases with the position in the input
    (file split, then line); ``received_at`` is NULL for files.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.col("value").alias("line"),
    )
