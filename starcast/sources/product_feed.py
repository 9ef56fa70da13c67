"""The raw product metadata feed: one loosely JSON-like record per line.

The feed holds dictionary-style lines: single-quoted strings, unquoted keys,
bare words such as ``True`` as values and trailing commas are accepted;
empty or truncated lines, arrays and a key given twice are not. A null
price, price text that is not a number (such as ``"$3"``) and a null or
numeric ``asin`` make a line invalid; a bad line never fails the job.

Parsing stays in the JVM: a line is cut into quoted strings and the text between them.
Strings get double quotes, bare words outside them are quoted, trailing commas are dropped,
and Spark's variant reader takes the result, which rejects keys given twice in one object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.sources.review_feed import NUMBER

_PIECES = r"""(?s)\"[^\"\\]*+(?:\\.[^\"\\]*+)*+\"|'[^'\\]*+(?:\\.[^'\\]*+)*+'|[^\"']+|[\"']"""
_CHARACTERS = r"""(?s)\\.|[^\\\"]+|\""""
"""Escaped pairs, plain text and double quotes inside a single-quoted string."""
_TRAILING_COMMA = r"""(?:^|(?<=[^{\[,\s]))\s*,\s*([}\]])"""
_BARE_WORD = r"""(?<![\w.+-])(?!(?:true|false|null)\b)([A-Za-z_]\w*)"""


def _strict_piece(piece: Column) -> Column:
    inner = F.substring(piece, F.lit(2), F.length(piece) - 2)
    characters = F.transform(
        F.regexp_extract_all(inner, F.lit(_CHARACTERS), F.lit(0)),
        lambda c: F.when(c == "\\'", F.lit("'")).when(c == '"', F.lit('\\"')).otherwise(c),
    )
    double = F.concat(F.lit('"'), F.array_join(characters, ""), F.lit('"'))
    return (
        F.when(piece.startswith('"'), piece)
        .when(piece.startswith("'") & (F.length(piece) > 1), double)
        .otherwise(F.regexp_replace(F.regexp_replace(piece, _TRAILING_COMMA, "$1"), _BARE_WORD, '"$1"'))
    )


def normalize(line: Column) -> Column:
    """Rewrite the loose syntax into strict JSON; quoted text keeps its content."""
    return F.array_join(F.transform(F.regexp_extract_all(line, F.lit(_PIECES), F.lit(0)), _strict_piece), "")


def parse(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``asin``, ``price``, ``title`` and ``is_valid`` to every feed line."""
    listed = F.try_parse_json(F.concat(F.lit("["), normalize(F.col(line_col)), F.lit("]")))
    read = lines.withColumn("_v", listed)
    one_object = F.schema_of_variant(F.try_variant_get("_v", "$[0]", "variant")).startswith("OBJECT") & F.try_variant_get("_v", "$[1]", "variant").isNull()
    field = {name: F.try_variant_get("_v", f"$[0].{name}", "variant") for name in ("asin", "price", "title")}
    text = {name: F.try_variant_get("_v", f"$[0].{name}", "string") for name in field}
    is_text = {name: F.schema_of_variant(value) == "STRING" for name, value in field.items()}
    price = F.when(text["price"].rlike(NUMBER), text["price"].try_cast("double"))
    valid = one_object & (field["asin"].isNull() | is_text["asin"]) & (field["price"].isNull() | price.isNotNull())
    return read.withColumn("is_valid", F.coalesce(valid, F.lit(False))).select(
        "*",
        F.when(F.col("is_valid"), F.coalesce(text["asin"], F.lit(""))).alias("asin"),
        F.when(F.col("is_valid"), price).alias("price"),
        F.when(F.col("is_valid") & is_text["title"], text["title"]).alias("title"),
    ).drop("_v")


def read_product_lines(lines: DataFrame) -> DataFrame:
    return parse(lines).select("line_no", "asin", "price", "is_valid")


INVALID_ID = "Invalid"


def valid_products(lines: DataFrame) -> DataFrame:
    """Valid lines, minus the id the original reader used to mark failed lines."""
    return (
        parse(lines)
        .where(F.col("is_valid") & (F.col("asin") != F.lit(INVALID_ID)))
        .select("line_no", "asin", "price", "title")
    )


def priced_listings(valid: DataFrame) -> DataFrame:
    """(asin, price) of valid lines with a usable price (not NULL, not -1)."""
    return valid.where(F.col("price").isNotNull() & (F.col("price") != F.lit(-1.0))).select("asin", "price")


def upsert_products(products: DataFrame, valid: DataFrame) -> DataFrame:
    """Apply valid feed lines to the product table by asin; the latest line wins.

    Listings of an asin that occurs in the feed are all replaced by one row
    from its last valid line; every other listing stays as it is. Applying
    the same feed again changes nothing. The feed side is aggregated to one
    row per asin before it meets the table, and the table is only anti-joined
    against the feed's asins.
    """
    latest = valid.groupBy("asin").agg(F.max_by(F.struct("title", "price"), "line_no").alias("v")).select(
        "asin", F.col("v.title").alias("title"), F.col("v.price").alias("price")
    )
    kept = products.join(latest.select("asin"), "asin", "left_anti").select("asin", "title", "price")
    return kept.unionByName(latest)
