"""Text sinks: the feature table as ';'-separated files and the global mean as a one-row dataset.

Both write a folder of part files with Spark's CSV writer and read it back
with the same fixed schema. Doubles are written in Java's shortest
round-trip form, so every value reads back to the same double; text fields
holding the separator, quotes or line breaks are quoted and escaped so that
they read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEATURE_FILE_SCHEMA = (
    "asin string, reviewer_id string, item_review_count double, item_mean_rating double, "
    "item_adjusted_rating double, price double, user_mean_rating double, rating double"
)
FEATURE_FILE_COLUMNS = tuple(f.split()[0] for f in FEATURE_FILE_SCHEMA.split(", "))

_CSV_COMMON = {
    "sep": ";",
    "header": "false",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A NULL is written as an unquoted empty field and an empty string as "".
# Reading with any other null marker keeps the two apart: the parser reads an
# unquoted empty field as NULL and "" as the empty string. The marker holds NUL
# characters, so that no id equals it.
_CSV_WRITE = {**_CSV_COMMON, "nullValue": "", "emptyValue": '""'}
_CSV_READ = {**_CSV_COMMON, "multiLine": "true", "nullValue": "\0null\0"}


def write_features(features: DataFrame, path: str) -> None:
    """Write the feature table as headerless ';'-separated text files, ids first."""
    features.select(*FEATURE_FILE_COLUMNS).write.options(**_CSV_WRITE).csv(path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEATURE_FILE_SCHEMA).options(**_CSV_READ).csv(path)


def write_global_mean(global_mean: DataFrame, path: str) -> None:
    """Write the one-row global mean as a text dataset."""
    global_mean.select("global_mean").coalesce(1).write.options(**_CSV_WRITE).csv(path)


def read_global_mean(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("global_mean double").options(**_CSV_READ).csv(path)
