"""URL filtering by rules and, where no rule fits, by a classifier of URL text.

The classifier is a logistic regression on hashed character n-grams of host and path,
trained on a small labelled table (``url_labels`` by default). All steps are Spark SQL
functions and ``pyspark.ml`` stages.

Defined cases: a NULL URL, or one without ``://``, has an empty host and path; no rule fits
it and the classifier lets it pass. Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.url_labels import ALLOWED, BLOCKED, ENDINGS, PREFIXES

FEATURES = 1 << 18
LENGTHS = (3, 4, 5)


class Rule(NamedTuple):
    """``verdict`` for a host, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def with_host_and_path(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Adds ``host`` (ASCII letters in lower case) and ``path`` (without query and fragment)."""
    rest = F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return urls.withColumns({"host": host, "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def _grams() -> Column:
    """Character n-grams of host and path; all numbers in a path look alike."""
    text = F.concat(F.lit("."), F.lower("host"), F.lower(F.regexp_replace("path", "[0-9]+", "0")), F.lit("/"))
    each = [F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - (n - 1), F.lit(1))), lambda i, n=n: F.substring(text, i, n)) for n in LENGTHS]
    return F.array_distinct(F.concat(*each))


def labelled_urls() -> list[tuple[str, float]]:
    """The library's own ``(url, 1.0 to block)`` rows: every site with each prefix, with and without its path."""
    return [
        (f"http://{prefix}{url.split('/')[0]}.{ENDINGS[(at + number) % len(ENDINGS)]}/{path}", label)
        for urls, label in ((BLOCKED, 1.0), (ALLOWED, 0.0)) for at, url in enumerate(urls)
        for number, prefix in enumerate(PREFIXES) for path in ("", url.split("/", 1)[1])
    ]


def train_url_model(spark: SparkSession, labelled: Sequence[tuple[str, float]] | None = None) -> PipelineModel:
    """Fits the classifier to ``(url, 1.0 to block)`` rows."""
    rows = labelled or labelled_urls()
    table = with_host_and_path(spark.createDataFrame(rows, "url string, label double")).withColumn("grams", _grams())
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    fit = LogisticRegression(regParam=0.0001, maxIter=100, standardization=False)
    return Pipeline(stages=[hashed, fit]).fit(table.coalesce(1))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], model: PipelineModel, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """``(id_col, host, path, rule, verdict, block_score)`` per row; the longest fitting rule decides, else the model."""
    parts = with_host_and_path(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))) & F.startswith("path", F.lit(r.path))
        rule, verdict = (F.when(fits, F.lit(value)).otherwise(other) for value, other in ((r.host + r.path, rule), (r.verdict, verdict)))
    scored = model.transform(parts.withColumn("grams", _grams()))
    blocked = F.when(F.col("host") == "", F.lit(0.0)).otherwise(vector_to_array("probability")[1])
    learned = F.when(blocked >= 0.5, F.lit("block")).otherwise(F.lit("allow"))
    return scored.select(
        F.col("id").alias(id_col), "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), blocked.alias("block_score")
    )
