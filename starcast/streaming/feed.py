"""Streaming ingestion of the raw review feed, and a model monitor.

One stateless query parses and validates every line, as the batch reader does, and writes
per micro-batch the accepted rows with the SHA-256 of their text to an append-only
``accepted`` table and the rejected lines with their reason to a ``quarantine`` table.

The first delivery of each text is picked when the table is read. A redelivered line
therefore yields one row however the deliveries fall into batches, and the query keeps no
state but its progress. Late reviews are kept like any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions import star_error, stars
from starcast.sources import review_feed
from starcast.sources.tables import REVIEW_COLUMNS
from starcast.streaming import sink as sinks

LINES_SCHEMA = "line_no bigint, received_at timestamp, line string"
INGESTED_COLUMNS = ("line_no", "received_at", *REVIEW_COLUMNS)


def lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(sinks.stream_path(path))


def ingested_rows(accepted: DataFrame) -> DataFrame:
    """What the ingest stores of accepted lines."""
    return accepted.select("line_hash", *INGESTED_COLUMNS)


class VerdictSink:
    """``foreachBatch`` writer: what ``store`` makes of the accepted rows, and quarantined lines, per batch."""

    def __init__(self, run: sinks.StreamRun, store: Callable[[DataFrame], DataFrame] = ingested_rows):
        self.store = store
        self.accepted = sinks.ChangelogSink(run.output("accepted"))
        self.quarantine = sinks.ChangelogSink(run.output("quarantine"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self.accepted(self.store(batch.where(F.col("accepted"))), batch_id)
            self.quarantine(batch.where(~F.col("accepted")).select("line_no", "received_at", "reason", "line"),
                            batch_id)
        finally:
            batch.unpersist()


def run_ingest(spark: SparkSession, lines_path: str, run: sinks.StreamRun, max_files_per_trigger: int | None = None,
               store: Callable[[DataFrame], DataFrame] = ingested_rows) -> None:
    """Drain the feed into the accepted and quarantine tables.

    ``store`` turns accepted lines into the rows to write; it must keep ``line_hash`` and ``line_no``.
    """
    parsed = review_feed.parse(lines_stream(spark, lines_path, max_files_per_trigger))
    sinks.run_to_end(parsed.withColumn("line_hash", F.sha2("line", 256)), VerdictSink(run, store), run.checkpoint(), "append")


def first_deliveries(spark: SparkSession, run: sinks.StreamRun) -> DataFrame:
    """The stored rows of each distinct accepted line text's first delivery."""
    accepted = spark.read.parquet(run.output("accepted"))
    first = accepted.groupBy("line_hash").agg(F.min("line_no").alias("line_no"))
    return accepted.join(first, ["line_hash", "line_no"], "left_semi")


def read_ingested(spark: SparkSession, run: sinks.StreamRun) -> DataFrame:
    """One row per distinct accepted line text."""
    return first_deliveries(spark, run).select(*INGESTED_COLUMNS)


PREDICTIONS_SCHEMA = (
    "model_id bigint, split string, reviewer_id string, asin string, prediction double, rating double"
)


def monitor_totals(predictions: DataFrame) -> DataFrame:
    """Decomposable error sums per (model_id, split), kept in the state store."""
    s = stars("prediction")
    scored = predictions.select("model_id", "split", "rating", s.alias("stars")).withColumn(
        "error", star_error("rating", "stars"))
    diff = F.col("rating") - F.col("stars")
    return scored.groupBy("model_id", "split").agg(
        F.count("stars").alias("n"),
        F.sum(F.when(F.col("stars").isNull(), 1).otherwise(0)).cast("bigint").alias("n_unscored"),
        F.sum(F.abs(diff)).alias("abs_sum"),
        F.sum(diff * diff).alias("sq_sum"),
        F.sum(F.when(F.col("error") == 0, 1).otherwise(0)).cast("bigint").alias("hits"),
    )


def read_monitor(spark: SparkSession, out: str) -> DataFrame:
    t = sinks.latest(spark, out, ["model_id", "split"], ["n", "n_unscored", "abs_sum", "sq_sum", "hits"])
    return t.select(
        "model_id", "split", "n", "n_unscored",
        F.try_divide(F.col("abs_sum"), F.col("n")).alias("mad"),
        F.sqrt(F.try_divide(F.col("sq_sum"), F.col("n"))).alias("rmse"),
        (F.lit(100.0) * F.try_divide(F.col("hits"), F.col("n"))).alias("accuracy_pct"),
    )
