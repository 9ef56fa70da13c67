"""Idempotent micro-batch sinks and their readers.

``ChangelogSink`` writes each micro-batch into its own ``batch_id=N`` folder
with overwrite semantics. Spark replays a batch after a failure with the same
id and the same input, so a replay rewrites the same folder and nothing is
duplicated. Stateful aggregates run in update mode and emit only the keys a
batch touched; :func:`latest` reads the table back as one row per key, the
one from the highest batch id. A sink that knows its table's keys compacts the changelog
every ``COMPACT_EVERY`` batches, so that reading it does not slow down over the years.

For large state, set ``spark.sql.streaming.stateStore.providerClass`` to
Spark's RocksDB provider before starting the queries.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcast import runtime

COMPACT_EVERY = 100

class ChangelogSink:
    """``foreachBatch`` writer: batch N goes to ``<path>/batch_id=N``, replacing any earlier attempt.

    With ``keys``, the columns that name a row of the table, the changelog is compacted from time to time.
    """

    def __init__(self, path: str, after: Callable[[DataFrame, int], None] | None = None, keys: Sequence[str] = (),
                 compact_every: int = COMPACT_EVERY):
        self.path = path.rstrip("/")
        self.after = after
        self.keys = keys
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        if self.keys and (batch_id + 1) % self.compact_every == 0:
            compact(batch.sparkSession, self.path, self.keys, batch_id)
        if self.after is not None:
            self.after(batch, batch_id)


def _bases(spark: SparkSession, path: str) -> DataFrame | None:
    """The written compactions of a changelog, or None if there is none yet."""
    try:
        return spark.read.schema("upto bigint, folder string").parquet(f"{path.rstrip('/')}-compacted/index")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def changes(spark: SparkSession, path: str) -> DataFrame:
    """The changelog's rows with their ``batch_id``: the latest compaction and the batches after it."""
    log = spark.read.parquet(path)
    bases = _bases(spark, path)
    base = bases and bases.orderBy(F.desc("upto"), "folder").first()
    if not base:
        return log
    return spark.read.parquet(base.folder).unionByName(log.where(F.col("batch_id") > base.upto), allowMissingColumns=True)


def latest(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values written by the highest batch id."""
    picked = changes(spark, path).groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def compact(spark: SparkSession, path: str, keys: Sequence[str], upto: int) -> None:
    """Writes the last row of every key up to batch ``upto`` as one table, which readers use from then on.

    The table goes to a new folder and counts only once the index names it, so a stop at any point loses nothing.
    Batch folders stay as they are; readers skip those that a compaction covers.
    """
    log = changes(spark, path).where(F.col("batch_id") <= upto)
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    last = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"), F.max("batch_id").alias("batch_id"))
    folder = f"{path.rstrip('/')}-compacted/{uuid.uuid4().hex}"
    last.select(*keys, "_v.*", "batch_id").write.parquet(folder)
    index = spark.createDataFrame([(upto, folder)], "upto bigint, folder string")
    index.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}-compacted/index")


def stream_path(path: str) -> str:
    """A streaming source path for a table stored as a file or a folder.

    File sources need a folder or a glob. The last letter as a character class
    makes a glob that matches just this name, whether file or folder.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


class StreamRun:
    """Paths of one streaming job: its checkpoint and output folders."""

    def __init__(self, spark: SparkSession, name: str, base: str | None = None):
        self.base = (base or runtime.new_table_path(spark, f"stream-{name}")).rstrip("/")

    def checkpoint(self, part: str = "main") -> str:
        return f"{self.base}/checkpoint/{part}"

    def output(self, part: str = "data") -> str:
        return f"{self.base}/{part}"


def run(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
        output_mode: str = "update", available_now: bool = True,
        processing_time: str | None = None) -> StreamingQuery:
    """Start ``stream`` into ``sink`` with a checkpoint; by default drain what is available and stop."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "update") -> None:
    """Drain all available input through ``sink`` and wait for the query to finish."""
    query = run(stream, sink, checkpoint, output_mode, available_now=True)
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
