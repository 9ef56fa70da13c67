"""Session-level helpers: the shared work folder and materialized tables.

Long plans (features feeding 300 genetic generations, tree sweeps, streaming
sinks) cut their lineage by writing a table into the cluster's shared
checkpoint folder and reading it back. The folder is taken from the session
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``); on a cluster it
must name shared storage. Only a local-mode session with no setting at all
gets a scratch folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for tables this library writes.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set and the master is local, a scratch folder is created and
    registered as the checkpoint folder; on a cluster the setting is required.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    master = spark.sparkContext.master or ""
    if not re.fullmatch(r"local(\[[^\]]*\])?", master):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ...) so that written tables survive executor loss"
        )
    scratch = tempfile.mkdtemp(prefix="starcast-")
    spark.sparkContext.setCheckpointDir(scratch)
    spark.conf.set("spark.checkpoint.dir", scratch)
    return scratch


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path under the shared folder for table ``name``."""
    base = shared_dir(spark)
    return f"{base}/starcast/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return the table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    This replaces ``persist`` for results that later stages scan many times:
    the written table survives executor loss and its lineage is one scan.
    """
    return write_table(df, new_table_path(df.sparkSession, name))


def persisted(df: DataFrame) -> DataFrame:
    """Persist ``df`` in memory with spill to disk."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
