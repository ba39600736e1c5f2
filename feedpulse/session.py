"""Session settings every job relies on.

All times are UTC, and JSON records may repeat a key (the last value wins, as
in the feed's own parser).  Jobs call :func:`prepare` before building a plan so
that results do not depend on how the caller configured the session.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # A record such as {"text": "a", "text": "b"} must parse, keeping "b".
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split inputs by row group even when files are small, so every core scans;
    # large files are split by spark.sql.files.maxPartitionBytes as usual.
    "spark.sql.files.openCostInBytes": str(1 << 20),
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on and return the session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Streaming state, offsets and written outputs go below it.  It is read
    from ``spark.checkpoint.dir`` (or the context's checkpoint directory, or
    else the SQL warehouse); a job never invents a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # The catalog's warehouse is the cluster's shared table storage.
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    return root


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df, name: str):
    """Compute ``df`` once and return a DataFrame reading the stored result.

    Used where a plan needs the same narrow rows twice (a self-join or two
    branches) and recomputing them would parse every message again.  The rows
    go to a reliable checkpoint when the context has a checkpoint folder, or
    else to a Parquet table in a fresh folder below :func:`checkpoint_root`;
    either survives the loss of executors, and lineage ends there.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return stored(df, name)


def published(df, name: str, path: str | None = None):
    """Write ``df`` to a fresh shared folder, where it stays, and read it back."""
    path = path or scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Folders of intermediate results that this process wrote and has not dropped yet.
_intermediate: list[str] = []


def stored(df, name: str):
    """Write the intermediate result ``df`` and read it back, so that Spark plans with its real size."""
    path = scratch_folder(df.sparkSession, name)
    _intermediate.append(path)
    return published(df, name, path)


def drop_intermediate(spark: SparkSession) -> None:
    """Delete the intermediate results that :func:`stored` wrote in this process.

    DataFrames that read them can't be used any more, so call it once the
    results of all jobs are written.
    """
    context = spark.sparkContext
    while _intermediate:
        path = context._jvm.org.apache.hadoop.fs.Path(_intermediate.pop())
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare_streaming(spark: SparkSession) -> SparkSession:
    """Settings for streaming queries, applied before a query first checkpoints.

    Window state (a minute of words per sliding window) lives in RocksDB, off
    the JVM heap and spilled to local disk, when the session still uses the
    default in-memory state store.  A checkpoint records the provider, so it
    must stay the same between runs of one query.
    """
    prepare(spark)
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    return spark
