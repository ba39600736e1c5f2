"""Merging the small files of an archive without disturbing its readers.

A stream leaves one or more files in a minute folder for every batch.  Compaction
writes the lines of such folders again, in few files beside the archive
(``_compacted``), and then commits a snapshot: a small table that names the new files
and those they replace.  Readers follow the last snapshot, which appears as a whole or
not at all, so they find every line once at any time.  A compaction that stopped
halfway left no snapshot and can simply run again.

Replaced files stay for readers that started earlier.  :func:`replaced_files` lists
them for their owner to delete once no such reader is left.
"""

from __future__ import annotations

import os
import re
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lines of one folder are split into files of about this size.
FILE_BYTES = 64 << 20
_SNAPSHOT = "file STRING, live BOOLEAN, n BIGINT"


class Snapshot(NamedTuple):
    """``written`` files count, ``replaced`` ones no longer do."""

    number: int = 0
    written: frozenset[str] = frozenset()
    replaced: frozenset[str] = frozenset()


def last_snapshot(spark: SparkSession, path: str) -> Snapshot:
    try:
        rows = spark.read.schema(_SNAPSHOT).parquet(os.path.join(path, "_snapshots"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return Snapshot()
    number = rows.agg(F.max("n")).first()[0]
    if number is None:
        return Snapshot()
    found = rows.where(F.col("n") == number).collect()
    return Snapshot(number, frozenset(r.file for r in found if r.live), frozenset(r.file for r in found if not r.live))


def bucket_of(file: str) -> str:
    return re.search(r"/bucket=([^/]+)/", file)[1]


def live_files(archive: DataFrame, snapshot: Snapshot) -> list[str]:
    """The files that hold the lines of an archive; ``archive`` reads all files below its path."""
    return sorted((set(archive.inputFiles()) - snapshot.replaced) | snapshot.written)


def read_files(spark: SparkSession, files: list[str], schema: str) -> DataFrame:
    """Lines of archive files, with the minute folder that each file lies in."""
    lines = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema).withColumn("_metadata", F.struct(F.lit("").alias("file_path")))
    return lines.select("*", F.regexp_extract(F.col("_metadata.file_path"), "/bucket=([^/]+)/", 1).alias("bucket")).drop("_metadata")


def compact(spark: SparkSession, path: str, file_bytes: int = FILE_BYTES) -> int:
    """Merge the files of every minute folder that has more than it needs; returns the number of such folders."""
    from feedpulse.sinks.archive import LINE_SCHEMA

    snapshot = last_snapshot(spark, path)
    files = live_files(spark.read.schema(LINE_SCHEMA).parquet(path), snapshot)
    # Merged files may have shrunk below the number they were planned for; they are left alone until new ones come.
    grown = {bucket_of(f) for f in files if f not in snapshot.written}
    files = [f for f in files if bucket_of(f) in grown]
    if not files:
        return 0
    sizes = spark.read.format("binaryFile").load(files).select("path", "length")
    bucket = F.regexp_extract("path", "/bucket=([^/]+)/", 1).alias("bucket")
    needed = (F.floor(F.sum("length") / file_bytes) + 1).alias("parts")
    crowded = {r.bucket: r.parts for r in sizes.groupBy(bucket).agg(F.count("*").alias("files"), needed).where("files > parts").collect()}
    if not crowded:
        return 0
    old = [f for f in files if bucket_of(f) in crowded]
    parts = F.broadcast(spark.createDataFrame(list(crowded.items()), "bucket string, parts long"))
    lines = read_files(spark, old, LINE_SCHEMA).join(parts, "bucket")
    lines = lines.withColumn("part", F.pmod(F.xxhash64("partition", "offset"), "parts"))
    lines = lines.repartition(sum(crowded.values()), "bucket", "part").drop("part", "parts")
    out = os.path.join(path, "_compacted", uuid.uuid4().hex)
    lines.write.partitionBy("bucket").parquet(out)
    written = (snapshot.written - set(old)) | set(spark.read.schema(LINE_SCHEMA).parquet(out).inputFiles())
    replaced = snapshot.replaced | set(old)
    rows = spark.createDataFrame([(f, True) for f in written] + [(f, False) for f in replaced], "file string, live boolean")
    rows.coalesce(1).write.parquet(os.path.join(path, "_snapshots", f"n={snapshot.number + 1}"))
    return len(crowded)


def replaced_files(spark: SparkSession, path: str) -> list[str]:
    """Files that readers of the last snapshot don't need any more."""
    return sorted(last_snapshot(spark, path).replaced)
