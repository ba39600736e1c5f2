"""Language counts that keep the records they drop.

Spark's own window count forgets a record whose window has closed.  The query here
counts the same windows with event-time timers and passes such records on, so one
output holds both: ``kind=count`` has the counts of closed windows, ``kind=dropped``
the records that came too late for theirs.  The file sink commits each batch once,
so neither loses or repeats a row when a batch runs again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from feedpulse.functions.time import window_start
from feedpulse.operators.windows import TEN_SECONDS_MS
from feedpulse.session import prepare_streaming
from feedpulse.streaming import analytics

# Records are dealt over so many counters, whatever their window; readers add up their counts.
SHARDS = 16
SCHEMA = "lang STRING, window_start_ms BIGINT, count BIGINT, partition INT, offset BIGINT, kind STRING"


class WindowCounter(StatefulProcessor):
    """Counts one shard's records by language and window until the watermark closes the window; later records are passed on.

    A shard keeps the counts of all its open windows in one value, so a batch reads
    and writes the state once for each shard, however many windows its records fall in.
    """

    def init(self, handle) -> None:
        self.handle = handle
        self.open = handle.getValueState("open", "langs ARRAY<STRING>, starts ARRAY<BIGINT>, counts ARRAY<BIGINT>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        closed = timerValues.getCurrentWatermarkInMs() - TEN_SECONDS_MS
        counts = self._counts()
        for batch in rows:
            late = batch["window_start_ms"] <= closed
            if late.any():
                yield batch[late].assign(count=1, kind="dropped")[self.columns()]
            kept = batch[~late]
            counts.update(zip(kept["lang"], kept["window_start_ms"].tolist(), strict=True))
        self._keep(counts)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        closed = timerValues.getCurrentWatermarkInMs() - TEN_SECONDS_MS
        counts = self._counts()
        done = [(lang, start, n) for (lang, start), n in counts.items() if start <= closed]
        if done:
            self._keep(Counter({window: n for window, n in counts.items() if window[1] > closed}))
            rows = pd.DataFrame(done, columns=["lang", "window_start_ms", "count"]).assign(partition=None, offset=None, kind="count")
            yield rows.astype({"partition": "Int32", "offset": "Int64"})[self.columns()]

    def _counts(self) -> Counter:
        """The open windows' counts by language and window start."""
        langs, starts, counts = self.open.get() or ([], [], [])
        return Counter(dict(zip(zip(langs, starts, strict=True), counts, strict=True)))

    def _keep(self, counts: Counter) -> None:
        """Store the counts and wake up when the first of their windows ends."""
        if not counts:
            self.open.clear()
            return
        langs, starts = zip(*counts, strict=True)
        self.open.update((list(langs), list(starts), list(counts.values())))
        self.handle.registerTimer(min(starts) + TEN_SECONDS_MS)

    def close(self) -> None:
        pass

    @staticmethod
    def columns() -> list[str]:
        return [field.split()[0] for field in SCHEMA.split(", ")]


def counts_and_drops(messages: DataFrame, delay: str = analytics.WATERMARK, shards: int = SHARDS) -> DataFrame:
    """The stream of closed windows' counts and of dropped records, told apart by ``kind``.

    Records without a language are in neither, but advance the watermark.  The
    event time itself isn't handed to the counter: Spark would drop late rows by it.
    """
    d = analytics.stamped(messages, ["has_lang", "user_lang"], delay=delay)
    d = d.where(F.col("has_lang") | F.col("event_time").isNull()).select(
        "partition",
        "offset",
        F.col("user_lang").alias("lang"),
        window_start(F.col("event_ms"), TEN_SECONDS_MS).alias("window_start_ms"),
        F.pmod("offset", F.lit(shards)).alias("shard"),
    )
    return d.groupBy("shard").transformWithStateInPandas(WindowCounter(), SCHEMA, "append", "EventTime")


def start_counts_and_drops(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write closed counts and dropped records below ``path``.

    Every partition opens a state store in every batch, so the query has no more
    partitions than shards.
    """
    conf, partitions = prepare_streaming(messages.sparkSession).conf, "spark.sql.shuffle.partitions"
    before = conf.get(partitions)
    writer = counts_and_drops(messages).writeStream.format("parquet").partitionBy("kind")
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or analytics.AVAILABLE_NOW))
    conf.set(partitions, str(min(int(before), SHARDS)))
    try:
        return writer.start(path)
    finally:
        conf.set(partitions, before)


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path)


def streamed_counts(spark: SparkSession, path: str) -> DataFrame:
    """The counts as the stream delivered them: lang, window_start_ms, count."""
    return _sums(_read(spark, path).where("kind = 'count'"))


def dropped_records(spark: SparkSession, path: str) -> DataFrame:
    """The records that no count holds: partition, offset, lang, window_start_ms."""
    return _read(spark, path).where("kind = 'dropped'").select("partition", "offset", "lang", "window_start_ms")


def repaired_counts(spark: SparkSession, path: str) -> DataFrame:
    """The counts with the dropped records added to their windows, as a batch count finds them."""
    return _sums(_read(spark, path))


def _sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("lang", "window_start_ms").agg(F.sum("count").alias("count"))
