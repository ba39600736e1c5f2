"""Counts that keep late records, and word counts summed from ten-second panes."""

import os
import tempfile
import time

from feedpulse.sources.streams import read_topic_files
from feedpulse.streaming import analytics, late_posts
from helpers import T0, land, post, topic_table


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_dropped_records_and_counts_hold_every_record_once(spark):
    landing, out, ckpt = folder(), os.path.join(folder(), "out"), folder()
    # Made-up posts. Batch by batch: two windows, one that closes them, late ones, a far record.
    batches = [[post(1), post(2, lang="de"), post(1)], [post(75, lang=None)], [post(3), post(4), post(14), post(16)], [post(600)]]
    offset = 0
    for k, values in enumerate(batches):
        land(landing, topic_table(values, first_offset=offset))
        offset += len(values)
        if k % 2:  # the query stops here and goes on from its checkpoint
            late_posts.start_counts_and_drops(read_topic_files(spark, landing, 1), out, ckpt).awaitTermination()
        time.sleep(0.01)

    def rows(df):
        return {(r.lang, r.window_start_ms - T0): r["count"] for r in df.collect()}

    dropped = sorted((r.offset, r.lang, r.window_start_ms - T0) for r in late_posts.dropped_records(spark, out).collect())
    assert dropped == [(4, "en", 0), (5, "en", 0)]
    assert rows(late_posts.streamed_counts(spark, out)) == {("en", 0): 2, ("de", 0): 1, ("en", 10_000): 2}
    assert rows(late_posts.repaired_counts(spark, out)) == {("en", 0): 4, ("de", 0): 1, ("en", 10_000): 2}


def test_word_counts_from_panes_equal_direct_ones(spark):
    landing = folder()
    land(landing, topic_table([post(1, "a b a"), post(9.999, "a"), post(10, "b"), post(62, "a c"), post(9_000, "far")]))
    found = []
    for panes in (False, True):
        out, ckpt = folder(), folder()
        analytics.start_word_counts(read_topic_files(spark, landing), out, ckpt, panes=panes).awaitTermination()
        found.append(sorted(tuple(r) for r in spark.read.parquet(out).select("window_start_ms", "word", "count").collect()))
    assert found[0] == found[1] and (T0, "a", 3) in found[0]


def test_the_count_stream_opens_no_more_state_stores_than_it_has_shards(spark):
    landing, ckpt, key = folder(), folder(), "spark.sql.shuffle.partitions"
    # Made-up posts of three windows and two languages.
    land(landing, topic_table([post(1), post(12), post(25, lang="de"), post(26)]))
    before = spark.conf.get(key)
    spark.conf.set(key, "40")
    try:
        late_posts.start_counts_and_drops(read_topic_files(spark, landing), os.path.join(folder(), "out"), ckpt).awaitTermination()
        assert spark.conf.get(key) == "40"
    finally:
        spark.conf.set(key, before)
    state = spark.read.format("state-metadata").load(ckpt).collect()
    assert {r.numPartitions for r in state} == {late_posts.SHARDS}
