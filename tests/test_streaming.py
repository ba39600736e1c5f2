"""Structured Streaming behaviour: late rows, watermark movement, sliding windows and resume."""

import json
import os
import tempfile
import uuid

import pytest
from feedpulse.sinks.index import read_index_files
from feedpulse.sources.streams import read_topic_files
from feedpulse.streaming import analytics
from helpers import T0, land, post, topic_table


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def memory_query(spark, df, name):
    return df.writeStream.format("memory").queryName(name).outputMode("append").trigger(processingTime="100 milliseconds").start()


def emitted(spark, name):
    return {(r["window_start_ms"] - T0, r["count"]) for r in spark.table(name).collect()}


def test_late_rows_in_language_counts(spark):
    landing, name = folder(), f"lc_{uuid.uuid4().hex[:8]}"
    land(landing, topic_table([post(1)], first_offset=0))
    q = memory_query(spark, analytics.language_count_stream(read_topic_files(spark, landing)), name)
    try:
        q.processAllAvailable()
        assert emitted(spark, name) == set()
        land(landing, topic_table([post(75)], first_offset=1))
        q.processAllAvailable()
        assert emitted(spark, name) == {(0, 1)}
        land(landing, topic_table([post(2), post(12)], first_offset=2))
        q.processAllAvailable()
        assert emitted(spark, name) == {(0, 1)}
        land(landing, topic_table([post(600)], first_offset=4))
        q.processAllAvailable()
        assert emitted(spark, name) == {(0, 1), (10_000, 1), (70_000, 1)}
    finally:
        q.stop()


def test_filtered_record_still_advances_time(spark):
    landing, name = folder(), f"lc_{uuid.uuid4().hex[:8]}"
    land(landing, topic_table([post(1), post(500, lang=None)]))
    q = memory_query(spark, analytics.language_count_stream(read_topic_files(spark, landing)), name)
    try:
        q.processAllAvailable()
        assert emitted(spark, name) == {(0, 1)}
    finally:
        q.stop()


def test_late_row_in_sliding_windows(spark):
    landing, name = folder(), f"wc_{uuid.uuid4().hex[:8]}"
    land(landing, topic_table([post(1, "x")], first_offset=0))
    q = memory_query(spark, analytics.word_count_stream(read_topic_files(spark, landing)), name)
    try:
        q.processAllAvailable()
        for i, (t, w) in enumerate([(75, "y"), (2, "late"), (600, "z")], start=1):
            land(landing, topic_table([post(t, w)], first_offset=i))
            q.processAllAvailable()
        by_label = {}
        for r in spark.table(name).collect():
            by_label.setdefault((r["window_start_ms"] - T0 + 50_000) // 1000, set()).add(r["word"])
    finally:
        q.stop()
    assert by_label[0] == {"x"}
    for label in (10, 20, 30, 40, 50):
        assert by_label[label] == {"x", "late"}
    for label in (70, 80, 90, 100, 110, 120):
        assert by_label[label] == {"y"}
    assert 60 not in by_label


def test_open_windows_of_a_stopped_stream(spark):
    landing, out, ckpt = folder(), folder(), folder()
    land(landing, topic_table([post(1), post(95), post(99, lang="de"), post(99), post(100, lang=None), post(105)]))

    def run():
        analytics.start_language_counts(read_topic_files(spark, landing), out, ckpt).awaitTermination()

    run()
    for _ in range(2):  # looking changes nothing
        held = {(r.lang, r.window_start_ms - T0, r["count"]) for r in analytics.open_windows(spark, ckpt).collect()}
        assert held == {("en", 90_000, 2), ("de", 90_000, 1), ("en", 100_000, 1)}
    land(landing, topic_table([post(91), post(5_000)], first_offset=6))
    run()
    counts = {(r.lang, r.window_start_ms - T0, r["count"]) for r in spark.read.parquet(out).collect()}
    assert counts == {("en", 0, 1), ("en", 90_000, 3), ("de", 90_000, 1), ("en", 100_000, 1)}


def test_top_words_stream_ranks_closed_windows(spark):
    landing, out, ckpt = folder(), folder(), folder()
    land(landing, topic_table([post(1, "b a a"), post(3, "b c")]))
    land(landing, topic_table([post(10_000, "far")], first_offset=2))
    analytics.start_top_words(read_topic_files(spark, landing), out, ckpt).awaitTermination()
    analytics.start_top_words(read_topic_files(spark, landing), out, ckpt).awaitTermination()
    lists = {r["label_ms"] - T0: [(x["word"], x["count"]) for x in r["top"]] for r in spark.read.parquet(out).collect()}
    assert lists[0] == [("a", 2), ("b", 2), ("c", 1)]
    assert set(lists) == {0, 10_000, 20_000, 30_000, 40_000, 50_000}


def test_ingest_publishes_kept_lines_and_quarantines_rejects(spark):
    from feedpulse.sources.streams import read_feed
    from feedpulse.streaming.ingest import start_ingest

    feed_dir, topic_out, rejects, ckpt = folder(), folder(), folder(), folder()
    # Made-up feed lines: posts (one with null text), a notice, junk, a blank line and truncated JSON.
    lines = ['{"text":"hi","id":1}', '{"text":null}', '{"delete":{"id":2}}', "junk", "   ", '{"text":"cut']
    with open(os.path.join(feed_dir, "lines-1.txt"), "w") as f:
        f.write("\n".join(lines) + "\n")

    def publish(df, batch_id):
        df.write.mode("append").parquet(topic_out)

    q = start_ingest(read_feed(spark, feed_dir), publish, rejects, ckpt)
    q.awaitTermination()
    published = sorted(r["value"].decode("utf-8") if isinstance(r["value"], bytearray) else r["value"]
                       for r in spark.read.parquet(topic_out).collect())
    assert published == sorted(['{"text":"hi","id":1}', '{"text":null}'])
    assert sorted((r["payload"], r["reason"]) for r in spark.read.parquet(rejects).collect()) == sorted(
        [("junk", "bad_json"), ("   ", "empty"), ('{"text":"cut', "bad_json")]
    )
    assert q.lastProgress["observedMetrics"]["ingest"]["kept"] == 2


def test_throughput_log_has_one_row_for_each_batch(spark):
    """Three made-up batches; the second fails after it was logged and runs again."""
    from pyspark.errors import StreamingQueryException

    from feedpulse.sources.streams import read_feed
    from feedpulse.streaming.ingest import start_ingest
    from feedpulse.streaming.throughput_log import ThroughputLog, read_throughput_log

    feed_dir, rejects, ckpt, log = folder(), folder(), folder(), os.path.join(folder(), "log")
    assert read_throughput_log(spark, log).count() == 0
    report, failed = ThroughputLog.report, []

    def report_and_fail(self, batch_id, *sums):
        report(self, batch_id, *sums)
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("stopped halfway through a batch")

    ThroughputLog.report = report_and_fail
    try:
        for k, lines in enumerate((['{"text":"é"}', "junk"], ['{"text":1}'] * 3, ["junk"], ['{"text":2}'])):
            with open(os.path.join(feed_dir, f"lines-{k}.txt"), "w", encoding="utf-8") as f:
                f.write("\n".join(lines) + "\n")
            for _ in range(2):
                try:
                    start_ingest(read_feed(spark, feed_dir), lambda df, i: df.count(), rejects, ckpt, log_path=log).awaitTermination()
                    break
                except StreamingQueryException:
                    assert k == 1
    finally:
        ThroughputLog.report = report
    rows = [(r.batch_id, r.records, r.bytes, r.elapsed_ms) for r in read_throughput_log(spark, log).orderBy("batch_id").collect()]
    assert failed and rows == [(0, 1, 13, None), (1, 3, 30, None), (3, 1, 10, None)]
    run = ThroughputLog(spark, log)
    run.report(4, 10, 1 << 20)
    run.last -= 2
    run.report(5, 10, 1 << 20)
    last = read_throughput_log(spark, log).where("batch_id = 5").first()
    assert last.elapsed_ms >= 2000 and last.records_per_s == pytest.approx(10_000 / last.elapsed_ms)
    assert last.mb_per_s == pytest.approx(1000 / last.elapsed_ms) and last.total_gb == pytest.approx((2 * (1 << 20) + 53) / (1 << 30))


def test_a_repeated_batch_leaves_one_top_list_for_each_label(spark):
    from pyspark.errors import StreamingQueryException

    landing, out, ckpt, failed = folder(), folder(), folder(), []
    land(landing, topic_table([post(1, "b a a"), post(3, "b c"), post(10_000, "far")]))

    def publish(messages, batch_id):
        if messages.count() and not failed:
            failed.append(batch_id)
            raise RuntimeError("stopped after the lists were written")

    with pytest.raises(StreamingQueryException):
        analytics.start_top_words(read_topic_files(spark, landing), out, ckpt, publish=publish).awaitTermination()
    assert spark.read.parquet(out).count() == 6
    analytics.start_top_words(read_topic_files(spark, landing), out, ckpt, publish=publish).awaitTermination()
    labels = sorted(r.label_ms - T0 for r in spark.read.parquet(out).collect())
    assert labels == [0, 10_000, 20_000, 30_000, 40_000, 50_000]


def test_step_functions_on_a_stream_keep_filters_above_the_watermark(spark):
    from feedpulse.operators import steps

    landing, name = folder(), f"steps_{uuid.uuid4().hex[:8]}"
    land(landing, topic_table([post(1), post(500, lang=None)]))
    posts = steps.with_watermark(steps.with_event_time(steps.with_post(read_topic_files(spark, landing))))
    counts = steps.language_counts(steps.keep_with_language(posts))
    q = memory_query(spark, counts, name)
    try:
        q.processAllAvailable()
        assert emitted(spark, name) == {(0, 1)}
    finally:
        q.stop()
