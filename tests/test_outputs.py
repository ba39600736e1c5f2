"""What the jobs write: purged archives, cleaned indexes, conversations, and both jobs in sequence."""

import json
import os

from feedpulse.operators import index as IX
from feedpulse.plans import counts, feed, index, topic
from feedpulse.sinks.index import read_index_files
from feedpulse.sinks.topic import write_topic_files
from feedpulse.sources.streams import read_feed
from feedpulse.streaming.ingest import start_ingest
from conftest import data_dir
from helpers import T0, land, post, topic_table


def tables_of(folder, values, lines=()):
    """A folder of tables: a topic with ``values`` and a feed with the payloads ``lines``, all made up for the test."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    land(os.path.join(folder, "post_messages.parquet"), topic_table(values))
    ids = list(range(len(lines)))
    times = pa.array([T0 * 1000] * len(ids), pa.timestamp("us", tz="UTC"))
    columns = {"line_id": pa.array(ids, pa.int64()), "conn_id": pa.array([1] * len(ids), pa.int32()),
               "seq": pa.array(ids, pa.int64()), "received_at": times, "payload": pa.array(list(lines), pa.string())}
    pq.write_table(pa.table(columns), os.path.join(folder, "feed_lines.parquet"))
    return str(folder)


def test_cleaned_index_has_nothing_left_to_delete(spark, tmp_path):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "index_docs.parquet"))
    usable = IX.stored_counts(docs)
    deleted = index.clean_index(docs, str(tmp_path / "a"))
    cleaned = spark.read.parquet(str(tmp_path / "a"))
    assert deleted.count() + IX.dedupe(usable).count() == usable.count()
    assert cleaned.count() + deleted.count() == docs.count()
    assert index.clean_index(cleaned, str(tmp_path / "b")).count() == 0


def test_merged_index_holds_one_document_for_each_count(spark, tmp_path):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "index_docs.parquet"))
    new = spark.createDataFrame([(5, "en", 0), (6, "xx", 10_000)], "count bigint, lang string, window_start_ms bigint")
    merged = {(r.lang, r.window_start_ms): r["count"] for r in index.merge_index(docs, new, str(tmp_path / "index")).collect()}
    written = IX.body_counts(read_index_files(spark, str(tmp_path / "index")), ["doc_id"]).collect()
    assert merged["en", 0] == 5 and merged["xx", 10_000] == 6
    assert len(written) == len({r.doc_id for r in written}) == len(merged)
    assert {(r.lang, r.window_start_ms): r["count"] for r in written} == merged


def test_repeated_ingest_batch_replaces_its_outputs(spark, tmp_path):
    lines, posts, rejects = (str(tmp_path / name) for name in ("lines", "posts", "rejects"))
    spark.createDataFrame([(post(1),), ("junk",)], "value string").coalesce(1).write.text(lines)
    for run in ("first", "again"):
        publish = lambda df, batch_id: write_topic_files(df, posts, batch_id)
        start_ingest(read_feed(spark, lines), publish, rejects, str(tmp_path / run)).awaitTermination()
        assert [r.value for r in spark.read.parquet(posts).collect()] == [post(1)]
        assert [(r.payload, r.reason) for r in spark.read.parquet(rejects).collect()] == [("junk", "bad_json")]


def test_conversations_follow_replies_in_both_directions(spark, tmp_path):
    links = {1: None, 2: 1, 3: 2, 5: 99, 6: 99, 7: 7, 8: 9, 9: 8, 10: "1"}
    values = [post(i, id=i, in_reply_to_status_id=to) for i, to in links.items()]
    base = tables_of(tmp_path, [*values, post(3, id=10, in_reply_to_status_id=5), "junk"])
    found = {r.post_id: (r.conversation_id, r.posts) for r in topic.reply_conversations(spark, base).collect()}
    assert found == {1: (1, 3), 2: (1, 3), 3: (1, 3), 5: (5, 2), 6: (5, 2), 7: (7, 1), 8: (8, 2), 9: (8, 2), 10: (10, 1)}


def test_posts_without_replies_stand_alone(spark, tmp_path):
    rows = topic.reply_conversations(spark, tables_of(tmp_path, [post(1, id=4), post(1, id=5)])).collect()
    assert sorted(tuple(r) for r in rows) == [(4, 4, 1), (5, 5, 1)]


def test_missing_counts_of_a_stream_show(spark):
    schema = "lang string, window_start_ms bigint, count bigint"
    batch = spark.createDataFrame([("en", 0, 3), ("fr", 0, 1)], schema)
    rows = counts.streamed_against_batch(batch, spark.createDataFrame([("en", 0, 2)], schema)).collect()
    assert sorted(tuple(r) for r in rows) == [("en", 0, 3, 2, 1), ("fr", 0, 1, 0, 1)]
