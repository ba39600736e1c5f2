"""Sink payloads: bulk index requests, topic messages and the file stand-in of the index."""

import json
import tempfile
from types import SimpleNamespace

from pyspark.sql import functions as F

from feedpulse.operators import index as IX
from feedpulse.plans.counts import language_counts_of
from feedpulse.sinks import index as sink_index
from feedpulse.sinks import topic as sink_topic
from feedpulse.sources.streams import read_topic
from helpers import messages, post


class _Captured:
    def __init__(self):
        self.requests = []

    def urlopen(self, req):
        self.requests.append((req.full_url, req.data.decode("utf-8")))

        class _Resp:
            def __enter__(self):
                return self

            def __exit__(self, *exc):
                return False

            def read(self):
                return b"{}"

        return _Resp()


def test_bulk_requests_carry_ids_and_bodies(spark, monkeypatch):
    captured = _Captured()
    monkeypatch.setattr(sink_index.urllib.request, "urlopen", captured.urlopen)
    docs = IX.index_documents(language_counts_of(messages(spark, [post(1), post(2), post(15, lang="de")])))
    rows = [r.asDict() for r in docs.select("doc_id", "body").collect()]
    send = sink_index._bulk_sender("http://index.invalid:9200", "post-stats", "stats", batch_size=1)
    send(iter(rows))
    assert len(captured.requests) == 2
    for url, payload in captured.requests:
        assert url == "http://index.invalid:9200/_bulk"
        action, body = payload.rstrip("\n").split("\n")
        action = json.loads(action)["index"]
        assert action["_index"] == "post-stats" and action["_type"] == "stats"
        assert action["_id"] in {r["doc_id"] for r in rows}
        assert body in {r["body"] for r in rows}


def test_delete_requests_name_only_the_documents(monkeypatch):
    captured = _Captured()
    monkeypatch.setattr(sink_index.urllib.request, "urlopen", captured.urlopen)
    sink_index._bulk_sender("http://index.invalid:9200", "post-stats", "stats", 2, "delete")([{"doc_id": x} for x in "abc"])
    sent = [json.loads(line)["delete"]["_id"] for _, data in captured.requests for line in data.splitlines()]
    assert len(captured.requests) == 2 and sent == ["a", "b", "c"]


def test_index_file_stand_in_keeps_last_write_per_id(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = IX.index_documents(language_counts_of(messages(spark, [post(1), post(2)])))
    sink_index.write_index_files(docs, path, batch_id=0)
    sink_index.write_index_files(docs, path, batch_id=1)
    current = sink_index.read_index_files(spark, path).collect()
    assert len(current) == 1 and json.loads(current[0]["body"])["count"] == 2


def test_topic_messages_are_utf8_values(spark):
    df = spark.createDataFrame([("héllo",)], "value string")
    row = sink_topic.as_messages(df).first()
    assert bytes(row["value"]) == "héllo".encode("utf-8")



class _Connector:
    """Stands in for Spark's reader and writers and keeps the options it is given."""

    def __init__(self, rows=None):
        self.options, self.rows = {}, rows

    def format(self, name):
        return self.option("format", name)

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self.rows

    save = start = load


def test_topic_is_read_from_the_earliest_offset(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    rows = spark.createDataFrame([(None, "é".encode(), "posts", 3, 7, None, 0)], schema)
    connector = _Connector(rows)
    read = read_topic(SimpleNamespace(readStream=connector), "broker:9092", "posts")
    assert connector.options == {
        "format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "posts", "startingOffsets": "earliest",
    }
    assert read.first().asDict() == {"topic": "posts", "partition": 3, "offset": 7, "msg_ts": None, "msg_key": None, "value": "é"}


def test_topic_writers_name_broker_topic_and_checkpoint(spark):
    connector = _Connector()
    df = SimpleNamespace(select=lambda *columns: SimpleNamespace(write=connector, writeStream=connector))
    sink_topic.write_topic(df, "broker:9092", "words")
    expected = {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "topic": "words"}
    assert connector.options == expected
    sink_topic.stream_topic(df, "broker:9092", "words", "/checkpoints/words")
    assert connector.options == {**expected, "checkpointLocation": "/checkpoints/words"}


def test_only_refused_documents_stay_behind(spark, tmp_path):
    """499 made-up documents are indexed and one is listed; busy ones are sent again after growing pauses."""

    def index(docs):
        return [(400, "bad") if i == "7" else (429, "busy") if i == "8" and len(docs) > 1 else (201, None) for i, _ in docs]

    docs = spark.createDataFrame([(str(i), "{}") for i in range(500)], "doc_id string, body string").coalesce(1)
    found = sink_index.deliver(docs, index, pause=0.01)
    assert {(r.outcome, r.sends, r.n) for r in found.groupBy("outcome", "sends").agg(F.count("*").alias("n")).collect()} == {
        ("indexed", 1, 498), ("indexed", 2, 1), ("dead", 1, 1)
    }
    for _ in range(2):
        sink_index.write_dead_letters(found, str(tmp_path), 3)
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path)).collect()] == [("7", "{}", "bad", 1, 3)]
    busy = sink_index.deliver(docs.limit(2), lambda docs: [(503, "busy")] * len(docs), tries=3, pause=0.01).collect()
    assert [(r.outcome, r.reason, r.sends) for r in busy] == [("dead", "busy", 3)] * 2
    assert sink_index.deliver(docs.limit(0), index).count() == 0


def test_bulk_replies_are_read_for_each_document(monkeypatch):
    import io

    sent = []

    def reply(request):
        sent.append(request.data.decode())
        return io.BytesIO(b'{"errors":true,"items":[{"index":{"status":201}},{"index":{"status":400,"error":{"type":"x"}}}]}')

    monkeypatch.setattr(sink_index.urllib.request, "urlopen", reply)
    assert sink_index.bulk_client("http://index.invalid:9200")([("a", "{}"), ("b", "[]")]) == [(201, None), (400, '{"type": "x"}')]
    assert sent[0].split("\n")[1::2] == ["{}", "[]"]
