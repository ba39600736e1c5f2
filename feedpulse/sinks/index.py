"""Writing count documents to the search index.

Every document carries an id derived from (lang, window start), so a replay
overwrites documents instead of adding copies.  Requests are sent from the
executors in bulk batches, one connection per partition; nothing is collected
on the driver.  :func:`write_index_files` is the file stand-in used where no
index endpoint is reachable: it appends the same documents, and a reader
keeps the last write per id.
"""

from __future__ import annotations

import json
import os
import time
import urllib.request

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.operators.index import DOC_TYPE, INDEX_NAME
from feedpulse.session import stored


def check_reply(reply: bytes) -> None:
    """Raise if a bulk reply reports documents that were not indexed; the request itself succeeds all the same."""
    answer = json.loads(reply)
    if answer.get("errors"):
        failed = [item for entry in answer.get("items", []) for item in entry.values() if "error" in item]
        raise RuntimeError(f"{len(failed)} documents were not indexed, the first: {failed[:1]}")


def _bulk_sender(endpoint: str, index: str, doc_type: str, batch_size: int, kind: str = "index"):
    """Send ``doc_id`` and ``body`` rows to be indexed, or ``doc_id`` rows to be deleted (``kind="delete"``)."""

    def send(rows):
        def flush(lines):
            if not lines:
                return
            data = ("\n".join(lines) + "\n").encode("utf-8")
            req = urllib.request.Request(
                endpoint.rstrip("/") + "/_bulk", data=data, headers={"Content-Type": "application/x-ndjson"}
            )
            with urllib.request.urlopen(req) as resp:
                check_reply(resp.read())

        lines: list[str] = []
        for k, row in enumerate(rows, 1):
            action = {kind: {"_index": index, "_type": doc_type, "_id": row["doc_id"]}}
            lines.append(json.dumps(action, separators=(",", ":")))
            if kind == "index":
                lines.append(row["body"])
            if k % batch_size == 0:
                flush(lines)
                lines = []
        flush(lines)

    return send


#: What an index answers for a document that it can take later.
BUSY = (429, 503)
DELIVERY = "doc_id STRING, body STRING, outcome STRING, reason STRING, sends INT"


def bulk_client(endpoint: str, index: str = INDEX_NAME, doc_type: str = DOC_TYPE):
    """A function that sends documents (id, body) in one bulk request and returns each one's status and error."""

    def send(docs: list[tuple[str, str]]) -> list[tuple[int, str | None]]:
        lines = []
        for doc_id, body in docs:
            lines += [json.dumps({"index": {"_index": index, "_type": doc_type, "_id": doc_id}}, separators=(",", ":")), body]
        data = ("\n".join(lines) + "\n").encode("utf-8")
        request = urllib.request.Request(endpoint.rstrip("/") + "/_bulk", data=data, headers={"Content-Type": "application/x-ndjson"})
        with urllib.request.urlopen(request) as reply:
            items = [item["index"] for item in json.loads(reply.read())["items"]]
        return [(item["status"], json.dumps(item["error"]) if "error" in item else None) for item in items]

    return send


def deliver(docs: DataFrame, send, batch_size: int = 500, tries: int = 6, pause: float = 1.0) -> DataFrame:
    """Send ``doc_id``/``body`` rows from the executors and report what became of each one.

    ``send`` takes a list of (id, body) and returns a status and an error for each.
    Only documents for which the index was busy are sent again, each time after twice
    the pause, ``tries`` times in all.  Returns doc_id, body, outcome ("indexed" or
    "dead"), reason and sends.  The documents are sent once, when this is called;
    a task that is lost sends its documents again under the same ids.
    """

    def run(batches):
        for batch in batches:
            docs = list(zip(batch.column("doc_id").to_pylist(), batch.column("body").to_pylist(), strict=True))
            for a in range(0, len(docs), batch_size):
                waiting, done = docs[a : a + batch_size], []
                for sends in range(1, tries + 1):
                    busy = []
                    for doc, (status, error) in zip(waiting, send(waiting), strict=True):
                        if status in BUSY and sends < tries:
                            busy.append(doc)
                        else:
                            done.append((*doc, "dead" if error else "indexed", error, sends))
                    if not busy:
                        break
                    waiting = busy
                    time.sleep(pause * 2 ** (sends - 1))
                columns = zip(*done, strict=True)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, _TYPES, strict=True)], _NAMES)

    return stored(docs.select("doc_id", "body").mapInArrow(run, DELIVERY), "delivery")


_NAMES = ["doc_id", "body", "outcome", "reason", "sends"]
_TYPES = [pa.string()] * 4 + [pa.int32()]


def write_dead_letters(delivered: DataFrame, path: str, batch_id: int = 0) -> None:
    """Keep the documents that the index refused for good, with the reason; a batch written again replaces its own."""
    dead = delivered.where("outcome = 'dead'").select("doc_id", "body", "reason", "sends")
    dead.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def write_index(
    docs: DataFrame,
    endpoint: str,
    index: str = INDEX_NAME,
    doc_type: str = DOC_TYPE,
    batch_size: int = 500,
) -> None:
    """Index ``doc_id``/``body`` rows with bulk requests sent from the executors."""
    docs.select("doc_id", "body").foreachPartition(_bulk_sender(endpoint, index, doc_type, batch_size))


def delete_documents(
    docs: DataFrame,
    endpoint: str,
    index: str = INDEX_NAME,
    doc_type: str = DOC_TYPE,
    batch_size: int = 500,
) -> None:
    """Delete the documents named by ``doc_uid`` from the index; those already gone are passed over."""
    ids = docs.select(F.col("doc_uid").alias("doc_id"))
    ids.foreachPartition(_bulk_sender(endpoint, index, doc_type, batch_size, "delete"))


def write_index_files(docs: DataFrame, path: str, batch_id: int = 0) -> None:
    """Append documents to a file stand-in of the index, tagged with the write's batch id."""
    docs.select("doc_id", "body", F.lit(batch_id).cast("bigint").alias("batch_id")).write.mode("append").parquet(path)


def read_index_files(spark: SparkSession, path: str) -> DataFrame:
    """The current documents of a file stand-in: the last write of every id."""
    docs = spark.read.parquet(path)
    w = Window.partitionBy("doc_id").orderBy(F.desc("batch_id"))
    return docs.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch_id")
