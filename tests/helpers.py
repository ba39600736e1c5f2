"""Small hand-made topic records for tests."""

from __future__ import annotations

import datetime
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq

T0 = 1704067200000  # 2024-01-01 00:00:00 UTC


def post(seconds: float, text="a", lang="en", **extra) -> str:
    """A made-up post at T0 + seconds, as JSON text; lang=None leaves user.lang out."""
    import json

    obj = {"timestamp_ms": str(int(T0 + seconds * 1000)), "text": text}
    obj["user"] = {} if lang is None else {"lang": lang}
    obj.update(extra)
    return json.dumps(obj)


def topic_table(values: list[str | None], partition: int = 0, first_offset: int = 0, arrival_ms: int | None = None):
    """Topic rows: one per value, consecutive offsets, arrival at ``arrival_ms`` (default T0)."""
    ts = datetime.datetime.fromtimestamp((arrival_ms or T0) / 1000, tz=datetime.timezone.utc)
    n = len(values)
    return pa.table(
        {
            "topic": pa.array(["posts"] * n, pa.string()),
            "partition": pa.array([partition] * n, pa.int32()),
            "offset": pa.array(range(first_offset, first_offset + n), pa.int64()),
            "msg_ts": pa.array([ts] * n, pa.timestamp("us", tz="UTC")),
            "msg_key": pa.array([None] * n, pa.string()),
            "value": pa.array(values, pa.string()),
        }
    )


def land(folder: str, table) -> None:
    """Drop one new file into a landing folder."""
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, f"part-{uuid.uuid4().hex}.parquet"))


def messages(spark, values: list[str | None]):
    """A batch DataFrame of topic rows holding ``values``."""
    schema = "topic string, partition int, offset bigint, msg_ts timestamp, msg_key string, value string"
    return spark.createDataFrame(topic_table(values).to_pandas(), schema)
