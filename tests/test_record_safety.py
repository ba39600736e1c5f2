"""Records are neither lost nor doubled by file splits, late arrival or failed requests."""

import pytest

from feedpulse.functions import json as J
from feedpulse.operators import records
from feedpulse.sinks.index import check_reply
from helpers import land, post, topic_table


def test_copies_are_found_under_another_split(spark, tmp_path):
    for k in range(4):
        land(str(tmp_path), topic_table([post(s) for s in range(50)], first_offset=25 * k))
    kept = records.text_records(spark.read.parquet(str(tmp_path)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert sorted(r.offset for r in kept.collect()) == list(range(125))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_only_digits_make_a_time(spark):
    rows = spark.createDataFrame([('{"t":"12"}',), ('{"t":"12\\n"}',), ('{"t":12}{"t":1}',)], "value string")
    times = rows.select(J.digits_or_int(J.parse_value(rows.value), "$.t").alias("t")).collect()
    assert [r.t for r in times] == [12, None, None]


def test_bulk_errors_are_raised():
    check_reply(b'{"errors":false,"items":[]}')
    with pytest.raises(RuntimeError, match="1 documents"):
        check_reply(b'{"errors":true,"items":[{"index":{"_id":"a","error":{"type":"x"}}}]}')
