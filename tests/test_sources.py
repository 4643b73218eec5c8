"""Readers and writers: topic records from Kafka-shaped rows and JSON-line folders,
publishing and reading back, dimension seeding. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from feedpulse.operators.dimensions import write_dimension_tables
from feedpulse.sources import firehose, topic


def test_kafka_rows_map_to_record_columns(spark):
    kafka = spark.createDataFrame(
        [(None, b'{"tipo": "like", "did": "d", "timestamp": 1.0}', "feed", 2, 7, None, 0)],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
        "timestamp TIMESTAMP, timestampType INT")
    records = topic.from_kafka(kafka)
    assert records.columns == ["msg_offset", "topic_partition", "topic", "msg_key", "value",
                               "broker_ts"]
    row = topic.decode(records).first()
    assert (row.topic_partition, row.msg_offset, row.event_type) == (2, 7, "like")


def test_publish_then_read_json_lines(spark, scratch):
    line = json.dumps({"did": "did:test:a", "time_us": 5_000_000, "kind": "commit",
                       "commit": {"operation": "create", "collection": "app.bsky.feed.post",
                                  "record": {"text": "hi\u0000 there", "langs": ["en"]}}})
    lines = spark.createDataFrame([(1, None, line)], "seq BIGINT, recv_ts TIMESTAMP, line STRING")
    topic.publish(firehose.as_topic_value(firehose.collect(lines)), fmt="text",
                  path=f"{scratch}/topic")
    back = topic.decode(topic.read_records(spark, f"{scratch}/topic", fmt="text"), keep=())
    row = back.first()
    assert (row.event_type, row.author_id, row.text, row.langs) == (
        "post", "did:test:a", "hi\u0000 there", ["en"])
    assert row.event_ts == dt.datetime(1970, 1, 1, 0, 0, 5)


def test_dimension_seeding_is_repeatable(spark, scratch):
    write_dimension_tables(spark, scratch)
    write_dimension_tables(spark, scratch)
    langs = spark.read.parquet(f"{scratch}/language")
    assert langs.count() == 34
    assert langs.where(F.col("code") == "und").first().label == "Indefinido"
    assert spark.read.parquet(f"{scratch}/content_type").count() == 6
    assert spark.read.parquet(f"{scratch}/event_type").count() == 5
