"""Archives as they come from elsewhere: named .gz, with damaged and cut records."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from feedpulse.llm import warc


def packed(page: int, **change) -> bytes:
    body = random.Random(page).randbytes(500).hex().encode()
    return warc.record("response", str(page), "http://a.example/", "2026-01-01T00:00:00Z", "00",
                       change.get("size", len(body)), body, None)


def read_pages(spark, folder, split="4000"):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        return (warc.read(spark, folder).withColumn("page", warc.page_of("record_id").cast("int"))
                .select("page", "payload", F.spark_partition_id().alias("task")).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_gz_archives_are_read_by_many_tasks(spark, scratch):
    with open(os.path.join(scratch, "crawl-1.warc.gz"), "wb") as f:
        f.write(b"".join(map(packed, range(80))))
    rows = read_pages(spark, scratch)
    assert sorted(r["page"] for r in rows) == list(range(80))
    assert len({r["task"] for r in rows}) > 5


def test_damaged_record_costs_only_itself(spark, scratch):
    # Deliberately corrupted for the test: bytes overwritten in one record, another one cut short.
    members = [bytearray(packed(i)) for i in range(40)]
    members[7][200:260] = bytes(60)
    del members[20][300:]
    with open(os.path.join(scratch, "broken.warc.gz"), "wb") as f:
        f.write(b"".join(members))
    for split in ("4000", "100000000"):
        rows = read_pages(spark, scratch, split)
        assert sorted(r["page"] for r in rows) == [i for i in range(40) if i not in (7, 20)]
        assert all(bytes(r["payload"]) == random.Random(r["page"]).randbytes(500).hex().encode()
                   for r in rows)


def test_lengths_that_are_no_numbers():
    head = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: many\r\n\r\n"
    row = warc.parsed(head + b"HTTP/1.1 200 OK\r\nContent-Length: x\r\n\r\nbody")
    assert (row[5], row[6]) == (4, b"body")
