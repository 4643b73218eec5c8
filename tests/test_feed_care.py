"""Jobs that look after the feed: retention, lateness, quarantine, compaction, rewritten days.

Messages and times below are made up for the tests; some messages are broken on purpose.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import diff, duck, rows_of_sql
from feedpulse import schemas
from feedpulse.operators.day_tables import DayTable, compact
from feedpulse.operators.quarantine import unusable
from feedpulse.operators.tables import BatchTable, start_table
from feedpulse.plans import ingest, streams, tables
from feedpulse.plans.common import table
from feedpulse.sources import topic
from feedpulse.streaming import outputs
from feedpulse.streaming.retention import DailyRetention, posts_with_retention

KEY = ("window_start", "language", "hashtag")
UTC = dt.timezone.utc


def folders(data_root):
    return [os.path.join(data_root, "sf0.01"), os.path.join(data_root, "odd")]


def test_every_message_is_an_event_or_in_quarantine(spark, data_root):
    for data in folders(data_root):
        bad = ingest.quarantine_topic_messages(spark, data)
        assert diff(bad.select("topic_partition", "msg_offset"), duck(data),
                    ingest.UNUSABLE_POSITIONS_SQL) == ""


def test_reasons_of_the_quarantine(spark):
    good = {"tipo": "like", "did": "d", "timestamp": 0.0}
    cases = [(json.dumps(good), None), (json.dumps(good | {"langs": 3, "texto": 4}), None),
             (json.dumps(good) + "]", "json"), (json.dumps(good) + "] }", "json"),
             (json.dumps(good) * 2, "json"), (json.dumps(good)[:-1], "json"), ("", "json"),
             ("[1]", "json"), ("null", "json"), (str(good), "json"), ("{}", "type"),
             (json.dumps(good | {"tipo": 1, "did": None}), "type"),
             (json.dumps(good | {"did": None, "timestamp": "1"}), "author"),
             (json.dumps(good | {"timestamp": "1"}), "time"),
             (json.dumps(good | {"timestamp": 1e300}), "time"),
             (json.dumps(good | {"timestamp": 9.2e12}), None)]
    rows = [(i, 0, "t", None, text.encode(), None) for i, (text, _) in enumerate(cases)]
    rows.append((len(rows), 0, "t", None, b'{"tipo": "\xff"}', None))
    records = spark.createDataFrame(rows, schemas.TOPIC_RECORDS)
    got = {r["msg_offset"]: (r["reason"], bytes(r["value"])) for r in unusable(records).collect()}
    expected = {i: (reason, text.encode()) for i, (text, reason) in enumerate(cases) if reason}
    assert got == expected | {len(cases): ("json", b'{"tipo": "\xff"}')}


def test_compacted_facts_and_a_second_run(spark, data_root):
    for data in folders(data_root):
        got = tables.compact_facts(spark, data)
        stored = {(f, r["id"]) for f in ("event", "hashtag", "domain")
                  for r in table(spark, data, f"{f}_fact").select("id").collect()}
        names, expected = rows_of_sql(duck(data), tables.COMPACT_FACTS_SQL)
        assert got.columns == names
        new = [r for r in got.collect() if r["id"] is not None and (r["fact"], r["id"]) not in stored]
        assert len({(r["fact"], r["id"]) for r in new}) == len(new)
        # New ids are open: compared without them.
        known = F.when(F.col("id").isin([r["id"] for r in new] or [-1]), None).otherwise(F.col("id"))
        if len(new) < 5000:
            assert diff(got.withColumn("id", known), duck(data), tables.COMPACT_FACTS_SQL) == ""
        assert got.count() == sum(expected.values())


def tag(day, name, n, batch=None, id_=None):
    at = dt.datetime(2026, 1, day, 12)
    row = (at, at, "en", name, n)
    return ((id_,) + row) if batch is None else row + (batch,)


def test_compacting_again_changes_nothing(spark, scratch):
    schema = schemas.term_fact("hashtag")
    stored = spark.createDataFrame([tag(1, "a", 5, id_=3), tag(1, "a", 9, id_=7), tag(2, "b", 1, id_=4)],
                                   schema)
    changes = spark.createDataFrame(
        [tag(1, "c", k, batch=k) for k in range(40)] + [tag(2, "b", 0, batch=2)] * 2,
        "window_start timestamp, window_end timestamp, language string, hashtag string, n long, "
        "batch long")
    once = compact(stored, changes, f"{scratch}/once", KEY, "id")
    assert sorted((r["hashtag"], r["id"], r["n"]) for r in once.collect()) == [
        ("a", 3, 5), ("b", 4, 0), ("c", 8, 39)]
    again = compact(once.drop("day"), changes, f"{scratch}/again", KEY, "id")
    assert sorted(again.collect()) == sorted(once.collect())
    files = [len([f for f in os.listdir(f"{scratch}/once/{d}") if f.endswith(".parquet")])
             for d in os.listdir(f"{scratch}/once") if d.startswith("day=")]
    assert max(files) <= 2


def test_an_upsert_writes_only_its_days(spark, scratch):
    schema = schemas.term_fact("hashtag")
    stored = spark.createDataFrame([tag(d, t, d, id_=10 * d + k) for d in (1, 2, 3)
                                    for k, t in enumerate("ab")], schema)
    fact = DayTable(spark, f"{scratch}/fact", schema, KEY, stored, "id")

    def upsert(number, *rows):
        fact.upsert(spark.createDataFrame(rows, schema), number)
        return {(r["window_start"].day, r["hashtag"]): (r["id"], r["n"]) for r in fact.current().collect()}

    now = upsert(0, tag(2, "a", 50), tag(2, "c", 1))
    assert os.listdir(f"{scratch}/fact/batch=0").count("day=2026-01-02") == 1
    assert not any("day=2026-01-01" in d or "day=2026-01-03" in d
                   for d in os.listdir(f"{scratch}/fact/batch=0"))
    assert now[2, "a"] == (20, 50) and now[2, "b"] == (21, 2) and now[2, "c"] == (32, 1) and len(now) == 7
    assert upsert(0, tag(2, "a", 99)) == now        # the same batch again
    now = upsert(1, tag(2, "c", 7), tag(4, "a", 1))
    assert now[2, "c"] == (32, 7) and now[4, "a"] == (33, 1) and len(now) == 8
    assert len(fact.versions()) == 2


def post_rows(days, start=0):
    """Topic records of one micro-batch: posts of these days, received on the last one."""
    rows = []
    for k, day in enumerate(days):
        at = dt.datetime(2026, 1, day, 12, tzinfo=UTC)
        value = json.dumps({"tipo": "post", "did": "d", "timestamp": at.timestamp(), "texto": f"{start}"})
        rows.append((start + k, 0, "t", None, value.encode(), dt.datetime(2026, 1, max(days), 13)))
    return rows


def test_appends_read_no_earlier_batch(spark, scratch, monkeypatch):
    table_ = BatchTable(spark, f"{scratch}/posts", schemas.POSTS, id_col="id", by_day=True,
                        day_of="event_ts")
    stored = spark.createDataFrame(
        [(5, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1), "post", "d", "en", "txt", "x")], schemas.POSTS)
    table_.start_from(stored)
    batch = stored.drop("id", "ingest_ts")
    with monkeypatch.context() as patch:
        for name in ("_written", "batches"):
            patch.setattr(BatchTable, name, lambda *a, **k: pytest.fail("read earlier batches"))
        for number in (0, 1, 1, 2):
            table_.append(batch.union(batch), number)
    assert sorted(r["id"] for r in table_.appended().collect()) == [5, 6, 7, 8, 9, 10, 11]


def test_retention_runs_once_a_day_across_a_restart(spark, scratch):
    def service():
        posts = BatchTable(spark, f"{scratch}/posts", schemas.POSTS, id_col="id", by_day=True,
                           day_of="event_ts")
        retention = DailyRetention([start_table(posts.path)], f"{scratch}/last")
        records = topic.read_records_stream(spark, f"{scratch}/topic/*", max_files_per_trigger=1)
        query = outputs.start(posts_with_retention(records, posts, retention), "posts",
                              f"{scratch}/checkpoint", outputs.RUN_TO_END)
        query.awaitTermination()
        assert query.exception() is None
        return Counter(r["event_ts"].day for r in posts.appended().collect())

    def arrive(name, rows, at):
        path = f"{scratch}/topic/{name}"
        spark.createDataFrame(rows, schemas.TOPIC_RECORDS).coalesce(1).write.parquet(path)
        for file in os.listdir(path):
            os.utime(f"{path}/{file}", (at, at))

    arrive("a", post_rows([3, 4, 5]), 1_000)
    arrive("b", post_rows([1, 5], 10), 1_001)           # a late post stays until the next day
    assert service() == {1: 1, 3: 1, 4: 1, 5: 2}
    arrive("c", post_rows([2, 5], 20), 1_002)           # after a restart on the same day
    assert service() == {1: 1, 2: 1, 3: 1, 4: 1, 5: 3}
    arrive("d", [(9, 0, "t", None, b"{}", dt.datetime(2026, 1, 9))], 1_003)     # no post: nothing
    assert service() == {1: 1, 2: 1, 3: 1, 4: 1, 5: 3}
    arrive("e", post_rows([6], 30), 1_004)
    assert service() == {5: 3, 6: 1}
    assert not any("day=2026-01-03" in d for d in os.listdir(f"{scratch}/posts"))


def decoded_batches(spark, data):
    """Events and arrival days of the stored micro-batches, in plain Python."""
    rows = topic.decode(table(spark, data, "topic_batches"), keep=("batch_id", "broker_ts")).select(
        "batch_id", F.to_date("broker_ts").alias("day"), F.unix_micros("event_ts").alias("us"),
        "event_type", "author_id").collect()
    out = defaultdict(list)
    for r in rows:
        out[r["batch_id"]].append(r)
    return sorted(out.items())


def test_stored_posts_with_retention(spark, sf001):
    def day_of(us):
        return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)).date()

    kept = Counter(r[0] for r in table(spark, sf001, "stored_posts").select(F.to_date("event_ts")).collect())
    last = None
    for _, rows in decoded_batches(spark, sf001):
        posts = [day_of(r["us"]) for r in rows
                 if r["event_type"] == "post" and r["author_id"] is not None and r["us"] is not None]
        today = max(r["day"] for r in rows)
        if posts:
            if last is None or last < today:
                kept = Counter({d: n for d, n in kept.items() if d >= today - dt.timedelta(days=1)})
                last = today
            kept.update(posts)
    got = streams.silver_posts_with_retention(spark, sf001)
    assert Counter(r[0] for r in got.select(F.to_date("event_ts")).collect()) == kept
    assert got.select("id").distinct().count() == sum(kept.values())


def test_lateness_report_counts_what_the_stream_drops(spark, sf001, scratch):
    report = streams.stream_lateness_report(spark, sf001).orderBy("batch_id").collect()
    latest, marks = None, [None]
    for (number, rows), got in zip(decoded_batches(spark, sf001), report, strict=True):
        times = [r["us"] for r in rows if None not in (r["us"], r["event_type"], r["author_id"])]
        mark = None if latest is None else latest // 1000 * 1000 - 60_000_000
        late = [sum(u // 30_000_000 * 30_000_000 + 30_000_000 <= m for u in times) if m is not None else 0
                for m in (mark, marks[-1])]
        shown = got["watermark"] and int(got["watermark"].replace(tzinfo=UTC).timestamp() * 1e6 + .5)
        assert (got["batch_id"], got["messages"], got["events"], got["late"], got["dropped"]) == (
            number, len(rows), len(times), *late)
        assert shown == mark
        marks.append(mark)
        latest = max([*times, *([latest] if latest is not None else [])], default=None)
    # The event fact's own stream leaves out just as many.
    topic.store_batches(table(spark, sf001, "topic_batches"), f"{scratch}/topic")
    fact = BatchTable(spark, f"{scratch}/fact", schemas.EVENT_FACT, key=schemas.EVENT_FACT_KEY,
                      id_col="id")
    clean = outputs.clean_stream(topic.read_batches_stream(spark, f"{scratch}/topic"))
    outputs.start(outputs.event_fact(clean, fact), "event", f"{scratch}/checkpoint",
                  outputs.RUN_TO_END).awaitTermination()
    counted = fact.current().agg(F.sum("n")).first()[0]
    assert sum(r["events"] - r["dropped"] for r in report) == counted
