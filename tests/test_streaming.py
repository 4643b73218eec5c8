"""Streaming behaviour: watermark and output modes per micro-batch, restart, replay.

One made-up author likes things at fixed seconds after 2024-01-01 00:00 UTC; each
list of times is one file and one micro-batch.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import duck
from feedpulse import schemas
from feedpulse.functions import constants as C
from feedpulse.operators import facts
from feedpulse.operators.tables import BatchTable
from feedpulse.plans import reports, sql_parts, streams
from feedpulse.plans import tables as table_jobs
from feedpulse.plans.common import WEEK_END, WEEK_START
from feedpulse.sources import topic
from feedpulse.streaming import outputs

T0 = 1_704_067_200  # 2024-01-01 00:00:00 UTC

BATCHES = [[0, 10, 29, 30], [100], [5], [200], [15, 95, 135], [400]]

# Window start (seconds after T0) → count, as emitted by each micro-batch.
UPDATE = [{0: 3, 30: 1}, {90: 1}, {0: 4}, {180: 1}, {90: 2, 120: 1}, {390: 1}, {}]
APPEND = [{}, {}, {0: 4}, {}, {30: 1, 90: 2}, {}, {120: 1, 180: 1}]


def _write_batches(spark, folder, batches, first=0):
    os.makedirs(folder, exist_ok=True)
    for i, times in enumerate(batches, start=first):
        rows = [(i * 100 + j, 0, "feed", None,
                 json.dumps({"tipo": "like", "did": "did:test:a", "timestamp": float(T0 + t)})
                 .encode(), None) for j, t in enumerate(times)]
        path = f"{folder}/batch-{i:03d}"
        spark.createDataFrame(rows, schemas.TOPIC_RECORDS).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000 + i, 1_000_000 + i))


def _emissions(spark, source, checkpoint, mode):
    seen = []
    records = topic.read_records_stream(spark, f"{source}/batch-*", max_files_per_trigger=1)
    counts = facts.event_counts(outputs.clean_stream(records), watermark=C.WATERMARK)

    def keep(df, batch_id):
        seen.append((batch_id, {int(r.window_start.timestamp()) - T0: r.n
                                for r in df.collect()}))

    query = (counts.writeStream.outputMode(mode).foreachBatch(keep)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return [e for _, e in sorted(seen)]


def test_update_and_append_modes_follow_the_watermark(spark, scratch):
    _write_batches(spark, f"{scratch}/in", BATCHES)
    update = _emissions(spark, f"{scratch}/in", f"{scratch}/ck-update", "update")
    append = _emissions(spark, f"{scratch}/in", f"{scratch}/ck-append", "append")
    assert [e for e in update if e] == [e for e in UPDATE if e]
    assert [e for e in append if e] == [e for e in APPEND if e]


def _event_table(spark, path):
    return BatchTable(spark, path, schemas.EVENT_FACT, key=schemas.EVENT_FACT_KEY, id_col="id")


def _final(table):
    return {int(r.window_start.timestamp()) - T0: (r.n, r.id) for r in table.current().collect()}


def _run_event_output(spark, source, table, checkpoint, compact_every=None):
    records = topic.read_records_stream(spark, f"{source}/batch-*", max_files_per_trigger=1)
    writer = outputs.event_fact(outputs.clean_stream(records), table, compact_every=compact_every)
    query = outputs.start(writer, "event", checkpoint, outputs.RUN_TO_END)
    query.awaitTermination()


def test_restart_resumes_offsets_and_state(spark, scratch):
    whole = _event_table(spark, f"{scratch}/whole")
    _write_batches(spark, f"{scratch}/all", BATCHES)
    _run_event_output(spark, f"{scratch}/all", whole, f"{scratch}/ck-whole")

    parts = _event_table(spark, f"{scratch}/parts")
    _write_batches(spark, f"{scratch}/in", BATCHES[:3])
    _run_event_output(spark, f"{scratch}/in", parts, f"{scratch}/ck-parts")
    _write_batches(spark, f"{scratch}/in", BATCHES[3:], first=3)
    _run_event_output(spark, f"{scratch}/in", parts, f"{scratch}/ck-parts")

    compacted = _event_table(spark, f"{scratch}/compacted")
    _run_event_output(spark, f"{scratch}/all", compacted, f"{scratch}/ck-compacted",
                      compact_every=2)

    want = {0: 4, 30: 1, 90: 2, 120: 1, 180: 1, 390: 1}
    assert {k: v[0] for k, v in _final(whole).items()} == want
    assert {k: v[0] for k, v in _final(parts).items()} == want
    assert {k: v[0] for k, v in _final(compacted).items()} == want
    assert len(compacted.states()) >= 2
    ids = [v[1] for v in _final(parts).values()]
    assert len(set(ids)) == len(ids)


def test_replayed_upsert_batch_changes_nothing(spark, scratch):
    table = _event_table(spark, f"{scratch}/t")
    rows = spark.createDataFrame(
        [(None, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, 30), "like", "na", "na", 3)],
        schemas.EVENT_FACT)
    table.upsert(rows, 0)
    first = _final(table)
    table.upsert(rows.withColumn("n", F.lit(4).cast("long")), 1)
    table.upsert(rows.withColumn("n", F.lit(4).cast("long")), 1)
    after = _final(table)
    assert len(after) == 1
    assert after[0][0] == 4 and after[0][1] == first[0][1]


def test_many_micro_batches_stay_within_the_watermark_bound(spark, sf001, scratch):
    """The stored topic split into arrival-ordered files, one micro-batch each: every
    count is at most the batch count and short only by rows the watermark dropped."""
    records = spark.read.parquet(f"{sf001}/bronze_messages.parquet")
    ranked = records.withColumn("part", F.ntile(6).over(Window.orderBy("broker_ts", "msg_offset")))
    for i in range(1, 7):
        path = f"{scratch}/in/batch-{i:03d}"
        ranked.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000 + i, 1_000_000 + i))

    table = _event_table(spark, f"{scratch}/fact")
    _run_event_output(spark, f"{scratch}/in", table, f"{scratch}/ck")
    streamed = {tuple(r[:4]): r.n for r in table.current().select(
        "window_start", "event_type", "language", "content_type", "n").collect()}

    key = ["window_start", "event_type", "language", "content_type"]
    counted, must = {}, {}
    watermark = None
    for i in range(1, 7):
        batch = outputs.clean_stream(
            topic.read_records(spark, f"{scratch}/in/batch-{i:03d}"))
        windows = facts.event_counts(batch).collect()
        for r in windows:
            k = tuple(r[c] for c in key)
            counted[k] = counted.get(k, 0) + r.n
            if watermark is None or r.window_end > watermark:
                must[k] = must.get(k, 0) + r.n
        top = batch.agg(F.max("event_ts")).first()[0]
        if top is not None:
            mark = top - dt.timedelta(seconds=60)
            watermark = mark if watermark is None else max(watermark, mark)
    for k, n in counted.items():
        got = streamed.get(k, 0)
        assert must.get(k, 0) <= got <= n, k
    assert set(streamed) <= set(counted)


def test_hashtag_stream_bound_uses_hashtag_times_only(spark, sf001, scratch):
    """Only hashtag occurrences move the hashtag fact's watermark; counts stay within
    what that watermark allows to be dropped."""
    from feedpulse.operators import enrich, terms

    records = spark.read.parquet(f"{sf001}/bronze_messages.parquet")
    ranked = records.withColumn("part", F.ntile(4).over(Window.orderBy("broker_ts", "msg_offset")))
    for i in range(1, 5):
        path = f"{scratch}/in/batch-{i:03d}"
        ranked.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000 + i, 1_000_000 + i))

    schema = schemas.term_fact("hashtag")
    table = BatchTable(spark, f"{scratch}/fact", schema, key=schemas.term_fact_key("hashtag"),
                       id_col="id")
    stream = topic.read_records_stream(spark, f"{scratch}/in/batch-*", max_files_per_trigger=1)
    query = outputs.start(outputs.term_fact(outputs.clean_stream(stream), "hashtag", table,
                                            compact_every=None),
                          "hashtag", f"{scratch}/ck", outputs.RUN_TO_END)
    query.awaitTermination()
    streamed = {(r.window_start, r.language, r.hashtag): r.n for r in table.current().collect()}

    counted, must, watermark = {}, {}, None
    for i in range(1, 5):
        clean = outputs.clean_stream(topic.read_records(spark, f"{scratch}/in/batch-{i:03d}"))
        occ = terms.occurrences(enrich.posts(clean, require_text=True), "hashtag",
                                keep=("event_ts", "language"))
        for r in facts.term_counts(occ, "hashtag").collect():
            k = (r.window_start, r.language, r.hashtag)
            counted[k] = counted.get(k, 0) + r.n
            if watermark is None or r.window_end > watermark:
                must[k] = must.get(k, 0) + r.n
        top = occ.agg(F.max("event_ts")).first()[0]
        if top is not None:
            mark = top - dt.timedelta(seconds=60)
            watermark = mark if watermark is None else max(watermark, mark)
    for k, n in counted.items():
        assert must.get(k, 0) <= streamed.get(k, 0) <= n, k
    assert set(streamed) <= set(counted)


def test_live_dashboard_counts_streamed_events(spark, sf001):
    live = {(r.panel, r.item): r.n for r in streams.live_dashboard_panels(spark, sf001).collect()}
    week = sql_parts.in_range(WEEK_START, WEEK_END)
    (total,), = duck(sf001).execute(
        f"SELECT sum(n) FROM ({table_jobs.EVENT_FACT_UPSERTED_SQL}) WHERE {week}").fetchall()
    stored = reports.total_events(spark, sf001, WEEK_START, WEEK_END).first()[0]
    assert live["total", None] == total != stored
