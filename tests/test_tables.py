"""Stored-table operations: idempotent appends, upserts, day layout, retention, dedupe.

Posts, authors and ids below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feedpulse import schemas
from feedpulse.operators import tables
from feedpulse.operators.tables import BatchTable
from feedpulse.streaming import outputs

DAY1 = dt.datetime(2026, 1, 8, 12)


def _posts(spark, rows):
    return spark.createDataFrame(rows, schemas.POSTS)


def _post(i, day, text="hello"):
    ts = dt.datetime(2026, 1, day, 12)
    return (i, ts, ts, "post", f"did:test:{i % 3}", "en", "txt", text)


def test_append_same_batch_twice_adds_it_once(spark, scratch):
    stored = _posts(spark, [_post(10, 8), _post(11, 9)])
    table = BatchTable(spark, f"{scratch}/posts", schemas.POSTS, id_col="id", base=stored,
                       by_day=True, day_of="event_ts")
    batch = _posts(spark, [_post(0, 9, "new"), _post(0, 10, "new")]).drop("ingest_ts")
    table.append(batch, 0)
    table.append(batch, 0)
    rows = table.appended().collect()
    assert len(rows) == 4
    ids = [r.id for r in rows]
    assert len(set(ids)) == 4 and min(i for i in ids if i not in (10, 11)) > 11
    assert sorted(r.text for r in rows) == ["hello", "hello", "new", "new"]


def test_write_by_day_round_trip_and_expire(spark, scratch):
    path = tables.start_table(f"{scratch}/posts")
    posts = _posts(spark, [_post(i, d) for i, d in enumerate([8, 9, 10, 10, 11])])
    tables.write_by_day(posts, path, "event_ts")
    assert sorted(d.day for d, _ in tables.day_folders(path)) == [8, 9, 10, 11]
    back = tables.read_by_day(spark, path, schemas.POSTS)
    assert back.drop("day").exceptAll(posts).count() == 0 and back.count() == 5
    removed = tables.expire_days(path, "2026-01-10", 1)
    assert len(removed) == 1 and tables.expire_days(path, "2026-01-10", 1) == []
    left = sorted(r.day.day for r in tables.read_by_day(spark, path, schemas.POSTS).collect())
    assert left == [9, 10, 10, 11]


def test_expire_refuses_tables_it_did_not_start(scratch):
    other = os.path.join(scratch, "someone-elses-table")
    os.makedirs(os.path.join(other, "day=2020-01-01"))
    with pytest.raises(PermissionError):
        tables.expire_days(other, "2026-01-10", 1)
    assert os.path.isdir(os.path.join(other, "day=2020-01-01"))


def test_dedupe_keeps_smallest_id_of_each_copy_group(spark):
    # One post copied many times (a hot group) and a text that differs only in case.
    rows = [_post(i, 8, "same") for i in range(100, 160)] + [_post(5, 8, "Same"), _post(7, 8, None),
                                                              _post(6, 8, None)]
    rows = [(i, ts, ts, "post", "did:test:x", "en", "txt", text)
            for i, ts, _, _, _, _, _, text in rows]
    out = tables.dedupe_posts(_posts(spark, rows).repartition(8))
    got = sorted((r.text or "", r.id) for r in out.collect())
    assert got == [("", 6), ("Same", 5), ("same", 100)]


def test_compact_writes_current_state_by_day(spark, scratch):
    schema = schemas.WORD_FACT
    base = spark.createDataFrame([(DAY1, DAY1, "en", "spark", 1)], schema)
    table = BatchTable(spark, f"{scratch}/changes", schema,
                       key=("window_start", "language", "word"), base=base, by_day=True)
    table.upsert(spark.createDataFrame([(DAY1, DAY1, "en", "spark", 5),
                                        (DAY1, DAY1, "en", "delta", 2)], schema), 0)
    out = table.compact(f"{scratch}/current")
    assert sorted((r.word, r.n) for r in out.collect()) == [("delta", 2), ("spark", 5)]
    assert any(name.startswith("day=") for name in os.listdir(f"{scratch}/current"))
    assert out.where(F.col("n") > 0).count() == 2


def test_compacted_state_replaces_older_batches(spark, scratch):
    schema = schemas.term_fact("hashtag")
    key = ("window_start", "language", "hashtag")
    base = spark.createDataFrame([(7, DAY1, DAY1, "en", "spark", 3)], schema)
    table = BatchTable(spark, f"{scratch}/t", schema, key=key, id_col="id", base=base)
    def row(tag, n):
        return (None, DAY1, DAY1, "en", tag, n)
    table.upsert(spark.createDataFrame([row("spark", 4), row("flink", 1)], schema), 0)
    table.upsert(spark.createDataFrame([row("flink", 2)], schema), 1)
    before = sorted(map(tuple, table.current().collect()))
    table.compact_state(1)
    assert sorted(map(tuple, table.current().collect())) == before
    table.upsert(spark.createDataFrame([row("spark", 9)], schema), 2)
    reopened = BatchTable(spark, f"{scratch}/t", schema, key=key, id_col="id", base=base)
    got = {r.hashtag: (r.n, r.id) for r in reopened.current().collect()}
    assert got["spark"] == (9, 7) and got["flink"][0] == 2
    assert reopened.batches().where(F.col("batch").between(0, 1)).count() == 0


def test_storage_stays_bounded_over_many_micro_batches(spark, scratch):
    schema = schemas.term_fact("hashtag")
    base = spark.createDataFrame([(7, DAY1, DAY1, "en", "spark", 3)], schema)
    table = BatchTable(spark, f"{scratch}/t", schema, key=("window_start", "language", "hashtag"),
                       id_col="id", base=base, by_day=True)
    store, folders = outputs._upsert_and_compact(table, compact_every=3), []
    for n in range(12):
        # Made-up counts; every third micro-batch is empty and still compacts.
        rows = [] if n % 3 == 2 else [(None, DAY1, DAY1, "en", f"tag{n}", n + 1),
                                      (None, DAY1, DAY1, "en", "spark", n + 10)]
        store(spark.createDataFrame(rows, schema), n, len(rows))
        day = tables.day_folders(f"{scratch}/t")[0][1]
        folders.append(len(os.listdir(day.removeprefix("file:"))))
    assert max(folders) <= 4 and len(table.states()) == 2 and table.states()[-1][0] == 11
    got = {r.hashtag: (r.id, r.n) for r in table.current().collect()}
    assert sorted(i for i, _ in got.values()) == list(range(7, 16))
    assert got["spark"] == (7, 20)
