"""Jobs whose ids (and ingest times) are open: fixed columns against reference SQL,
ids as properties (unique, stored ids kept, new ids clear of stored ones)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import diff, duck
from feedpulse.plans import streams, tables


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


FACTS = {
    "merge_event_counts": (tables.merge_event_counts, tables.EVENT_FACT_UPSERTED_SQL, "event_fact"),
    "merge_hashtag_counts": (tables.merge_hashtag_counts, tables.HASHTAG_FACT_UPSERTED_SQL,
                             "hashtag_fact"),
    "merge_domain_counts": (tables.merge_domain_counts, tables.DOMAIN_FACT_UPSERTED_SQL,
                            "domain_fact"),
    "event_fact_stream": (streams.event_fact_stream, tables.EVENT_FACT_UPSERTED_SQL, "event_fact"),
    "hashtag_fact_stream": (streams.hashtag_fact_stream, tables.HASHTAG_FACT_UPSERTED_SQL,
                            "hashtag_fact"),
    "domain_fact_stream": (streams.domain_fact_stream, tables.DOMAIN_FACT_UPSERTED_SQL,
                           "domain_fact"),
}


@pytest.mark.parametrize("name", sorted(FACTS))
def test_upserted_fact(spark, sf001, con, name):
    job, sql, stored_name = FACTS[name]
    out = job(spark, sf001)
    assert diff(out.drop("id"), con, sql) == ""
    assert out.select("id").distinct().count() == out.count()
    stored = spark.read.parquet(f"{sf001}/{stored_name}.parquet")
    key = [c for c in stored.columns if c not in ("id", "window_end", "n")]
    kept = out.alias("o").join(stored.alias("s"), key).where(F.col("o.id") != F.col("s.id"))
    assert kept.count() == 0
    top = stored.agg(F.max("id")).first()[0]
    new_keys = out.join(stored, key, "left_anti")
    assert new_keys.where(F.col("id") <= top).count() == 0


def test_bronze_to_silver_posts(spark, sf001, con):
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    out = streams.bronze_to_silver_posts(spark, sf001)
    assert diff(out.drop("id", "ingest_ts"), con, tables.TOPIC_POSTS_SQL) == ""
    assert out.select("id").distinct().count() == out.count()
    assert out.where(F.col("ingest_ts") < F.lit(start)).count() == 0


def test_firehose_to_silver_posts(spark, sf001, con):
    out = tables.firehose_to_silver_posts(spark, sf001)
    assert diff(out.drop("id", "ingest_ts"), con, tables.FIREHOSE_POSTS_SQL) == ""
    assert out.select("id").distinct().count() == out.count()


def test_append_posts_idempotent(spark, sf001, con):
    out = tables.append_posts_idempotent(spark, sf001)
    assert diff(out.drop("id", "ingest_ts"), con, tables.APPENDED_POSTS_SQL) == ""
    assert out.select("id").distinct().count() == out.count()
    stored = spark.read.parquet(f"{sf001}/stored_posts.parquet")
    assert stored.exceptAll(out.select(*stored.columns)).count() == 0


def test_run_feed_outputs_counts_every_output(spark, sf0001):
    rows = {r.output: r.rows for r in streams.run_feed_outputs(spark, sf0001).collect()}
    assert set(rows) == {"posts", "event", "word", "hashtag", "domain"}
    assert all(n > 0 for n in rows.values())
