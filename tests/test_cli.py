"""The command line finds every job and runs one to a Parquet folder."""

from __future__ import annotations

from feedpulse import cli


def test_every_job_is_listed():
    names = set(cli.jobs())
    assert {"dashboard_panels", "event_fact_stream", "merge_word_counts", "post_words"} <= names
    assert "run_feed" not in names and "fact_tables" not in names


def test_run_writes_the_result(spark, sf0001, scratch):
    out = f"{scratch}/total"
    cli.main(["run", "total_events", "--data", sf0001, "--out", out,
              "--param", "start=2026-05-05 00:00:00"])
    assert spark.read.parquet(out).count() == 1
