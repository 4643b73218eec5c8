"""Plan shape: filters reach the Parquet scan, small sides are broadcast, ranks are
limited per group before the shuffle, and no Python runs in the batch hot paths."""

from __future__ import annotations

import contextlib
import io

from feedpulse.plans import facts as fact_jobs
from feedpulse.plans import reports


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_range_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(reports.total_events(spark, sf001))
    assert "PushedFilters" in plan and "window_start" in plan.split("PushedFilters", 1)[1]


def test_blocklist_is_broadcast(spark, sf001):
    plan = _plan(reports.top_words(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


def test_word_cap_is_a_group_limit(spark, sf001):
    df = fact_jobs.top_words_per_window(spark, sf001)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def test_no_python_in_batch_facts(spark, sf001):
    for df in (fact_jobs.word_counts(spark, sf001), fact_jobs.event_counts(spark, sf001),
               reports.dashboard_panels(spark, sf001), fact_jobs.late_events_by_hour(spark, sf001)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.top_languages(spark, sf001))
    schema = plan.split("ReadSchema:", 1)[1].split("\n", 1)[0]
    assert "language" in schema
    assert "id" not in schema.replace("window_start", "")
    assert "window_end" not in schema


def test_term_counts_aggregate_partially_before_the_shuffle(spark, sf001):
    plan = _plan(fact_jobs.hashtag_counts(spark, sf001))
    assert plan.count("HashAggregate") >= 2


def test_each_message_is_parsed_once(spark, sf001):
    for df in (fact_jobs.event_counts(spark, sf001), fact_jobs.firehose_to_word_fact(spark, sf001)):
        df.collect()
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain(mode="simple")
        final = out.getvalue().split("== Final Plan ==", 1)[1].split("== Initial Plan ==", 1)[0]
        assert final.count("from_json") == 1
