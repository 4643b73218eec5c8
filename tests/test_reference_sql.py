"""Every batch job equals its reference SQL (DuckDB) on the stored tables, as a multiset."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck
from feedpulse.plans import facts, ingest, reports, streams, tables

CASES = {
    "created_commits": (ingest.created_commits, ingest.CREATED_COMMITS_SQL),
    "label_collections": (ingest.label_collections, ingest.LABEL_COLLECTIONS_SQL),
    "firehose_event_totals": (ingest.firehose_event_totals, ingest.FIREHOSE_EVENT_TOTALS_SQL),
    "decode_bronze": (ingest.decode_bronze, ingest.DECODE_BRONZE_SQL),
    "clean_events": (ingest.clean_events, ingest.CLEAN_EVENTS_SQL),
    "firehose_clean_events": (ingest.firehose_clean_events, ingest.FIREHOSE_CLEAN_EVENTS_SQL),
    "post_words": (ingest.post_words, ingest.POST_WORDS_SQL),
    "post_hashtags": (ingest.post_hashtags, ingest.POST_HASHTAGS_SQL),
    "post_domains": (ingest.post_domains, ingest.POST_DOMAINS_SQL),
    "event_counts": (facts.event_counts, facts.EVENT_COUNTS_SQL),
    "word_counts": (facts.word_counts, facts.WORD_COUNTS_SQL),
    "hashtag_counts": (facts.hashtag_counts, facts.HASHTAG_COUNTS_SQL),
    "domain_counts": (facts.domain_counts, facts.DOMAIN_COUNTS_SQL),
    "top_words_per_window": (facts.top_words_per_window, facts.TOP_WORDS_PER_WINDOW_SQL),
    "firehose_to_event_fact": (facts.firehose_to_event_fact, facts.FIREHOSE_TO_EVENT_FACT_SQL),
    "firehose_to_word_fact": (facts.firehose_to_word_fact, facts.FIREHOSE_TO_WORD_FACT_SQL),
    "firehose_to_hashtag_fact": (facts.firehose_to_hashtag_fact,
                                 facts.FIREHOSE_TO_HASHTAG_FACT_SQL),
    "firehose_to_domain_fact": (facts.firehose_to_domain_fact, facts.FIREHOSE_TO_DOMAIN_FACT_SQL),
    "feed_top_languages": (facts.feed_top_languages, facts.FEED_TOP_LANGUAGES_SQL),
    "firehose_top_hashtags": (facts.firehose_top_hashtags, facts.FIREHOSE_TOP_HASHTAGS_SQL),
    "late_events_by_hour": (facts.late_events_by_hour, facts.LATE_EVENTS_BY_HOUR_SQL),
    "load_blocklist": (reports.load_blocklist, reports.LOAD_BLOCKLIST_SQL),
    "label_languages": (reports.label_languages, reports.LABEL_LANGUAGES_SQL),
    "label_content_types": (reports.label_content_types, reports.LABEL_CONTENT_TYPES_SQL),
    "label_event_types": (reports.label_event_types, reports.LABEL_EVENT_TYPES_SQL),
    "facts_in_range": (reports.facts_in_range, reports.FACTS_IN_RANGE_SQL),
    "time_dimension": (reports.time_dimension, reports.TIME_DIMENSION_SQL),
    "total_events": (reports.total_events, reports.TOTAL_EVENTS_SQL),
    "totals_by_type": (reports.totals_by_type, reports.TOTALS_BY_TYPE_SQL),
    "content_mix": (reports.content_mix, reports.CONTENT_MIX_SQL),
    "top_languages": (reports.top_languages, reports.TOP_LANGUAGES_SQL),
    "top_words": (reports.top_words, reports.TOP_WORDS_SQL),
    "top_hashtags": (reports.top_hashtags, reports.TOP_HASHTAGS_SQL),
    "top_domains": (reports.top_domains, reports.TOP_DOMAINS_SQL),
    "hide_blocked_words": (reports.hide_blocked_words, reports.HIDE_BLOCKED_WORDS_SQL),
    "hide_blocked_hashtags": (reports.hide_blocked_hashtags, reports.HIDE_BLOCKED_HASHTAGS_SQL),
    "hide_blocked_domains": (reports.hide_blocked_domains, reports.HIDE_BLOCKED_DOMAINS_SQL),
    "activity_by_period": (reports.activity_by_period, reports.ACTIVITY_BY_PERIOD_SQL),
    "hourly_totals_by_type": (reports.hourly_totals_by_type, reports.HOURLY_TOTALS_BY_TYPE_SQL),
    "language_mix_by_hour": (reports.language_mix_by_hour, reports.LANGUAGE_MIX_BY_HOUR_SQL),
    "content_mix_by_language": (reports.content_mix_by_language,
                                reports.CONTENT_MIX_BY_LANGUAGE_SQL),
    "top_words_by_language": (reports.top_words_by_language, reports.TOP_WORDS_BY_LANGUAGE_SQL),
    "top_hashtags_by_day": (reports.top_hashtags_by_day, reports.TOP_HASHTAGS_BY_DAY_SQL),
    "blocked_entry_hits": (reports.blocked_entry_hits, reports.BLOCKED_ENTRY_HITS_SQL),
    "dashboard_panels": (reports.dashboard_panels, reports.DASHBOARD_PANELS_SQL),
    "rising_hashtags": (reports.rising_hashtags, reports.RISING_HASHTAGS_SQL),
    "merge_word_counts": (tables.merge_word_counts, tables.MERGE_WORD_COUNTS_SQL),
    "hashtag_authors": (reports.hashtag_authors, reports.HASHTAG_AUTHORS_SQL),
    "audit_posts_against_fact": (tables.audit_posts_against_fact,
                                 tables.AUDIT_POSTS_AGAINST_FACT_SQL),
    "posts_by_day": (tables.posts_by_day, tables.POSTS_BY_DAY_SQL),
    "expire_stored_posts": (tables.expire_stored_posts, tables.EXPIRE_STORED_POSTS_SQL),
    "expire_word_fact": (tables.expire_word_fact, tables.EXPIRE_WORD_FACT_SQL),
    "dedupe_stored_posts": (tables.dedupe_stored_posts, tables.DEDUPE_STORED_POSTS_SQL),
    "collect_firehose_to_bronze": (streams.collect_firehose_to_bronze,
                                   streams.COLLECT_FIREHOSE_TO_BRONZE_SQL),
    "word_fact_stream": (streams.word_fact_stream, streams.WORD_FACT_STREAM_SQL),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, con, name):
    job, sql = CASES[name]
    assert diff(job(spark, sf001), con, sql) == ""


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy of the tables")
    job, sql = CASES[name]
    assert diff(job(spark, odd), duck(odd), sql) == ""
