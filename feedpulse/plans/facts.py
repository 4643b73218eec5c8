"""Batch fact jobs: windowed counts from the event topic or straight from the firehose."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions import constants as C
from feedpulse.operators import approx, enrich, facts, lateness, reports, terms
from feedpulse.plans import sql_parts as Q
from feedpulse.plans.common import blocklist_entries, clean_firehose, clean_topic, spread
from feedpulse.session import table_path, use_utc
from feedpulse.sources import topic


def _term_fact(clean: DataFrame, kind: str) -> DataFrame:
    posts = enrich.posts(clean, require_text=True)
    occurrences = terms.occurrences(posts, kind, keep=("event_ts", "language"))
    return facts.term_counts(occurrences, kind)


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event fact from the topic: events per 30-second window, type, language, content type."""
    return facts.event_counts(clean_topic(spark, data_dir))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncapped word counts per 30-second window and post language, from the topic."""
    return _term_fact(clean_topic(spark, data_dir), "word")


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag counts per 30-second window and post language, from the topic."""
    return _term_fact(clean_topic(spark, data_dir), "hashtag")


def domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link-domain counts per 30-second window and post language, from the topic."""
    return _term_fact(clean_topic(spark, data_dir), "domain")


def top_words_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most frequent words of each window and language, as the word fact stores them."""
    return facts.top_per_window(word_counts(spark, data_dir), "word", C.WORDS_PER_WINDOW)


def firehose_to_event_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: event fact straight from raw firehose lines."""
    return facts.event_counts(clean_firehose(spark, data_dir))


def firehose_to_word_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: capped word fact (50 per window and language) from raw firehose lines."""
    counts = _term_fact(clean_firehose(spark, data_dir), "word")
    return facts.top_per_window(counts, "word", C.WORDS_PER_WINDOW)


def firehose_to_hashtag_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: hashtag fact from raw firehose lines."""
    return _term_fact(clean_firehose(spark, data_dir), "hashtag")


def firehose_to_domain_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: link-domain fact from raw firehose lines."""
    return _term_fact(clean_firehose(spark, data_dir), "domain")


def feed_top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages → event counts → top 10 language labels by posts, over all windows."""
    return reports.top_languages(event_counts(spark, data_dir))


def firehose_top_hashtags(spark: SparkSession, data_dir: str, hide_blocked: bool = True) -> DataFrame:
    """Top 15 hashtags of the whole firehose, blocked terms hidden."""
    posts = enrich.posts(clean_firehose(spark, data_dir), require_text=True)
    occurrences = terms.occurrences(posts, "hashtag", keep=()).withColumn("n", F.lit(1))
    return reports.top_terms(occurrences, "hashtag", blocklist_entries(spark, data_dir),
                             hide_blocked=hide_blocked)


# Reference SQL (DuckDB, stored tables as views) stating what each job returns.


def event_counts_sql_body(clean_cte: str) -> str:
    return f"""
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end,
       event_type, language, content_type, n
FROM (SELECT {Q.window_start_of('epoch_us(event_ts)')} AS window_start,
             event_type, language, content_type, count(*)::BIGINT AS n
      FROM {clean_cte} GROUP BY ALL)"""


def _event_counts_sql(clean_cte: str, ctes: str) -> str:
    return Q.with_ctes(ctes, body=event_counts_sql_body(clean_cte))


def term_counts_sql(posts_cte: str, kind: str) -> str:
    occ = Q.term_occurrences(posts_cte, kind, "event_ts, language")
    return f"""
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, language, {kind}, n
FROM (SELECT {Q.window_start_of('epoch_us(event_ts)')} AS window_start, language, {kind},
             count(*)::BIGINT AS n
      FROM ({occ}) GROUP BY ALL)"""


def capped_sql(body: str, k: int = C.WORDS_PER_WINDOW) -> str:
    return f"""
SELECT window_start, window_end, language, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start, language
                               ORDER BY n DESC, word) AS rk
  FROM ({body})) WHERE rk <= {k}"""


EVENT_COUNTS_SQL = _event_counts_sql("topic_clean", Q.TOPIC_CTES)
WORD_COUNTS_SQL = Q.with_ctes(Q.TOPIC_CTES, body=term_counts_sql("topic_posts", "word"))
HASHTAG_COUNTS_SQL = Q.with_ctes(Q.TOPIC_CTES, body=term_counts_sql("topic_posts", "hashtag"))
DOMAIN_COUNTS_SQL = Q.with_ctes(Q.TOPIC_CTES, body=term_counts_sql("topic_posts", "domain"))
TOP_WORDS_PER_WINDOW_SQL = Q.with_ctes(
    Q.TOPIC_CTES, body=capped_sql(term_counts_sql("topic_posts", "word")))

FIREHOSE_TO_EVENT_FACT_SQL = _event_counts_sql("fh_clean", Q.FIREHOSE_CTES)
FIREHOSE_TO_WORD_FACT_SQL = Q.with_ctes(
    Q.FIREHOSE_CTES, body=capped_sql(term_counts_sql("fh_posts", "word")))
FIREHOSE_TO_HASHTAG_FACT_SQL = Q.with_ctes(
    Q.FIREHOSE_CTES, body=term_counts_sql("fh_posts", "hashtag"))
FIREHOSE_TO_DOMAIN_FACT_SQL = Q.with_ctes(
    Q.FIREHOSE_CTES, body=term_counts_sql("fh_posts", "domain"))

FEED_TOP_LANGUAGES_SQL = Q.with_ctes(Q.TOPIC_CTES, body=f"""
SELECT {Q.language_label_of('language')} AS label, count(*)::BIGINT AS n
FROM topic_clean WHERE event_type = 'post'
GROUP BY label ORDER BY n DESC, label LIMIT {C.TOP_LANGUAGES}""")

FIREHOSE_TOP_HASHTAGS_SQL = Q.with_ctes(Q.FIREHOSE_CTES, Q.BLOCKLIST_CTES, body=f"""
SELECT hashtag, count(*)::BIGINT AS n
FROM ({Q.term_occurrences('fh_posts', 'hashtag', 'seq')})
WHERE lower(hashtag) NOT IN (SELECT term FROM blocked_terms)
GROUP BY hashtag ORDER BY n DESC, hashtag LIMIT {C.TOP_TERMS}""")


def late_events_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour of the topic: events a one-minute watermark would drop, and their share."""
    use_utc(spark)
    records = spread(topic.read_records(spark, table_path(data_dir, "bronze_messages")))
    events = enrich.validate(topic.decode(records, keep=("broker_ts",)))
    return lateness.late_events_by_hour(events)


def _approx(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    posts = enrich.posts(clean_topic(spark, data_dir), require_text=True)
    return approx.approx_top(terms.occurrences(posts, kind, keep=()), kind, C.TOP_TERMS)


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top 15 hashtags of all topic posts (each count within 0.00003 of all occurrences)."""
    return _approx(spark, data_dir, "hashtag")


def approx_top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top 15 link domains of all topic posts (each count within 0.00003 of all occurrences)."""
    return _approx(spark, data_dir, "domain")

LATE_EVENTS_BY_HOUR_SQL = Q.with_ctes(Q.TOPIC_CTES, body="""
, arrived AS (
  SELECT date_trunc('minute', b.broker_ts) AS arrival_minute, v.event_ts,
         """ + Q.window_start_of("epoch_us(v.event_ts)") + """ + INTERVAL 30 SECOND AS window_end
  FROM topic_valid v JOIN bronze_messages b USING (topic_partition, msg_offset)),
marks AS (
  SELECT arrival_minute,
         max(latest) OVER (ORDER BY arrival_minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 60 SECOND AS watermark
  FROM (SELECT arrival_minute, max(event_ts) AS latest FROM arrived GROUP BY arrival_minute))
SELECT date_trunc('hour', arrival_minute) AS arrival_hour, count(*)::BIGINT AS events,
       sum(CASE WHEN watermark IS NOT NULL AND window_end <= watermark THEN 1 ELSE 0 END)::BIGINT
         AS late_events,
       sum(CASE WHEN watermark IS NOT NULL AND window_end <= watermark THEN 1 ELSE 0 END)
         / count(*) AS late_share
FROM arrived JOIN marks USING (arrival_minute) GROUP BY 1""")
