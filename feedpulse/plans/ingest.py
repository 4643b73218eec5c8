"""Jobs over raw input: firehose parsing and topic decoding, cleaning, term extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import enrich, terms
from feedpulse.plans import sql_parts as Q
from feedpulse.plans.common import (POSITION, clean_firehose, clean_topic, decoded_topic,
                                    firehose_messages, spread)
from feedpulse.operators.quarantine import unusable
from feedpulse.session import fresh_work_dir, table_path, use_utc
from feedpulse.sources import firehose, topic


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return spread(firehose.read_lines(spark, table_path(data_dir, "firehose_lines")))


def created_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firehose lines that are commits creating a record: seq, did, time_us, collection."""
    return firehose.created_commits(_lines(spark, data_dir)).select(
        "seq", "did", "time_us", "collection")


def label_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Created commits of the four counted collections with their event type."""
    commits = firehose.created_commits(_lines(spark, data_dir))
    return firehose.label_collections(commits).select("seq", "event_type")


def firehose_event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Created posts, likes, reposts and follows in the whole firehose, with author and time."""
    return (firehose_messages(spark, data_dir)
            .where(F.col("did").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy(F.col("tipo").alias("event_type"))
            .agg(F.count(F.lit(1)).alias("n")))


def decode_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid event-topic messages decoded, with event time, keyed by position."""
    return decoded_topic(spark, data_dir)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded topic messages with language, content type and NUL-free text."""
    return clean_topic(spark, data_dir)


def quarantine_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages that give no event, with the reason, written to a table of their own."""
    use_utc(spark)
    records = spread(topic.read_records(spark, table_path(data_dir, "bronze_messages")))
    path = fresh_work_dir(spark, "quarantine")
    bad = unusable(records)
    bad.write.partitionBy("reason").parquet(path)
    return spark.read.schema(bad.schema).parquet(path).select(bad.columns)


def _per_post(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    posts = enrich.posts(clean_topic(spark, data_dir), require_text=True)
    return terms.per_post(posts, kind, keep=POSITION)


def post_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted words of each topic post, with their count in the post."""
    return _per_post(spark, data_dir, "word")


def post_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags of each topic post, with their count in the post."""
    return _per_post(spark, data_dir, "hashtag")


def post_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link domains of each topic post, with their count in the post."""
    return _per_post(spark, data_dir, "domain")


def firehose_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events straight from the firehose, keyed by line: the input of every backfill."""
    return clean_firehose(spark, data_dir, keep=("seq",))


# Reference SQL (DuckDB, stored tables as views) stating what each job returns.

CREATED_COMMITS_SQL = Q.with_ctes(Q.FIREHOSE_CTES, body="""
SELECT seq, did, time_us, collection FROM fh_created""")

LABEL_COLLECTIONS_SQL = Q.with_ctes(Q.FIREHOSE_CTES, body="""
SELECT seq, event_type FROM fh_labeled WHERE event_type IS NOT NULL""")

FIREHOSE_EVENT_TOTALS_SQL = Q.with_ctes(Q.FIREHOSE_CTES, body="""
SELECT tipo AS event_type, count(*)::BIGINT AS n FROM fh_messages
WHERE did IS NOT NULL AND timestamp IS NOT NULL GROUP BY tipo""")

DECODE_BRONZE_SQL = Q.with_ctes(Q.TOPIC_CTES, body="""
SELECT topic_partition, msg_offset, event_ts, event_type, author_id, text, langs, embed_type
FROM topic_valid""")

CLEAN_EVENTS_SQL = Q.with_ctes(Q.TOPIC_CTES, body="""
SELECT topic_partition, msg_offset, event_ts, event_type, author_id, language, content_type, text
FROM topic_clean""")


def _per_post_sql(kind: str) -> str:
    occ = Q.term_occurrences("topic_posts", kind, "topic_partition, msg_offset")
    return Q.with_ctes(Q.TOPIC_CTES, body=f"""
SELECT topic_partition, msg_offset, {kind}, count(*)::BIGINT AS n FROM ({occ})
GROUP BY topic_partition, msg_offset, {kind}""")


POST_WORDS_SQL = _per_post_sql("word")
POST_HASHTAGS_SQL = _per_post_sql("hashtag")
POST_DOMAINS_SQL = _per_post_sql("domain")

FIREHOSE_CLEAN_EVENTS_SQL = Q.with_ctes(Q.FIREHOSE_CTES, body="""
SELECT seq, event_ts, event_type, author_id, language, content_type, text FROM fh_clean""")

# Positions of the messages that give no event; reasons and bytes are tested on their own.
UNUSABLE_POSITIONS_SQL = f"""
SELECT topic_partition, msg_offset FROM bronze_messages
WHERE (topic_partition, msg_offset) NOT IN (
  SELECT (topic_partition, msg_offset) FROM ({DECODE_BRONZE_SQL}))"""
