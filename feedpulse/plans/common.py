"""Shared pieces of the jobs: table loading and the standard input chains."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse import schemas
from feedpulse.operators import enrich
from feedpulse.session import table_path, use_utc
from feedpulse.sources import blocklist, firehose, topic

# Default report range: the whole stored week.
WEEK_START = "2026-05-01 00:00:00"
WEEK_END = "2026-05-08 00:00:00"

POSITION = ("topic_partition", "msg_offset")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table by name, read with its declared schema (session pinned to UTC)."""
    use_utc(spark)
    return spark.read.schema(schemas.STORED_TABLES[name]).parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over at least as many tasks as the session has cores.

    Parsing JSON and running the text rules is CPU-bound per row. A raw table
    stored in fewer splits than there are cores (a small day, one large file)
    would leave cores idle, so it is dealt round-robin across them first; a
    table that already has enough splits is left alone and costs no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def decoded_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid decoded event-topic messages, keyed by their position."""
    records = spread(topic.read_records(spark, table_path(data_dir, "bronze_messages")))
    return enrich.validate(topic.decode(records, keep=POSITION))


def clean_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events of the event topic: language, content type, NUL-free text."""
    return enrich.clean(decoded_topic(spark, data_dir), keep=POSITION)


def firehose_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages collected from the raw firehose lines (wire names)."""
    use_utc(spark)
    lines = spread(firehose.read_lines(spark, table_path(data_dir, "firehose_lines")))
    return firehose.collect(lines)


def clean_firehose(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean events straight from the firehose; event time from the raw microseconds.

    Events without an author or a time are dropped. ``keep`` carries line columns
    (such as ``seq``) along.
    """
    use_utc(spark)
    lines = spread(firehose.read_lines(spark, table_path(data_dir, "firehose_lines")))
    events = (firehose.label_collections(firehose.created_commits(lines))
              .where(F.col("did").isNotNull() & F.col("time_us").isNotNull())
              .select(
                  *keep,
                  F.timestamp_micros(F.col("time_us")).alias("event_ts"),
                  F.col("event_type"),
                  F.col("did").alias("author_id"),
                  F.when(F.col("event_type") == "post", F.col("text")).alias("text"),
                  F.when(F.col("event_type") == "post", F.col("langs")).alias("langs"),
                  F.when(F.col("event_type") == "post", F.col("embed_type")).alias("embed_type"),
              ))
    return enrich.clean(events, keep=keep)


def blocklist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct blocklist entries from the stored raw blocklist rows; none without the table."""
    try:
        rows = table(spark, data_dir, "blocklist_rows")
    except AnalysisException as error:
        rows = blocklist.none_if_missing(spark, error)
    return blocklist.load(rows)
