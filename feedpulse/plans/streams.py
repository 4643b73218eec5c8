"""Streaming jobs: keep the stored facts and silver posts current from the event topic.

Each job streams the stored topic records to their end (``availableNow``), with
its checkpoint and output under a fresh folder in the session's checkpoint
folder, and returns the resulting table. In service, ``run_feed`` starts the
same outputs on the 15-second processing trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse import files, schemas
from feedpulse.functions import constants as C
from feedpulse.operators.tables import BatchTable, start_table, write_by_day
from feedpulse.plans import facts as fact_jobs
from feedpulse.plans import sql_parts as Q
from feedpulse.plans.common import WEEK_END, WEEK_START, blocklist_entries, table
from feedpulse.plans.reports import panels
from feedpulse.session import fresh_work_dir, use_utc
from feedpulse.sources import firehose, topic
from feedpulse.streaming import outputs
from feedpulse.streaming.lateness import lateness_writer, read_report
from feedpulse.streaming.retention import DailyRetention, posts_with_retention


def stream_glob(data_dir: str, name: str) -> str:
    """A path pattern that matches exactly the stored table ``name`` (file or folder).

    A file stream source needs a folder or a pattern; the one-character class
    keeps the pattern from matching anything else.
    """
    return f"{data_dir.rstrip('/')}/{name}[.]parquet"


def _topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored topic records as a stream, with the declared record schema."""
    use_utc(spark)
    return topic.read_records_stream(spark, stream_glob(data_dir, "bronze_messages"))


def fact_tables(spark: SparkSession, data_dir: str, work: str, names=("event", "word",
                                                                      "hashtag", "domain")):
    """Upsert targets seeded with the stored facts (which are only read, never written)."""
    specs = {
        "event": ("event_fact", schemas.EVENT_FACT, schemas.EVENT_FACT_KEY, "id", False),
        "word": ("word_fact", schemas.WORD_FACT, schemas.term_fact_key("word"), None, True),
        "hashtag": ("hashtag_fact", schemas.term_fact("hashtag"),
                    schemas.term_fact_key("hashtag"), "id", False),
        "domain": ("domain_fact", schemas.term_fact("domain"),
                   schemas.term_fact_key("domain"), "id", False),
    }
    out = {}
    for name in names:
        stored, schema, key, id_col, by_day = specs[name]
        out[name] = BatchTable(spark, f"{work}/{stored}", schema, key=key, id_col=id_col,
                               base=table(spark, data_dir, stored), by_day=by_day)
    return out


def silver_table(spark: SparkSession, work: str) -> BatchTable:
    return BatchTable(spark, f"{work}/silver_posts", schemas.POSTS, id_col="id",
                      by_day=True, day_of="event_ts")


def _run(spark: SparkSession, data_dir: str, tables: dict[str, BatchTable], work: str) -> None:
    queries = outputs.start_feed(_topic_stream(spark, data_dir), tables, f"{work}/checkpoints",
                                 outputs.RUN_TO_END)
    outputs.await_outputs(spark, queries, stop_all_on_first_end=False)


def _fact_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    work = fresh_work_dir(spark, f"{name}-stream")
    tables = fact_tables(spark, data_dir, work, names=(name,))
    _run(spark, data_dir, tables, work)
    return tables[name].current()


def event_fact_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored event fact kept current by running counts streamed from the topic."""
    return _fact_stream(spark, data_dir, "event")


def word_fact_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored word fact kept current with the top 50 words of each closed window."""
    return _fact_stream(spark, data_dir, "word")


def hashtag_fact_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored hashtag fact kept current by running counts streamed from the topic."""
    return _fact_stream(spark, data_dir, "hashtag")


def domain_fact_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored domain fact kept current by running counts streamed from the topic."""
    return _fact_stream(spark, data_dir, "domain")


def bronze_to_silver_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic stream → valid clean posts appended per micro-batch to the day-laid-out silver table."""
    work = fresh_work_dir(spark, "silver-stream")
    silver = silver_table(spark, work)
    _run(spark, data_dir, {"posts": silver}, work)
    return silver.appended().withColumn("day", F.to_date("event_ts"))


def run_feed_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five outputs from one topic definition; returns the row count of each result table."""
    work = fresh_work_dir(spark, "feed")
    tables = {"posts": silver_table(spark, work), **fact_tables(spark, data_dir, work)}
    _run(spark, data_dir, tables, work)
    counts = [
        (tables[name].appended() if name == "posts" else tables[name].current())
        .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
        for name in tables
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def live_dashboard_panels(spark: SparkSession, data_dir: str, start=WEEK_START, end=WEEK_END,
                          hide_blocked: bool = True) -> DataFrame:
    """All ten dashboard reports over the facts as the streams keep them, new events included."""
    work = fresh_work_dir(spark, "live-dashboard")
    tables = fact_tables(spark, data_dir, work)
    _run(spark, data_dir, tables, work)
    return panels({name: fact.current() for name, fact in tables.items()},
                  blocklist_entries(spark, data_dir), start, end, hide_blocked)


def _topic_batches(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """The stored topic log as a stream of the micro-batches in which it was first taken."""
    topic.store_batches(table(spark, data_dir, "topic_batches"), f"{work}/topic")
    return topic.read_batches_stream(spark, f"{work}/topic")


def _run_one(spark: SparkSession, writer, name: str, work: str) -> None:
    query = outputs.start(writer, name, f"{work}/checkpoints", outputs.RUN_TO_END)
    outputs.await_outputs(spark, {name: query}, stop_all_on_first_end=False)


def silver_posts_with_retention(spark: SparkSession, data_dir: str,
                                keep_days: int = C.KEEP_DAYS) -> DataFrame:
    """Stored posts as a service keeps them: each micro-batch appended, expired days deleted daily."""
    work = fresh_work_dir(spark, "posts-service")
    posts = silver_table(spark, work)
    posts.start_from(table(spark, data_dir, "stored_posts"))
    write_by_day(table(spark, data_dir, "word_fact"), f"{work}/word_fact", "window_start")
    retention = DailyRetention([start_table(posts.path), start_table(f"{work}/word_fact")],
                               f"{work}/last_retention", keep_days)
    _run_one(spark, posts_with_retention(_topic_batches(spark, data_dir, work), posts, retention),
             "posts", work)
    return posts.appended()


def stream_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch of the topic: events behind the watermark, and those the fact stream drops."""
    work = fresh_work_dir(spark, "lateness")
    _run_one(spark, lateness_writer(_topic_batches(spark, data_dir, work), f"{work}/report"),
             "lateness", work)
    return read_report(spark, f"{work}/report")


def run_feed(spark: SparkSession, data_dir: str, work: str, trigger: dict | None = None,
             topic_format: str = "parquet", **topic_options: str) -> None:
    """Service entry point: start the five outputs and block until any of them stops.

    Expired days of posts are deleted once a day. As only folders of this run may be deleted, a
    service that goes on with the table of an earlier process leaves that to whoever runs it.
    """
    if topic_format == "kafka":
        records = topic.read_records_stream(spark, fmt="kafka", **topic_options)
    else:
        records = _topic_stream(spark, data_dir)
    tables = {"posts": silver_table(spark, work), **fact_tables(spark, data_dir, work)}
    own, path = {}, tables["posts"].path
    if not files.exists(path):
        own["posts"] = posts_with_retention(
            records, tables["posts"], DailyRetention([start_table(path)], f"{work}/last_retention"))
    queries = outputs.start_feed(records, tables, f"{work}/checkpoints",
                                 trigger or outputs.PROCESSING_TRIGGER, own)
    outputs.await_outputs(spark, queries, stop_all_on_first_end=True)


def collect_firehose_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw firehose lines (streamed) → topic messages published as JSON lines to a folder.

    Returns the published messages read back and decoded with their wire names.
    """
    use_utc(spark)
    work = fresh_work_dir(spark, "collect")
    lines = firehose.read_lines_stream(spark, stream_glob(data_dir, "firehose_lines"))
    query = topic.publish_stream(firehose.as_topic_value(firehose.collect(lines)),
                                 f"{work}/checkpoints/collect", fmt="text",
                                 path=f"{work}/topic", trigger=outputs.RUN_TO_END)
    query.awaitTermination()
    published = spark.read.schema("value STRING").text(f"{work}/topic")
    return published.select(F.from_json("value", schemas.BRONZE_MESSAGE).alias("m")).select("m.*")



# Reference SQL (DuckDB, stored tables as views) stating what each job returns.

COLLECT_FIREHOSE_TO_BRONZE_SQL = Q.with_ctes(Q.FIREHOSE_CTES, body="""
SELECT tipo, did, time_us::DOUBLE / 1000000.0 AS timestamp, texto, langs, embed_tipo
FROM fh_messages""")

# Read as one micro-batch, the stream emits every (window, language) group that
# the final watermark (largest word time - 60 s) has closed, capped at 50 words.
WORD_FACT_STREAM_SQL = Q.with_ctes(Q.TOPIC_CTES, body=f"""
, occurrences AS ({Q.term_occurrences('topic_posts', 'word', 'event_ts, language')}),
closed AS ({fact_jobs.capped_sql(fact_jobs.term_counts_sql('topic_posts', 'word'))}),
new_rows AS (
  SELECT * FROM closed
  WHERE window_end <= (SELECT max(event_ts) FROM occurrences) - INTERVAL 60 SECOND)
SELECT * FROM new_rows
UNION ALL
SELECT w.* FROM word_fact w
WHERE NOT EXISTS (SELECT 1 FROM new_rows r WHERE r.window_start = w.window_start
                  AND r.language = w.language AND r.word = w.word)""")
