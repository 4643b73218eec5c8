"""Table jobs: upserts into the stored facts, idempotent post appends, day layout, retention.

Each job writes under a fresh folder in the session's checkpoint folder and
returns what it reads back from storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse import schemas
from feedpulse.functions import constants as C
from feedpulse.operators import enrich, tables
from feedpulse.operators.audit import audit_posts
from feedpulse.operators.day_tables import DayTable, compact
from feedpulse.operators.tables import BatchTable
from feedpulse.plans import facts as fact_jobs
from feedpulse.plans import sql_parts as Q
from feedpulse.plans.common import clean_firehose, clean_topic, table
from feedpulse.session import fresh_work_dir

# Retention defaults: the day the stored data was taken, keeping one day before it.
TODAY = "2026-05-07"


def _merge(spark: SparkSession, data_dir: str, name: str, new: DataFrame, schema,
           key, id_col) -> DataFrame:
    """Rewrites the days that the new rows touch; all others are read where they are stored."""
    fact = DayTable(spark, fresh_work_dir(spark, f"merge-{name}"), schema, key,
                    table(spark, data_dir, name), id_col)
    new = new.persist()
    try:
        fact.upsert(new, 0)
        return fact.current()
    finally:
        new.unpersist()


def merge_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's event counts into the stored event fact."""
    return _merge(spark, data_dir, "event_fact", fact_jobs.event_counts(spark, data_dir),
                  schemas.EVENT_FACT, schemas.EVENT_FACT_KEY, "id")


def merge_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's capped word counts into the stored word fact, laid out by day."""
    return _merge(spark, data_dir, "word_fact", fact_jobs.top_words_per_window(spark, data_dir),
                  schemas.WORD_FACT, schemas.term_fact_key("word"), None)


def merge_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's hashtag counts into the stored hashtag fact."""
    return _merge(spark, data_dir, "hashtag_fact", fact_jobs.hashtag_counts(spark, data_dir),
                  schemas.term_fact("hashtag"), schemas.term_fact_key("hashtag"), "id")


def merge_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's link-domain counts into the stored domain fact."""
    return _merge(spark, data_dir, "domain_fact", fact_jobs.domain_counts(spark, data_dir),
                  schemas.term_fact("domain"), schemas.term_fact_key("domain"), "id")


def compact_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four facts merged with their streamed changes, each written as a fresh table by day.

    Changes to any other fact, or with text in a column that their fact lacks, are left out.
    """
    work = fresh_work_dir(spark, "compact-facts")
    changes = table(spark, data_dir, "fact_changes")
    shown = []
    for fact in ("event", "word", "hashtag", "domain"):
        event, stored = fact == "event", table(spark, data_dir, f"{fact}_fact")
        absent = ["term"] if event else ["event_type", "content_type"]
        own = changes.where((F.col("fact") == fact) & F.concat(*absent).eqNullSafe(""))
        key = schemas.EVENT_FACT_KEY if event else schemas.term_fact_key(fact)
        merged = compact(stored, own if event else own.withColumnRenamed("term", fact),
                         f"{work}/{fact}_fact", key, "id" if "id" in stored.columns else None,
                         "batch_id")
        names = {"fact": F.lit(fact), "id": F.lit(None).cast("long"), "term": F.lit(""),
                 "event_type": F.lit(""), "content_type": F.lit("")}
        names |= {("term" if c == fact else c): F.col(c) for c in merged.columns}
        shown.append(merged.select(*[names[c].alias(c) for c in (
            "fact", "day", "id", "window_start", "window_end", "event_type", "language",
            "content_type", "term", "n")]))
    return reduce(DataFrame.unionByName, shown)


def audit_posts_against_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts and counted posts per day and language, to find lost or replayed ones."""
    return audit_posts(table(spark, data_dir, "stored_posts"), table(spark, data_dir, "event_fact"))


def _posts_table(spark: SparkSession, path: str, base: DataFrame | None = None) -> BatchTable:
    return BatchTable(spark, path, schemas.POSTS, id_col="id", base=base,
                      by_day=True, day_of="event_ts")


def _with_day(posts: DataFrame) -> DataFrame:
    return posts.withColumn("day", F.to_date("event_ts"))


def append_posts_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic's posts to the stored posts as one batch, twice: added once."""
    work = fresh_work_dir(spark, "posts-append")
    posts = _posts_table(spark, f"{work}/posts", base=table(spark, data_dir, "stored_posts"))
    batch = enrich.posts(clean_topic(spark, data_dir))
    posts.append(batch, 0)
    posts.append(batch, 0)  # the same batch id again rewrites the batch
    return posts.appended()


def firehose_to_silver_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver posts straight from raw firehose lines, laid out by event day."""
    work = fresh_work_dir(spark, "firehose-posts")
    posts = _posts_table(spark, f"{work}/posts")
    posts.append(enrich.posts(clean_firehose(spark, data_dir)), 0)
    return _with_day(posts.appended())


def posts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts written partitioned by UTC event day, read back with their day."""
    path = f"{fresh_work_dir(spark, 'posts-by-day')}/posts"
    tables.write_by_day(table(spark, data_dir, "stored_posts"), path, "event_ts")
    return tables.read_by_day(spark, path, schemas.POSTS)


def expire_stored_posts(spark: SparkSession, data_dir: str, today: str = TODAY,
                        keep_days: int = C.KEEP_DAYS) -> DataFrame:
    """Daily retention of posts: day partitions before today - keep_days are deleted."""
    path = tables.start_table(f"{fresh_work_dir(spark, 'expire-posts')}/posts")
    tables.write_by_day(table(spark, data_dir, "stored_posts"), path, "event_ts")
    tables.expire_days(path, today, keep_days)
    tables.expire_days(path, today, keep_days)  # a second run the same day changes nothing
    return tables.read_by_day(spark, path, schemas.POSTS).drop("day")


def expire_word_fact(spark: SparkSession, data_dir: str, today: str = TODAY,
                     keep_days: int = C.KEEP_DAYS) -> DataFrame:
    """Daily retention of the word fact by window day; other facts never expire."""
    path = tables.start_table(f"{fresh_work_dir(spark, 'expire-words')}/word_fact")
    tables.write_by_day(table(spark, data_dir, "word_fact"), path, "window_start")
    tables.expire_days(path, today, keep_days)
    return tables.read_by_day(spark, path, schemas.WORD_FACT).drop("day")


def dedupe_stored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts with replayed copies removed: the smallest id of each group of copies."""
    return tables.dedupe_posts(table(spark, data_dir, "stored_posts"))


# Reference SQL (DuckDB, stored tables as views) stating what each job returns.

_POST_COLS = "id, event_ts, ingest_ts, event_type, author_id, language, content_type, text"

POSTS_BY_DAY_SQL = f"""
SELECT {_POST_COLS}, (event_ts AT TIME ZONE 'UTC')::DATE AS day FROM stored_posts"""

EXPIRE_STORED_POSTS_SQL = f"""
SELECT {_POST_COLS} FROM stored_posts
WHERE (event_ts AT TIME ZONE 'UTC')::DATE >= DATE '{TODAY}' - INTERVAL {C.KEEP_DAYS} DAY"""

EXPIRE_WORD_FACT_SQL = f"""
SELECT * FROM word_fact
WHERE (window_start AT TIME ZONE 'UTC')::DATE >= DATE '{TODAY}' - INTERVAL {C.KEEP_DAYS} DAY"""

DEDUPE_STORED_POSTS_SQL = f"""
SELECT {_POST_COLS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY event_ts, event_type, author_id, language, content_type, text
    ORDER BY id) AS copy
  FROM stored_posts) WHERE copy = 1"""

MERGE_WORD_COUNTS_SQL = Q.with_ctes(Q.TOPIC_CTES, body=f"""
, new_rows AS ({fact_jobs.capped_sql(fact_jobs.term_counts_sql('topic_posts', 'word'))})
SELECT * FROM new_rows
UNION ALL
SELECT w.* FROM word_fact w
WHERE NOT EXISTS (SELECT 1 FROM new_rows r WHERE r.window_start = w.window_start
                  AND r.language = w.language AND r.word = w.word)""")


_COPY = "event_ts, event_type, author_id, language, content_type, text"

AUDIT_POSTS_AGAINST_FACT_SQL = f"""
WITH posts AS (
  SELECT (event_ts AT TIME ZONE 'UTC')::DATE AS day, language, count(*) AS n
  FROM stored_posts GROUP BY {_COPY}),
sides AS (
  SELECT day, language, n AS stored, n - 1 AS copies, 0 AS counted FROM posts
  UNION ALL
  SELECT (window_start AT TIME ZONE 'UTC')::DATE, language, 0, 0, n FROM event_fact
  WHERE event_type = 'post')
SELECT day, language, sum(stored)::BIGINT AS stored, sum(copies)::BIGINT AS copies,
       sum(counted)::BIGINT AS counted, sum(stored - copies - counted)::BIGINT AS gap
FROM sides GROUP BY day, language"""


def _compacted_sql(fact: str) -> str:
    event = fact == "event"
    term, kinds = ("''", "event_type, language, content_type") if event else (
        fact, "'' AS event_type, language, '' AS content_type")
    number = "NULL::BIGINT" if fact == "word" else "id"
    none = "term = ''" if event else "event_type = '' AND content_type = ''"
    return f"""
SELECT '{fact}' AS fact, {number} AS id, -1 AS batch_id, window_start, window_end, {kinds},
       {term} AS term, n FROM {fact}_fact
UNION ALL
SELECT fact, NULL, batch_id, window_start, window_end, event_type, language, content_type, term, n
FROM fact_changes WHERE fact = '{fact}' AND {none}"""


# The compacted facts with the ids of stored keys only: those of new keys are open.
COMPACT_FACTS_SQL = f"""
WITH all_rows AS ({" UNION ALL ".join(map(_compacted_sql, ("event", "word", "hashtag", "domain")))}),
ranked AS (
  SELECT *, min(id) OVER key AS kept_id,
         row_number() OVER (key ORDER BY batch_id DESC, id) AS place
  FROM all_rows
  WINDOW key AS (PARTITION BY fact, window_start, event_type, language, content_type, term))
SELECT fact, (window_start AT TIME ZONE 'UTC')::DATE AS day, kept_id AS id, window_start, window_end,
       event_type, language, content_type, term, n
FROM ranked WHERE place = 1"""


def _upserted_sql(fact: str, term: str | None) -> str:
    """The fact after an upsert of the topic's counts, without the (open) new ids."""
    if term is None:
        new = fact_jobs.event_counts_sql_body("topic_clean")
        key = ["window_start", "event_type", "language", "content_type"]
        cols = "window_start, window_end, event_type, language, content_type, n"
    else:
        new = fact_jobs.term_counts_sql("topic_posts", term)
        key = ["window_start", "language", term]
        cols = f"window_start, window_end, language, {term}, n"
    match = " AND ".join(f"r.{k} = f.{k}" for k in key)
    return Q.with_ctes(Q.TOPIC_CTES, body=f"""
, new_rows AS ({new})
SELECT {cols} FROM new_rows
UNION ALL
SELECT {cols} FROM {fact} f WHERE NOT EXISTS (SELECT 1 FROM new_rows r WHERE {match})""")


# Upserted facts without their id column (ids of new keys are open).
EVENT_FACT_UPSERTED_SQL = _upserted_sql("event_fact", None)
HASHTAG_FACT_UPSERTED_SQL = _upserted_sql("hashtag_fact", "hashtag")
DOMAIN_FACT_UPSERTED_SQL = _upserted_sql("domain_fact", "domain")

_FIXED = "event_ts, event_type, author_id, language, content_type, text"

# Posts of the topic, without id and ingest time (both open), with their day.
TOPIC_POSTS_SQL = Q.with_ctes(Q.TOPIC_CTES, body=f"""
SELECT {_FIXED}, (event_ts AT TIME ZONE 'UTC')::DATE AS day
FROM topic_clean WHERE event_type = 'post'""")

# Posts straight from the firehose, without id and ingest time, with their day.
FIREHOSE_POSTS_SQL = Q.with_ctes(Q.FIREHOSE_CTES, body=f"""
SELECT {_FIXED}, (event_ts AT TIME ZONE 'UTC')::DATE AS day
FROM fh_clean WHERE event_type = 'post'""")

# Stored posts plus one copy of the topic's posts, without id and ingest time.
APPENDED_POSTS_SQL = Q.with_ctes(Q.TOPIC_CTES, body=f"""
SELECT {_FIXED} FROM stored_posts
UNION ALL
SELECT {_FIXED} FROM topic_clean WHERE event_type = 'post'""")
