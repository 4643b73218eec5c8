"""Report jobs over the stored facts: labels, ranges, totals, mixes, top-k, blocklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions import constants as C
from feedpulse.operators import authors, blocking, dimensions, reports
from feedpulse.plans import sql_parts as Q
from feedpulse.plans.common import WEEK_END, WEEK_START, blocklist_entries, table

# Default range of the range restriction job: a three-hour panel range.
PANEL_START = "2026-05-05 00:00:00"
PANEL_END = "2026-05-05 03:00:00"


def load_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (term, scope) entries of the raw blocklist rows, values as written."""
    return blocklist_entries(spark, data_dir)


def hashtag_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hashtag of the stored posts, how many accounts use it and how much the busiest."""
    return authors.hashtag_authors(table(spark, data_dir, "stored_posts"),
                                   blocklist_entries(spark, data_dir))


def label_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored event-fact rows with their language label (Outro for unknown codes)."""
    return dimensions.label_languages(table(spark, data_dir, "event_fact"))


def label_content_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored event-fact rows whose content type is in the dimension, with its label."""
    return dimensions.label_content_types(table(spark, data_dir, "event_fact"))


def label_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored event-fact rows with the event-type label of their type."""
    return dimensions.label_event_types(table(spark, data_dir, "event_fact"))


def facts_in_range(spark: SparkSession, data_dir: str, start=PANEL_START,
                   end=PANEL_END) -> DataFrame:
    """Stored event-fact rows whose window starts within [start, end]."""
    return reports.in_range(table(spark, data_dir, "event_fact"), start, end)


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of every distinct window start of the stored event fact."""
    return dimensions.time_dimension(table(spark, data_dir, "event_fact"))


def total_events(spark: SparkSession, data_dir: str, start=WEEK_START, end=WEEK_END) -> DataFrame:
    """All events in the range; NULL when the range holds no fact row."""
    return reports.total_events(table(spark, data_dir, "event_fact"), start, end)


def totals_by_type(spark: SparkSession, data_dir: str, start=WEEK_START, end=WEEK_END) -> DataFrame:
    """Posts, likes, reposts and follows in the range, each NULL when absent."""
    return reports.totals_by_type(table(spark, data_dir, "event_fact"), start, end)


def content_mix(spark: SparkSession, data_dir: str, start=WEEK_START, end=WEEK_END) -> DataFrame:
    """Posts per content-type label in the range, with each label's share."""
    return reports.content_mix(table(spark, data_dir, "event_fact"), start, end)


def top_languages(spark: SparkSession, data_dir: str, start=WEEK_START, end=WEEK_END) -> DataFrame:
    """Top 10 language labels by posts in the range."""
    return reports.top_languages(table(spark, data_dir, "event_fact"), start, end)


def top_words(spark: SparkSession, data_dir: str, start=WEEK_START, end=WEEK_END,
              hide_blocked: bool = True) -> DataFrame:
    """Top 15 words in the range from the stored (capped) word fact."""
    return reports.top_terms(table(spark, data_dir, "word_fact"), "word",
                             blocklist_entries(spark, data_dir), start, end, hide_blocked)


def top_hashtags(spark: SparkSession, data_dir: str, start=WEEK_START, end=WEEK_END,
                 hide_blocked: bool = True) -> DataFrame:
    """Top 15 hashtags in the range."""
    return reports.top_terms(table(spark, data_dir, "hashtag_fact"), "hashtag",
                             blocklist_entries(spark, data_dir), start, end, hide_blocked)


def top_domains(spark: SparkSession, data_dir: str, start=WEEK_START, end=WEEK_END,
                hide_blocked: bool = True) -> DataFrame:
    """Top 15 link domains in the range, listed domains and subdomains hidden."""
    return reports.top_terms(table(spark, data_dir, "domain_fact"), "domain",
                             blocklist_entries(spark, data_dir), start, end, hide_blocked)


def hide_blocked_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored word-fact rows whose word is not a blocked term."""
    return blocking.hide_terms(table(spark, data_dir, "word_fact"), "word",
                               blocklist_entries(spark, data_dir))


def hide_blocked_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored hashtag-fact rows whose hashtag is not a blocked term."""
    return blocking.hide_terms(table(spark, data_dir, "hashtag_fact"), "hashtag",
                               blocklist_entries(spark, data_dir))


def hide_blocked_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored domain-fact rows whose domain is neither listed nor a subdomain of a listed one."""
    return blocking.hide_domains(table(spark, data_dir, "domain_fact"),
                                 blocklist_entries(spark, data_dir))


def activity_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per day, period of day and event type over the whole stored event fact."""
    return reports.activity_by_period(table(spark, data_dir, "event_fact"))


def hourly_totals_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly posts, likes, reposts, follows and total, for a time-series panel."""
    return reports.hourly_totals_by_type(table(spark, data_dir, "event_fact"))


def language_mix_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per hour and language label, with the label's share of the hour."""
    return reports.language_mix_by_hour(table(spark, data_dir, "event_fact"))


def content_mix_by_language(spark: SparkSession, data_dir: str, start=WEEK_START,
                            end=WEEK_END) -> DataFrame:
    """Content-type mix of posts within each language label over the range."""
    return reports.content_mix_by_language(table(spark, data_dir, "event_fact"), start, end)


def top_words_by_language(spark: SparkSession, data_dir: str, start=WEEK_START, end=WEEK_END,
                          hide_blocked: bool = True) -> DataFrame:
    """Top 15 words of each stored language code over the range."""
    return reports.top_terms_by(table(spark, data_dir, "word_fact"), "word", "language",
                                blocklist_entries(spark, data_dir), start, end, hide_blocked)


def top_hashtags_by_day(spark: SparkSession, data_dir: str, hide_blocked: bool = True) -> DataFrame:
    """Top 15 hashtags of each UTC day over the whole stored hashtag fact."""
    fact = table(spark, data_dir, "hashtag_fact").withColumn("day", F.to_date("window_start"))
    return reports.top_terms_by(fact, "hashtag", "day", blocklist_entries(spark, data_dir),
                                hide_blocked=hide_blocked)


def blocked_entry_hits(spark: SparkSession, data_dir: str, start=WEEK_START,
                       end=WEEK_END) -> DataFrame:
    """Per active blocklist entry: word, hashtag and domain occurrences it hides in the range."""
    return reports.blocked_entry_hits(
        blocklist_entries(spark, data_dir), table(spark, data_dir, "word_fact"),
        table(spark, data_dir, "hashtag_fact"), table(spark, data_dir, "domain_fact"),
        start, end)


def dashboard_panels(spark: SparkSession, data_dir: str, start=WEEK_START, end=WEEK_END,
                     hide_blocked: bool = True) -> DataFrame:
    """All ten dashboard reports for one range and switch, as (panel, item, n) rows."""
    stored = {name: table(spark, data_dir, f"{name}_fact")
              for name in ("event", "word", "hashtag", "domain")}
    return panels(stored, blocklist_entries(spark, data_dir), start, end, hide_blocked)


def panels(facts: dict[str, DataFrame], blocklist: DataFrame, start=WEEK_START, end=WEEK_END,
           hide_blocked: bool = True) -> DataFrame:
    """The ten reports over the event, word, hashtag and domain facts, stored or streamed.

    The event fact is read and summed once per (event type, language, content
    type) over the range; the five totals, the language ranking and the content
    mix are all derived from that small aggregate.
    """
    entries = blocking.prepare(blocklist)
    summed = (reports.in_range(facts["event"], start, end)
              .groupBy("event_type", "language", "content_type")
              .agg(F.sum("n").alias("n")))
    totals = reports.totals_by_type(summed)
    none = F.lit(None).cast("string")
    parts = [
        reports.total_events(summed).select(F.lit("total").alias("panel"), none.alias("item"), "n"),
    ]
    for panel in ("posts", "likes", "reposts", "follows"):
        parts.append(totals.select(F.lit(panel).alias("panel"), none.alias("item"),
                                   F.col(panel).alias("n")))
    parts.append(reports.top_languages(summed).select(
        F.lit("languages").alias("panel"), F.col("label").alias("item"), "n"))
    parts.append(reports.content_mix(summed).select(
        F.lit("content").alias("panel"), F.col("label").alias("item"), "n"))
    for panel, term in (("words", "word"), ("hashtags", "hashtag"), ("domains", "domain")):
        top = reports.top_terms(facts[term], term, entries, start, end, hide_blocked)
        parts.append(top.select(F.lit(panel).alias("panel"), F.col(term).alias("item"), "n"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def rising_hashtags(spark: SparkSession, data_dir: str, hide_blocked: bool = True) -> DataFrame:
    """The 15 hashtags of each day whose counts grew most since the day before."""
    return reports.rising_terms(table(spark, data_dir, "hashtag_fact"), "hashtag",
                                blocking.prepare(blocklist_entries(spark, data_dir)), hide_blocked)


# Reference SQL (DuckDB, stored tables as views) stating what each job returns.

def _range(start: str = WEEK_START, end: str = WEEK_END) -> str:
    return Q.in_range(start, end)


LOAD_BLOCKLIST_SQL = Q.with_ctes(Q.BLOCKLIST_CTES, body="SELECT term, scope FROM entries")

LABEL_LANGUAGES_SQL = f"""
SELECT *, {Q.language_label_of('language')} AS label FROM event_fact"""

LABEL_CONTENT_TYPES_SQL = f"""
SELECT *, {Q.content_label_of('content_type')} AS label FROM event_fact
WHERE {Q.content_label_of('content_type')} IS NOT NULL"""

LABEL_EVENT_TYPES_SQL = f"""
SELECT *, {Q.label_map(C.EVENT_TYPE_LABELS)}[event_type] AS label FROM event_fact"""

FACTS_IN_RANGE_SQL = f"""
SELECT * FROM event_fact WHERE {Q.in_range(PANEL_START, PANEL_END)}"""

_UTC = "(window_start AT TIME ZONE 'UTC')"

TIME_DIMENSION_SQL = f"""
SELECT window_start, {_UTC}::DATE AS day, hour({_UTC})::INTEGER AS hour,
       dayofweek({_UTC})::INTEGER AS weekday, dayname({_UTC}) AS weekday_name,
       {Q.period_of(f'hour({_UTC})')} AS period
FROM (SELECT DISTINCT window_start FROM event_fact)"""

TOTAL_EVENTS_SQL = f"""
SELECT sum(n)::BIGINT AS n FROM event_fact WHERE {_range()}"""

TOTALS_BY_TYPE_SQL = f"""
SELECT sum(n) FILTER (WHERE event_type = 'post')::BIGINT AS posts,
       sum(n) FILTER (WHERE event_type = 'like')::BIGINT AS likes,
       sum(n) FILTER (WHERE event_type = 'repost')::BIGINT AS reposts,
       sum(n) FILTER (WHERE event_type = 'follow')::BIGINT AS follows
FROM event_fact WHERE {_range()}"""

CONTENT_MIX_SQL = f"""
SELECT label, n, n / sum(n) OVER () AS share FROM (
  SELECT {Q.content_label_of('content_type')} AS label, sum(n)::BIGINT AS n
  FROM event_fact WHERE {_range()} AND event_type = 'post'
    AND {Q.content_label_of('content_type')} IS NOT NULL
  GROUP BY label)"""

TOP_LANGUAGES_SQL = f"""
SELECT {Q.language_label_of('language')} AS label, sum(n)::BIGINT AS n
FROM event_fact WHERE {_range()} AND event_type = 'post'
GROUP BY label ORDER BY n DESC, label LIMIT {C.TOP_LANGUAGES}"""


def _top_terms_body(fact: str, term: str) -> str:
    if term == "domain":
        hide = f"NOT {Q.domain_hidden('domain')}"
    else:
        hide = f"lower({term}) NOT IN (SELECT term FROM blocked_terms)"
    return f"""
SELECT {term}, sum(n)::BIGINT AS n FROM {fact}
WHERE {_range()} AND {hide}
GROUP BY {term} ORDER BY n DESC, {term} LIMIT {C.TOP_TERMS}"""


def _top_terms_sql(fact: str, term: str) -> str:
    return Q.with_ctes(Q.BLOCKLIST_CTES, body=_top_terms_body(fact, term))


TOP_WORDS_SQL = _top_terms_sql("word_fact", "word")
TOP_HASHTAGS_SQL = _top_terms_sql("hashtag_fact", "hashtag")
TOP_DOMAINS_SQL = _top_terms_sql("domain_fact", "domain")

HIDE_BLOCKED_WORDS_SQL = Q.with_ctes(Q.BLOCKLIST_CTES, body="""
SELECT * FROM word_fact WHERE lower(word) NOT IN (SELECT term FROM blocked_terms)""")

HIDE_BLOCKED_HASHTAGS_SQL = Q.with_ctes(Q.BLOCKLIST_CTES, body="""
SELECT * FROM hashtag_fact WHERE lower(hashtag) NOT IN (SELECT term FROM blocked_terms)""")

HIDE_BLOCKED_DOMAINS_SQL = Q.with_ctes(Q.BLOCKLIST_CTES, body=f"""
SELECT * FROM domain_fact WHERE NOT {Q.domain_hidden('domain')}""")

ACTIVITY_BY_PERIOD_SQL = f"""
SELECT {_UTC}::DATE AS day, {Q.period_of(f'hour({_UTC})')} AS period, event_type,
       sum(n)::BIGINT AS n
FROM event_fact GROUP BY ALL"""

_HOUR = f"(date_trunc('hour', {_UTC}) AT TIME ZONE 'UTC')"

HOURLY_TOTALS_BY_TYPE_SQL = f"""
SELECT {_HOUR} AS hour_start,
       coalesce(sum(n) FILTER (WHERE event_type = 'post'), 0)::BIGINT AS posts,
       coalesce(sum(n) FILTER (WHERE event_type = 'like'), 0)::BIGINT AS likes,
       coalesce(sum(n) FILTER (WHERE event_type = 'repost'), 0)::BIGINT AS reposts,
       coalesce(sum(n) FILTER (WHERE event_type = 'follow'), 0)::BIGINT AS follows,
       sum(n)::BIGINT AS total
FROM event_fact GROUP BY hour_start"""

LANGUAGE_MIX_BY_HOUR_SQL = f"""
SELECT hour_start, label, n, n / sum(n) OVER (PARTITION BY hour_start) AS share FROM (
  SELECT {_HOUR} AS hour_start, {Q.language_label_of('language')} AS label, sum(n)::BIGINT AS n
  FROM event_fact WHERE event_type = 'post' GROUP BY ALL)"""

CONTENT_MIX_BY_LANGUAGE_SQL = f"""
SELECT language_label, content_label, n,
       n / sum(n) OVER (PARTITION BY language_label) AS share FROM (
  SELECT {Q.language_label_of('language')} AS language_label,
         {Q.content_label_of('content_type')} AS content_label, sum(n)::BIGINT AS n
  FROM event_fact WHERE {_range()} AND event_type = 'post'
    AND {Q.content_label_of('content_type')} IS NOT NULL
  GROUP BY ALL)"""


def _ranked_sql(source: str, group: str, term: str) -> str:
    return f"""
SELECT {group}, rank::INTEGER AS rank, {term}, n FROM (
  SELECT {group}, {term}, n,
         row_number() OVER (PARTITION BY {group} ORDER BY n DESC, {term}) AS rank
  FROM ({source})) WHERE rank <= {C.TOP_TERMS}"""


TOP_WORDS_BY_LANGUAGE_SQL = Q.with_ctes(Q.BLOCKLIST_CTES, body=_ranked_sql(f"""
  SELECT language, word, sum(n)::BIGINT AS n FROM word_fact
  WHERE {_range()} AND lower(word) NOT IN (SELECT term FROM blocked_terms)
  GROUP BY language, word""", "language", "word"))

TOP_HASHTAGS_BY_DAY_SQL = Q.with_ctes(Q.BLOCKLIST_CTES, body=_ranked_sql(f"""
  SELECT {_UTC}::DATE AS day, hashtag, sum(n)::BIGINT AS n FROM hashtag_fact
  WHERE lower(hashtag) NOT IN (SELECT term FROM blocked_terms)
  GROUP BY ALL""", "day", "hashtag"))

BLOCKED_ENTRY_HITS_SQL = Q.with_ctes(Q.BLOCKLIST_CTES, body=f"""
SELECT e.term, e.scope,
  CASE WHEN e.scope = 'termo' THEN coalesce((SELECT sum(n) FROM word_fact w
       WHERE {Q.in_range(WEEK_START, WEEK_END, 'w.window_start')} AND lower(w.word) = e.term), 0)
       ELSE 0 END::BIGINT AS words_n,
  CASE WHEN e.scope = 'termo' THEN coalesce((SELECT sum(n) FROM hashtag_fact h
       WHERE {Q.in_range(WEEK_START, WEEK_END, 'h.window_start')} AND lower(h.hashtag) = e.term), 0)
       ELSE 0 END::BIGINT AS hashtags_n,
  CASE WHEN e.scope = 'dominio' THEN coalesce((SELECT sum(n) FROM domain_fact d
       WHERE {Q.in_range(WEEK_START, WEEK_END, 'd.window_start')}
         AND (lower(d.domain) = e.term OR ends_with(lower(d.domain), '.' || e.term))), 0)
       ELSE 0 END::BIGINT AS domains_n
FROM entries e WHERE e.scope IN ('termo', 'dominio')""")


def _panel(name: str, select: str) -> str:
    return f"SELECT '{name}' AS panel, {select}"


DASHBOARD_PANELS_SQL = Q.with_ctes(Q.BLOCKLIST_CTES, body="\nUNION ALL\n".join([
    f"SELECT 'total' AS panel, NULL::VARCHAR AS item, n FROM ({TOTAL_EVENTS_SQL})",
    f"SELECT 'posts', NULL, posts FROM ({TOTALS_BY_TYPE_SQL})",
    f"SELECT 'likes', NULL, likes FROM ({TOTALS_BY_TYPE_SQL})",
    f"SELECT 'reposts', NULL, reposts FROM ({TOTALS_BY_TYPE_SQL})",
    f"SELECT 'follows', NULL, follows FROM ({TOTALS_BY_TYPE_SQL})",
    f"SELECT 'languages', label, n FROM ({TOP_LANGUAGES_SQL})",
    f"SELECT 'content', label, n FROM ({CONTENT_MIX_SQL})",
] + [
    f"SELECT '{panel}', {term}, n FROM ({_top_terms_body(fact, term)})"
    for panel, fact, term in (("words", "word_fact", "word"), ("hashtags", "hashtag_fact", "hashtag"),
                              ("domains", "domain_fact", "domain"))
]))

RISING_HASHTAGS_SQL = Q.with_ctes(Q.BLOCKLIST_CTES, body=f"""
, daily AS (
  SELECT {_UTC}::DATE AS day, hashtag, sum(n)::BIGINT AS n FROM hashtag_fact GROUP BY ALL),
risen AS (
  SELECT d.day, d.hashtag, d.n, coalesce(p.n, 0)::BIGINT AS previous
  FROM daily d LEFT JOIN daily p ON p.hashtag = d.hashtag AND p.day = d.day - 1
  WHERE d.day > (SELECT min(day) FROM daily)
    AND lower(d.hashtag) NOT IN (SELECT term FROM blocked_terms))
SELECT day, rank::INT AS rank, hashtag, n, previous, n - previous AS rise FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n - previous DESC, hashtag) AS rank
  FROM risen WHERE n > previous) WHERE rank <= {C.TOP_TERMS}""")

HASHTAG_AUTHORS_SQL = f"""
WITH posts AS (
  SELECT min(id) AS id, author_id, text FROM stored_posts
  GROUP BY event_ts, event_type, author_id, language, content_type, text),
used AS (SELECT DISTINCT * FROM ({Q.term_occurrences("posts", "hashtag", "id, author_id")})),
by_author AS (SELECT hashtag, author_id, count(*) AS n FROM used GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hashtag ORDER BY n DESC, author_id) AS place
  FROM by_author)
SELECT hashtag, sum(n)::BIGINT AS posts, count(*) AS authors,
       max(author_id) FILTER (place = 1) AS top_author, max(n) FILTER (place = 1) AS top_author_posts,
       hashtag IN (SELECT termo FROM blocklist_rows WHERE escopo = 'termo' AND termo IS NOT NULL)
         AS blocked
FROM ranked GROUP BY hashtag"""
