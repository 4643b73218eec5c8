"""Dashboard reports over the stored facts, for a time range on window start.

A fact row is in range when start <= window_start <= end (both inclusive); a
window is wholly in or out. Reports aggregate first and join or rank the much
smaller aggregate; top-k reports break ties by the item, ascending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions import columns as cols
from feedpulse.functions import constants as C
from feedpulse.functions.text import domain_suffixes
from feedpulse.operators import blocking
from feedpulse.operators.dimensions import label_content_types, label_languages


def in_range(fact: DataFrame, start, end, ts_col: str = "window_start") -> DataFrame:
    """Fact rows whose ``ts_col`` lies in [start, end]; pushed down to the Parquet scan.

    On a fact laid out by day, the same range on the ``day`` column prunes whole
    day partitions before any file is opened.
    """
    cond = cols.in_range(F.col(ts_col), start, end)
    if "day" in fact.columns:
        cond = cond & F.col("day").between(F.to_date(cols.as_timestamp(start)),
                                           F.to_date(cols.as_timestamp(end)))
    return fact.where(cond)


def _maybe_range(fact: DataFrame, start, end) -> DataFrame:
    return fact if start is None and end is None else in_range(fact, start, end)


def _type_sum(event_type: str) -> Column:
    return F.sum(F.when(F.col("event_type") == event_type, F.col("n")))


def total_events(event_fact: DataFrame, start=None, end=None) -> DataFrame:
    """One row: the sum of n over the range, every event type; NULL when nothing is in range."""
    return _maybe_range(event_fact, start, end).agg(F.sum("n").cast("long").alias("n"))


def totals_by_type(event_fact: DataFrame, start=None, end=None) -> DataFrame:
    """One row: posts, likes, reposts, follows over the range, each NULL when absent."""
    names = {"post": "posts", "like": "likes", "repost": "reposts", "follow": "follows"}
    return _maybe_range(event_fact, start, end).agg(
        *[_type_sum(t).cast("long").alias(names[t]) for t in C.EVENT_TYPES])


def _posts(event_fact: DataFrame, start, end) -> DataFrame:
    return _maybe_range(event_fact, start, end).where(F.col("event_type") == "post")


def content_mix(event_fact: DataFrame, start=None, end=None) -> DataFrame:
    """Posts per content-type label with each label's share of all labelled posts.

    At most six labels survive the aggregation, so the share's global window is
    over six rows.
    """
    per_label = (label_content_types(_posts(event_fact, start, end))
                 .groupBy("label").agg(F.sum("n").cast("long").alias("n")))
    return (per_label.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))
            .orderBy(F.desc("n"), F.asc("label")))


def _top(df: DataFrame, item: str, k: int) -> DataFrame:
    return df.orderBy(F.desc("n"), F.asc(item)).limit(k)


def top_languages(event_fact: DataFrame, start=None, end=None,
                  k: int = C.TOP_LANGUAGES) -> DataFrame:
    """The ``k`` language labels with the most posts; unknown codes merge into Outro."""
    per_code = (_posts(event_fact, start, end)
                .groupBy("language").agg(F.sum("n").alias("n")))
    per_label = (label_languages(per_code)
                 .groupBy("label").agg(F.sum("n").cast("long").alias("n")))
    return _top(per_label, "label", k)


def term_totals(fact: DataFrame, term: str, start=None, end=None,
                by: tuple[str, ...] = ()) -> DataFrame:
    """Sum of n per term (and ``by`` columns) over the range."""
    return (_maybe_range(fact, start, end).groupBy(*by, term)
            .agg(F.sum("n").cast("long").alias("n")))


def top_terms(fact: DataFrame, term: str, entries, start=None, end=None,
              hide_blocked: bool = True, k: int = C.TOP_TERMS) -> DataFrame:
    """Top ``k`` terms over the range, all languages summed, blocked terms hidden.

    Terms are summed first and the blocklist is applied to the distinct terms,
    which is the same as hiding fact rows (blocking is per term value).
    """
    totals = term_totals(fact, term, start, end)
    if entries is not None and hide_blocked:
        if term == "domain":
            totals = blocking.hide_domains(totals, entries)
        else:
            totals = blocking.hide_terms(totals, term, entries)
    return _top(totals, term, k)


def ranked_within(df: DataFrame, group: str, item: str, k: int) -> DataFrame:
    """The ``k`` largest n per ``group``, ties by ``item``, with ``rank`` 1..k.

    The rank filter becomes a window group limit: every map task keeps only its
    own top k per group before the shuffle, so a dominant group stays small.
    """
    order = Window.partitionBy(group).orderBy(F.desc("n"), F.asc(item))
    return (df.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select(group, F.col("rank").cast("int").alias("rank"), item, "n"))


def top_terms_by(fact: DataFrame, term: str, group: str, entries,
                 start=None, end=None, hide_blocked: bool = True,
                 k: int = C.TOP_TERMS) -> DataFrame:
    """Top ``k`` terms within each value of ``group`` (a column of the fact)."""
    totals = term_totals(fact, term, start, end, by=(group,))
    if entries is not None and hide_blocked:
        totals = blocking.hide_terms(totals, term, entries)
    return ranked_within(totals, group, term, k)


def rising_terms(fact: DataFrame, term: str, entries, hide_blocked: bool = True,
                 k: int = C.TOP_TERMS) -> DataFrame:
    """The ``k`` terms of each UTC day that grew most since the day before, ties by term.

    The table's first day has nothing to compare with and is left out. Every daily count is
    also that of "the day before" for the next day, so one aggregate compares them, not a
    join of the fact with itself.
    """
    day = F.to_date("window_start")
    first_day = fact.agg(F.min(day)).first()[0]
    daily = term_totals(fact.withColumn("day", day), term, by=("day",))
    sides = F.array(F.struct("day", "n", F.lit(0).cast("long").alias("previous")),
                    F.struct(F.date_add("day", 1).alias("day"), F.lit(0).cast("long").alias("n"),
                             F.col("n").alias("previous")))
    risen = (daily.select(term, F.inline(sides)).groupBy("day", term)
             .agg(F.sum("n").alias("n"), F.sum("previous").alias("previous"))
             .withColumn("rise", F.col("n") - F.col("previous"))
             .where((F.col("rise") > 0) & (F.col("day") > F.lit(first_day))))
    order = Window.partitionBy("day").orderBy(F.desc("rise"), F.asc(term))
    return (blocking.hide_terms(risen, term, entries, hide_blocked)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("day", "rank", term, "n", "previous", "rise"))


def activity_by_period(event_fact: DataFrame) -> DataFrame:
    """Events per UTC day, period of day and event type."""
    ts = F.col("window_start")
    return (event_fact
            .groupBy(F.to_date(ts).alias("day"),
                     cols.period_of_day(F.hour(ts)).alias("period"),
                     "event_type")
            .agg(F.sum("n").cast("long").alias("n")))


def hourly_totals_by_type(event_fact: DataFrame) -> DataFrame:
    """Per UTC hour with a window: posts, likes, reposts, follows (0 when none) and total."""
    names = {"post": "posts", "like": "likes", "repost": "reposts", "follow": "follows"}
    sums = [F.coalesce(_type_sum(t), F.lit(0)).cast("long").alias(names[t]) for t in C.EVENT_TYPES]
    return (event_fact.groupBy(cols.hour_start(F.col("window_start")).alias("hour_start"))
            .agg(*sums, F.sum("n").cast("long").alias("total")))


def language_mix_by_hour(event_fact: DataFrame) -> DataFrame:
    """Posts per UTC hour and language label, with the label's share of that hour's posts."""
    per_code = (event_fact.where(F.col("event_type") == "post")
                .groupBy(cols.hour_start(F.col("window_start")).alias("hour_start"), "language")
                .agg(F.sum("n").alias("n")))
    per_label = (label_languages(per_code).groupBy("hour_start", "label")
                 .agg(F.sum("n").cast("long").alias("n")))
    hour = Window.partitionBy("hour_start")
    return per_label.withColumn("share", F.col("n") / F.sum("n").over(hour))


def content_mix_by_language(event_fact: DataFrame, start=None, end=None) -> DataFrame:
    """Posts per (language label, content label), with the share within the language label."""
    per_code = (_posts(event_fact, start, end)
                .groupBy("language", "content_type").agg(F.sum("n").alias("n")))
    labelled = label_content_types(label_languages(per_code, label_col="language_label"),
                                   label_col="content_label")
    per_pair = (labelled.groupBy("language_label", "content_label")
                .agg(F.sum("n").cast("long").alias("n")))
    lang = Window.partitionBy("language_label")
    return per_pair.withColumn("share", F.col("n") / F.sum("n").over(lang))


def blocked_entry_hits(entries: DataFrame, word_fact: DataFrame, hashtag_fact: DataFrame,
                       domain_fact: DataFrame, start=None, end=None) -> DataFrame:
    """For each active entry: the word, hashtag and domain occurrences it hides in the range.

    Facts are first summed per lower-cased value (domains are then expanded to
    their dot-suffixes) and matched with the entries by an equi-join; only the
    matched sums meet the entry list, which is small, in the final left joins.
    """
    active = entries.where(F.col("scope").isin(C.SCOPE_TERM, C.SCOPE_DOMAIN))
    blocklist = blocking.prepare(entries)
    term_entries, domain_entries = blocklist.terms, blocklist.domains

    def per_value(fact: DataFrame, term: str) -> DataFrame:
        return (_maybe_range(fact, start, end)
                .groupBy(F.lower(F.col(term)).alias("value"))
                .agg(F.sum("n").alias("n")))

    def term_hits(fact: DataFrame, term: str, out: str) -> DataFrame:
        values = per_value(fact, term)
        return (values.join(term_entries, values["value"] == term_entries["term"], "inner")
                .select("term", F.lit(C.SCOPE_TERM).alias("scope"), F.col("n").alias(out)))

    domain_values = per_value(domain_fact, "domain").select(
        F.explode(domain_suffixes(F.col("value"))).alias("suffix"), "n")
    domain_hits = (domain_values
                   .join(domain_entries, domain_values["suffix"] == domain_entries["term"], "inner")
                   .groupBy("term").agg(F.sum("n").alias("domains_n"))
                   .withColumn("scope", F.lit(C.SCOPE_DOMAIN)))
    zero = F.lit(0).cast("long")
    return (active
            .join(term_hits(word_fact, "word", "words_n"), ["term", "scope"], "left")
            .join(term_hits(hashtag_fact, "hashtag", "hashtags_n"), ["term", "scope"], "left")
            .join(domain_hits, ["term", "scope"], "left")
            .select("term", "scope",
                    F.coalesce(F.col("words_n").cast("long"), zero).alias("words_n"),
                    F.coalesce(F.col("hashtags_n").cast("long"), zero).alias("hashtags_n"),
                    F.coalesce(F.col("domains_n").cast("long"), zero).alias("domains_n")))
