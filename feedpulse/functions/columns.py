"""Column rules for events: language, content type, time attributes, ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedpulse.functions import constants as C


def _lookup(pairs, key: Column) -> Column:
    """Exact lookup of ``key`` in a fixed code → label table; null when absent."""
    entries = []
    for code, label in pairs:
        entries += [F.lit(code), F.lit(label)]
    return F.try_element_at(F.create_map(*entries), key)


def event_type_of_collection(collection: Column) -> Column:
    """post, like, repost or follow for the four counted collections, else null."""
    return _lookup(C.COLLECTION_EVENT_TYPES.items(), collection)


def language(event_type: Column, langs: Column) -> Column:
    """Post language: the first tag cut before '-', lower-cased; und when none; na for non-posts."""
    first = F.try_element_at(langs, F.lit(1))
    code = F.lower(F.substring_index(first, "-", 1))
    return (F.when(event_type != "post", F.lit(C.NOT_APPLICABLE))
            .otherwise(F.coalesce(code, F.lit(C.UNDETERMINED))))


def content_type(event_type: Column, embed_type: Column) -> Column:
    """Post content type from its embed type by the ordered substring rules; na for non-posts."""
    rule = F.when(event_type != "post", F.lit(C.NOT_APPLICABLE))
    for needle, code in C.CONTENT_TYPE_RULES:
        rule = rule.when(embed_type.contains(needle), F.lit(code))
    return rule.otherwise(F.lit(C.PLAIN_TEXT))


def language_label(code: Column) -> Column:
    """Language-dimension label of a code; Outro for any code outside the dimension."""
    return F.coalesce(_lookup(C.LANGUAGE_LABELS, code), F.lit(C.OTHER_LANGUAGE_LABEL))


def content_label(code: Column) -> Column:
    """Content-type-dimension label of a code; null for a code outside the dimension."""
    return _lookup(C.CONTENT_TYPE_LABELS, code)


def event_type_label(code: Column) -> Column:
    """Event-type-dimension label of a code; null for a code outside the dimension."""
    return _lookup(C.EVENT_TYPE_LABELS, code)


def period_of_day(hour: Column) -> Column:
    """madrugada before 06:00, manha before 12:00, tarde before 18:00, else noite."""
    rule = None
    for upper, name in C.DAY_PERIODS:
        rule = (F.when(hour < upper, F.lit(name)) if rule is None
                else rule.when(hour < upper, F.lit(name)))
    return rule


def weekday_number(ts: Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(ts) - 1).cast("int")


def weekday_name(ts: Column) -> Column:
    """English day name with a capital first letter: Sunday ... Saturday."""
    return F.date_format(ts, "EEEE")


def hour_start(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.date_trunc("hour", ts)


def as_timestamp(value) -> Column:
    """A literal timestamp column from a datetime or an ISO string (UTC)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(str(value)))


def as_date(value) -> Column:
    """A literal date column from a date or an ISO string."""
    if isinstance(value, Column):
        return value
    return F.to_date(F.lit(str(value)))


def in_range(ts: Column, start, end) -> Column:
    """start <= ts <= end, both ends inclusive."""
    return ts.between(as_timestamp(start), as_timestamp(end))
