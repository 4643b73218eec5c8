"""Validation and cleaning of decoded events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions import columns as cols
from feedpulse.functions.text import strip_nul

REQUIRED = ("event_type", "author_id", "event_ts")
CLEAN_COLUMNS = ("event_ts", "event_type", "author_id", "language", "content_type", "text")


def validate(events: DataFrame) -> DataFrame:
    """Drop events with a null type, author or time."""
    return events.dropna(subset=list(REQUIRED))


def clean(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Derive language and content type, strip NUL from the text, project the clean columns.

    ``events`` needs ``event_ts``, ``event_type``, ``author_id``, ``text``,
    ``langs`` and ``embed_type``; columns named in ``keep`` are carried along.
    """
    etype = F.col("event_type")
    return events.select(
        *keep,
        F.col("event_ts"),
        etype,
        F.col("author_id"),
        cols.language(etype, F.col("langs")).alias("language"),
        cols.content_type(etype, F.col("embed_type")).alias("content_type"),
        strip_nul(F.col("text")).alias("text"),
    )


def posts(clean_events: DataFrame, require_text: bool = False) -> DataFrame:
    """Posts only; with ``require_text`` only posts that have text (for term extraction)."""
    cond = F.col("event_type") == "post"
    if require_text:
        cond = cond & F.col("text").isNotNull()
    return clean_events.where(cond)
