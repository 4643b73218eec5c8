"""Windowed facts: event counts and term counts per 30-second window, and the word cap.

The same functions build batch facts and streaming facts; pass ``watermark`` for
a stream so that closed windows are evicted from state and late rows dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions import constants as C


def windowed_groups(df: DataFrame, ts_col: str, size: str, watermark: str | None):
    """Watermark (if any) and the epoch-aligned tumbling window of ``ts_col``."""
    if watermark:
        df = df.withWatermark(ts_col, watermark)
    return df, F.window(F.col(ts_col), size)


def _unwrap(agg: DataFrame, keys: list[str]) -> DataFrame:
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *keys,
        F.col("n"),
    )


def event_counts(clean_events: DataFrame, size: str = C.WINDOW,
                 watermark: str | None = None) -> DataFrame:
    """Events per window, event type, language and content type (start inclusive)."""
    df, win = windowed_groups(clean_events, "event_ts", size, watermark)
    keys = ["event_type", "language", "content_type"]
    agg = df.groupBy(win.alias("window"), *keys).agg(F.count(F.lit(1)).alias("n"))
    return _unwrap(agg, keys)


def term_counts(occurrences: DataFrame, term: str, size: str = C.WINDOW,
                watermark: str | None = None) -> DataFrame:
    """Occurrences of each term per window and language.

    ``occurrences`` has one row per occurrence (``event_ts``, ``language``,
    ``term``), or one row per post and term with an ``n`` column to be summed.
    """
    df, win = windowed_groups(occurrences, "event_ts", size, watermark)
    measure = F.sum("n") if "n" in occurrences.columns else F.count(F.lit(1))
    agg = df.groupBy(win.alias("window"), "language", term).agg(measure.cast("long").alias("n"))
    return _unwrap(agg, ["language", term])


def top_per_window(counts: DataFrame, term: str = "word", k: int = C.WORDS_PER_WINDOW) -> DataFrame:
    """The ``k`` terms with the highest ``n`` per window and language, ties by term ascending.

    The rank filter is planned as a window group limit, so each map task sends
    at most ``k`` rows per group to the shuffle, however large the group.
    """
    order = Window.partitionBy("window_start", "language").orderBy(F.desc("n"), F.asc(term))
    return (counts.withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") <= k).drop("_rank"))
