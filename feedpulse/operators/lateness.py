"""Lateness of the feed: how many events a watermark would drop, by arrival hour.

A stream's watermark is the largest event time seen so far minus the allowed
delay; an event whose window ended at or before it is dropped. Watermarks move
per micro-batch; here they are taken per arrival minute, a close stand-in for a
15-second trigger: the watermark of a minute is the largest event time of all
earlier minutes minus the delay.

Events are first counted per arrival minute and window, in one pass. The running maximum is
taken over one row per arrival minute, which carries the counts of its windows along. One
far-future event shows up here as a jump in dropped events after it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions import constants as C


def late_events_by_hour(events: DataFrame, arrival_col: str = "broker_ts",
                        delay_seconds: int = 60, window_seconds: int = C.WINDOW_SECONDS) -> DataFrame:
    """Per arrival hour: events, those a watermark of ``delay_seconds`` would drop, share."""
    arrived = events.select(
        F.date_trunc("minute", F.col(arrival_col)).alias("arrival_minute"),
        F.window("event_ts", f"{window_seconds} seconds").end.alias("window_end"),
        "event_ts")
    counted = arrived.groupBy("arrival_minute", "window_end").agg(
        F.count(F.lit(1)).alias("n"), F.max("event_ts").alias("latest"))
    # One row per arrival minute: the table grows with the time span, not the data.
    minutes = counted.groupBy("arrival_minute").agg(
        F.max("latest").alias("latest"), F.collect_list(F.struct("window_end", "n")).alias("ends"))
    earlier = Window.orderBy("arrival_minute").rowsBetween(Window.unboundedPreceding, -1)
    marked = minutes.select(
        "arrival_minute", "ends",
        (F.max("latest").over(earlier) - F.expr(f"INTERVAL {delay_seconds} SECONDS"))
        .alias("watermark"))
    late = F.col("window_end") <= F.col("watermark")
    return (marked.select("arrival_minute", "watermark", F.inline("ends"))
            .groupBy(F.date_trunc("hour", "arrival_minute").alias("arrival_hour"))
            .agg(F.sum("n").alias("events"),
                 F.sum(F.when(late, F.col("n")).otherwise(0)).alias("late_events"))
            .withColumn("late_share", F.col("late_events") / F.col("events")))
