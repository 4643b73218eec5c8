"""Lateness of a fact stream by micro-batch: events behind the watermark, and those it dropped.

Spark reports the groups that a watermark drops, after events have been combined, so a busy
window counts once. Here events are counted. The watermark of a micro-batch is the latest event
of all earlier ones less the allowed delay. A stream drops events by the watermark of the
micro-batch before, so that windows closed by the newest one still take in events.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse import files
from feedpulse.functions import constants as C
from feedpulse.operators import enrich
from feedpulse.sources import topic

REPORT = ("batch_id long, messages long, events long, watermark timestamp, late long, "
          "dropped long, next_watermark timestamp")


def report_row(batch: DataFrame, watermark: int | None, applied: int | None,
               delay_seconds: int = 60, window_seconds: int = C.WINDOW_SECONDS) -> DataFrame:
    """One row about a micro-batch: its messages and events, late and dropped ones.

    ``watermark`` is that of the micro-batch and ``applied`` that of the one before, in epoch
    microseconds; None if there were no events yet.
    """
    def behind(mark: int | None):
        # Windows that end by the watermark hold just the events before its own window.
        start = F.lit(None if mark is None else mark - mark % (window_seconds * 1_000_000))
        return F.count_if(valid & (F.col("event_ts") < F.timestamp_micros(start.cast("long"))))

    valid = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in enrich.REQUIRED])
    now = F.timestamp_micros(F.lit(watermark).cast("long"))
    latest = (F.date_trunc("millisecond", F.max(F.when(valid, F.col("event_ts"))))
              - F.expr(f"INTERVAL {delay_seconds} SECONDS"))
    return topic.decode(batch, keep=("batch_id",)).agg(
        F.max("batch_id").alias("batch_id"), F.count(F.lit(1)).alias("messages"),
        F.count_if(valid).alias("events"), now.alias("watermark"), behind(watermark).alias("late"),
        behind(applied).alias("dropped"), F.greatest(latest, now).alias("next_watermark"))


def lateness_writer(records: DataFrame, path: str):
    """Writer of topic records with a ``batch_id``: a row for each micro-batch, once it is done.

    What a micro-batch needs to know of the earlier ones is in the row before its own, so a
    restarted or replayed stream writes the same rows.
    """
    spark = records.sparkSession

    def store(batch: DataFrame, number: int) -> None:
        before = f"{path}/micro_batch={number - 1}"
        last = spark.read.schema(REPORT).parquet(before).select(
            F.unix_micros("next_watermark"), F.unix_micros("watermark")).first() \
            if files.exists(before) else (None, None)
        report_row(batch, *last).write.mode("overwrite").parquet(f"{path}/micro_batch={number}")

    return records.writeStream.outputMode("append").foreachBatch(store)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The rows written so far."""
    return spark.read.schema(REPORT).parquet(f"{path}/*").drop("next_watermark")
