"""Compares two records of the same posts: the stored ones, and the event fact's counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPY = ("event_ts", "event_type", "author_id", "language", "content_type", "text")


def audit_posts(posts: DataFrame, event_fact: DataFrame) -> DataFrame:
    """Per day and language: stored posts, copies among them, counted posts, and the gap.

    Both sides are brought to counts and added up in one aggregate instead of a join, so a day
    or language that only one side has gives a row, and so does a null language.
    """
    zero = F.lit(0).cast("long")
    stored = (posts.groupBy(*COPY).agg(F.count(F.lit(1)).alias("stored"))
              .select(F.to_date("event_ts").alias("day"), "language", "stored",
                      (F.col("stored") - 1).alias("copies"), zero.alias("counted")))
    counted = event_fact.where("event_type = 'post'").select(
        F.to_date("window_start").alias("day"), "language", zero.alias("stored"),
        zero.alias("copies"), F.col("n").alias("counted"))
    sums = stored.unionByName(counted).groupBy("day", "language").agg(
        *[F.sum(c).alias(c) for c in ("stored", "copies", "counted")])
    return sums.withColumn("gap", F.col("stored") - F.col("copies") - F.col("counted"))
