"""Who stands behind a hashtag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.operators import terms
from feedpulse.operators.tables import dedupe_posts
from feedpulse.sources import blocklist


def hashtag_authors(posts: DataFrame, entries: DataFrame) -> DataFrame:
    """Per hashtag: posts that use it, their authors, the busiest author, and if it is blocked.

    Replayed copies of a post and repeats within a post count once. Posts are first counted per
    hashtag and author, so a hashtag that one account or everybody uses is combined in every
    task. Ties go to the smaller author id.
    """
    used = terms.occurrences(dedupe_posts(posts), "hashtag", ("id", "author_id"))
    by_author = (used.groupBy("hashtag", "author_id", "id").agg(F.lit(1))
                 .groupBy("hashtag", "author_id").agg(F.count(F.lit(1)).alias("n")))
    counted = by_author.groupBy("hashtag").agg(
        F.sum("n").alias("posts"), F.count(F.lit(1)).alias("authors"),
        F.min(F.struct((-F.col("n")).alias("less"), "author_id")).alias("top"))
    blocked = blocklist.terms(entries, "termo").select(F.col("term").alias("hashtag"),
                                                       F.lit(True).alias("blocked"))
    return counted.join(blocked, "hashtag", "left").select(
        "hashtag", "posts", "authors", F.col("top.author_id").alias("top_author"),
        (-F.col("top.less")).alias("top_author_posts"), F.coalesce("blocked", F.lit(False)).alias("blocked"))
