"""Term extraction from post text: words, hashtags and link domains.

Candidates are exploded to rows and tested with plain column predicates, so the
whole extraction stays inside whole-stage code generation. Counts are
aggregates: the partial aggregation before the shuffle combines every repeat
of a term in a post (all of a post's terms sit in one task), so a long post or
a hot term adds no shuffle volume beyond one row per distinct key and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.text import TERM_RULES


def occurrences(posts: DataFrame, kind: str, keep: tuple[str, ...] | list[str]) -> DataFrame:
    """One row per occurrence of a term of ``kind`` (word, hashtag, domain) in each post."""
    candidates, counted = TERM_RULES[kind]
    return (posts.select(*keep, F.explode(candidates(F.col("text"))).alias(kind))
            .where(counted(F.col(kind))))


def per_post(posts: DataFrame, kind: str, keep: tuple[str, ...] | list[str]) -> DataFrame:
    """One row per post (identified by ``keep``) and distinct term; ``n`` = occurrences."""
    return (occurrences(posts, kind, keep).groupBy(*keep, kind)
            .agg(F.count(F.lit(1)).alias("n")))
