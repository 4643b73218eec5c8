"""Approximate top-k of terms with a stated error, for feeds too large to count exactly.

Every task keeps a frequent-items sketch of at most ``tracked`` terms and Spark merges these,
so the shuffle carries one sketch a task, whatever the vocabulary or the share of a hot term.
Counts are off by at most 3.5 / (4/3 * ``tracked``) of all occurrences, under 0.00003 of them
with the default, and exact while there are no more distinct terms than tracked ones. If the
sketch reports too few terms, as all are rarer than its error, they are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRACKED = 100_000


def approx_top(occurrences: DataFrame, term: str, k: int = 15, tracked: int = TRACKED) -> DataFrame:
    """The ``k`` terms with the largest estimated counts, as (term, n).

    ``occurrences`` has one row per occurrence; null terms don't count. There are fewer than
    ``k`` rows only if there are fewer distinct terms. The sketch is made at once, not when the
    result is read.
    """
    top = F.call_function("approx_top_k", F.col(term), F.lit(k), F.lit(tracked))
    known = occurrences.where(F.col(term).isNotNull())
    found = known.agg(top.alias("top")).first()["top"] or []
    if len(found) < k:
        return (known.groupBy(term).agg(F.count(F.lit(1)).alias("n"))
                .orderBy(F.desc("n"), term).limit(k))
    kind = occurrences.schema[term].dataType
    rows = F.array(*[F.struct(F.lit(value).cast(kind).alias(term), F.lit(n).cast("long").alias("n"))
                     for value, n in found])
    return occurrences.sparkSession.range(1).select(F.inline(rows))
