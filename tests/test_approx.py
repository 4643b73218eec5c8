"""The approximate top-k stays within its stated error, also with one very hot term."""

from __future__ import annotations

import random

from feedpulse.operators import approx, enrich, terms
from feedpulse.plans.common import clean_topic


def _check(exact: dict, got: dict, k: int, error: float):
    total = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    ck = ranked[min(k, len(ranked)) - 1]
    assert len(got) == min(k, len(exact))
    for term, n in got.items():
        assert abs(n - exact.get(term, 0)) <= error * total
    for term, c in exact.items():
        if c > ck + 2 * error * total:
            assert term in got
        if c < ck - 2 * error * total:
            assert term not in got


def test_skewed_terms(spark):
    rng = random.Random(7)
    # A made-up vocabulary: one term holds two fifths of all occurrences, most are seen once.
    rows = [("hot",)] * 20_000 + [(f"h{i}",) for i in range(20) for _ in range(1500 - 40 * i)]
    rows += [(f"t{i}",) for i in range(5_000)]
    rng.shuffle(rows)
    df = spark.createDataFrame([*rows, (None,)], "tag STRING").repartition(16)
    exact = {r.tag: r["count"] for r in df.where("tag is not null").groupBy("tag").count().collect()}
    for tracked in (2_000, approx.TRACKED):  # fewer terms tracked than there are, and all
        top = approx.approx_top(df, "tag", 15, tracked)
        assert "Python" not in top._jdf.queryExecution().toString()
        got = {r.tag: r.n for r in top.collect()}
        _check(exact, got, 15, 3.5 / (4 / 3 * tracked))


def test_flat_terms_fill_all_rows(spark):
    df = spark.range(20_000).selectExpr("concat('t', id) AS tag").repartition(4)
    assert approx.approx_top(df, "tag", 15, 100).count() == 15
    assert approx.approx_top(df.limit(3), "tag", 15, 100).count() == 3


def test_topic_hashtags_and_domains(spark, sf001):
    posts = enrich.posts(clean_topic(spark, sf001), require_text=True)
    for kind in ("hashtag", "domain"):
        found = terms.occurrences(posts, kind, keep=())
        exact = {r[kind]: r["count"] for r in found.groupBy(kind).count().collect()}
        got = {r[kind]: r.n for r in approx.approx_top(found, kind, 15).collect()}
        _check(exact, got, 15, 0.0)
