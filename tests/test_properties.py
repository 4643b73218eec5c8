"""Properties: the text rules equal brute-force Python versions on generated texts, and
counts agree across stages. Generated texts and events are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedpulse import schemas
from feedpulse.functions import constants as C
from feedpulse.operators import enrich, facts, reports, terms
from feedpulse.operators.tables import BatchTable
from feedpulse.plans.common import clean_topic
from feedpulse.sources import topic
from feedpulse.streaming import outputs

WS = " \t\n\x0b\f\r"
PIECES = ["a", "B", "é", "Ç", "ß", "ñ", "ü", "ナ", "ж", "1", "9", "_", "#", "/", ":", ".", ",",
          "'", "@", "?", "-", "http", "https://", "http://", "www.", "the", "and", "não",
          "😀", "́", "\u0000"] + list(WS)
texts = st.lists(st.sampled_from(PIECES), max_size=40).map("".join)


def _split(text):
    return [t for t in regex.split(f"[{regex.escape(WS)}]+", text)]


def brute_words(text):
    out = []
    for token in _split(text.lower()):
        if "http" in token:
            continue
        word = regex.sub(r"[^\p{L}]", "", token)
        if len(word) >= C.MIN_WORD_LENGTH and word not in C.STOPWORDS:
            out.append(word)
    return out


def brute_hashtags(text):
    return [h for h in regex.findall(r"#([\p{L}0-9_]+)", text.lower()) if len(h) >= 2]


def brute_domains(text):
    return [d for d in regex.findall(f"https?://([^/{regex.escape(WS)}]+)", text.lower())
            if len(d) >= 3]


BRUTE = {"word": brute_words, "hashtag": brute_hashtags, "domain": brute_domains}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=20, max_size=60))
def test_term_rules_equal_brute_force(spark, batch):
    posts = spark.createDataFrame([(i, t.replace("\u0000", "")) for i, t in enumerate(batch)],
                                  "post BIGINT, text STRING")
    for kind, brute in BRUTE.items():
        got = {}
        for row in terms.occurrences(posts, kind, keep=("post",)).collect():
            got.setdefault(row.post, []).append(getattr(row, kind))
        want = {i: brute(t.replace("\u0000", "")) for i, t in enumerate(batch)}
        want = {i: v for i, v in want.items() if v}
        assert got == want, kind


def test_total_equals_number_of_valid_events(spark, sf001):
    clean = clean_topic(spark, sf001)
    fact = facts.event_counts(clean)
    assert reports.total_events(fact).first().n == clean.count()
    posts = enrich.posts(clean, require_text=True)
    per_post = terms.per_post(posts, "word", keep=("topic_partition", "msg_offset"))
    counts = facts.term_counts(terms.occurrences(posts, "word", keep=("event_ts", "language")),
                               "word")
    assert per_post.agg(F.sum("n")).first()[0] == counts.agg(F.sum("n")).first()[0]


T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=0, max_value=20), min_size=3, max_size=5))
def test_in_order_stream_equals_batch(spark, tmp_path_factory, gaps):
    # In-order event seconds; every file only moves forward in time.
    folder = str(tmp_path_factory.mktemp("stream"))
    seconds, t = [], 0
    for i, gap in enumerate(gaps):
        batch = []
        for j in range(5):
            t += gap + j
            batch.append(t)
        seconds.append(batch)
        rows = [(i * 10 + k, 0, "feed", None,
                 json.dumps({"tipo": "post" if s % 2 else "like", "did": "did:test:p",
                             "timestamp": (T0 + dt.timedelta(seconds=s)).timestamp(),
                             "texto": "word", "langs": ["en"]}).encode(), None)
                for k, s in enumerate(batch)]
        path = f"{folder}/in/batch-{i:03d}"
        spark.createDataFrame(rows, schemas.TOPIC_RECORDS).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000 + i, 1_000_000 + i))
    table = BatchTable(spark, f"{folder}/fact", schemas.EVENT_FACT, key=schemas.EVENT_FACT_KEY,
                       id_col="id")
    records = topic.read_records_stream(spark, f"{folder}/in/batch-*", max_files_per_trigger=1)
    query = outputs.start(outputs.event_fact(outputs.clean_stream(records), table), "event",
                          f"{folder}/ck", outputs.RUN_TO_END)
    query.awaitTermination()
    streamed = table.current().drop("id")
    batch = facts.event_counts(outputs.clean_stream(
        topic.read_records(spark, f"{folder}/in/batch-*")))
    assert sorted(map(tuple, streamed.collect())) == sorted(
        map(tuple, batch.select(*streamed.columns).collect()))
