"""Edge cases of the cleaning, term and blocklist rules, on rows built by the tests.

All messages, authors, hosts and texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from feedpulse.operators import blocking, enrich, facts, reports, terms
from feedpulse.operators.dimensions import time_dimension
from feedpulse.sources import blocklist, firehose, topic


def _lines(spark, lines):
    return spark.createDataFrame([(i, None, line) for i, line in enumerate(lines)],
                                 "seq BIGINT, recv_ts TIMESTAMP, line STRING")


def _commit(collection, record=None, operation="create", kind="commit", **top):
    msg = {"did": "did:test:a", "time_us": 1_700_000_000_000_000, "kind": kind,
           "commit": {"operation": operation, "collection": collection, "record": record}}
    msg.update(top)
    return json.dumps(msg)


def test_only_created_commits_of_counted_collections_pass(spark):
    lines = ["{bad", "[1]", "null", "42", "{}", "",
             _commit("app.bsky.feed.post", kind="identity"),
             _commit("app.bsky.feed.post", operation="delete"),
             _commit("app.bsky.feed.threadgate"),
             json.dumps({"did": "x", "kind": "commit", "commit": None}),
             _commit("app.bsky.feed.like"),
             _commit("app.bsky.graph.follow")]
    out = firehose.collect(_lines(spark, lines)).collect()
    assert sorted(r.tipo for r in out) == ["follow", "like"]


def test_flatten_keeps_text_for_posts_only_and_reads_embed_objects(spark):
    lines = [_commit("app.bsky.feed.like", {"text": "liked text"}),
             _commit("app.bsky.feed.post", {"text": "hi", "embed": "x", "langs": ["en"]}),
             _commit("app.bsky.feed.post", None),
             _commit("app.bsky.feed.post", {"text": "a\u0000b",
                                            "embed": {"$type": "app.bsky.embed.images"}})]
    rows = firehose.collect(_lines(spark, lines)).collect()
    like = [r for r in rows if r.tipo == "like"][0]
    assert (like.texto, like.langs, like.embed_tipo) == (None, None, None)
    posts = sorted((r for r in rows if r.tipo == "post"),
                   key=lambda r: (r.texto is None, r.texto or ""))
    assert [(r.texto, r.embed_tipo) for r in posts] == [
        ("a\u0000b", "app.bsky.embed.images"), ("hi", None), (None, None)]
    assert all(r.timestamp == 1_700_000_000.0 for r in rows)


def _records(spark, values):
    rows = [(i, 0, "t", None, v if isinstance(v, bytes) else v.encode(), None)
            for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "msg_offset BIGINT, topic_partition INT, topic STRING, msg_key BINARY, "
              "value BINARY, broker_ts TIMESTAMP")


def _clean(spark, messages):
    values = [json.dumps(m) if isinstance(m, dict) else m for m in messages]
    return enrich.clean(enrich.validate(topic.decode(_records(spark, values))),
                        keep=("msg_offset",))


def _post(text=None, langs=None, embed=None, **extra):
    msg = {"tipo": "post", "did": "did:test:b", "timestamp": 1_700_000_000.5, "texto": text,
           "langs": langs, "embed_tipo": embed}
    msg.update(extra)
    return msg


def test_decode_drops_invalid_messages(spark):
    out = _clean(spark, [
        {"tipo": "like", "timestamp": 1.0},                      # no author
        {"tipo": "like", "did": "d"},                             # no time
        {"tipo": "like", "did": "d", "timestamp": "1.0"},         # time of another type
        {"did": "d", "timestamp": 1.0},                           # no type
        # Deliberately corrupted bytes, made up for the test: not valid UTF-8.
        b'{"tipo": "post", "did": "d", "timestamp": 1.0, "texto": "\xc3("}',
        '{"tipo": "post", "did"',                                 # truncated
        {"tipo": "like", "did": "d", "timestamp": 0.0},           # 1970 is kept
    ]).collect()
    assert len(out) == 1 and out[0].event_ts == dt.datetime(1970, 1, 1)


def test_language_rule(spark):
    cases = [(["pt-BR", "en"], "pt"), (["EN"], "en"), ([], "und"), (None, "und"),
             (["pt_BR"], "pt_br"), ([""], ""), ("en", "und")]
    out = _clean(spark, [_post("x", langs) for langs, _ in cases]
                 + [{"tipo": "like", "did": "d", "timestamp": 1.0, "langs": ["en"]}])
    got = dict((r.msg_offset, r.language) for r in out.collect())
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]
    assert got[len(cases)] == "na"


def test_content_type_rule(spark):
    base = "app.bsky.embed."
    cases = [(base + "images", "img"), (base + "video", "vid"), (base + "external", "link"),
             (base + "recordWithMedia", "cit"), (base + "record", "cit"),
             (base + "other", "txt"), (None, "txt"), ("IMAGES", "txt")]
    out = _clean(spark, [_post("x", embed=e) for e, _ in cases]
                 + [{"tipo": "repost", "did": "d", "timestamp": 1.0}])
    got = dict((r.msg_offset, r.content_type) for r in out.collect())
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]
    assert got[len(cases)] == "na"


def test_nul_is_removed_from_text(spark):
    assert _clean(spark, [_post("a\u0000b")]).first().text == "ab"


def _terms_of(spark, kind, text):
    posts = _clean(spark, [_post(text)])
    rows = terms.occurrences(posts, kind, keep=()).collect()
    return [getattr(r, kind) for r in rows]


def test_word_rules(spark):
    assert _terms_of(spark, "word", "Don't STOP stop, it's the #Spark4 https://a.io ok") == [
        "dont", "stop", "stop", "spark"]
    assert _terms_of(spark, "word", "Você viu @ana.example (httpd) ação!") == [
        "viu", "anaexample", "ação"]
    assert _terms_of(spark, "word", "tab\tsep\x0bvertical\ffeed\rret\nline") == [
        "tab", "sep", "vertical", "feed", "ret", "line"]


def test_hashtag_rules(spark):
    assert _terms_of(spark, "hashtag", "#A #42 #Café_2 x#yz https://a.io/p#top #42") == [
        "42", "café_2", "yz", "top", "42"]


def test_domain_rules(spark):
    text = "HTTPS://WWW.A.io/x http://b.io:81, http://c.io?q=1 http://ab d.io"
    assert _terms_of(spark, "domain", text) == ["www.a.io", "b.io:81,", "c.io?q=1"]


def test_per_post_counts_match_occurrences(spark):
    posts = _clean(spark, [_post("spark spark flink spark"), _post("none here")])
    rows = terms.per_post(posts, "word", keep=("msg_offset",)).collect()
    assert sorted((r.msg_offset, r.word, r.n) for r in rows) == [
        (0, "flink", 1), (0, "spark", 3), (1, "here", 1), (1, "none", 1)]


def _entries(spark, rows):
    raw = spark.createDataFrame(rows, "termo STRING, escopo STRING")
    return blocklist.load(raw)


def test_blocklist_load_keeps_values_as_written(spark):
    rows = [("spam", "termo"), ("spam", "termo"), (" tag ", "termo"), ("", "termo"),
            (None, "termo"), ("x", None), ("HAM", "word")]
    got = sorted(tuple(r) for r in _entries(spark, rows).collect())
    assert got == [("", "termo"), (" tag ", "termo"), ("HAM", "word"), ("spam", "termo")]


def test_missing_blocklist_file_is_empty(spark, scratch):
    assert blocklist.read_csv(spark, f"{scratch}/absent.csv").count() == 0


def test_blocklist_csv_is_read_with_header(spark, scratch):
    path = f"{scratch}/list.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('termo,escopo\nspam,termo\nbad.example,dominio\n" tag ",termo\n"",termo\n,termo\n')
    got = sorted(tuple(r) for r in blocklist.load(blocklist.read_csv(spark, path)).collect())
    assert got == [("", "termo"), (" tag ", "termo"), ("bad.example", "dominio"), ("spam", "termo")]


def test_hide_terms_matches_lower_cased_fact_values_exactly(spark):
    fact = spark.createDataFrame([("spam",), ("spammer",), ("ham",), ("SPAM",)], "word STRING")
    entries = _entries(spark, [("spam", "termo"), ("HAM", "termo")])
    got = sorted(r.word for r in blocking.hide_terms(fact, "word", entries).collect())
    assert got == ["ham", "spammer"]
    assert blocking.hide_terms(fact, "word", entries, hide_blocked=False).count() == 4


def _domains_left(spark, domains, entries, nested_loop=True):
    fact = spark.createDataFrame([(d,) for d in domains], "domain STRING")
    ent = _entries(spark, [(e, "dominio") for e in entries])
    if nested_loop:
        out = blocking.hide_domains(fact, ent)
    else:
        hidden = blocking.hidden_domains(fact, ent).select("value").distinct()
        out = fact.join(hidden, F.lower(fact["domain"]) == hidden["value"], "left_anti")
    return sorted(r.domain for r in out.collect())


def test_hide_domains_hides_domain_and_subdomains_literally(spark):
    domains = ["bad.com", "x.bad.com", "notbad.com", "bad.com:81", "media.ad_s.example",
               "adxs.example", "CDN.BAD.COM"]
    for nested in (True, False):
        assert _domains_left(spark, domains, ["bad.com", "ad_s.example"], nested) == [
            "adxs.example", "bad.com:81", "notbad.com"]


def _fact(spark, rows):
    return spark.createDataFrame(
        rows, "window_start TIMESTAMP, event_type STRING, language STRING, "
              "content_type STRING, n BIGINT")


T0 = dt.datetime(2024, 1, 7, 5, 59, 30)


def test_top_languages_merges_unknown_codes(spark):
    fact = _fact(spark, [(T0, "post", "xx", "txt", 1), (T0, "post", "yy", "txt", 1),
                         (T0, "post", "und", "txt", 1), (T0, "like", "na", "na", 5)])
    got = [tuple(r) for r in reports.top_languages(fact).collect()]
    assert got == [("Outro", 2), ("Indefinido", 1)]


def test_totals_are_null_on_an_empty_range(spark):
    fact = _fact(spark, [(T0, "post", "en", "txt", 3)])
    later = dt.datetime(2030, 1, 1)
    assert reports.total_events(fact, later, later).first().n is None
    assert tuple(reports.totals_by_type(fact, later, later).first()) == (None,) * 4
    assert tuple(reports.totals_by_type(fact, T0, T0).first()) == (3, None, None, None)


def test_range_is_inclusive_on_window_start(spark):
    fact = _fact(spark, [(T0, "post", "en", "txt", 3),
                         (T0 + dt.timedelta(seconds=30), "post", "en", "txt", 4)])
    assert reports.total_events(fact, T0, T0 + dt.timedelta(seconds=30)).first().n == 7
    assert reports.total_events(fact, T0, T0).first().n == 3


def test_word_cap_keeps_first_50_in_ascending_order(spark):
    words = [f"w{i:02d}" for i in range(51)]
    rows = [(T0, T0, "en", w, 1) for w in reversed(words)]
    counts = spark.createDataFrame(
        rows, "window_start TIMESTAMP, window_end TIMESTAMP, language STRING, word STRING, n BIGINT")
    got = sorted(r.word for r in facts.top_per_window(counts).collect())
    assert got == words[:50]


def test_time_dimension_periods_and_weekday(spark):
    times = [T0, dt.datetime(2024, 1, 7, 6), dt.datetime(2024, 1, 7, 12),
             dt.datetime(2024, 1, 7, 18)]
    fact = spark.createDataFrame([(t,) for t in times], "window_start TIMESTAMP")
    rows = sorted(time_dimension(fact).collect(), key=lambda r: r.window_start)
    assert [r.period for r in rows] == ["madrugada", "manha", "tarde", "noite"]
    assert (rows[0].weekday, rows[0].weekday_name, rows[0].hour) == (0, "Sunday", 5)


def test_windows_are_epoch_aligned_and_start_inclusive(spark):
    events = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0, s), "like", "na", "na") for s in (0, 10, 29, 30)],
        "event_ts TIMESTAMP, event_type STRING, language STRING, content_type STRING")
    got = sorted((r.window_start.second, r.window_end.second, r.n)
                 for r in facts.event_counts(events).collect())
    assert got == [(0, 30, 3), (30, 0, 1)]


def test_fields_of_another_json_type_are_null(spark):
    # Made-up messages whose fields carry the wrong JSON types.
    out = _clean(spark, [
        {"tipo": "post", "did": 42, "timestamp": 1.0},                       # number as author
        {"tipo": "post", "did": "d", "timestamp": 1.0, "texto": {"a": 1},     # object as text
         "langs": [1, "en"], "embed_tipo": 7},
        {"tipo": "like", "did": "d", "timestamp": 12},                        # integer seconds
    ]).collect()
    rows = sorted(out, key=lambda r: r.msg_offset)
    assert [r.msg_offset for r in rows] == [1, 2]
    assert (rows[0].text, rows[0].language, rows[0].content_type) == (None, "und", "txt")
    assert rows[1].event_ts == dt.datetime(1970, 1, 1, 0, 0, 12)


def test_far_future_event_makes_later_events_late(spark):
    from feedpulse.operators.lateness import late_events_by_hour
    t0 = dt.datetime(2024, 1, 1, 10, 0)
    # Made-up arrivals: minute 0 normal, minute 1 brings an event a week ahead,
    # minute 2 brings two normal events, which a watermark then drops.
    rows = [(t0, t0), (t0 + dt.timedelta(minutes=1), t0 + dt.timedelta(days=7)),
            (t0 + dt.timedelta(minutes=2), t0 + dt.timedelta(minutes=2)),
            (t0 + dt.timedelta(minutes=2, seconds=5), t0 + dt.timedelta(minutes=1))]
    events = spark.createDataFrame(rows, "broker_ts TIMESTAMP, event_ts TIMESTAMP")
    row = late_events_by_hour(events).first()
    assert (row.arrival_hour, row.events, row.late_events) == (t0, 4, 2)
