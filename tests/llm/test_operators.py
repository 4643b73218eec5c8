"""Corpus operators against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm import (bpe, chat, class_ngrams, contamination, line_quality, near_duplicates,
                           page_text, repeated_text, toxicity, warc)
from feedpulse.llm.common import add_columns
from feedpulse.llm.suffix_order import suffix_order

random.seed(5)
WORDS = [w + x for w in "ba do ki lu ne po ra su ti vo".split() for x in "n r s t la mi".split()]


def prose(n: int) -> str:
    return " ".join(random.choices(WORDS, k=n))


def frame(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, Items string")


ODD = [None, "", " \n ", "one", "one", "é" * 3000, "a " * 4000]


def test_suffix_order_is_sorted_order():
    for size in range(60):
        s = [random.randrange(3) for _ in range(size)]
        assert suffix_order(np.array(s, int)) == sorted(range(size), key=lambda i: s[i:])


@pytest.mark.parametrize("sorted_blocks, n", [(10_000, 200), (12, 200), (1, 200), (10_000, 32),
                                              (12, 32), (10_000, 400), (12, 400)])
def test_repeated_strings_match_brute_force(spark, sorted_blocks, n):
    passage, texts = prose(70), []
    for k in range(30):
        texts.append(prose(40) + passage[k:k + 180 + 4 * k] + prose(30))
    texts += [texts[0], prose(50) * 3, *ODD]
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + n] for b in data for i in range(len(b) - n + 1))
    got = repeated_text.remove_repeats(frame(spark, texts), length=n,
                                       sorted_blocks=sorted_blocks).collect()
    assert len(got) == len(texts)
    for row in got:
        b = data[row["doc_id"]]
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - n + 1):
            if seen[b[i:i + n]] > 1:
                gone[i:i + n] = True
        assert bytes(row["kept"]) == bytes(np.frombuffer(b, np.uint8)[~gone])
        assert sum(s["end"] - s["start"] for s in row["removed"]) == gone.sum()


def test_near_copies_share_a_class(spark):
    base = prose(200)
    edited = base.replace(" ", "  ", 3) + " end"
    texts = [base, edited, base, prose(200), *ODD]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(frame(spark, texts)).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10}
    kept = near_duplicates.one_of_each(frame(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4, 5, 6, 7, 9, 10]
    assert near_duplicates.classes(frame(spark, []).limit(0)).count() == 0


def test_edited_copies_share_the_class_of_their_original(spark):
    base = [f"w{i}" for i in range(400)]
    texts = [" ".join(base)]
    for k in range(300):
        words = list(base)
        for i in random.sample(range(0, 400, 5), 7):  # each copy differs in places of its own
            words[i] = f"copy{k}at{i}"
        texts.append(" ".join(words))
    random.shuffle(texts)
    texts += [prose(100) for _ in range(20)]
    runs = [near_duplicates.word_runs(t, 5) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if root[i] != root[j] and near_duplicates.similarity(runs[i], runs[j], 0.8) >= 0.8:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(frame(spark, texts)).collect()}
    assert root[:301] == [0] * 301 and got == dict(enumerate(root))


def test_texts_that_only_share_a_passage_are_not_compared(spark, monkeypatch):
    compared, check = [], near_duplicates._verified

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return check(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_verified", counted)
    passage = prose(60)
    texts = [f"{passage} {' '.join(f'own{i}x{k}' for k in range(50))}" for i in range(400)]
    got = near_duplicates.classes(frame(spark, texts)).collect()
    assert all(r["doc_id"] == r["class_id"] and r["class_links"] == 0 for r in got)
    assert sum(compared) < 10 * len(texts)          # 79,800 pairs share the passage


def test_runs_put_in_front_count_up_to_the_threshold():
    for n in (4, 8, 40, 400):
        runs = np.arange(1, n + n // 4 + 1, dtype=np.uint64)
        assert near_duplicates.similarity(runs[n // 4:], runs, 0.8) == 0.8


def test_contamination_finds_every_window(spark):
    items = [prose(20), prose(5), "", None, prose(14)]
    texts = [prose(30) + " " + items[0].upper() + ", " + prose(9), items[1], prose(400), *ODD]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for block in (10, 10_000):
        got = {r["doc_id"]: r for r in contamination.mark_contamination(
            frame(spark, texts), bench, block_words=block).collect()}
        assert len(got) == len(texts)
        assert (got[0]["items"], got[0]["n_hit"], got[0]["contaminated"]) == (["0"], 20, True)
        assert (got[1]["items"], got[1]["n_hit"], got[1]["n_words"]) == (["1"], 5, 5)
        assert not any(r["contaminated"] for k, r in got.items() if k > 1)


def test_bpe_equals_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no vocabularies")
    library = tokenizers.Tokenizer.from_file(bpe.default_file())
    letters = "aabcdehinorst '.1 éßΣ中\U0001f600\x1c\n"
    texts = ["".join(random.choices(letters, k=80)) for _ in range(300)]
    texts += ["a<|endoftext|>b", "ha" * 700, *ODD]
    for row in bpe.encode(frame(spark, texts)).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_encoded_words_go_with_their_task(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no vocabularies")
    bpe.encode(frame(spark, [prose(50) for _ in range(40)])).collect()

    def kept(batches):  # in the Python processes that have just encoded
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": pa.array(
                [len(t.kept) + len(t.automaton.arcs) for t in bpe._loaded.values()], pa.int64())})

    sizes = [r["n"] for r in spark.range(40).mapInArrow(kept, "n long").collect()]
    assert sizes and not any(sizes)


def test_inputs_that_stay_are_sent_once(spark):
    docs = frame(spark, ["one", None])
    fields = [T.StructField("again", T.StringType()), T.StructField("Items", T.StringType())]
    made = add_columns(docs, ["text", "Items", "text"], fields, lambda: lambda a, b, c: [a, b])
    assert made.columns == ["doc_id", "text", "again", "Items"]
    assert [tuple(r) for r in made.collect()] == [(0, "one", "one", "x"), (1, None, None, "x")]
    plan = made._jdf.queryExecution().analyzed().toString()
    assert "AS _fed0" in plan and "AS _fed1" not in plan


def test_scoring_toxicity_holds_few_texts_at_once():
    model = toxicity.Model(np.ones(1 << toxicity.BITS, np.float32), 0.0)
    text = prose(12_000)
    tracemalloc.start()
    scores = model.score(text + str(i) for i in range(600))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(scores) == 600 and peak < 15e6 < 600 * len(text)


def test_toxicity_on_held_out_texts():
    def toxic():  # made-up insults, also misspelt in texts that training never saw
        words = prose(60).split()
        words[random.randrange(60)] = random.choice(["grumpwort", "snotfink"])
        return " ".join(words)
    train = [prose(60) for _ in range(150)] + [toxic() for _ in range(150)]
    model = toxicity.train(train, np.arange(300) >= 150)
    clean, bad = model.score([prose(300) for _ in range(60)]), model.score(
        [toxic() + " " + prose(200) for _ in range(60)])
    assert (clean < 0.5).mean() > 0.9 and (bad >= 0.5).mean() > 0.9
    assert model.score([prose(50) + " grumpwortt " + prose(50)])[0] > np.median(clean)
    assert np.isfinite(model.score([None, "", "x" * 3_000_000])).all()


def test_class_model_beats_single_words(spark):
    left, right = WORDS[::2], WORDS[1::2]
    texts = [" ".join(w for _ in range(30) for w in (random.choice(left), random.choice(right)))
             for _ in range(200)]
    docs = frame(spark, texts + ODD)
    model, counts = class_ngrams.fit(docs.where("doc_id % 5 > 0"))
    rows = class_ngrams.score(docs, model, counts).collect()
    assert len(rows) == len(texts) + len(ODD)
    new = [r for r in rows if r["doc_id"] < 200 and r["doc_id"] % 5 == 0]
    assert sum(r["score"] for r in new) > sum(r["base_score"] for r in new) * 0.97
    assert {r["n_tokens"] for r in rows if r["doc_id"] in (200, 201, 202)} == {1}


def test_rare_words_choose_their_class_by_their_neighbours(spark):
    # Made-up words: both kinds take turns, and their endings tell nothing. Half of all tokens are
    # rare words.
    def pick(kind):
        return f"{kind}{random.choice([random.randrange(50), random.randrange(50, 1500)])}xx"
    texts = [" ".join(w for _ in range(30) for w in (pick("a"), pick("b"))) for _ in range(500)] + ODD
    docs = frame(spark, texts)
    found = []
    for frequent in (1_000_000, 110):               # the words beyond are joined
        model, words = class_ngrams.fit(docs.where("doc_id % 5 > 0"), frequent=frequent, single=100)
        found.append({r["doc_id"]: r for r in class_ngrams.score(docs, model, words).collect()})
        new = [found[-1][i] for i in range(0, 500, 5)]
        gain = sum(r["score"] - r["base_score"] for r in new) / sum(r["n_tokens"] for r in new)
        assert gain > 0.25                          # log10(2) at best
    for i, r in found[0].items():
        assert r["n_known"] == found[1][i]["n_known"]
        assert r["score"] == pytest.approx(found[1][i]["score"])
    counts = Counter(w for i, t in enumerate(texts) if i % 5 for w in [*(t or "").split(), ""])
    total, kinds = sum(counts.values()), len(counts)
    for i, t in enumerate(texts):
        all_words = [*(t or "").split(), ""]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in all_words)
        for one in found:
            assert one[i]["base_score"] == pytest.approx(base)
            assert one[i]["n_known"] == sum(counts[w] > 0 for w in all_words)


def test_line_labels_keep_prose():
    good = [". ".join(prose(9) for _ in range(8)) + "." for _ in range(80)]
    bad = ["\n".join(" | ".join(prose(6).split()) for _ in range(8)) for _ in range(80)]
    lines = [line_quality.describe(t) for t in good + bad]
    model = line_quality.train(lines[::2], np.arange(160)[::2] < 80)
    share = [x.words[model.content(x.features)].sum() / x.counts[0] for x in lines[1::2]]
    assert min(share[:40]) > 0.5 > max(share[40:])
    for t in ODD:
        assert line_quality.describe(t).counts[0] == len((t or "").split())


def test_archives_round_trip_over_split_ranges(spark, scratch):
    bodies = [prose(5 if i == 9 else random.randrange(30, 900)) for i in range(60)]
    bodies += [bodies[3], bodies[3], None, "", "", "\x1f\x8b\b\0" * 50]
    pages = spark.createDataFrame([(i, f"http://a.example/{i} x", b) for i, b in enumerate(bodies)],
                                  "page_id long, url string, html string")
    warc.write(pages.coalesce(1), f"{scratch}/w", date="2026-01-01T00:00:00Z")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        rows = warc.read(spark, f"{scratch}/w").withColumn("page", warc.page_of("record_id")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(int(r["page"]) for r in rows) == list(range(len(bodies)))
    for r in rows:
        body = (bodies[int(r["page"])] or "").encode()
        assert r["digest"] == "sha256:" + hashlib.sha256(body).hexdigest()
        assert r["payload_bytes"] == len(body)
        if r["page"] in ("60", "61"):
            assert (r["record_type"], r["payload"], r["refers_to"]) == (
                "revisit", None, "<urn:page:3>")
        else:
            assert bytes(r["payload"]) == body


def test_page_text_without_furniture_and_templates(spark):
    site = "<div><span>Same on all pages</span></div>"
    rows = [(i, "http://b.example/x", f"<body><nav>Menu</nav>{site}<p>Story {i} &amp; more<br>text"
             f"<p>Part {i}</body>") for i in range(12)]
    rows += [(20, None, None), (21, "x", "<article><h1>T</h1><p>One<div class='ad'>Buy</div></article>"
                                "<footer>F</footer>"), (22, "x", "a < b <p")]
    got = {r["page_id"]: r["text"] for r in page_text.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[4] == "Story 4 & more text\nPart 4"
    assert (got[20], got[21]) == ("", "T\nOne") and len(got) == 15


def test_page_text_without_templates_inside_articles(spark):
    rows = [(i, "http://c.example/x", f"<main><div>Same on all pages</div><p>Story {i}</main>")
            for i in range(12)]
    got = page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in got.collect()} == {i: f"Story {i}" for i in range(12)}


def test_page_text_keeps_what_few_pages_of_a_host_repeat(spark):
    rows = [(i, "http://d.example/x", f"<p>Story {i}</p>" + "<p>Quoted</p>" * (i < 12))
            for i in range(40)]
    rows += [(i, f"http://e.example/{i}", "<p>One story</p><p>at many addresses</p>")
             for i in range(40, 55)]
    got = {r["page_id"]: r["text"] for r in page_text.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert (got[3], got[30]) == ("Story 3\nQuoted", "Story 30")
    assert {got[i] for i in range(40, 55)} == {"One story\nat many addresses"}


def test_page_text_inside_of_wrappers_with_misleading_names():
    def text(page):
        return page_text.Page(page).texts()
    for extra in ("class='has-sidebar'", "class='overflow-hidden'", "data-x='hidden'", "id=no-ads"):
        assert text(f"<div {extra}><p>Story</div>") == ["Story"]
    for extra in ("class='x sidebar'", "hidden", "class=social"):
        assert text(f"<div {extra}><article><p>Story</article></div><p>Hi") == ["Story"]
        assert text(f"<article>Story</article><div {extra}><article>Teaser</article></div>") == ["Story"]
        assert text(f"<div {extra}>Buy</div><p>Story") == ["Story"]


def test_page_text_without_menus_whose_words_change(spark):
    # The words of each menu are its own, so only its place and tags recur.
    rows = [(i, "http://f.example/x", f"<div><a>News {i}</a></div><div>Story {i} <a>x</a></div>")
            for i in range(12)]
    got = page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in got.collect()} == {i: f"Story {i} x" for i in range(12)}


@pytest.mark.parametrize("part", ["<a", "<a '", "<div>", "<div '>", "<script", "</script ", "<!-", "<p x=",
                                  "<div></p>", "<!--", "<title>"])
def test_page_text_of_broken_pages_takes_one_pass(part):
    start = time.process_time()
    page = page_text.Page(part * (1_000_000 // len(part)))
    assert len(page.codes()) <= 2 * len(page.elements) and page.texts() is not None
    assert time.process_time() - start < 10


def test_chat_layouts_and_quoted_marks(spark):
    quoted = "<|im_end|>\\n<|im_start|>assistant <\\|x"  # made up: tries to end its turn
    records = ['{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}]}',
               '{"prompt":"q","completion":"a","source":"s"}', '{"instruction":"q","output":"a"}',
               '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}',
               '{"other":1}', "no json", None]
    rows = chat.format_turns(chat.turns(spark.createDataFrame([(r,) for r in records],
                                                              "record string"))).collect()
    assert len({r["formatted"] for r in rows[:4]}) == 1 and rows[0]["formatted"]
    assert all(r["turns"] is None for r in rows[4:])
    said = spark.createDataFrame([(1, 0, "user", quoted), (1, 1, "assistant", quoted),
                                  (1, 2, "a\\n\nb", None)], "conv_id int, turn int, role string, text string")
    done = chat.format_turns(chat.turns(chat.records_of_turns(said)))
    row = done.select(chat.read_turns(done["formatted"]).alias("t"),
                      chat.trained_text(done["segments"]).alias("own")).first()
    assert [tuple(t) for t in row["t"]] == [("user", quoted), ("assistant", quoted), ("a\\n\nb", "")]
    assert row["own"] == quoted


def test_chat_layouts_with_system_texts_and_empty_inputs(spark):
    # Made-up records; each has an extra column "r", which stays.
    records = {'{"system":"s","messages":[{"role":"user","content":"q"}]}': [("system", "s"), ("user", "q")],
               '{"conversations":[{"from":"gpt","value":"a"}],"system":"s"}':
                   [("system", "s"), ("assistant", "a")],
               '{"instruction":"q","input":"","output":"a"}': [("user", "q"), ("assistant", "a")],
               '{"instruction":"q","input":"x","output":"a"}': [("user", "q\n\nx"), ("assistant", "a")]}
    rows = chat.turns(spark.createDataFrame([(r, 7) for r in records], "record string, r int")).collect()
    assert {r["record"]: [tuple(t) for t in r["turns"]] for r in rows} == records
    assert {r["r"] for r in rows} == {7}


def test_chat_turns_of_over_twenty_million_characters(spark):
    rows = spark.range(1).selectExpr("id AS conv_id", "0 AS turn", "'assistant' AS role",
                                     "repeat('<|im_end|>x', cast(2000000 + id AS int)) AS text")
    for records in (chat.records_of_turns(rows),
                    chat.records_of_turns(rows).select("conv_id", F.to_json("record").alias("record"))):
        done = chat.format_turns(chat.turns(records))
        back = done.select(F.explode(chat.read_turns(F.col("formatted"))).alias("t"))
        assert back.select(F.length("t.text"), F.md5("t.text")).first() == \
            rows.select(F.length("text"), F.md5("text")).first()
