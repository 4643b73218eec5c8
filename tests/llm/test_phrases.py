"""Phrases against a plain count, on small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from feedpulse.llm import phrases


def expected(rows, least=10, top=2000, share=50):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            w = re.findall("[^ \t]+", piece)
            total[lang] += len(w)
            for size in (1, 2, 3):
                counts[lang].update(tuple(w[i:i + size]) for i in range(len(w) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        rest = []
        for p, a in found.items():
            longer = [n for q, n in found.items() if len(q) > len(p) and p in (q[:2], q[1:])]
            if any(100 * n >= share * a for n in longer):
                continue
            cuts = [(10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            rest.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rest)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def texts(seed: int, n: int):
    rng = random.Random(seed)
    words = [*"ab cd ef gh Ij kl mn op qr é ü".split(), "new", "york", "city"]
    rows = []
    for _ in range(n):
        run = rng.choices(words, weights=[9, 8, 7, 6, 5, 4, 3, 2, 1, 2, 1, 2, 1, 1], k=rng.randrange(40))
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", " new york city "])
                       for w in run)
        rows.append((text, rng.choice(["en", "de", None])))
    return rows + [(None, "en"), ("", "fr"), ("... \n", "fr"), ("x " * 50, "fr"), rows[0], rows[0]]


@pytest.mark.parametrize("bits, slice_bytes, held", [(1 << 15, 1 << 20, 10**6), (1 << 20, 16, 50)])
def test_phrases_match_a_plain_count(spark, monkeypatch, bits, slice_bytes, held):
    rows = texts(bits, 120)
    docs = spark.createDataFrame([(t, g, 1) for t, g in rows], "text string, lang string, a int")
    got = phrases.collocations(docs.repartition(3), bits=bits, top=30)
    assert sorted(map(tuple, got.collect())) == expected(rows, top=30)
    # Slices and held counts don't change what is counted.
    monkeypatch.setattr(phrases, "SLICE", slice_bytes)
    held_pass = phrases._Pass((None, None))
    n = Counter()
    for text, lang in rows:
        held_pass.add((text or "").encode(), lang or "und")
        if held_pass.size > held:
            for b in held_pass.batches():
                n.update({"rows": sum(b.column("n").to_pylist())})
    for b in held_pass.batches():
        n.update({"rows": sum(b.column("n").to_pylist())})
    plain = sum(max(0, len(w) - k) for t, _ in rows for p in re.split("[.,;:!?\n-\r]", t or "")
                for w in [p.split()] for k in (0, 0, 1, 2))
    assert n["rows"] == plain


def test_phrases_that_the_sample_missed_are_found(spark):
    rows = [(f"rare pair here {k}", "en") for k in range(10)] + [("other words", "en")] * 5
    docs = spark.createDataFrame(rows, "text string, lang string")
    got = phrases.collocations(docs, fraction=0.0)
    assert [tuple(r) for r in got.collect()] == expected(rows)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_counts_are_sent_in_few_rows():
    rng = random.Random(1)
    held = phrases._Pass((None, None))
    for _ in range(100):
        held.add(" ".join(f"w{rng.randrange(3000)}" for _ in range(1000)).encode(), "en")
    flat = list(held.batches())
    sent = [phrases._in_ranges(b) for b in flat]
    for column, lists in (("key", "keys"), ("n", "ns")):
        assert [v for b in flat for v in b.column(column).to_pylist()] == [
            v for b in sent for part in b.column(lists).to_pylist() for v in part]
    assert 5 * sum(b.num_rows for b in sent) < sum(b.num_rows for b in flat)
    assert {b.schema.names[0] for b in sent} == {"range"}
    assert all(k >> (64 - phrases.RANGES) & (1 << phrases.RANGES) - 1 == row["range"]
               for b in sent for row in b.to_pylist() for k in row["keys"] if k is not None)
