"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from feedpulse.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def expected(found, shortest=7, least=2, ratio=10):
    n = {w: c for w, c in Counter(found).items() if w and len(w) >= shortest and c >= least}
    near = {w: [x for x in n if one_apart(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: x for w, x in best.items() if n[x] >= ratio * n[w]}
    out = []
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return sorted(out)


def variants(spark, found, **options):
    frame = spark.createDataFrame([(w, 1) for w in found], "word string, n int")
    return sorted(map(tuple, spelling.variants(frame, **options).collect()))


def test_variants_match_all_pairs(spark):
    rng = random.Random(3)
    found = []
    for _ in range(12):
        word = "".join(rng.choices("abcé", k=rng.randrange(7, 13)))
        for weight in (120, 11, 3, 2, 2, 2, 1):
            found += [word] * weight
            k = rng.randrange(len(word))
            word = word[:k] + rng.choice(["", "a", "b", "éa", word[k] * 2]) + word[k + 1:]
    found += ["aaaaaaa"] * 200 + ["aaaaaaaa"] * 20 + ["aaaaaaaaa"] * 2 + [None, "", "x" * 5000] * 2
    assert variants(spark, found) == expected(found)
    short = [w for w in found if w is None or len(w) < 9]
    assert variants(spark, short, shortest=2, least=1, ratio=2) == expected(short, 2, 1, 2)
    assert variants(spark, []) == []


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Über-Maß, ÀB's n0te"), (2, None), (None, "x")],
                                 "doc_id long, text string")
    got = sorted(((r["doc_id"] or 0), r["word"]) for r in spelling.words(docs).collect())
    assert got == [(0, "x"), (1, "maß"), (1, "n"), (1, "s"), (1, "te"), (1, "Àb"), (1, "Über")]
