"""Shared lines against a plain version, on small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from feedpulse.llm.line_dedup import drop_shared_lines

LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows, shortest=20, documents=3):
    def key(line):
        return re.sub(r"^[\t-\r ]+|[\t-\r ]+$", "", line).translate(LOWER)

    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= shortest and doc is not None:
                holders[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(holders.get(key(x), ())) < documents
                or doc == max(holders[key(x)])]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def rows_of(frame, doc_id="doc_id"):
    return sorted([(r[doc_id], r["n_lines"], r["n_dropped"], r["kept"]) for r in frame.collect()],
                  key=str)


@pytest.mark.parametrize("batches", [1, 2, 7])
def test_shared_lines_stay_in_the_newest_document(spark, batches):
    rng = random.Random(batches)
    lines = [f"Line number {k} of these made-up texts" for k in range(12)] + [
        "short", "", " \t ", "É" * 20, "é" * 20, "x" * 19, "y" * 20, "y" * 20 + " \r", "Y" * 20]
    rows = [(k, "\n".join(rng.choices(lines, k=rng.randrange(12)))) for k in range(60)]
    rows += [(3, rows[3][1]), (4, rows[5][1]), (None, rows[6][1]), (70, None), (71, ""),
             (72, "\n".join(lines * 400)), (73, "z" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert rows_of(drop_shared_lines(docs, batches=batches, fanout=2)) == expected(rows)


def test_other_types_names_and_bounds(spark):
    rows = [(c, f"{'a shared line of text'}\n{c}") for c in "abcd"]
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in rows],
                                 "`my id` string, body string, Kept int, line int, doc int")
    got = drop_shared_lines(docs, "my id", "body", documents=2, shortest=5)
    assert got.columns == ["my id", "body", "line", "doc", "n_lines", "n_dropped", "kept"]
    assert rows_of(got, "my id") == expected(rows, 5, 2)
    assert drop_shared_lines(docs.limit(0), "my id", "body").count() == 0
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert drop_shared_lines(empty).count() == 0
