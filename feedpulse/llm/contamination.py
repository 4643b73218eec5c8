"""Benchmark decontamination: which documents quote passages of a benchmark.

A benchmark item is cut into windows of consecutive words. A window occurs in a
document only if every word of it does, so looking for its rarest word finds all
candidates (the prefix that a set join of full containment needs is one token). The
word's place in the window and the length of both texts bound where the window can
lie, and the words there are then compared one by one.

Documents are never shuffled. The benchmark is taken in blocks of bounded size, each
sent to the tasks that read the documents.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm.common import add_columns, without, written

#: Words of benchmark text in a block: a block takes some tens of MB in each task.
BLOCK_WORDS = 500_000

# ASCII letters in lower case, digits and all bytes of other characters make up words.
_FOLD = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32
              for b in range(256))

SPAN = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()),
                                 T.StructField("end", T.IntegerType())]))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.encode("utf-8", "replace").translate(_FOLD).split() if text else []


def item_windows(words: list[bytes], size: int) -> list[tuple[bytes, ...]]:
    """All runs of ``size`` words; a shorter text is one window, an empty one has none."""
    if not words:
        return []
    return [tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]


def anchors(items: list[tuple[str, str]], counts: Counter, size: int) -> dict:
    """Rarest word of each window -> (words before it, the window, ids of its items)."""
    owners: dict[tuple[bytes, ...], set[str]] = {}
    for item, text in items:
        for window in item_windows(words_of(text), size):
            owners.setdefault(window, set()).add(item)
    found: dict[bytes, list] = {}
    for window, ids in owners.items():
        at = min(range(len(window)), key=lambda i: (counts[window[i]], window[i]))
        found.setdefault(window[at], []).append((at, list(window), sorted(ids)))
    return found


def occurrences(words: list[bytes], by_anchor: dict) -> tuple[list[tuple[int, int]], set[str]]:
    """Spans of words that equal a window, and the ids of the items found."""
    spans, items, n = [], set(), len(words)
    for i, word in enumerate(words):
        if word in by_anchor:
            for before, window, ids in by_anchor[word]:
                start = i - before
                end = start + len(window)
                if start >= 0 and end <= n and words[start:end] == window:
                    spans.append((start, end))
                    items.update(ids)
    return spans, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [tuple(x) for x in out]


def _word_counts(docs: DataFrame, text: str, vocabulary: set[bytes]) -> Counter:
    """How often each benchmark word occurs in the documents."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        total: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                total.update(filter(known.value.__contains__, words_of(value.as_py())))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total.keys()), pa.binary()), pa.array(list(total.values()), pa.int64())],
            names=["word", "n"])

    rows = (docs.select(F.col(text)).mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    return Counter({bytes(r["word"]): r["n"] for r in rows})


def mark_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window: int = 13,
                       share: float = 0.05, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with what each document shares with the benchmark.

    Adds ``n_words``, ``hit_spans`` (word ranges covered by occurring windows),
    ``n_hit`` (words in them), ``items`` (ids of items with an occurring window, as
    sorted strings) and ``contaminated`` (``n_hit`` is at least ``share`` of all words).

    A null or empty text has no words and is clean; an item without words hits nothing.
    An item without an id is reported as an empty string. Items that repeat an id count
    once. Columns of ``docs`` that have the name of a new column are replaced.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
                             F.col(item_text).alias("text")).where(F.col("text").isNotNull())
    # A text of n characters has at most (n + 1) / 2 words.
    size = items.agg(F.sum(F.length("text") / 2 + 1)).first()[0] or 0
    blocks = int(size // block_words) + 1
    fields = [T.StructField("n_words", T.LongType()), T.StructField("hit_spans", SPAN),
              T.StructField("items", T.ArrayType(T.StringType()))]
    out = without(docs, ["n_hit", "contaminated", *[f.name for f in fields]])
    out = out.withColumns({"hit_spans": F.lit(None).cast(SPAN),
                           "items": F.lit(None).cast("array<string>")})
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        rows = [(r["item"], r["text"]) for r in own.distinct().collect()]
        vocabulary = {w for _, t in rows for w in words_of(t)}
        counts = _word_counts(docs, text, vocabulary) if vocabulary else Counter()
        table = docs.sparkSession.sparkContext.broadcast(anchors(rows, counts, window))

        def start(table=table):
            def make(texts, spans, found):
                by_anchor = table.value
                n_words, all_spans, all_items = [], [], []
                for value, old, ids in zip(texts, spans.to_pylist(), found.to_pylist()):
                    words = words_of(value.as_py())
                    new, new_ids = occurrences(words, by_anchor)
                    new += [(s["start"], s["end"]) for s in old or ()]
                    n_words.append(len(words))
                    all_spans.append([{"start": a, "end": b} for a, b in merged(new)])
                    all_items.append(sorted(new_ids.union(ids or ())))
                span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                return [pa.array(n_words, pa.int64()), pa.array(all_spans, span),
                        pa.array(all_items, pa.list_(pa.string()))]
            return make

        out = add_columns(out, [text, "hit_spans", "items"], fields, start)
        if block + 1 < blocks:
            out = written(out, "contamination")
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (out.withColumn("n_hit", hit)
            .withColumn("contaminated", (F.col("n_hit") > 0)
                        & (F.col("n_hit") >= F.lit(share) * F.col("n_words"))))
