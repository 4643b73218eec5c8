"""Phrases of two and three words that stand together more often than their parts explain.

Phrases are found by Toivonen's method. A sample of the documents proposes which words and word
pairs are frequent. One pass over all documents then counts exactly what they imply: all pairs
of proposed words and all triples of proposed pairs, hence also those that the sample itself
did not find frequent, its negative border. If a phrase of the border turns out frequent,
longer phrases with it have not been counted yet: further passes count just these, until nothing
new is frequent. So the result doesn't depend on the sample. Nearly all pairs and triples are
rare, so they are counted by one hash only, and a last pass tells the words of the frequent ones.
Tasks send their counts in lists, one for each range of hashes.

Proposals reach the tasks as bitmaps of hashes, whose size is fixed. Two words that share a bit
only cause some more counts. Words are told apart by 64-bit hashes of language and text.
"""

from __future__ import annotations

import re
import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.common import written
from feedpulse.llm.shingles import mixed, span_hashes

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_KIND = np.zeros(256, np.uint8)         # 0: part of a word, 1: space, 2: ends a piece of text
_KIND[[9, 32]] = 1
_KIND[[ord(c) for c in ".,;:!?\n\v\f\r"]] = 2
_GAP = re.compile(rb"[ \t.,;:!?\n-\r]")
SLICE = 1 << 20                         # bytes of text that are hashed at once
HELD = 1_000_000                        # words that a task holds before it passes counts on
BUCKET = 32768                          # bits in one part of Spark's bitmaps

RANGES = 13                             # bits of a hash that tell its range

COUNTS = "range int, size int, lang string, keys array<long>, words array<binary>, ns array<long>"
NAMES = "key long, a long, b long, c long"
NONE = np.zeros(1, np.uint8)            # a bitmap without any bit set


def words_of(data: bytes, seed: int):
    """Slices of a text as hashes of its words, whether a new piece starts at each, and the words."""
    at, broken = 0, True
    while at < len(data):
        gap = _GAP.search(data, min(at + SLICE, len(data)))
        end = gap.end() if gap else len(data)
        part = np.frombuffer(data, np.uint8, end - at, at)
        kind = _KIND[part]
        inside = np.concatenate([[False], kind == 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        pieces = np.concatenate([[0], np.cumsum(kind == 2)])
        if len(starts):
            hashes = mixed(span_hashes(part, starts, ends) + np.uint64(seed))
            new = np.diff(pieces[starts], prepend=0) > 0
            new[0] |= broken
            yield hashes, new, part.tobytes(), starts, ends
            broken = bool(pieces[-1] > pieces[starts[-1]])
        else:
            broken |= bool(pieces[-1])
        at = end


def pair_hash(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mixed(mixed(a) + b)


def _in(bits: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set; without a bitmap, all have."""
    if bits is None:
        return np.ones(len(hashes), bool)
    place = hashes & np.uint64(8 * len(bits) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _tally(*columns: np.ndarray) -> list[np.ndarray]:
    """Distinct rows with their number, in the order of the first column, a hash of all others."""
    if not len(columns[0]):
        return [*columns, np.zeros(0, np.int64)]
    order = np.argsort(columns[0])
    columns = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    first = np.flatnonzero(new)
    return [*[c[first] for c in columns], np.diff(np.append(first, len(order)))]


class _Pass:
    """What one task counts: ``want`` holds bitmaps of proposed words and pairs, ``have`` those of
    the passes before, if there were any."""

    def __init__(self, want, have=None, triples: bool = True):
        self.want, self.have, self.triples = want, have, triples
        self.clear()

    def clear(self):
        self.hashes, self.new, self.texts, self.totals, self.size = [], [], {}, {}, 0
        self.waiting: dict[str, list[bytes]] = {}
        self.waiting_bytes = 0

    def add(self, data: bytes, lang: str):
        """Takes a text; short ones wait until there are enough to hash them together."""
        self.waiting.setdefault(lang, []).append(data)
        self.waiting_bytes += len(data)
        if self.waiting_bytes > 4 * SLICE:
            self.take_waiting()

    def take_waiting(self):
        for lang, texts in self.waiting.items():
            self.take(b"\n".join(texts), lang)
        self.waiting, self.waiting_bytes = {}, 0

    def take(self, data: bytes, lang: str):
        seed = zlib.crc32(lang.encode())
        for hashes, new, text, starts, ends in words_of(data.translate(_LOWER), seed):
            self.hashes.append(hashes)
            self.new.append(new)
            self.size += len(hashes)
            if self.have is None:           # words themselves are counted in the first pass
                self.totals[lang] = self.totals.get(lang, 0) + len(hashes)
                found, at = np.unique(hashes, return_index=True)
                self.texts.update((h, (text[s:e], lang)) for h, s, e in
                                  zip(found.tolist(), starts[at].tolist(), ends[at].tolist())
                                  if h not in self.texts)

    def batches(self):
        self.take_waiting()
        if not self.size:
            return
        w, together = np.concatenate(self.hashes), ~np.concatenate(self.new)[1:]
        texts, totals = self.texts, self.totals
        self.clear()
        if self.have is None:
            found, n = np.unique(w, return_counts=True)
            known = [texts[h] for h in found.tolist()]
            yield from _rows(n, key=found, lang=[t[1] for t in known], word=[t[0] for t in known])
            yield from _rows(np.array(list(totals.values())), lang=list(totals))
            del texts, known
        pairs = pair_hash(w[:-1], w[1:])

        def state(bitmaps):
            """Pairs whose words are proposed, and those that are proposed themselves."""
            words = _in(bitmaps[0], w)
            words = words[:-1] & words[1:] & together
            return words, words & _in(bitmaps[1], pairs)

        seen, exact = state(self.want)
        seen_before, exact_before = state(self.have) if self.have else (np.zeros(len(pairs), bool),) * 2
        # All pairs of proposed words, so also the border: those that aren't proposed as pairs.
        key, n = _tally(pairs[seen & ~seen_before])
        yield from _rows(n, key=key, size=np.full(len(n), 2))
        if self.triples:
            at = np.flatnonzero(exact[:-1] & exact[1:] & ~(exact_before[:-1] & exact_before[1:]))
            key, n = _tally(pair_hash(pairs[at], w[at + 2]))
            yield from _rows(n, key=key, size=np.full(len(n), 3))

    def names(self):
        """The words of all pairs and triples whose hashes are in the bitmaps wanted."""
        self.take_waiting()
        if not self.size:
            return
        w, together = np.concatenate(self.hashes), ~np.concatenate(self.new)[1:]
        self.clear()
        pairs = pair_hash(w[:-1], w[1:])
        known = together & _in(self.want[0], pairs)
        at = np.flatnonzero(known)
        key, a, b, _ = _tally(pairs[at], w[at], w[at + 1])
        yield from _named(key, a, b)
        at = np.flatnonzero(known[:-1] & known[1:])      # pairs are as frequent as a triple around them
        triples = pair_hash(pairs[at], w[at + 2])
        found = _in(self.want[1], triples)
        at = at[found]
        key, a, b, c, _ = _tally(triples[found], w[at], w[at + 1], w[at + 2])
        yield from _named(key, a, b, c)


def _named(*hashes: np.ndarray):
    """Arrow batches of a key and the words that it stands for."""
    for at in range(0, len(hashes[0]), 1 << 16):
        part = [pa.array(h[at:at + (1 << 16)].view(np.int64)) for h in hashes]
        part += [pa.nulls(len(part[0]), pa.int64())] * (4 - len(part))
        yield pa.RecordBatch.from_arrays(part, names=["key", "a", "b", "c"])


def _in_ranges(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Counts in the order of their keys as one row of lists for each range of keys."""
    key = batch.column("key")
    if key.null_count:                  # the numbers of words: every language is a row
        part, starts = np.zeros(len(key), np.int32), np.arange(len(key))
        lang = batch.column("lang")
    else:
        part = (key.to_numpy().view(np.uint64) >> np.uint64(64 - RANGES)).astype(np.int32)
        names = batch.column("lang").dictionary_encode()
        code = names.indices.fill_null(-1).to_numpy(zero_copy_only=False)
        order = np.lexsort((code, part))
        batch, part, code = batch.take(pa.array(order)), part[order], code[order]
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(part) != 0) | (np.diff(code) != 0)]))
        lang = batch.column("lang").take(pa.array(starts))
    ends = pa.array(np.append(starts, len(part)), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, batch.column(c)) for c in ("key", "word", "n")]
    if batch.column("word").null_count:
        lists[1] = pa.nulls(len(starts), pa.list_(pa.binary()))
    return pa.RecordBatch.from_arrays(
        [pa.array(part[starts]), batch.column("size").take(pa.array(starts)), lang, *lists],
        names=["range", "size", "lang", "keys", "words", "ns"])


def _rows(n: np.ndarray, **columns):
    """Arrow batches of these columns; those that aren't given are null."""
    kinds = {"key": pa.int64(), "size": pa.int32(), "lang": pa.string(), "word": pa.binary(),
             "n": pa.int64()}
    columns["n"] = n.astype(np.int64)
    for at in range(0, len(n), 1 << 16):
        part = {k: v[at:at + (1 << 16)] for k, v in columns.items()}
        size = len(part["n"])
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(size, kind) if k not in part else
             pa.array(part[k].view(np.int64) if isinstance(part[k], np.ndarray) else part[k]).cast(kind)
             for k, kind in kinds.items()], names=list(kinds))


def _over(docs: DataFrame, schema: str, want, have=None, triples: bool = True) -> DataFrame:
    """What the tasks of a pass find: counts in lists, or names."""
    sent = docs.sparkSession.sparkContext.broadcast((want, have))
    named = schema == NAMES

    def run(batches):
        held = _Pass(*sent.value, triples)

        def found():
            return held.names() if named else map(_in_ranges, held.batches())

        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1)):
                held.add(text.as_py(), lang.as_py())
                if held.size > HELD:
                    yield from found()
        yield from found()

    return docs.mapInArrow(run, schema)


def _counted(docs: DataFrame, least: int, want, have=None, triples: bool = True) -> DataFrame:
    """What a pass finds ``least`` times or more, and the number of words in each language.

    Words have a language and their text, pairs and triples only a key and their ``size``, and
    the numbers of words only a language.
    """
    # The tasks have counted already: dealing by range first saves another count before the shuffle.
    dealt = _over(docs, COUNTS, want, have, triples).repartition("range")
    each = dealt.select("range", "size", "lang", "words", "ns", F.posexplode("keys").alias("at", "key"))
    return written(each.select("range", "size", "lang", "key", F.get("words", "at").alias("word"),
                               F.get("ns", "at").alias("n"))
                   .groupBy("range", "key", "size", "lang", "word").agg(F.sum("n").alias("n"))
                   .where((F.col("n") >= least) | F.col("key").isNull()).drop("range"), "phrases")


def _bitmap(keys: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of ``bits`` bits with those of the keys set."""
    place = F.col("key").bitwiseAND(F.lit(bits - 1)) + 1
    parts = (keys.groupBy(F.bitmap_bucket_number(place).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    out = np.zeros(bits // 8, np.uint8)
    for row in parts:
        start = (row["part"] - 1) * BUCKET // 8
        out[start:start + BUCKET // 8] = np.frombuffer(row["bits"], np.uint8)
    return out


def _bitmaps(counts: DataFrame, bits: int) -> list[np.ndarray]:
    return [_bitmap(counts.where("word is not null"), bits), _bitmap(counts.where("size = 2"), bits)]


def frequent(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 10,
             fraction: float = 0.1, bits: int = 1 << 25) -> DataFrame:
    """Exact counts of all words, pairs and triples found ``least`` times or more in a language.

    Words have a language and their text, pairs the keys of two words and triples of three. The
    numbers of all words have only a language.

    ``fraction`` of the documents propose. Each bitmap has ``bits`` bits (a power of two, 32768
    or more); more of them save counts if there are many million frequent pairs.
    """
    source = docs.select(F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
                         F.coalesce(F.col(lang), F.lit("und")).alias("lang"))
    lowered = max(2, int(0.8 * fraction * least))
    have, want = None, _bitmaps(_counted(source.sample(fraction, seed=7), lowered, (None, NONE),
                                         triples=False), bits)
    found = []
    while have is None or any(map(np.any, [new & ~old for old, new in zip(have, want)])):
        found.append(_counted(source, least, want, have))
        have, want = want, [old | new for old, new in zip(want, _bitmaps(found[-1], bits))]
    counts = reduce(DataFrame.union, found)
    wanted = [_bitmap(counts.where(F.col("size") == size), bits) for size in (2, 3)]
    names = _over(source, NAMES, wanted).dropDuplicates(["key", "a", "b", "c"])
    return written(counts.join(names.withColumn("size", F.when(F.col("c").isNull(), 2).otherwise(3)),
                               ["key", "size"], "left"), "phrases")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 10,
                 top: int = 2000, share: int = 50, **options) -> DataFrame:
    """The ``top`` phrases of each language by score: lang, rank, phrase, a, l, r, n, score.

    Pieces of text end at punctuation and line breaks, words at spaces and tabs; ASCII letters
    are lowered. ``a`` counts a phrase, ``l`` and ``r`` the two parts of its weakest cut (of
    equal ones the first), ``n`` all words of the language. The score is 1,000,000 a² / (l r),
    rounded down. A pair goes if a triple around it has ``share`` percent of its count or more.
    Ties go to the larger count, then to the smaller phrase in byte order. A null text is empty,
    a null language is ``und``. Repeated rows all count.
    """
    counts = frequent(docs, text, lang, least, **options)
    words = (counts.where("key is not null and lang is not null")
             .select(F.col("key").alias("w"), "lang", "word", "n"))
    pairs = counts.where("b is not null and c is null").select("a", "b", "n")
    triples = counts.where("c is not null").select("a", "b", "c", "n")

    def part(column: str, name: str):
        return words.select(F.col("w").alias(column), F.col("n").alias(name))

    def score(left: str, right: str):
        of = "cast({} as decimal(38, 0))".format
        return F.struct(
            F.expr(f"(1000000 * {of('n')} * {of('n')}) div ({of(left)} * {of(right)})").alias("score"),
            F.col(left).alias("l"), F.col(right).alias("r"))

    around = (triples.select("a", "b", "n").union(triples.select("b", "c", "n"))
              .groupBy("a", "b").agg(F.max("n").alias("around")))
    two = (pairs.join(around, ["a", "b"], "left")
           .where(F.col("around").isNull() | (100 * F.col("around") < share * F.col("n")))
           .join(part("a", "n1"), "a").join(part("b", "n2"), "b")
           .select("a", "b", F.lit(None).cast("long").alias("c"), "n", score("n1", "n2").alias("cut")))
    three = (triples.join(pairs.select("a", "b", F.col("n").alias("n12")), ["a", "b"])
             .join(pairs.select(F.col("a").alias("b"), F.col("b").alias("c"),
                                F.col("n").alias("n23")), ["b", "c"])
             .join(part("a", "n1"), "a").join(part("c", "n3"), "c")
             .withColumn("first", score("n1", "n23")).withColumn("second", score("n12", "n3"))
             .select("a", "b", "c", "n", F.when(F.col("second.score") < F.col("first.score"),
                                                F.col("second")).otherwise(F.col("first")).alias("cut")))

    def text_of(column: str):
        return words.select(F.col("w").alias(column), F.col("word").cast("string").alias(f"text_{column}"))

    langs = words.select(F.col("w").alias("a"), "lang")
    order = [F.desc("cut.score"), F.desc("n")]
    # Ties at the last rank stay until the phrases themselves decide.
    best = (two.union(three).join(langs, "a")
            .withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order)))
            .where(F.col("place") <= top))
    named = (best.join(text_of("a"), "a").join(text_of("b"), "b").join(text_of("c"), "c", "left")
             .withColumn("phrase", F.concat_ws(" ", "text_a", "text_b", "text_c")))
    totals = counts.where("key is null").select("lang", F.col("n").alias("all"))
    return (named.withColumn("rank", F.row_number().over(
                Window.partitionBy("lang").orderBy(*order, "phrase")))
            .where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"),
                    "cut.l", "cut.r", F.col("all").alias("n"), "cut.score"))
