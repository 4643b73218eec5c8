"""Removal of long strings that occur more than once, found with suffix arrays.

Every window of ``length`` bytes is represented by one anchor in it: the place of its
smallest 32-byte hash. Equal windows have equal anchors in the same place, so all copies of a
window meet under one anchor hash, wherever they are. Consecutive windows with the same anchor
form a block. Blocks under an anchor that occurs once are unique, and blocks that are equal as
a whole are repeated; neither needs its text again. Only the rest, the edges of repeated
passages, is sorted: a suffix array orders the text of these blocks, and windows that share
``length`` bytes with a neighbour in that order are repeated. Where a common anchor has too many
different blocks for one task, these are cut into pieces of few windows, which meet under the
text that all windows of a piece share, until every group is small.

Texts are never gathered in one place: documents are joined with what concerns them.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.files import delete_folder
from feedpulse.llm.common import add_columns, stored, written
from feedpulse.llm.shingles import mixed, span_hashes
from feedpulse.llm.suffix_order import suffix_order

GRAM = 32                 # bytes hashed for an anchor
PART = 1 << 20            # windows of one text handled at once
SYMBOL = 16               # bytes in a symbol of the suffix array
SORTED_BLOCKS = 10_000    # different blocks of one anchor that are sorted together
PIECES = (32, 1)          # windows in a piece of a block whose anchor has more of them
WIDEST = 1 << 16          # windows in a block, so that its place fits into one number

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))


def blocks(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First window, last window, anchor and anchor hash of every block of a text."""
    found = []
    for begin in range(0, len(data) - length + 1, PART):
        part = data[begin:begin + PART + length - 1]
        starts = np.arange(len(part) - GRAM + 1)
        hashes = span_hashes(part, starts, starts + GRAM)
        # The hash decides, then the earlier place.
        low = (hashes & ~np.uint64(2 * PART - 1)) | starts.astype(np.uint64)
        wide, reach = length - GRAM + 1, 1
        while 2 * reach <= wide:
            low = np.minimum(low[:-reach], low[reach:])
            reach *= 2
        if wide > reach:
            low = np.minimum(low[:reach - wide], low[wide - reach:])
        anchor = (low & np.uint64(2 * PART - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        last = np.append(first[1:], len(anchor)) - 1
        found.append((first + begin, last + begin, anchor[first] + begin, hashes[anchor[first]]))
    if not found:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    return tuple(np.concatenate(x) for x in zip(*found))


def repeated_windows(texts: list[bytes], anchors: np.ndarray, copies: np.ndarray,
                     length: int) -> list[np.ndarray]:
    """For each block, whether each of its windows also starts anywhere else in ``texts``.

    ``anchors`` are places in the blocks where equal windows agree; a block that stands for
    several ``copies`` repeats itself.
    """
    before = -anchors % SYMBOL
    sizes = np.array([len(t) for t in texts])
    rows = (before + sizes) // SYMBOL + 1
    data = b"".join([bytes(b) + t + bytes(r * SYMBOL - b - len(t))
                     for b, t, r in zip(before.tolist(), texts, rows.tolist())])
    first = np.concatenate([[0], np.cumsum(rows)[:-1]])
    pairs = np.frombuffer(data, ">u8").astype(np.uint64)
    known, code = np.unique(pairs, return_inverse=True)
    code = code.reshape(-1, 2)
    _, symbols = np.unique(code[:, 0] * len(known) + code[:, 1], return_inverse=True)
    order = np.array(suffix_order(symbols))
    # Windows start at most at the anchor; the suffixes up to there decide.
    owner = np.repeat(np.arange(len(texts)), rows)
    order = order[order * SYMBOL <= (first * SYMBOL + before + anchors)[owner[order]]]
    padded = np.frombuffer(bytes(SYMBOL) + data + bytes(length), np.uint8)
    common = np.full(len(order), 0)
    for k in range(1, len(order), 1 << 15):
        at = order[k - 1:k + (1 << 15)] * SYMBOL + SYMBOL
        text = padded[at[:, None] + np.arange(length)]
        differ = text[1:] != text[:-1]
        common[k:k + len(differ)] = np.where(differ.any(1), differ.argmax(1), length)
    start = order * SYMBOL
    own = owner[order]
    shift = start - first[own] * SYMBOL - before[own]
    tail = np.frombuffer(bytes(SYMBOL) + data, ">u8").astype(np.uint64).reshape(-1, 2)[order]
    flags = [np.zeros(n - length + 1, bool) for n in sizes]
    place = np.concatenate([[0], np.cumsum(sizes - length + 1)])
    flat = np.zeros(place[-1], bool)
    for ahead in range(SYMBOL):
        # Windows that start so many bytes before a suffix: equal if these bytes are and the
        # suffixes share the rest.
        shared = np.cumsum(common < length - ahead).astype(np.uint64)
        high = tail[:, 0] & np.uint64((1 << 8 * max(0, ahead - 8)) - 1)
        rest = tail[:, 1] & np.uint64((1 << 8 * min(8, ahead)) - 1)
        window = shift - ahead
        valid = np.flatnonzero((window >= 0) & (window <= (sizes - length)[own]))
        key = mixed(mixed(mixed(shared) + high) + rest)[valid]
        _, kind = np.unique(key, return_inverse=True)
        times = np.bincount(kind, copies[own[valid]])
        flat[place[own[valid]] + window[valid]] = times[kind] > 1
    for i, (a, b) in enumerate(zip(place[:-1], place[1:])):
        flags[i] = flat[a:b]
    return flags


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _sort_edges(rows: DataFrame, length: int) -> DataFrame:
    """Repeated windows (ref, first, last) of blocks, each key's blocks sorted in one task."""
    def run(batches):
        held, key = [], None

        def finish():
            flags = repeated_windows([h[0] for h in held], np.array([h[1] for h in held]),
                                     np.array([h[2] for h in held]), length)
            out = [(h[3], h[4] + a, h[4] + b - 1) for h, f in zip(held, flags) if h[2] == 1
                   for a, b in _runs(f)]
            columns = list(zip(*out)) or [(), (), ()]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                              names=["ref", "first", "last"])

        for batch in batches:
            for k, *row in zip(*[c.to_pylist() for c in batch.columns]):
                if k != key and len(held) >= SORTED_BLOCKS:
                    yield finish()
                    held.clear()
                key = k
                held.append(row)
        if held:
            yield finish()

    ordered = rows.repartition("key").sortWithinPartitions("key")
    return ordered.select("key", "block_text", "anchor", "copies", "ref", "first").mapInArrow(
        run, "ref long, first long, last long")


def _pieces(rows: DataFrame, width: int, length: int) -> DataFrame:
    """Blocks cut into pieces of up to ``width`` windows, keyed by what these windows share.

    Pieces are counted from the anchor, where equal windows agree, so they lie in pieces of
    the same key.
    """
    def run(batches):
        for batch in batches:
            out = []
            for text, anchor, copies, ref, first in zip(*[c.to_pylist() for c in batch.columns]):
                windows = len(text) - length + 1
                data = np.frombuffer(text, np.uint8)
                number = np.arange((anchor - min(anchor, windows - 1)) // width, anchor // width + 1)
                shared = anchor - number * width
                begin = np.maximum(shared - width + 1, 0)
                end = np.minimum(shared, windows - 1) + length
                keys = mixed(span_hashes(data, shared, shared - width + 1 + length)
                             + number.astype(np.uint64)).view(np.int64)
                kinds = mixed(span_hashes(data, begin, end)
                              + (anchor - begin).astype(np.uint64)).view(np.int64)
                out += [(k, kind, text[a:b] if width > 1 else b"", anchor - a, copies, ref,
                         first + a, first + b - length)
                        for k, kind, a, b in zip(keys.tolist(), kinds.tolist(), begin.tolist(),
                                                 end.tolist())]
            columns = list(zip(*out)) or [()] * 8
            types = [pa.binary() if i == 2 else pa.int64() for i in range(8)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["key", "block", "block_text", "anchor", "copies", "ref", "first", "last"])

    return rows.select("block_text", "anchor", "copies", "ref", "first").mapInArrow(
        run, "key long, block long, block_text binary, anchor long, copies long, ref long, "
             "first long, last long")


def _split_edges(rows: DataFrame, length: int, most: int) -> list[DataFrame]:
    """Repeated windows (ref, first, last) of blocks whose anchors have more than ``most`` kinds.

    The last pieces are single windows: all under one key are equal, so no group is left.
    """
    found = []
    for width in PIECES:
        pieces = written(_pieces(rows, width, length), "pieces")
        kinds = pieces.groupBy("key", "block").agg(
            F.sum("copies").alias("times"),
            F.min_by(F.struct("block_text", "anchor", "ref", "first"),
                     F.struct("ref", "first")).alias("one"))
        groups = (kinds.groupBy("key").agg(F.sum("times").alias("all"),
                                           F.count(F.lit(1)).alias("kinds")).where("all > 1"))
        met = written(kinds.join(groups, "key"), "piece-kinds")
        again = met.where("times > 1").select("key", "block")
        found.append(pieces.where("copies = 1").join(again, ["key", "block"])
                     .select("ref", "first", "last"))
        if width > 1:
            left = met.where("kinds > 1").select(
                "key", "kinds", F.least("times", F.lit(2)).alias("copies"), "one.*")
            found.append(_sort_edges(left.where(F.col("kinds") <= most), length))
            rows = left.where(F.col("kinds") > most)
    return found


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   length: int = 200, as_text: bool = False,
                   sorted_blocks: int = SORTED_BLOCKS) -> DataFrame:
    """``docs`` with ``removed`` (spans of bytes) and ``kept`` (the other bytes).

    A byte of the UTF-8 text is removed if it lies in a string of ``length`` bytes that also
    starts anywhere else in the table. All copies go, the first one too; what is left may
    begin or end inside a character. With ``as_text``, ``kept`` is a string without such
    broken characters. ``length`` is from 32 to 65,567. Anchors with more than ``sorted_blocks`` different blocks are split over
    tasks; results don't depend on it. Null texts count as empty. Repeated rows are copies of
    each other. Columns with the names of the new ones are replaced.
    """
    if not GRAM <= length < WIDEST + GRAM:
        raise ValueError(f"length must be from {GRAM} to {WIDEST + GRAM - 1}, not {length}")
    body = F.coalesce(F.col(text), F.lit(""))
    ref = F.xxhash64(F.col(doc_id), F.col(text), F.md5(body))
    long = docs.where(F.octet_length(text) >= length).select(ref.alias("ref"),
                                                             F.col(text).alias("text"))

    def cut(batches):
        for batch in batches:
            refs, columns = [], []
            for r, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = np.frombuffer(value.as_py().encode("utf-8", "replace"), np.uint8)
                first, last, anchor, key = blocks(data, length)
                whole = mixed(span_hashes(data, first, last + length)
                              + (anchor - first).astype(np.uint64))
                refs += [r] * len(first)
                columns.append((first, last, anchor, key.view(np.int64), whole.view(np.int64)))
            if columns:
                first, last, anchor, key, whole = map(np.concatenate, zip(*columns))
                place = (first << 32) | ((last - first) << 16) | (anchor - first)
                yield pa.RecordBatch.from_arrays([pa.array(refs, pa.int64()), pa.array(key),
                                                  pa.array(whole), pa.array(place)],
                                                 names=["ref", "key", "block", "place"])

    every, folder = stored(long.mapInArrow(cut, "ref long, key long, block long, place long"),
                           "blocks")
    # Most anchors occur once. Counting them alone shuffles little, and only the blocks of the
    # others are kept.
    often = every.groupBy("key").count().where("count > 1").select("key")
    cuts = written(every.join(often, "key", "left_semi"), "shared-blocks")
    delete_folder(folder)
    # Counts are combined in every task first, and joins can split a common anchor.
    kinds = cuts.groupBy("key", "block").agg(
        F.count(F.lit(1)).alias("copies"), F.min("ref").alias("ref"),
        F.min_by("place", F.struct("ref", "place")).alias("place"))
    anchors = kinds.groupBy("key").agg(F.count(F.lit(1)).alias("kinds"))
    met = written(kinds.join(anchors, "key"), "kinds")
    # Blocks whose anchor has one kind of block only are repeated as a whole.
    crowded = F.col("kinds") > sorted_blocks
    edges = met.where("kinds > 1").select("ref", F.struct(
        "key", F.least("copies", F.lit(2)).alias("copies"), "place",
        crowded.alias("crowded")).alias("edge"))
    edges = edges.groupBy("ref").agg(F.collect_list("edge").alias("edges"))

    def take(batches):
        for batch in batches:
            rows = []
            for r, value, own in zip(*[c.to_pylist() for c in batch.columns]):
                data = value.encode("utf-8", "replace")
                for e in own:
                    at, wide = e["place"] >> 32, (e["place"] >> 16) & (WIDEST - 1)
                    rows.append((e["key"], data[at:at + wide + length], e["place"] & (WIDEST - 1),
                                 e["copies"], r, at, e["crowded"]))
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64(), pa.binary(), *[pa.int64()] * 4, pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["key", "block_text", "anchor", "copies",
                                                    "ref", "first", "crowded"])

    texts = long.join(edges, "ref").select("ref", "text", "edges").mapInArrow(
        take, "key long, block_text binary, anchor long, copies long, ref long, first long, "
              "crowded boolean")
    if met.where(crowded).isEmpty():
        partly = [_sort_edges(texts, length)]
    else:
        texts = written(texts, "edges")
        partly = [_sort_edges(texts.where("not crowded"), length),
                  *_split_edges(texts.where("crowded"), length, sorted_blocks)]
    first = F.shiftright("place", 32)
    more = F.shiftright("place", 16).bitwiseAND(F.lit(WIDEST - 1))
    again = met.where("copies > 1").select("key", "block")
    whole = cuts.join(again, ["key", "block"]).select("ref", first.alias("first"),
                                                      (first + more).alias("last"))
    spans = (reduce(DataFrame.union, partly, whole).groupBy("ref")
             .agg(F.collect_list(F.struct("first", "last")).alias("_windows")))
    spans = written(spans, "repeats")

    def start():
        def make(values, windows):
            removed, kept = [], []
            for value, own in zip(values, windows):
                data, out, left, at = (value.as_py() or "").encode("utf-8", "replace"), [], [], 0
                for w in sorted((w["first"], w["last"] + length) for w in own.as_py() or ()):
                    if out and w[0] <= out[-1][1]:
                        out[-1][1] = max(out[-1][1], w[1])
                    else:
                        out.append(list(w))
                for a, b in out:
                    left.append(data[at:a])
                    at = b
                removed.append([{"start": a, "end": b} for a, b in out])
                rest = b"".join([*left, data[at:]])
                kept.append(rest.decode("utf-8", "ignore") if as_text else rest)
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            return [pa.array(removed, span),
                    pa.array(kept, pa.string() if as_text else pa.binary())]
        return make

    kind = T.StringType() if as_text else T.BinaryType()
    joined = docs.withColumn("_ref", ref).join(
        spans.withColumnRenamed("ref", "_ref"), "_ref", "left").drop("_ref")
    return add_columns(joined, [text, "_windows"],
                       [T.StructField("removed", SPANS), T.StructField("kept", kind)],
                       start).drop("_windows")
