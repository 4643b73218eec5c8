"""Near-duplicate documents by order MinHash.

A text is the sequence of its five-word runs, each labelled with its occurrence. For each
of many random orders, the two smallest runs are taken in the order in which the text has them,
so they agree for texts that share most runs in the same places: this follows edit similarity
and not only the common vocabulary. Texts that agree in a band of such values are candidates.
They are verified by aligning their runs within the band of shifts that the threshold allows:
the similarity is the number of aligned runs over that of all runs.

Every text is first compared with the leader of a bucket, the text that shares most buckets with
others: that is the original of many edited copies. In a bucket that still holds unconnected
groups, the text that shares most buckets with texts it isn't connected with then leads, and the
others are compared with such a leader. What is left unconnected is
compared only where two texts share one of their rarest runs. Similar texts always do, as no more
than a fifth of their runs can differ. Copies that are too far from their original share the common
runs with all other copies, but their rarest ones are their own edits. So neither they nor texts
that merely share a passage cost many comparisons, however many they are. Equal texts are one
text from the start.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.common import written
from feedpulse.llm.shingles import mixed, word_runs

_SLICE = 1 << 20


def order_values(runs: np.ndarray, orders: int) -> np.ndarray:
    """One hash for each random order, of its two smallest runs as the text has them."""
    n = len(runs)
    if not n:
        return np.zeros(0, np.uint64)
    factors = mixed(np.arange(1, orders + 1, dtype=np.uint64)) | np.uint64(1)
    pairs = np.empty(orders, np.uint64)
    step = max(1, _SLICE // n)
    for k in range(0, orders, step):
        ranks = runs[None, :] * factors[k:k + step, None]
        row = np.arange(len(ranks))
        one = ranks.argmin(1)
        ranks[row, one] = np.iinfo(np.uint64).max
        two = ranks.argmin(1)
        first, second = np.minimum(one, two), np.maximum(one, two)
        pairs[k:k + step] = mixed(mixed(runs[first]) + runs[second])
    return pairs


def banded(values: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of ``rows`` values; later values are left out."""
    out = np.arange(bands if len(values) else 0, dtype=np.uint64)
    for r in range(rows if len(values) else 0):
        out = mixed(out + values[r:bands * rows:rows])
    return out


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Aligned runs over all runs of two texts; 0 where it is below ``least`` for certain."""
    n, m = len(a), len(b)
    if not n or not m or min(n, m) < least * max(n, m):
        return 0.0
    order = np.argsort(b)
    at = np.minimum(np.searchsorted(b, a, sorter=order), m - 1)
    place = order[at]
    mine = np.flatnonzero(b[place] == a)
    place = place[mine]
    # Alignments that reach the threshold leave at most so many runs out, hence shift no further.
    band = (1 - least) / (1 + least) * (n + m)
    place = place[np.abs(place - mine) <= band + 1e-9]
    if len(place) < least / (1 + least) * (n + m) - 1e-9:
        return 0.0
    if (np.diff(place) > 0).all():
        aligned = len(place)
    else:
        ends: list[int] = []
        for p in place.tolist():
            k = bisect_left(ends, p)
            ends[k:k + 1] = [p]
        aligned = len(ends)
    return aligned / (n + m - aligned)


def _verified(pairs: DataFrame, texts: DataFrame, size: int, least: float) -> DataFrame:
    """The pairs (a, b) of text keys whose texts are similar enough."""
    both = (pairs.join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a"))

    def check(batches):
        last, runs = None, None
        for batch in batches:
            same = []
            for one, two in zip(batch.column(2), batch.column(3)):
                if (one := one.as_py()) != last:
                    last, runs = one, word_runs(one, size)
                same.append(similarity(runs, word_runs(two.as_py(), size), least) >= least)
            keep = pa.array(same, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep),
                                              batch.column(1).filter(keep)], names=["a", "b"])

    return both.select("a", "b", "text_a", "text_b").mapInArrow(check, "a binary, b binary")


def _sharing_rare_runs(open_texts: DataFrame, texts: DataFrame, size: int, least: float) -> DataFrame:
    """Pairs (a, b) of texts (key, root) with different roots that can be similar enough.

    The runs of all texts are put in one order, the rarest first. If the first run that two texts
    share has place i in one of n runs, they share n - i at most. That must reach the number
    that the threshold asks of their lengths, which leaves only the first runs of each text.
    """
    def runs(batches):
        for batch in batches:
            found = [word_runs(t.as_py(), size).view(np.int64) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1),
                                              pa.array(found, pa.list_(pa.int64()))],
                                             names=["key", "root", "runs"])

    listed = written(open_texts.join(texts, "key").select("key", "root", "text")
                     .mapInArrow(runs, "key binary, root binary, runs array<long>"), "runs")
    each = listed.select("key", F.explode("runs").alias("run"))
    common = each.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Runs that only one text has come first. They match nothing, but they take places.
    ordered = (each.join(common, "run").groupBy("key")
               .agg(F.sort_array(F.collect_list(F.struct("n", "run"))).alias("common"))
               .join(listed.select("key", "root", F.size("runs").alias("length")), "key")
               .withColumn("own", F.col("length") - F.size("common")))
    placed = ordered.select("key", "root", "length", "own", F.posexplode(F.slice(
        "common", F.lit(1), F.greatest(F.lit(0), F.floor((1 - least) * F.col("length") + 1e-9).cast("int")
                                       + 1 - F.col("own")))).alias("at", "item"))
    # The longest text that a match at this place can still be similar to.
    longest = (F.col("length") - F.col("own") - F.col("at")) * ((1 + least) / least) - F.col("length") + 1e-6
    placed = written(placed.select("key", "root", "length", F.col("item.run").alias("run"),
                                   longest.alias("longest")), "rare")
    shortest = placed.groupBy("run").agg(F.min("length").alias("shortest"))
    placed = placed.join(shortest, "run").where("longest >= shortest").drop("shortest")
    several = (placed.groupBy("run").agg(F.min("root").alias("low"), F.max("root").alias("high"))
               .where("low < high").select("run"))
    placed = written(placed.join(several, "run"), "rare")
    other = placed.select("run", *[F.col(c).alias(f"{c}_b") for c in ("key", "root", "length", "longest")])
    return (placed.join(other, "run").where("key < key_b and root <> root_b and length <= longest_b "
                                            "and length_b <= longest")
            .select(F.col("key").alias("a"), F.col("key_b").alias("b")).distinct())


def components(links: DataFrame) -> DataFrame:
    """The smallest key that each linked key is connected with: rows (key, root).

    Every round hangs the larger neighbours of a node, then the smaller ones, below its
    smallest neighbour, until only stars are left. The number of rounds grows with the
    logarithm of the longest chain.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        least = least.select("a", F.least("a", "low").alias("low"))
        large = (both.where(F.col("b") > F.col("a")).join(least, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(links).groupBy("a", "b").agg(F.lit(1)).select("a", "b"))
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        links = written(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                        .union(small.select("a", F.col("low").alias("b")))
                        .where("a > b").distinct(), "components")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("key"), F.col("b").alias("root"))
        state = now


def climbed(links: DataFrame) -> DataFrame:
    """Components (key, root) of links in which every text b has one a, and no chain of them is a circle.

    Every round takes each text as far up again as it already is.
    """
    roots = links.select(F.col("b").alias("key"), F.col("a").alias("root"))
    while True:
        ahead = roots.select(F.col("key").alias("root"), F.col("root").alias("further"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = written(roots.join(ahead, "root", "left")
                        .select("key", F.coalesce("further", "root").alias("root")), "roots")


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Known components (key, root) after new links; only the linked components are worked on."""
    at = [roots.select(F.col("key").alias(c), F.col("root").alias(f"root_{c}")) for c in "ab"]
    between = (links.join(at[0], "a", "left").join(at[1], "b", "left")
               .select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b"))
               .where("a <> b"))
    moved = components(written(between, "joined")).withColumnRenamed("root", "new")
    now = roots.join(moved.withColumnRenamed("key", "root"), "root", "left").select(
        "key", F.coalesce("new", "root").alias("root"))
    new = moved.join(roots, "key", "left_anti").select("key", F.col("new").alias("root"))
    return written(now.union(new), "roots")


def classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5,
            least: float = 0.8, bands: int = 30, rows: int = 3) -> DataFrame:
    """One row per document: its id as ``doc_id``, ``class_id``, the smallest id among all
    documents that it is connected with by similar texts, and ``class_links``, the number of
    similar pairs of different texts found in the class.

    ``size`` words make a run and ``least`` is the lowest similarity of a link. Texts that are
    just as similar meet in one of the bands with a probability of 0.9999. Equal texts are
    always one class, also empty ones. A document without text is a class of its own, and so
    is the id of a class in which no document has one: null.
    """
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.unhex(F.md5(text)).alias("key"),
                        F.col(text).alias("text"))

    def buckets(batches):
        for batch in batches:
            lengths, made = [], []
            for text in batch.column(1):
                runs = word_runs(text.as_py(), size)
                lengths.append(len(runs))
                made.append(banded(order_values(runs, bands * rows), bands, rows).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(made, pa.list_(pa.int64()))],
                names=["key", "runs", "buckets"])

    found = written(keyed.where("text is not null").select("key", "text")
                    .mapInArrow(buckets, "key binary, runs long, buckets array<long>"), "sketches")
    placed = found.select("key", "runs", F.explode("buckets").alias("bucket"))
    shared = (placed.groupBy("bucket").agg(F.min("key").alias("low"), F.max("key").alias("high"))
              .where("low < high").select("bucket"))
    members = written(placed.join(shared, "bucket").groupBy("bucket", "key")
                      .agg(F.min("runs").alias("runs")), "members")
    met = members.select("key").distinct()
    chosen = (keyed.where("text is not null").groupBy("key")
              .agg(F.min(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).alias("one"))
              .join(met, "key", "left_semi"))
    texts = written(
        keyed.withColumn("one", F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
        .join(chosen, ["key", "one"], "left_semi").select("key", "text").dropDuplicates(["key"]), "texts")

    def verified(pairs: DataFrame) -> DataFrame:
        return written(_verified(pairs, texts, size, least), "links")

    def still_open() -> DataFrame:
        """Members of buckets that hold several groups, with the sizes of both."""
        now = (members.select("bucket", "key", "runs").join(roots, "key", "left")
               .withColumn("root", F.coalesce("root", "key")))
        groups = now.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("own"))
        several = (groups.groupBy("bucket").agg(F.sum("own").alias("all"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1").drop("n"))
        return written(now.join(several, "bucket").join(groups, ["bucket", "root"]), "open")

    def fits(one: str, two: str):
        return F.least(one, two) >= least * F.greatest(one, two) - 1e-9

    # Of the leaders of its buckets, a text is compared with the one that it meets most often.
    crowds = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    crowds = members.join(crowds, "bucket").groupBy("key").agg(F.sum("n").alias("crowd"))
    leaders = (members.join(crowds, "key").groupBy("bucket")
               .agg(F.max(F.struct("crowd", "key")).alias("leader")))
    first = (members.join(leaders, "bucket").where(F.col("key") != F.col("leader.key"))
             .groupBy("key", "leader").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("key").agg(F.max(F.struct("n", "leader")).alias("most")))
    tried = written(first.select(F.col("most.leader.key").alias("a"), F.col("key").alias("b")), "pairs")
    links = [verified(tried)]
    tried = tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    roots = climbed(links[0])
    members = still_open()
    reach = members.groupBy("key").agg(F.sum(F.col("all") - F.col("own")).alias("reach"))
    leaders = (members.join(reach, "key").groupBy("bucket")
               .agg(F.max(F.struct("reach", "key", "root", "runs")).alias("leader")))
    second = (members.join(leaders, "bucket").where((F.col("root") != F.col("leader.root"))
                                                    & fits("runs", "leader.runs"))
              .select(F.least("leader.key", "key").alias("a"), F.greatest("leader.key", "key").alias("b"),
                      "key", "leader").join(tried, ["a", "b"], "left_anti")
              .groupBy("key", "leader", "a", "b").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("key").agg(F.max(F.struct("n", "leader", "a", "b")).alias("most")))
    pairs = written(second.select("most.a", "most.b").distinct(), "pairs")
    links.append(verified(pairs))
    roots = _joined(roots, links[1])
    rest = (_sharing_rare_runs(still_open().select("key", "root").distinct(), texts, size, least)
            .join(tried.union(pairs), ["a", "b"], "left_anti"))
    links.append(verified(written(rest, "pairs")))
    roots = _joined(roots, links[2])

    counts = (reduce(DataFrame.union, links).join(roots.withColumnRenamed("key", "a"), "a")
              .groupBy("root").agg(F.count(F.lit(1)).alias("class_links")))
    classed = (keyed.select("doc_id", "key").join(roots, "key", "left")
               .select("doc_id", F.coalesce("root", "key").alias("root")))
    lowest = (classed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"))
              .join(counts, "root", "left"))
    return classed.join(lowest, "root", "left").select(
        "doc_id", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
        .alias("class_id"), F.coalesce("class_links", F.lit(0)).cast("long").alias("class_links"))


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest id.

    Of repeated rows with that id one stays. Documents without an id or text all stay.
    """
    names = docs.columns
    kept = (classes(docs, doc_id, text, **options).where("doc_id = class_id")
            .groupBy(F.col("doc_id").alias("_kept")).agg(F.count(F.lit(1)).alias("_rows")))
    rest = docs.where(F.col(doc_id).isNull() | F.col(text).isNull())
    joined = docs.where(F.col(text).isNotNull()).join(kept, F.col(doc_id) == F.col("_kept"))
    once = joined.where("_rows = 1").select(*names)
    again = joined.where("_rows > 1").dropDuplicates([doc_id]).select(*names)
    return once.unionByName(again).unionByName(rest)
