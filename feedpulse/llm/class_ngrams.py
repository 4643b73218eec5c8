"""Language model scores from Brown's class-based bigrams.

Words are put into classes by exchange: a word moves to the class that raises the likelihood
of the corpus most. The most frequent words are exchanged one by one until none gains, all others
at first together with the words that end alike. Then each of these others, however rare, takes the
class that fits the classes of its own neighbours best. The probability of a word is that of its
class after the class of the word before, times the word's share of its class; both are smoothed.
A word that training never showed has the class of the words that end alike.

All counts cover the whole training corpus. Only tables of bounded size reach every task: the
frequent words, and the classes. All other words are joined with their counts and classes. Words
are told apart by 64-bit hashes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.common import written
from feedpulse.llm.shingles import span_hashes, word_bounds

END = 0                   # the token that ends every text: the hash of an empty word
FREQUENT = 1_000_000      # words whose counts and classes every task holds
SINGLE = 700              # words that are exchanged one by one
ENDINGS = 200             # groups of other words by their last two bytes, besides one for the rest
CODES = 257 * 256         # different endings of up to two bytes
CLASSES = 48
SLICE = 1 << 20           # bytes of text that are hashed at once
HELD = 2_000_000          # tokens that a task holds before it passes counts on

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = re.compile(rb"[ \t-\r]")
REST = "array<struct<word: long, place: int, start: int, left: int, right: int>>"


def tokens(texts):
    """Groups of whole texts as (hashes, endings, number of the text) of their tokens.

    Tokens are the words between ASCII white space, ASCII letters in lower case, and one end.
    """
    held, size = [], 0
    for number, text in enumerate(texts):
        data, at = (text.as_py() or "").encode("utf-8", "replace").translate(_LOWER), 0
        while len(data) - at > SLICE and (gap := _SPACE.search(data, at + SLICE)):
            held.append((number, data[at:gap.start()], False))
            at = gap.end()
        held.append((number, data[at:], True))
        size += len(data) + 1
        if size > SLICE:
            yield _hashed(held)
            held, size = [], 0
    if held:
        yield _hashed(held)


def _hashed(parts: list[tuple[int, bytes, bool]]) -> tuple[np.ndarray, ...]:
    found, first = [], 0
    while first < len(parts):
        last, size = first, 0
        while last < len(parts) and (last == first or size + len(parts[last][1]) <= 2 * SLICE):
            size += len(parts[last][1])
            last += 1
        number, texts, closed = zip(*parts[first:last])
        first = last
        data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        starts, ends = word_bounds(data)
        upto = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
        ending = np.where(ends - starts > 1, data[ends - 2].astype(np.int64) + 1, 0) * 256 + data[ends - 1]
        stop = np.array(closed)
        found.append((np.insert(span_hashes(data, starts, ends).view(np.int64), upto[stop], END),
                      np.insert(ending, upto[stop], 0),
                      np.insert(np.repeat(number, np.diff(upto, prepend=0)), upto[stop],
                                np.array(number)[stop])))
    return tuple(map(np.concatenate, zip(*found)))


def exchange(bigrams: np.ndarray, classes: int = CLASSES, rounds: int = 8) -> np.ndarray:
    """The class of each unit, from counts of one unit after another."""
    n = len(bigrams)
    total = bigrams.sum(0) + bigrams.sum(1)
    own = np.empty(n, np.int64)
    own[np.argsort(-total, kind="stable")] = np.arange(n) % classes
    counts = bigrams.astype(float)
    member = np.eye(classes)[own]
    after, before = counts @ member, counts.T @ member   # classes that follow, that precede
    table = member.T @ after

    def gain(x):
        return x * np.log(np.maximum(x, 1))

    for _ in range(rounds):
        moved = 0
        for u in np.argsort(-total, kind="stable"):
            a, b, self_count, old = after[u].copy(), before[u].copy(), counts[u, u], own[u]
            a[old] -= self_count
            b[old] -= self_count
            table[old] -= a
            table[:, old] -= b
            table[old, old] -= self_count
            rows, columns = table.sum(1), table.sum(0)
            corner = np.diag(table)
            score = (gain(table + a).sum(1) - gain(table).sum(1)
                     + gain(table + b[:, None]).sum(0) - gain(table).sum(0)
                     - gain(corner + a) - gain(corner + b) + gain(corner)
                     + gain(corner + a + b + self_count)
                     - gain(rows + a.sum() + self_count) + gain(rows)
                     - gain(columns + b.sum() + self_count) + gain(columns))
            new = int(score.argmax()) if score.max() > score[old] + 1e-6 else old
            table[new] += a
            table[:, new] += b
            table[new, new] += self_count
            if new != old:
                after[:, old] -= counts[:, u]
                after[:, new] += counts[:, u]
                before[:, old] -= counts[u]
                before[:, new] += counts[u]
                own[u], moved = new, moved + 1
        if not moved:
            break
    return own


def _find(known: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words in a sorted array, and whether they are there."""
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return at, known[at] == words


@dataclass
class ClassModel:
    """What every task needs: frequent words, units, and log probabilities of classes."""
    single: np.ndarray              # sorted hashes; the place of a word is its unit
    endings: np.ndarray             # the unit of each ending
    unit_class: np.ndarray
    words: np.ndarray               # sorted hashes of the frequent words
    counts: np.ndarray
    classes: np.ndarray
    step: np.ndarray                # log10 of a class after a class
    share: np.ndarray               # log10 of what a word's count is divided by, in its class
    all_tokens: int
    all_words: int

    def units(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at, alone = _find(self.single, words)
        return np.where(alone, at, self.endings[endings])

    def look_up(self, words: np.ndarray, endings: np.ndarray):
        """Places among the frequent words, whether they are there, classes, and those before.

        Other words have the class of their ending for now.
        """
        at, found = _find(self.words, words)
        own = self.classes[at]
        other = np.flatnonzero(~found)
        own[other] = self.unit_class[self.units(words[other], endings[other])]
        end = self.classes[np.searchsorted(self.words, END)]
        return (at, found, own, np.concatenate([[end], own[:-1]]),
                np.concatenate([[True], found[:-1]]))


def _rest(words, found, own, before, before_found) -> dict[str, np.ndarray]:
    """Words that aren't frequent, with the classes next to them; -1 where these aren't known yet."""
    at = np.flatnonzero(~found)
    return {"word": words[at], "place": at, "start": own[at],
            "left": np.where(before_found[at], before[at], -1),
            "right": np.where(found[at + 1], own[at + 1], -1)}


def _structs(columns: dict[str, np.ndarray]) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(v, pa.int64() if k == "word" else pa.int32()) for k, v in columns.items()],
        names=list(columns))


def _joined(part: DataFrame, words: DataFrame) -> DataFrame:
    """For each ``row``, its words that aren't frequent with their counts and classes."""
    return (part.select("row", F.explode("rest").alias("r")).select("row", "r.*")
            .join(words, "word", "left")
            .select("row", F.struct("place", "left", "right", F.coalesce("class", "start").alias("own"),
                                    F.coalesce("n", F.lit(0)).alias("n")).alias("r"))
            .groupBy("row").agg(F.collect_list("r").alias("rest")))


def _steps(rest: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Row, count, class, class before, and class after (-1 if that word has a row too)."""
    row = np.repeat(np.arange(len(rest)), rest.value_lengths().to_numpy())
    place, left, right, own, n = [c.to_numpy() for c in rest.flatten().flatten()]
    order = np.lexsort((place, row))
    row, left, right, own, n = [c[order] for c in (row, left, right, own, n)]
    return row, n, own, np.where(left < 0, np.roll(own, 1), left), right


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """How often each token occurs in all texts: (word, ending, n)."""
    def count(batches):
        held, size = [], 0

        def counted():
            words, endings = map(np.concatenate, zip(*held))
            found, first, n = np.unique(words, return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array(endings[first], pa.int32()), pa.array(n)],
                names=["word", "ending", "n"])

        for batch in batches:
            for words, endings, _ in tokens(batch.column(0)):
                held.append((words, endings))
                size += len(words)
                if size > HELD:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return (docs.select(text).mapInArrow(count, "word long, ending int, n long")
            .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


def _table(counts: DataFrame, size: int) -> np.ndarray:
    """Counts of pairs (one number each) as a square."""
    found = counts.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size * size, np.int64)
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(size, size)


def _pairs(table: np.ndarray) -> list[pa.Array]:
    pair = np.flatnonzero(table)
    return [pa.array(pair), pa.array(table[pair])]


def _bigrams(docs: DataFrame, text: str, model: ClassModel) -> np.ndarray:
    """Counts of one unit after another in all texts, each of which follows an end."""
    size = len(model.unit_class)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def count(batches):
        table = np.zeros(size * size, np.int64)
        end = np.searchsorted(sent.value.single, END)
        for batch in batches:
            for words, endings, _ in tokens(batch.column(0)):
                units = sent.value.units(words, endings)
                before = np.concatenate([[end], units[:-1]])
                table += np.bincount(before * size + units, minlength=size * size)
        yield pa.RecordBatch.from_arrays(_pairs(table), names=["pair", "n"])

    return _table(docs.select(text).mapInArrow(count, "pair long, n long"), size)


def _exchanged(docs: DataFrame, text: str, model: ClassModel, table: np.ndarray) -> DataFrame:
    """All words that weren't exchanged one by one, each in its best class: (word, n, class).

    ``table`` counts the present classes after each other.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def neighbours(batches):
        held, size = [], 0

        def counted():
            words, slots = map(np.concatenate, zip(*held))
            found, place = np.unique(words, return_inverse=True)
            kinds, n = np.unique(place * 2 * CLASSES + slots, return_counts=True)
            offsets = np.searchsorted(kinds, np.arange(len(found) + 1) * 2 * CLASSES)
            return pa.RecordBatch.from_arrays(
                [pa.array(found)] + [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(v, k))
                                     for v, k in ((kinds % (2 * CLASSES), pa.int8()), (n, pa.int32()))],
                names=["word", "slots", "times"])

        for batch in batches:
            for words, endings, _ in tokens(batch.column(0)):
                units = sent.value.units(words, endings)
                own = sent.value.unit_class[units]
                at = np.flatnonzero(units >= len(sent.value.single))
                before = np.where(at > 0, own[at - 1], own[-1])     # the last token is an end
                held += [(words[at], own[at + 1]), (words[at], before + CLASSES)]
                size += 2 * len(at)
                if size > HELD:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    # How the likelihood grows with each neighbour of a word that joins a class.
    smooth = table + 0.5
    gain = np.concatenate([np.log(smooth / smooth.sum(1, keepdims=True)).T,
                           np.log(smooth / smooth.sum(0))])

    def choose(batches):
        for batch in batches:
            rows = np.repeat(np.arange(len(batch)), batch.column(1).value_lengths().to_numpy())
            slots, times = [c.flatten().to_numpy() for c in batch.columns[1:]]
            near = np.bincount(rows * 2 * CLASSES + slots, times, len(batch) * 2 * CLASSES)
            near = near.reshape(-1, 2 * CLASSES)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(near[:, CLASSES:].sum(1).astype(np.int64)),
                 pa.array((near @ gain).argmax(1), pa.int32())], names=["word", "n", "class"])

    return (docs.select(text).mapInArrow(neighbours, "word long, slots array<byte>, times array<int>")
            .repartition("word").groupBy("word")
            .agg(F.flatten(F.collect_list("slots")).alias("slots"),
                 F.flatten(F.collect_list("times")).alias("times"))
            .mapInArrow(choose, "word long, n long, class int"))


def _class_steps(docs: DataFrame, text: str, model: ClassModel, words: DataFrame) -> np.ndarray:
    """Counts of one class after another in all texts, with every word in its own class."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def count(batches):
        table = np.zeros(CLASSES * CLASSES, np.int64)
        kinds = [pa.list_(pa.int64())] * 2
        for batch in batches:
            for hashes, endings, _ in tokens(batch.column(0)):
                _, found, own, before, before_found = sent.value.look_up(hashes, endings)
                both = found & before_found
                table += np.bincount((before * CLASSES + own)[both], minlength=len(table))
                rest = _structs(_rest(hashes, found, own, before, before_found))
                yield pa.RecordBatch.from_arrays(
                    [*[pa.nulls(1, k) for k in kinds], pa.ListArray.from_arrays([0, len(rest)], rest)],
                    names=["pair", "n", "rest"])
        pairs = [pa.ListArray.from_arrays([0, len(c)], c) for c in _pairs(table)]
        yield pa.RecordBatch.from_arrays([*pairs, pa.nulls(1, pa.list_(_structs(
            dict.fromkeys(("word", "place", "start", "left", "right"), [])).type))],
            names=["pair", "n", "rest"])

    def count_rest(batches):
        table = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            _, _, own, before, after = _steps(batch.column(0))
            table += np.bincount(before * CLASSES + own, minlength=len(table))
            table += np.bincount((own * CLASSES + after)[after >= 0], minlength=len(table))
        yield pa.RecordBatch.from_arrays(_pairs(table), names=["pair", "n"])

    part = written(docs.select(text).mapInArrow(count, f"pair array<long>, n array<long>, rest {REST}")
                   .withColumn("row", F.monotonically_increasing_id()), "class-steps")
    known = part.where("pair is not null").select(F.explode(F.arrays_zip("pair", "n")).alias("p")).select("p.*")
    rest = _joined(part, words).select("rest").mapInArrow(count_rest, "pair long, n long")
    return _table(known.union(rest), CLASSES)


def fit(docs: DataFrame, text: str = "text", frequent: int = FREQUENT,
        single: int = SINGLE) -> tuple[ClassModel, DataFrame]:
    """The model of a training corpus, and all its words with their counts and classes.

    Every task holds up to ``frequent`` words, and ``single`` words are exchanged one by one.
    """
    counts = written(word_counts(docs, text), "words")
    total = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    often = sorted(((r["n"], r["count"]) for r in counts.groupBy("n").count().collect()), reverse=True)
    fit_in = np.cumsum([c for _, c in often]) <= frequent
    least = min((n for (n, _), fits in zip(often, fit_in) if fits), default=1 << 62)
    top = counts.where((F.col("n") >= least) | (F.col("word") == END)).select("word", "n").toArrow()
    held, n = top["word"].to_numpy(), top["n"].to_numpy()
    if not len(held):
        held, n = np.array([END]), np.array([0])
    order = np.argsort(held)
    held, n = held[order], n[order]
    alone = np.union1d(held[np.argsort(-n, kind="stable")[:single]], [END])

    others = counts.where(~F.col("word").isin(alone.tolist()))
    rows = (others.groupBy("ending").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ending")
            .limit(ENDINGS).collect())
    endings = np.full(CODES, len(alone) + len(rows))
    endings[[r["ending"] for r in rows]] = len(alone) + np.arange(len(rows))
    model = ClassModel(alone, endings, np.zeros(len(alone) + len(rows) + 1, np.int64), held, n,
                       np.zeros(len(held), np.int64), np.zeros((1, 1)), np.zeros(1),
                       total[0] or 0, total[1])
    bigrams = _bigrams(docs, text, model)
    own = model.unit_class = exchange(bigrams)
    member = np.eye(CLASSES)[own]
    at, _ = _find(held, alone)
    first = docs.sparkSession.createDataFrame(
        list(zip(alone.tolist(), n[at].tolist(), own[:len(alone)].tolist())), "word long, n long, class int")
    words = written(_exchanged(docs, text, model, member.T @ bigrams @ member)
                    .union(first.where("n > 0")), "word-classes")
    model.classes[at] = own[:len(alone)]
    chosen = words.where(F.col("n") >= least).select("word", "class").toArrow()
    model.classes[np.searchsorted(held, chosen["word"].to_numpy())] = chosen["class"].to_numpy()

    table = _class_steps(docs, text, model, words)
    model.step = np.log10((table + 0.5) / (table.sum(1, keepdims=True) + 0.5 * CLASSES))
    # One more word in each class stands for all that training never showed.
    mass, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in words.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        mass[r["class"]], kinds[r["class"]] = r["n"], r["words"]
    model.share = np.log10(mass + 0.5 * (kinds + 1))
    return model, words


def score(docs: DataFrame, model: ClassModel, words: DataFrame, text: str = "text",
          doc_id: str = "doc_id") -> DataFrame:
    """Log10 probabilities of whole texts: one row per document with ``doc_id``, ``n_tokens``,
    ``n_known``, ``base_score`` (single words) and ``score`` (the class model).

    Null and empty texts are a single end. Repeated rows are scored each on their own.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    each = np.log10(model.all_tokens + 0.5 * (model.all_words + 1))

    def run(batches):
        for batch in batches:
            size, rest = len(batch), []
            n_tokens, n_known, n_rest = np.zeros((3, size), np.int64)
            base, whole = np.zeros((2, size))
            for hashes, endings, number in tokens(batch.column(1)):
                m = sent.value
                at, found, own, before, before_found = m.look_up(hashes, endings)
                count = np.where(found, m.counts[at], 0)
                log = np.where(found, np.log10(count + 0.5), 0)
                steps = np.where(found & before_found, m.step[before, own], 0)
                n_tokens += np.bincount(number, minlength=size)
                n_known += np.bincount(number[count > 0], minlength=size)
                n_rest += np.bincount(number[~found], minlength=size)
                base += np.bincount(number, log, size)
                whole += np.bincount(number, log + steps - np.where(found, m.share[own], 0), size)
                rest.append(_structs(_rest(hashes, found, own, before, before_found)))
            offsets = np.concatenate([[0], np.cumsum(n_rest)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_tokens), pa.array(n_known), pa.array(base - n_tokens * each),
                 pa.array(whole), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                                           pa.concat_arrays(rest))],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score", "rest"])

    def run_rest(batches):
        for batch in batches:
            size = len(batch)
            row, n, own, before, after = _steps(batch.column(1))
            log, m = np.log10(n + 0.5), sent.value
            steps = m.step[before, own] + np.where(after >= 0, m.step[own, after], 0) - m.share[own]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.bincount(row[n > 0], minlength=size)),
                 pa.array(np.bincount(row, log, size)), pa.array(np.bincount(row, log + steps, size))],
                names=["row", "known", "base", "whole"])

    part = written(source.mapInArrow(run, f"doc_id {kind}, n_tokens long, n_known long, "
                                          f"base_score double, score double, rest {REST}")
                   .withColumn("row", F.monotonically_increasing_id()), "scores")
    more = _joined(part, words).mapInArrow(run_rest, "row long, known long, base double, whole double")
    return part.join(more, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("whole", F.lit(0.0))).alias("score"))
