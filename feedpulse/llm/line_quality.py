"""Quality rules by line sequence labelling.

A linear-chain conditional random field labels the lines of a document as content or
boilerplate, from what each line looks like and from the label of the line before it. The
most likely sequence (Viterbi) gives the share of words in content lines, and that share
decides whether a document is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm.common import add_columns
from feedpulse.llm.shingles import run_hashes, span_hashes, word_bounds

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8

_KINDS = np.zeros((6, 256), np.uint8)
_KINDS[0, 65:91] = 1                                  # capital letters
_KINDS[1, 97:123] = _KINDS[1, 192:] = 1               # other letters, by their first byte
_KINDS[2, 48:58] = 1                                  # digits
_KINDS[3, list(SYMBOLS)] = 1
_KINDS[4, list(b"!?")] = 1
_KINDS[5, list(b".,;:")] = 1


@dataclass
class Lines:
    """Counts of a text, and features and word counts of its lines that have words."""
    counts: tuple[int, int, int, int, int]
    features: np.ndarray
    words: np.ndarray


def describe(text: str | None) -> Lines:
    """Count words, their characters, symbols, repeated lines and words in repeated runs."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    starts, ends = word_bounds(data)
    if not len(starts):
        return Lines((0, 0, 0, 0, 0), np.zeros((0, WIDTH), np.float32), np.zeros(0, np.int64))
    words = span_hashes(data, starts, ends)
    runs = run_hashes(words, REPEAT_WORDS)
    _, kind, times = np.unique(runs, return_inverse=True, return_counts=True)
    cover = np.zeros(len(words) + 1, np.int64)
    again = np.flatnonzero(times[kind] > 1) if len(runs) else np.zeros(0, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + REPEAT_WORDS, -1)
    repeated = np.cumsum(cover[:-1]) > 0

    breaks = np.flatnonzero(data == 10)
    line = np.searchsorted(breaks, starts)            # line of each word
    first = np.flatnonzero(np.diff(line, prepend=-1))
    own = line[first]
    begin = np.concatenate([[0], breaks + 1])[own]
    end = np.append(breaks, len(data))[own]
    _, same, seen = np.unique(span_hashes(data, begin, end), return_index=True,
                              return_inverse=True)
    copied = same[seen] != np.arange(len(own))
    n = np.diff(np.append(first, len(words)))
    per_line = np.empty((len(_KINDS), len(own)), np.float32)
    for k, kind in enumerate(_KINDS):       # one at a time, as texts can be very long
        total = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
        per_line[k] = total[end] - total[begin]
    size = np.maximum(end - begin, 1)
    stutter = np.add.reduceat(np.concatenate([[0], words[1:] == words[:-1]]), first) / n
    echoed = np.add.reduceat(repeated.astype(np.float32), first) / n
    letters = np.maximum(per_line[0] + per_line[1], 1)
    upper = per_line[0] / letters
    closed = np.isin(data[ends[np.append(first[1:], len(words)) - 1] - 1], list(b".!?"))
    features = np.stack([
        np.ones(len(n)), n < 3, n < 8, n > 30, upper > 0.3, upper > 0.7,
        per_line[3] > 0.02 * size, per_line[3] > 0.1 * size, per_line[2] > 0.2 * size,
        per_line[4] > 0.5 * n, per_line[5] < 0.02 * n, ~closed, copied, stutter > 0.2,
        echoed > 0.5, size > 12 * n, size < 4 * n], 1).astype(np.float32)
    chars = int(((data & 0xC0) != 0x80).sum() - (data == 32).sum()
                - ((data >= 9) & (data <= 13)).sum())
    symbols = int(np.isin(data, list(SYMBOLS)).sum())
    return Lines((len(words), chars, symbols, int(copied.sum()), int(repeated.sum())),
                 features, n)


WIDTH = 17
PIECE = 64                  # lines of a sequence in training


@dataclass
class LineModel:
    """Weights of the features for content, and of the four steps from label to label."""
    emit: np.ndarray
    step: np.ndarray

    def content(self, features: np.ndarray) -> np.ndarray:
        """Whether each line is content in the most likely sequence of labels."""
        scores = (features @ self.emit).tolist()
        (s00, s01), (s10, s11) = self.step.tolist()
        back, a, b = [], 0.0, 0.0
        for k, x in enumerate(scores):
            if k:
                from_a, from_b = b + s10 > a + s00, b + s11 > a + s01
                back.append((from_a, from_b))
                a, b = (b + s10 if from_a else a + s00), (b + s11 if from_b else a + s01) + x
            else:
                b = x
        label = b >= a
        out = [label]
        for choice in reversed(back):
            label = choice[label]
            out.append(label)
        return np.array(out[::-1] if scores else [], bool)


def spliced(good: list[np.ndarray], bad: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sequences with both labels: each good document between the halves of a bad one, as an
    article stands between a menu and a footer, and then right before or after one."""
    out = []
    for i in range(max(len(good), len(bad)) if good and bad else 0):
        g, b = good[i % len(good)], bad[i % len(bad)]
        half = (len(b) // 2, 0, len(b))[i % 3]
        out.append((np.concatenate([b[:half], g, b[half:]]),
                    np.repeat([0, 1, 0], [half, len(g), len(b) - half])))
    return out


def train(texts: list[Lines], good: np.ndarray, steps: int = 150, rate: float = 0.1,
          penalty: float = 1e-3) -> LineModel:
    """Maximize the likelihood of line labels by gradient steps with the forward-backward sums.

    Lines take the label of their document: whatever is usual in good documents stays content
    though it also occurs in bad ones. Where labels change within a text is learnt from good and
    bad documents put together. Sequences are cut into pieces of ``PIECE`` lines, so memory
    follows the number of lines and not the longest text. Without documents every line is content.
    """
    sides = [[t.features for t, g in zip(texts, good) if len(t.features) and bool(g) == side]
             for side in (False, True)]
    known = [(f, np.full(len(f), int(side))) for side in (False, True) for f in sides[side]]
    known += spliced(sides[True], sides[False])
    known = [(f[k:k + PIECE], y[k:k + PIECE]) for f, y in known for k in range(0, len(f), PIECE)]
    emit, step = np.zeros(WIDTH), np.zeros((2, 2))
    if not known:
        emit[0] = 1
        return LineModel(emit, step)
    known.sort(key=lambda x: -len(x[0]))
    longest = len(known[0][0])
    x = np.zeros((len(known), longest, WIDTH), np.float32)
    y = np.zeros((len(known), longest), int)
    live = np.zeros((len(known), longest), bool)
    for i, (f, labels) in enumerate(known):
        x[i, :len(f)], y[i, :len(f)], live[i, :len(f)] = f, labels, True
    both = live[:, 1:]
    real = np.bincount((2 * y[:, :-1] + y[:, 1:])[both], minlength=4).reshape(2, 2)
    count = live.sum(0)
    total = live.sum()
    mean = [np.zeros(WIDTH), np.zeros((2, 2))]
    square = [np.zeros(WIDTH), np.zeros((2, 2))]
    for t in range(1, steps + 1):
        score = np.stack([np.zeros(live.shape), x @ emit], 2)
        ahead, behind = np.zeros(score.shape), np.zeros(score.shape)
        ahead[:, 0] = score[:, 0]
        for k in range(1, longest):
            m = count[k]
            ahead[:m, k] = score[:m, k] + np.logaddexp.reduce(
                ahead[:m, k - 1, :, None] + step, axis=1)
        for k in range(longest - 2, -1, -1):
            m = count[k + 1]
            behind[:m, k] = np.logaddexp.reduce(
                step + (score[:m, k + 1] + behind[:m, k + 1])[:, None, :], axis=2)
        norm = np.logaddexp.reduce(ahead[:, 0] + behind[:, 0], axis=1)
        share = np.exp(ahead + behind - norm[:, None, None])[..., 1] * live
        slope = [np.einsum("ij,ijk->k", y - share, x) / total - penalty * emit,
                 -penalty * step]
        if longest > 1:
            pair = np.exp(np.minimum(0, ahead[:, :-1, :, None] + step
                                     + (score + behind)[:, 1:, None, :]
                                     - norm[:, None, None, None])) * both[..., None, None]
            slope[1] = slope[1] + (real - pair.sum((0, 1))) / total
        for i, weights in enumerate((emit, step)):
            mean[i] = 0.9 * mean[i] + 0.1 * slope[i]
            square[i] = 0.99 * square[i] + 0.01 * slope[i] ** 2
            weights += rate * (mean[i] / (1 - 0.9 ** t)) / (
                np.sqrt(square[i] / (1 - 0.99 ** t)) + 1e-8)
    return LineModel(emit, step)


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
        label: str = "quality", sample: int = 1500, longest: int = 20_000) -> LineModel:
    """Train on at most ``sample`` good and as many bad documents, drawn by a hash of the id
    from all labelled ones of at most ``longest`` characters."""
    marked = (labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(doc_id).alias("_id"))
              .agg((F.avg(F.col(label).cast("double")) >= 0.5).alias("_good")))
    own = docs.where(F.length(text) <= longest).select(F.col(doc_id).alias("_id"))
    known = own.join(marked, "_id").distinct()
    drawn = [known.where(F.col("_good") == kind).orderBy(F.xxhash64("_id"), "_id").limit(sample)
             for kind in (True, False)]
    chosen = {r["_id"]: r["_good"] for r in drawn[0].union(drawn[1]).collect()}
    if not chosen:
        return train([], np.zeros(0))
    rows = (docs.where(F.col(doc_id).isin(list(chosen)) & (F.length(text) <= longest))
            .groupBy(F.col(doc_id).alias("_id")).agg(F.min(text).alias("_text")).collect())
    rows.sort(key=lambda r: r["_id"])
    return train([describe(r["_text"]) for r in rows], np.array([chosen[r["_id"]] for r in rows]))


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge(docs: DataFrame, model: LineModel, text: str = "text", least_words: int = 20,
          repeat_percent: int = 30, content_share: float = 0.5) -> DataFrame:
    """``docs`` with counts of each text, ``content_share`` (of its words) and ``kept``.

    ``base_failed`` marks texts of fewer than ``least_words`` words or with more than
    ``repeat_percent`` percent of them in repeated runs of eight words; they are not kept. Of
    the others those stay whose content share reaches the threshold. Null and empty texts have
    no words and fail. Columns with the names of the new ones are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        def make(texts):
            counts, shares = [], []
            for t in texts:
                lines = describe(t.as_py())
                counts.append(lines.counts)
                content = sent.value.content(lines.features)
                shares.append(float(lines.words[content].sum() / max(1, lines.counts[0])))
            columns = list(zip(*counts)) or [()] * len(COUNTS)
            return [*[pa.array(c, pa.int64()) for c in columns], pa.array(shares, pa.float64())]
        return make

    fields = [*[T.StructField(c, T.LongType()) for c in COUNTS],
              T.StructField("content_share", T.DoubleType())]
    out = add_columns(docs, [text], fields, start)
    failed = (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("content_share") >= content_share))
