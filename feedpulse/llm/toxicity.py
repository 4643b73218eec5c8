"""Toxicity scores from subword embeddings.

A passage is the bag of the character n-grams of its words. Their embeddings are averaged
and go through a linear softmax; embeddings and softmax are trained together. A misspelt
word that was never seen shares most of its n-grams with the one that was. A document is
as toxic as its most toxic passage, so one insult counts as much in a long text as in a
short one.

Training needs a bounded sample of labelled documents and runs in numpy. Scoring reads the
whole of every text where it lies: the model is one table with a weight for each n-gram.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm.common import add_columns

SIZES = (3, 4, 5, 6)      # bytes in an n-gram; a space at either end marks the word's edge
BITS = 20                 # n-grams share 2 ** BITS embeddings
WIDTH = 8                 # numbers in an embedding
BLOCK = 32                # bytes; a passage is two blocks in a row
PART = 1 << 20            # bytes; longer texts are scored in pieces
STEP = 1 << 17            # bytes whose n-grams are looked up at once, whole blocks
FEWEST = 50               # shorter passages are averaged over so many n-grams, the rest blank
LEAST = 5                 # texts that an n-gram must occur in to have a weight

_FOLD = bytes(32 if b <= 32 or b == 127 else b + 32 if 65 <= b <= 90 else b for b in range(256))


_REPEATED = re.compile(rb"( [^ ]+)\1+(?= )")


def folded(text: str | None) -> bytes:
    """ASCII letters in lower case, white space and controls as spaces.

    A word said several times in a row is kept once: a passage of one word tells little.
    """
    data = (text or "").encode("utf-8", "replace").translate(_FOLD)
    return _REPEATED.sub(rb"\1", b" %b " % data)


def ngrams(data: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each size, the embedding of the n-gram at every byte and whether it lies in a word."""
    n = len(data)
    space = np.concatenate([[0], np.cumsum(data == 32, dtype=np.int32)])
    wide = data.astype(np.uint32)
    found = []
    code = wide * np.uint32(0x01000193) + np.uint32(0x811C9DC5)
    for size in range(2, max(SIZES) + 1):
        code = code[:n - size + 1] * np.uint32(0x01000193) ^ wide[size - 1:]
        if size in SIZES:
            slot = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
            inside = space[size - 1:n] == space[1:n - size + 2]
            found.append((slot, inside))
    return found


@dataclass
class Pieces:
    """Texts laid out in whole blocks, each followed by a blank block."""
    data: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Pieces:
        rows = [len(t) // BLOCK + 2 for t in texts]
        joined = b"".join([b" " + t + b" " * (r * BLOCK - len(t) - 1)
                           for t, r in zip(texts, rows)])
        return cls(np.frombuffer(joined, np.uint8), np.concatenate([[0], np.cumsum(rows)[:-1]]))

    def passages(self, weights: np.ndarray) -> np.ndarray:
        """The mean weight of the n-grams of every passage."""
        sums = []
        for begin in range(0, len(self.data), STEP):
            part = self.data[begin:begin + STEP + max(SIZES) - 1]
            n = min(STEP, len(self.data) - begin)
            total, count = np.zeros(n, np.float32), np.zeros(n, np.int8)
            for slot, inside in ngrams(part):
                m = min(n, len(slot))
                total[:m] += weights[slot[:m]] * inside[:m]
                count[:m] += inside[:m]
            sums.append((total.reshape(-1, BLOCK).sum(1),
                         count.reshape(-1, BLOCK).sum(1, dtype=np.int32)))
        total, count = map(np.concatenate, zip(*sums))
        total[:-1] += total[1:].copy()
        count[:-1] += count[1:].copy()
        means = total / np.maximum(count, FEWEST)
        means[np.append(self.first[1:], len(means)) - 1] = -np.inf  # the blank block of a text
        return means

    def best(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text its highest passage mean, and the block where that passage starts."""
        means = self.passages(weights)
        top = np.maximum.reduceat(means, self.first)
        owner = np.repeat(np.arange(len(self.first)), np.diff([*self.first, len(means)]))
        at = np.flatnonzero(means == top[owner])
        where = np.zeros(len(self.first), np.int64)
        where[owner[at][::-1]] = at[::-1]
        return top, where


@dataclass
class Model:
    """A weight for each n-gram slot, and the bias, of the log-odds that a passage is toxic."""
    weights: np.ndarray
    bias: float

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """Probability of toxicity of each text. The texts are read as they are needed."""
        owners, tops = [np.zeros(0, np.int64)], [np.zeros(0)]
        for group in _groups(texts):
            owner, pieces = zip(*group)
            owners.append(np.array(owner))
            tops.append(Pieces.of(pieces).best(self.weights)[0])
        owner = np.concatenate(owners)
        top = np.full(owner.max(initial=-1) + 1, -np.inf)
        np.maximum.at(top, owner, np.concatenate(tops))
        return 1 / (1 + np.exp(-(top + self.bias)))


def _groups(texts: Iterable[str | None]) -> Iterator[list[tuple[int, bytes]]]:
    """Folded texts, long ones in pieces that overlap, with their places; some PART bytes a group."""
    group, size = [], 0
    for i, text in enumerate(texts):
        data = folded(text)
        for start in range(0, max(1, len(data) - BLOCK), PART):
            group.append((i, data[start:start + PART + 2 * BLOCK]))
            size += len(group[-1][1])
            if size >= PART:
                yield group
                group, size = [], 0
    if group:
        yield group


def _bags(data: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-gram slots of the passages that start at these blocks, and which of them count."""
    span = blocks[:, None] * BLOCK + np.arange(2 * BLOCK + max(SIZES) - 1)
    text = np.where(span < len(data), data[np.minimum(span, len(data) - 1)], 32).astype(np.uint8)
    slots = np.zeros((*text.shape, len(SIZES)), np.int32)
    inside = np.zeros(slots.shape, bool)
    for k, (slot, word) in enumerate(ngrams(text.ravel())):
        slots.reshape(-1, len(SIZES))[:len(slot), k] = slot
        inside.reshape(-1, len(SIZES))[:len(slot), k] = word
    shape = (len(blocks), -1)
    return slots[:, :2 * BLOCK].reshape(shape), inside[:, :2 * BLOCK].reshape(shape)


def train(texts: list[str], toxic: np.ndarray, rounds: int = 6, epochs: int = 2,
          batch: int = 128, rate: float = 0.3, seed: int = 7) -> Model:
    """Fit embeddings and softmax on labelled texts.

    Only whole texts are labelled, so each round first picks the passage of every text that
    looks most toxic so far, and learns from these and from all passages of clean texts that
    were picked before or drawn by chance.
    Without texts of both classes the score is the share of toxic ones, or 0.
    """
    toxic = np.asarray(toxic, bool)
    if not toxic.any() or toxic.all():
        share = float(toxic.mean()) if len(toxic) else 0.0
        return Model(np.zeros(1 << BITS, np.float32), 30.0 if share else -30.0)
    rng = np.random.default_rng(seed)
    pieces = Pieces.of([folded(t) for t in texts])
    ends = np.append(pieces.first[1:], len(pieces.data) // BLOCK)
    # To begin with, an n-gram weighs as much as the texts that have it are toxic.
    seen = np.zeros((2, 1 << BITS), np.float32)
    for i, (a, b) in enumerate(zip(pieces.first, ends)):
        own = [s[w] for s, w in ngrams(pieces.data[a * BLOCK:b * BLOCK])]
        seen[int(toxic[i]), np.unique(np.concatenate(own))] += 1
    rates = (seen[1] + 0.5) / (toxic.sum() + 1), (seen[0] + 0.5) / ((~toxic).sum() + 1)
    weights = np.maximum(np.log(rates[0] / rates[1]), 0) * (seen[1] >= LEAST)
    common = seen.sum(0) >= LEAST
    table = rng.normal(0, 0.1, (1 << BITS, WIDTH)).astype(np.float32)
    table[~common] = 0
    softmax = rng.normal(0, 0.1, (WIDTH, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    pace_table, pace_softmax, pace_bias = np.full(1 << BITS, 1e-6), np.full((WIDTH, 2), 1e-6), 1e-6
    clean, harmless = np.flatnonzero(~toxic), np.zeros(0, np.int64)
    for _ in range(rounds):
        _, where = pieces.best(weights.astype(np.float32))
        others = pieces.first[clean] + (rng.random(len(clean))
                                        * np.maximum(1, ends[clean] - pieces.first[clean] - 1)
                                        ).astype(np.int64)
        harmless = np.unique(np.concatenate([harmless, where[clean], others]))
        blocks = np.concatenate([where[toxic], harmless])
        labels = (np.arange(len(blocks)) < toxic.sum()).astype(np.int64)
        slots, inside = _bags(pieces.data, blocks)
        size = np.maximum(inside.sum(1, keepdims=True), FEWEST).astype(np.float32)
        inside &= common[slots]
        for _ in range(epochs):
            order = rng.permutation(len(blocks))
            for k in range(0, len(order), batch):
                rows = order[k:k + batch]
                at, part = slots[rows], inside[rows] / size[rows]
                mean = np.einsum("ij,ijk->ik", part, table[at])
                logits = mean @ softmax + bias
                odds = np.exp(logits - logits.max(1, keepdims=True))
                odds /= odds.sum(1, keepdims=True)
                odds[np.arange(len(rows)), labels[rows]] -= 1
                back = odds @ softmax.T
                slope = mean.T @ odds / len(rows)
                pace_softmax += slope ** 2
                softmax -= (rate * slope / np.sqrt(pace_softmax)).astype(np.float32)
                pace_bias += float((odds.mean(0) ** 2).mean())
                bias -= (rate * odds.mean(0) / np.sqrt(pace_bias)).astype(np.float32)
                used, own = np.unique(at[inside[rows]], return_inverse=True)
                row = np.broadcast_to(np.arange(len(rows))[:, None], at.shape)[inside[rows]]
                steps = np.stack([np.bincount(own, back[row, d] * part[inside[rows]])
                                  for d in range(WIDTH)], 1)
                pace_table[used] += (steps ** 2).mean(1)
                table[used] -= (rate * steps / np.sqrt(pace_table[used])[:, None]
                                ).astype(np.float32)
        weights = table @ (softmax[:, 1] - softmax[:, 0])
    return Model(weights.astype(np.float32), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
        label: str = "toxic", toxic_sample: int = 1500, clean_sample: int = 4000,
        longest: int = 40_000) -> Model:
    """Train on labelled documents: at most so many toxic and clean ones, drawn by a hash of
    the id from all labelled rows, and none longer than ``longest`` characters.

    Rows without an id, a text or a label teach nothing. Several labels of one document
    count as toxic if most of them are.
    """
    marked = (labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(doc_id).alias("_id"))
              .agg((F.avg(F.col(label).cast("double")) > 0.5).alias("_toxic")))
    own = docs.select(F.col(doc_id).alias("_id"), F.length(text).alias("_size"))
    known = (own.where(F.col("_size") <= longest).join(marked, "_id")
             .select("_id", "_toxic").distinct())
    drawn = [known.where(F.col("_toxic") == kind).orderBy(F.xxhash64("_id"), "_id").limit(most)
             for kind, most in ((True, toxic_sample), (False, clean_sample))]
    chosen = {r["_id"]: r["_toxic"] for r in drawn[0].union(drawn[1]).collect()}
    if not chosen:
        return train([], np.zeros(0, bool))
    rows = (docs.where(F.col(doc_id).isin(list(chosen)) & (F.length(text) <= longest))
            .groupBy(F.col(doc_id).alias("_id")).agg(F.min(text).alias("_text")).collect())
    rows.sort(key=lambda r: r["_id"])
    return train([r["_text"] for r in rows], np.array([chosen[r["_id"]] for r in rows]))


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1). Null and empty texts are scored as blank ones.

    A column that is already called ``toxicity`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        return lambda texts: [pa.array(sent.value.score(t.as_py() for t in texts), pa.float64())]

    return add_columns(docs, [text], [T.StructField("toxicity", T.DoubleType())], start)
