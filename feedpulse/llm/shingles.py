"""Hashes of words and word runs, computed with numpy over the bytes of a text."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit integers scrambled so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64, for at least n exponents."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = 1 << max(12, int(n - 1).bit_length())
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words (runs without ASCII white space) start and end."""
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes."""
    terms = (data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
    return mixed((total[ends] - total[starts]) * powers(_INVERSE, len(data) + 1)[starts])


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` word hashes, in order."""
    n = max(0, len(words) - size + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(size if n else 0):
        runs = mixed(runs + words[k:k + n])
    return runs


def word_runs(text: str | None, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words in order; a shorter text is one run.

    Each hash also covers how often the same run came before, so all of them differ.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.zeros(0, np.uint64)
    words = span_hashes(data, starts, ends)
    runs = run_hashes(words, min(size, len(words)))
    n = len(runs)
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if not new.all():
        place = np.arange(n)
        before = np.zeros(n, np.uint64)
        before[order] = place - np.maximum.accumulate(np.where(new, place, 0))
        runs = mixed(runs + before * np.uint64(_BASE))
    return runs
