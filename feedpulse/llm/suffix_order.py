"""Linear-time suffix sorting by grouping.

Suffixes start in groups by their first symbol. Groups are taken in descending order. For
every suffix of the group the nearest earlier position in a lower group is its previous
smaller pointer; the suffixes pointed at are known to go on with the group's prefix, so they
move to the upper end of their own group, those with more pointers above those with fewer.
At the end each group shares its longest Lyndon prefix. A second pass in ascending order
follows the pointers again and emits the order inside each group. Nothing is renamed and
sorted again.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> list[int]:
    """Start positions of all suffixes in ascending order; an ended suffix is the smaller one."""
    n = len(symbols)
    if not n:
        return []
    order = np.argsort(symbols, kind="stable")
    ranked = np.asarray(symbols)[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    count = np.diff(np.append(first, n))
    starts = np.empty(n, np.int64)
    starts[order] = np.repeat(first, count)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    sizes = np.zeros(n, np.int64)
    sizes[first] = count
    slots, group, place, size = order.tolist(), starts.tolist(), place.tolist(), sizes.tolist()
    smaller = [-1] * n

    def lift(suffixes) -> None:
        """Move suffixes to the upper end of their groups, as new groups."""
        old = []
        for p in suffixes:
            g = group[p]
            size[g] -= 1
            top, at = g + size[g], place[p]
            other = slots[top]
            slots[at], slots[top] = other, p
            place[other], place[p] = at, top
            old.append(g)
        for p, g in zip(suffixes, old):
            group[p] = g + size[g]
        for g in set(old):
            new = g + size[g]
            if new != g:
                size[new] = 0
        for p in suffixes:
            size[group[p]] += 1

    end = n
    while end:
        start = group[slots[end - 1]]
        if end - start == 1:
            i = slots[start]
            p = i - 1
            while p >= 0 and group[p] >= start:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                g = group[p]
                if size[g] > 1:
                    size[g] -= 1
                    top, at = g + size[g], place[p]
                    other = slots[top]
                    slots[at], slots[top] = other, p
                    place[other], place[p] = at, top
                    group[p], size[top] = top, 1
        else:
            pointers: dict[int, int] = {}
            for i in sorted(slots[start:end]):
                p = i - 1
                while p >= 0 and group[p] >= start:
                    p = smaller[p]
                smaller[i] = p
                if p >= 0:
                    pointers[p] = pointers.get(p, 0) + 1
            if pointers:
                most = max(pointers.values())
                if most == 1:
                    lift(list(pointers))
                else:
                    by_count: dict[int, list[int]] = {}
                    for p, k in pointers.items():
                        by_count.setdefault(k, []).append(p)
                    for k in sorted(by_count, reverse=True):
                        lift(by_count[k])
        end = start

    free = list(range(n))
    out = [-1] * n
    at, done = n, -1
    while done < n:
        p = at - 1
        while p >= 0 and group[p] >= 0:
            g = group[p]
            out[free[g]] = p
            free[g] += 1
            group[p] = -1
            p = smaller[p]
        done += 1
        if done < n:
            at = out[done]
    return out
