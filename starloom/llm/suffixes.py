"""Suffix arrays by induced sorting, and the common prefixes of neighbouring suffixes.

Suffixes are classified as smaller or larger than their right neighbour. The leftmost of each
run of smaller ones are sorted first, by recursion on their names where those repeat, and all
others are induced from them in two linear scans. A scan moves in blocks: every stretch of
the array that is already final induces its neighbours at once.
"""

from __future__ import annotations

import numpy as np


def smaller_suffixes(s: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last symbol, the sentinel, counts as smaller."""
    step = np.sign(np.diff(s.astype(np.int64)))
    places = np.where(step != 0, np.arange(len(step)), len(step))
    following = np.minimum.accumulate(places[::-1])[::-1]
    return np.append(np.append(step, 1)[following] > 0, True)


def ranks_within(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(position within its group, first of each group, group sizes) for sorted keys."""
    n = len(sorted_keys)
    starts = np.ones(n, bool)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=starts[1:])
    first = starts.nonzero()[0]
    sizes = np.empty_like(first)
    sizes[:-1], sizes[-1:] = first[1:] - first[:-1], n - first[-1:]
    return np.arange(n) - first.repeat(sizes), first, sizes


def induce(s: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The order of all suffixes that follows from ``seeds``, leftmost-smaller suffixes in order within each symbol."""
    n, starts = len(s), np.append(0, ends[:-1])
    sa = np.full(n, -1, np.int32)
    keys = s[seeds]
    rank, first, sizes = ranks_within(keys)
    sa[ends[keys] - np.repeat(sizes, sizes) + rank] = seeds
    larger_count = np.bincount(s[~smaller], minlength=len(ends))
    waiting = np.zeros(n + 1, np.int8)  # slots whose suffix is still to come
    np.add.at(waiting, starts, 1)
    np.add.at(waiting, starts + larger_count, -1)
    waiting = np.cumsum(waiting[:n], dtype=np.int8)

    for forward in (True, False):
        open_slots = waiting if forward else None
        if not forward:
            # The larger suffixes are final; the smaller ones are induced again from the right.
            open_slots = 1 - waiting_larger
            sa[open_slots == 1] = -1
            sa[0], open_slots[0] = n - 1, 0
            sa, open_slots = sa[::-1], open_slots[::-1]
        else:
            waiting_larger = waiting.copy()
        next_slot = starts.copy() if forward else n - ends
        at, width = 0, 1024
        while at < n:
            ahead = open_slots[at : at + width]
            stop = int(ahead.argmax())
            end = at + (stop if ahead[stop] else len(ahead))
            width = min(1 << 20, 4 * width) if end - at == len(ahead) else max(256, 2 * (end - at))
            found = sa[at:end]
            found = found[found > 0] - 1
            found = found[smaller[found] != forward]
            if len(found):
                keys = s[found]
                order = keys.argsort(kind="stable")
                keys, found = keys[order], found[order]
                rank, first, sizes = ranks_within(keys)
                slots = next_slot[keys] + rank
                sa[slots] = found
                open_slots[slots] = 0
                next_slot[keys[first]] += sizes
            at = end
    return sa[::-1]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The start positions of all suffixes in ascending order, for non-negative integer symbols."""
    if not len(symbols):
        return np.zeros(0, np.int32)
    return _sorted_suffixes(np.append(symbols.astype(np.int32) + 1, 0).astype(np.uint16 if symbols.dtype == np.uint8 else np.int32))[1:]


def _sorted_suffixes(s: np.ndarray) -> np.ndarray:
    """``suffix_array`` for symbols that end with a unique smallest sentinel, 0."""
    n = len(s)
    if n == 1:
        return np.zeros(1, np.int32)
    smaller = smaller_suffixes(s)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    ends = np.cumsum(np.bincount(s))
    order = induce(s, smaller, leftmost[np.argsort(s[leftmost], kind="stable")], ends)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = order[is_leftmost[order]]
    # Equal stretches between leftmost-smaller suffixes get equal names.
    size = np.zeros(n, np.int64)
    size[leftmost] = np.diff(np.append(leftmost, n))
    a, b = order[:-1].astype(np.int64), order[1:].astype(np.int64)
    same = np.flatnonzero(size[a] == size[b])
    a, b, left, equal = a[same], b[same], size[a[same]] + 1, np.zeros(len(order), bool)
    while len(same):
        match = (s[a] == s[np.minimum(b, n - 1)]) & (smaller[a] == smaller[np.minimum(b, n - 1)])
        equal[same[match & (left == 1)] + 1] = True
        go = match & (left > 1)
        same, a, b, left = same[go], a[go] + 1, b[go] + 1, left[go] - 1
    names = np.zeros(n, np.int32)
    names[order] = np.cumsum(~equal) - 1
    if equal.any():
        order = leftmost[_sorted_suffixes(names[leftmost])]
    return induce(s, smaller, order, ends)


def common_prefixes(data: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """For each position, the length of the prefix its suffix shares with the suffix sorted before it.

    A position whose left neighbour matches too has one less than that neighbour, so only the
    others are compared, eight bytes at a time.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    before = np.full(n, -1, np.int64)
    before[sa[1:]] = sa[:-1]
    here = np.arange(n)
    reducible = (here > 0) & (before > 0)
    reducible[reducible] = data[here[reducible] - 1] == data[before[reducible] - 1]
    start = np.flatnonzero(~reducible)
    length = np.zeros(n, np.int64)
    padded = np.append(data, np.zeros(16, np.uint8))
    words = np.ndarray((n + 8,), "<u8", padded, strides=(1,))
    for step, values in ((8, words), (1, data)):
        own = start[before[start] >= 0]
        while len(own):
            a, b = own + length[own], before[own] + length[own]
            inside = np.maximum(a, b) + step <= n
            own, a, b = own[inside], a[inside], b[inside]
            own = own[values[a] == values[b]]
            length[own] += step
    source = np.maximum.accumulate(np.where(reducible, 0, here))
    return length[source] - (here - source)


def repeated_starts(pieces: list[bytes], width: int) -> list[np.ndarray]:
    """For each piece, which of its ``width``-byte strings also start elsewhere in the pieces.

    The pieces must not hold the byte 255, which separates them; UTF-8 never does.
    """
    data = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8)
    sa = suffix_array(data)
    shared = common_prefixes(data, sa)
    long = shared >= width
    after = np.append(sa[1:], 0)[np.flatnonzero(np.append(long[sa[1:]], False))] if len(sa) else sa
    before = np.zeros(len(data) + 1, np.int64)
    before[sa[1:]] = sa[:-1]
    marked = long.copy()
    marked[before[after]] = True
    out, low = [], 0
    for piece in pieces:
        out.append(marked[low : low + max(0, len(piece) - width + 1)])
        low += len(piece) + 1
    return out
