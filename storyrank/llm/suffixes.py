"""Suffix arrays by induced sorting, and the common prefixes of neighbours in them.

Suffixes that are smaller than the next one are type S, others type L.  The S suffixes right
after an L suffix are sorted first: by the substrings between them, which get names, and
then by the shorter text of those names.  All other suffixes follow from their order in two
passes.  A pass takes one letter at a time and moves all suffixes before those of the
letter at once, so that numpy does the work.
"""

from __future__ import annotations

import numpy as np

LETTERS = 256


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` (bytes) in the order of the suffixes."""
    size = len(text)
    if size < 2:
        return np.arange(size)
    # The type of a letter that equals the next one is that of the next unequal one.
    rising = text[:-1] < text[1:]
    known = np.append(np.flatnonzero(text[:-1] != text[1:]), size - 1)
    small = np.append(rising, False)[known[np.searchsorted(known, np.arange(size))]]
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(leftmost):
        marked = np.zeros(size, bool)
        marked[leftmost] = True
        rough = induce(text, leftmost)
        rough = rough[marked[rough]]
        names = np.empty(size, np.int64)
        names[rough] = np.append(0, np.cumsum(~same_substrings(text, leftmost, rough)))
        leftmost = leftmost[order(names[leftmost])]
    return induce(text, leftmost)


def same_substrings(text: np.ndarray, leftmost: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each substring from one of ``leftmost`` to the next equals the one ordered before it."""
    lengths = np.zeros(len(text), np.int64)
    lengths[leftmost] = np.diff(leftmost, append=len(text)) + 1
    a, b = ordered[:-1], ordered[1:]
    # The last one ends the text and equals none.
    same = (lengths[a] == lengths[b]) & (a != leftmost[-1]) & (b != leftmost[-1])
    live, at = np.flatnonzero(same), 0
    while len(live):
        equal = text[a[live] + at] == text[b[live] + at]
        same[live[~equal]] = False
        at += 1
        live = live[equal]
        live = live[lengths[a[live]] > at]
    return same


def order(names: np.ndarray) -> np.ndarray:
    """The order of the suffixes of a text of names: ranks by 1, 2, 4, ... names until all differ."""
    ranks, reach = names, 1
    while True:
        top = int(ranks.max()) + 1
        if top == len(ranks):
            found = np.empty(top, np.int64)
            found[ranks] = np.arange(top)
            return found
        key = ranks * (top + 1)
        key[:-reach] += ranks[reach:] + 1
        found = np.argsort(key)
        ordered = key[found]
        ranks = np.empty_like(key)
        ranks[found] = np.append(0, np.cumsum(ordered[1:] != ordered[:-1]))
        reach *= 2


def induce(text: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the ``leftmost`` S suffixes in theirs."""
    seeds = by_letter(text, leftmost)
    large: list[list[np.ndarray]] = [[] for _ in range(LETTERS)]
    large[text[-1]].append(np.array([len(text) - 1]))
    for c in range(LETTERS):
        if large[c] or len(seeds[c]):
            large[c] = [spread(text, c, large, seeds[c], upwards=True)]
    small: list[list[np.ndarray]] = [[] for _ in range(LETTERS)]
    parts = []
    for c in range(LETTERS - 1, -1, -1):  # from the largest suffix down
        if large[c] or small[c]:
            behind = large[c][0][::-1] if large[c] else np.zeros(0, np.int64)
            parts += [spread(text, c, small, behind, upwards=False), behind]
    return np.concatenate(parts)[::-1]


def spread(text: np.ndarray, c: int, found: list[list[np.ndarray]], others: np.ndarray, upwards: bool) -> np.ndarray:
    """Complete the suffixes of letter ``c`` in ``found``, and enter those that come before
    them or ``others`` and have a larger (or smaller) letter."""
    waves = [np.concatenate(found[c])] if found[c] else []
    while waves and len(waves[-1]):  # runs of the letter
        before = waves[-1][waves[-1] > 0] - 1
        waves.append(before[text[before] == c])
    own = np.concatenate(waves) if waves else np.zeros(0, np.int64)
    after = np.concatenate([own, others])
    before = after[after > 0] - 1
    letters = text[before]
    before = before[letters > c if upwards else letters < c]
    for d, part in enumerate(by_letter(text, before)):
        if len(part):
            found[d].append(part)
    return own


def by_letter(text: np.ndarray, places: np.ndarray) -> list[np.ndarray]:
    """``places`` by their letter, each in the given order."""
    letters = text[places]
    ends = np.cumsum(np.bincount(letters, minlength=LETTERS))
    return np.split(places[np.argsort(letters, kind="stable")], ends[:-1])


def common_prefixes(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each place of ``text``, how long its suffix agrees with the one ordered before it.

    Where the letters before both agree too, the value is one less than at the place before;
    only the other places are compared.
    """
    size = len(text)
    previous = np.full(size, -1)
    previous[suffixes[1:]] = suffixes[:-1]
    places = np.arange(size)
    follows = (places > 0) & (previous > 0)
    follows[follows] = text[places[follows] - 1] == text[previous[follows] - 1]
    found = np.zeros(size, np.int64)
    live = np.flatnonzero(~follows & (previous >= 0))
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.ndarray((size + 1,), "<u8", padded, strides=(1,))  # the 8 bytes from each place on
    at = 0
    while len(live):
        differ = words[np.minimum(live + at, size)] ^ words[np.minimum(previous[live] + at, size)]
        equal = (differ == 0) & (np.maximum(live, previous[live]) + at < size)
        lowest = differ[~equal] & (~differ[~equal] + np.uint64(1))
        found[live[~equal]] = at + np.where(lowest > 0, np.log2(np.maximum(lowest, np.uint64(1)).astype(np.float64)) // 8, 0)
        live = live[equal]
        at += 8
    found = np.minimum(found, size - np.maximum(places, previous))
    # Carry each compared value on, one less at each step.
    start = np.maximum.accumulate(np.where(follows, 0, places))
    return found[start] - (places - start)
