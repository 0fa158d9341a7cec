"""Suffix arrays by induced sorting, in numpy steps over whole buckets instead of single suffixes."""

from __future__ import annotations

import numpy as np

#: Typed characters (character and suffix type, 9 bits) that fit in one 64-bit key.
KEY_CHARS = 7


def _smaller_suffixes(text: np.ndarray) -> np.ndarray:
    """Marks suffixes smaller than the one after them (type S); the last suffix is larger (L)."""
    n = len(text)
    differs = np.flatnonzero(text[1:] != text[:-1])
    rises = text[1:][differs] > text[:-1][differs]
    # Equal characters take the type of the first different pair to their right.
    sizes = np.diff(np.concatenate([[-1], differs]))
    small = np.zeros(n, bool)
    small[: differs[-1] + 1 if len(differs) else 0] = np.repeat(rises, sizes)
    return small


def _refine(ranks: np.ndarray, second: np.ndarray, active: np.ndarray) -> np.ndarray:
    """Order the members ``active`` of equal ranks by ``second``; returns those still equal.

    A rank is the number of smaller members, so members of one rank can be told apart without
    moving the others. Changes ``ranks`` in place.
    """
    bits = max(int(len(ranks)).bit_length(), int(second.max(initial=0)).bit_length())
    if 3 * bits < 64:  # sorting keys that carry their own index is far faster than an argsort
        packed = np.sort((ranks[active] << (2 * bits)) | (second << bits) | np.arange(len(active)))
        order, second, group = packed & ((1 << bits) - 1), (packed >> bits) & ((1 << bits) - 1), packed >> (2 * bits)
    else:
        order = np.lexsort((second, ranks[active]))
        second, group = second[order], ranks[active[order]]
    place = np.arange(len(active))
    new_group = np.append(True, group[1:] != group[:-1])
    new = new_group | np.append(True, second[1:] != second[:-1])
    ranks[active[order]] = group + np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(new_group, place, 0))
    return active[order[~(new & np.append(new[1:], True))]]


def _sort_leftmost(text: np.ndarray, small: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The leftmost-smaller suffixes ``at`` in order.

    Their substrings, each up to the next of them, are ranked first; then every rank is refined by
    the rank of what follows, so each pass doubles how many substrings count, until all differ.
    """
    typed = np.zeros(len(text) + KEY_CHARS, np.int64)
    typed[: len(text)] = (text.astype(np.int64) + 1) * 2 + small - 1
    sizes = np.diff(np.append(at, len(text))) + 1
    ranks, equal, longer = np.zeros(len(at), np.int64), np.arange(len(at)), np.arange(len(at))
    for start in range(0, int(sizes.max()), KEY_CHARS):
        longer = longer[sizes[longer] > start]
        key = np.zeros(len(longer), np.int64)
        for k in range(start, start + KEY_CHARS):
            key = (key << 9) | np.where(k < sizes[longer], typed[np.minimum(at[longer] + k, len(typed) - 1)], 0)
        second = np.zeros(len(at), np.int64)
        second[longer] = np.unique(key, return_inverse=True)[1] + 1
        equal = _refine(ranks, second[equal], equal)
        if not len(equal) or len(longer) < 2:
            break
    step = 1
    while len(equal):
        following = np.zeros(len(equal), np.int64)
        inside = equal + step < len(at)
        following[inside] = ranks[equal[inside] + step] + 1
        equal = _refine(ranks, following, equal)
        step *= 2
    order = np.empty(len(at), np.int64)
    order[ranks] = at
    return order


class _Buckets:
    """Suffixes by first character, in the order in which they are put there."""

    def __init__(self, text: np.ndarray) -> None:
        self.text = text
        self.parts: list[list[np.ndarray]] = [[] for _ in range(256)]

    def put(self, suffixes: np.ndarray) -> None:
        if not len(suffixes):
            return
        first = self.text[suffixes]
        order = np.argsort(first, kind="stable")
        counts = np.bincount(first, minlength=256)
        ends = np.cumsum(counts)
        suffixes = suffixes[order]
        for c in np.flatnonzero(counts).tolist():
            self.parts[c].append(suffixes[ends[c] - counts[c] : ends[c]])

    def take(self, c: int) -> np.ndarray:
        parts, self.parts[c] = self.parts[c], []
        return np.concatenate(parts) if parts else np.empty(0, np.int64)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` (uint8) in lexical order."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    small = _smaller_suffixes(text)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    seeds = _Buckets(text)
    if len(leftmost):
        seeds.put(_sort_leftmost(text, small, leftmost))

    def before(suffixes: np.ndarray, kind: bool) -> np.ndarray:
        previous = suffixes[suffixes > 0] - 1
        return previous[small[previous] == kind]

    # Larger suffixes from left to right: each suffix in order puts the one before it in its bucket.
    large, larger = _Buckets(text), []
    large.put(np.array([n - 1]))
    for c in range(256):
        done = []
        while len(wave := large.take(c)):
            done.append(wave)
            large.put(before(wave, False))
        larger.append(np.concatenate(done) if done else np.empty(0, np.int64))
        large.put(before(seeds.take(c), False))
    # Smaller suffixes from right to left, the same way.
    smaller, out = _Buckets(text), []
    for c in range(255, -1, -1):
        done = []
        while len(wave := smaller.take(c)):
            done.append(wave)
            smaller.put(before(wave, True))
        smaller.put(before(larger[c][::-1], True))
        out += [*done, larger[c][::-1]]
    return np.concatenate(out)[::-1]


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each suffix, by its start: how long a prefix it shares with the one before it in order.

    Lengths stop at ``most``, so all suffixes are extended together, eight characters at a time.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(most + 8, np.uint8)])
    eight = np.ndarray(n + most, "<u8", padded, strides=(1,))
    previous = np.empty(n, np.int64)
    previous[order[1:]], previous[order[0]] = order[:-1], n
    shared = np.zeros(n, np.int64)
    active = np.flatnonzero(previous < n)
    for at in range(0, most, 8):
        unlike = eight[active + at] ^ eight[previous[active] + at]
        # The lowest bit that differs lies in the first character that does.
        shared[active] += np.bitwise_count((unlike & -unlike) - np.uint64(1)) >> 3
        active = active[unlike == 0]
    return np.minimum(shared, np.minimum(most, n - np.maximum(np.arange(n), previous)).clip(0))
