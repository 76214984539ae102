"""Periodic runs: stretches of a text in which the same few words come again and again.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are equal), at
least ``exponent`` periods and ``min_words`` words long, that no neighbouring word extends. It shows
up as a maximal pair: two places ``q`` words apart with the same words from there on, but different
words before and behind. Places that share their next words form the intervals of a tree, deepest
where most words are shared. It is walked from the bottom up: wherever two intervals join, places
next to each other in the text, of different left-word classes and near enough for the words they
share, are the runs. The length shared is that of the run less one period, so nothing is extended.

Only places whose next few words come again in the same text enter a tree, and only trees whose
places have more than one left-word class; that leaves about one tree for every run. Texts are
worked through whole, in batches of a few megabytes.

Null, empty and blank texts have no words and no runs. Repeated rows are treated one by one, and
columns other than the key and the text are ignored.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from profitlens.llm.text import Texts, Words, covered, map_texts, mix

EXPONENT = 4
MIN_WORDS = 6
#: The two largest primes below 2**31, so that products fit 64 bits, and a base for both.
PRIMES = (2_147_483_647, 2_147_483_629)
BASE = 1_566_083_941

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType())
                                 for name in ("start", "length", "period")]))
FIELDS = [T.StructField("n_words", T.LongType()), T.StructField("runs", RUNS),
          T.StructField("collapsed", T.StringType())]


def _powers(n: int, prime: int) -> np.ndarray:
    """The first ``n`` powers of the base."""
    powers, done, step = np.ones(n, np.uint64), 1, BASE % prime
    while done < n:
        size = min(done, n - done)
        powers[done: done + size] = powers[:size] * np.uint64(step) % np.uint64(prime)
        done, step = done * 2, step * step % prime
    return powers


class SharedWords:
    """How many words two places of a text have in common, from hashes of all prefixes."""

    def __init__(self, words: Words):
        self.ends = np.repeat(words.bounds[1:], words.counts())
        self.next = np.append(words.hashes, np.uint64(0))
        self.tables = []
        for prime in map(np.uint64, PRIMES):
            powers = _powers(len(words) + 1, int(prime))
            sums = np.zeros(len(words) + 1, np.uint64)
            np.cumsum(words.hashes % prime * powers[:-1] % prime, out=sums[1:])
            self.tables.append((prime, powers, sums % prime))

    def equal(self, i: np.ndarray, j: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ``length`` words from ``i`` on are those from ``j`` on; ``i <= j``."""
        same = np.ones(len(i), bool)
        for prime, powers, sums in self.tables:
            one = (sums[i + length] + prime - sums[i]) % prime * powers[j - i] % prime
            same &= one == (sums[j + length] + prime - sums[j]) % prime
        return same

    def count(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words in common from ``a`` and from ``b`` on, two places of the same text each."""
        i, j = np.minimum(a, b), np.maximum(a, b)
        low, high = np.zeros(len(i), np.int64), self.ends[j] - j
        while True:
            at = np.flatnonzero(low < high)
            if not len(at):
                return low
            middle = (low[at] + high[at] + 1) // 2
            same = self.equal(i[at], j[at], middle)
            low[at] = np.where(same, middle, low[at])
            high[at] = np.where(same, high[at], middle - 1)

    def word(self, place: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The word at each place; at the end of a text, one that comes before all others."""
        return np.where(place < ends, self.next[place], np.uint64(0))


def repeated_places(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``size`` words come again in the same text, by those words and in text
    order, and the number of the tree each belongs to.

    Trees with a single left-word class are left out: what they share begins earlier.
    """
    hashes, whole = words.windows(size)
    at = np.flatnonzero(whole)
    keys = hashes[at] ^ mix(words.texts()[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.append(same, False) | np.append(False, same)
    fresh = np.append(True, ~same)[again] if len(at) else again
    places, trees = at[order][again], np.cumsum(fresh) - 1
    by_place = np.lexsort((places, trees))
    places = places[by_place]
    if not len(places):
        return places, trees
    left, firsts = left_words(words, places), np.flatnonzero(fresh)
    several = np.minimum.reduceat(left, firsts) != np.maximum.reduceat(left, firsts)
    return places[several[trees]], trees[several[trees]]


def left_words(words: Words, places: np.ndarray) -> np.ndarray:
    """The left-word class of each place: the word before it, or the beginning of the text."""
    begins = np.zeros(len(words) + 1, bool)
    begins[words.bounds[:-1]] = True
    return np.where(begins[places], np.uint64(0), words.hashes[places - 1])


def in_word_order(places: np.ndarray, trees: np.ndarray, shared: SharedWords) -> np.ndarray:
    """The places of every tree sorted by the words from there on.

    All trees are sorted at once: each round compares the places of a group with one of them, which
    puts them in order by how many words they share with it, and leaves ties for the next round.
    """
    places, groups = places.copy(), trees.copy()
    while True:
        tied = groups[1:] == groups[:-1]
        at = np.flatnonzero(np.append(tied, False) | np.append(False, tied))
        if not len(at):
            return places
        own, group = places[at], groups[at]
        firsts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        sizes = np.diff(np.append(firsts, len(at)))
        pivot = np.repeat(own[firsts + sizes // 2], sizes)
        common, ends = shared.count(own, pivot), shared.ends[own]
        behind = shared.word(own + common, ends) > shared.word(pivot + common, ends)
        far = np.int64(len(shared.ends) + 1)
        rank = np.where(own == pivot, 0, np.where(behind, far - common, common - far))
        order = np.lexsort((rank, group))
        places[at] = own[order]
        ranks = np.zeros(len(places), np.int64)
        ranks[at] = rank[order]
        changes = (groups[1:] != groups[:-1]) | (ranks[1:] != ranks[:-1])
        groups = np.append(0, np.cumsum(changes))


def maximal_pairs(places: list[int], depths: list[int], left: dict[int, int], exponent: int,
                  min_words: int) -> dict[tuple[int, int], int]:
    """The period of every run, by its first word and its length.

    ``places`` are in word order and ``depths`` say how many words each shares with the one before;
    a depth of zero begins another tree. An interval is the list of its places in text order. Of two
    that join, the smaller one is looked up in the larger. Multiples of a run's period give the same
    stretch, so the smallest one counts.
    """
    runs: dict[tuple[int, int], int] = {}
    open_intervals: list[tuple[list[int], int]] = []

    def join(one: list[int], other: list[int], depth: int) -> list[int]:
        small, large = (one, other) if len(one) < len(other) else (other, one)
        for place in small:
            k = bisect(large, place)
            for near in large[max(0, k - 1): k + 1]:
                period = abs(place - near)
                if ((exponent - 1) * period <= depth and period + depth >= min_words
                        and left[place] != left[near]):
                    stretch = min(place, near), period + depth
                    runs[stretch] = min(period, runs.get(stretch, period))
        for place in small:
            insort(large, place)
        return large

    for place, depth in [*zip(places, depths), (-1, 0)]:
        while open_intervals and open_intervals[-1][1] > depth:
            top, shared = open_intervals.pop()
            below, lower = open_intervals.pop()
            open_intervals.append((join(below, top, shared), lower))
        if depth == 0:
            open_intervals.clear()
        open_intervals.append(([place], depth))
    return runs


def find_runs(words: Words, exponent: int = EXPONENT, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows of first word, length and period, by first word and period; words count over all texts."""
    none = np.empty((0, 3), np.int64)
    # The least number of words that the two places of a run share.
    least = min(max((exponent - 1) * q, min_words - q) for q in range(1, min_words + 1))
    places, trees = repeated_places(words, max(1, least))
    if not len(places):
        return none
    shared = SharedWords(words)
    nearest = np.full(trees[-1] + 1, len(words))
    same = trees[1:] == trees[:-1]
    np.minimum.at(nearest, trees[1:][same], np.diff(places)[same])
    places = in_word_order(places, trees, shared)
    depths = np.zeros(len(places), np.int64)
    at = np.flatnonzero(same) + 1
    depths[at] = shared.count(places[at - 1], places[at])
    deepest = np.zeros(trees[-1] + 1, np.int64)
    np.maximum.at(deepest, trees, depths)
    # No two places of a tree are nearer than its nearest ones.
    wanted = ((exponent - 1) * nearest <= deepest)[trees]
    places, depths = places[wanted], depths[wanted]
    left = dict(zip(places.tolist(), left_words(words, places).tolist()))
    runs = maximal_pairs(places.tolist(), depths.tolist(), left, exponent, min_words)
    if not runs:
        return none
    rows = np.array([(start, length, period) for (start, length), period in runs.items()])
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def joined_words(texts: Texts, words: Words, kept: np.ndarray) -> pa.Array:
    """The ``kept`` words of every text, joined by one space."""
    owner = words.texts()[kept]
    starts, sizes = words.starts[kept], (words.ends - words.starts)[kept]
    follows = np.zeros(len(starts), np.int64)
    follows[1:] = owner[1:] == owner[:-1]
    stops = np.cumsum(sizes + follows)
    out = np.full(stops[-1] if len(stops) else 0, 0x20, np.uint8)
    letters = np.ones(len(out), bool)
    letters[(stops - sizes - follows)[follows > 0]] = False
    out[letters] = texts.data[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
                              + np.arange(sizes.sum())]
    bounds = np.append(0, stops)[np.searchsorted(owner, np.arange(len(texts) + 1))]
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(bounds.astype(np.int32)),
                                       pa.py_buffer(out))


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  exponent: int = EXPONENT, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document: its number of words, its runs, and its text without their repeats.

    ``runs`` gives first word (from 0), length and period in words, by first word and period.
    ``collapsed`` joins by one space the words that are in no run, or only in the first period of
    those that hold them.
    """
    if exponent < 2 or min_words < 1:
        raise ValueError("a run has at least two periods and one word")

    def make() -> Callable[[Texts], list]:
        def run(texts: Texts) -> list:
            words = texts.words()
            start, length, period = find_runs(words, exponent, min_words).T
            kept = ~covered(start + period, start + length, len(words))
            bounds = np.searchsorted(start, words.bounds).astype(np.int32)
            first = start - np.repeat(words.bounds[:-1], np.diff(bounds))
            found = pa.StructArray.from_arrays([pa.array(c) for c in (first, length, period)],
                                               ["start", "length", "period"])
            return [words.counts(), pa.ListArray.from_arrays(pa.array(bounds), found),
                    joined_words(texts, words, kept)]
        return run

    return map_texts(docs, key, text, FIELDS, make)
