"""Near-duplicate texts by SimHash, linked through a self-join of binary tries.

A text's fingerprint has a bit set where more than half of its shingles' hashes have it. The
distinct fingerprints are the leaves of a binary trie. To find all that differ in few bits, pairs
of nodes descend together, one bit at a time: taking different branches costs one bit, and a pair
that exceeds its allowance is dropped with everything under it.

Few differing bits leave one half of the fingerprint with still fewer. Two tries, one reading the
upper half first and one the lower, thus need only follow pairs with a small allowance in their
first half, and together miss nothing. The topmost levels decide which tasks a fingerprint goes to;
each task joins two subtries. A task only returns enough links to connect what belongs together,
so thousands of similar copies don't produce millions of links.

Texts with fewer words than a shingle are hashed whole. Texts without words, null ones included,
have fingerprint zero and are linked like any other. Only the key and the text are read.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profitlens.llm.components import connected_components
from profitlens.llm.text import Texts, map_texts

SEED = 42
BLOCK_WORDS = 1 << 16
#: About how many fingerprints share a subtrie that one task joins.
SUBTRIE = 1 << 14
#: Pairs of nodes that descend together at a time.
FRONT = 1 << 18


def fingerprints(texts: Texts, size: int) -> np.ndarray:
    """The fingerprints of ``size``-word shingles of a block of texts, as signed 64-bit numbers."""
    words, data = texts.words(hashes=False), memoryview(texts.data)
    found = np.zeros(len(texts), np.uint64)
    digest = xxhash.xxh64_intdigest
    for i, (first, last) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        shingles = max(1, last - first - size + 1) if last > first else 0
        votes = np.zeros(64, np.int64)
        for low in range(first, first + shingles, BLOCK_WORDS):
            high = min(low + BLOCK_WORDS, first + shingles)
            end = min(high + size - 1, last)
            parts = bytes(data[words.starts[low]: words.ends[end - 1]]).lower().split()
            joined = b" ".join(parts)
            ends = np.cumsum([len(p) + 1 for p in parts]) - 1
            starts = np.concatenate([[0], ends[:-1] + 1])[: high - low]
            hashes = np.array([digest(joined[s:e], SEED) for s, e in
                               zip(starts.tolist(), ends[-(high - low):].tolist())], np.uint64)
            votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                                   bitorder="little").sum(axis=0, dtype=np.int64)
        found[i] = np.packbits(2 * votes > shingles, bitorder="little").view(np.uint64)[0] \
            if shingles else 0
    return found.view(np.int64)


def simhash(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """``key`` and ``fingerprint`` (a long holding 64 bits) of every whole text."""
    return map_texts(docs, key, text, [T.StructField("fingerprint", T.LongType())],
                     lambda: lambda texts: [fingerprints(texts, shingle)])


class _Groups:
    """Groups of positions in a sorted array, merged as links are found."""

    def __init__(self, n: int):
        self.of = np.arange(n)
        self.refresh()

    def refresh(self) -> None:
        """Find where each run of positions of one group ends."""
        breaks = np.flatnonzero(np.diff(self.of)) + 1
        run = np.searchsorted(breaks, np.arange(len(self.of)), "right")
        self.run_end = np.append(breaks, len(self.of))[run]

    def link(self, i: np.ndarray, j: np.ndarray) -> None:
        while len(i):
            a, b = self.of[i], self.of[j]
            apart = a != b
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(self.of, np.maximum(a, b), np.minimum(a, b))
            while ((up := self.of[self.of]) != self.of).any():
                self.of = up

    def joined(self, low1, high1, low2, high2) -> np.ndarray:
        """Whether all positions of both ranges are known to be in one group."""
        return ((self.run_end[low1] >= high1) & (self.run_end[low2] >= high2)
                & (self.of[low1] == self.of[low2]))


def join_subtries(values: np.ndarray, start: tuple, depth: int, distance: int,
                  first_half: int) -> np.ndarray:
    """Group the sorted, distinct ``values`` that are linked by ``distance`` differing bits or less.

    ``start`` is the pair of ranges to join and the bits in which their prefixes of length
    ``depth`` differ. Pairs differing in over ``first_half`` of the upper 32 bits may be missed.
    Small allowances go first: what they connect needs no further comparison.
    """
    groups = _Groups(len(values))
    for allowance in sorted({min(1, distance), min(2, distance), distance}):
        groups.refresh()
        stack = [(depth, np.array([start], np.int64))]
        while stack:
            level, pairs = stack.pop()
            if len(pairs) > FRONT:
                stack += [(level, pairs[FRONT:]), (level, pairs[:FRONT])]
                continue
            low1, high1, low2, high2, cost = pairs.T
            alive = ((cost <= (min(allowance, first_half) if level <= 32 else allowance))
                     & (high1 > low1) & (high2 > low2) & ~groups.joined(
                         np.minimum(low1, len(values) - 1), high1,
                         np.minimum(low2, len(values) - 1), high2))
            low1, high1, low2, high2, cost = pairs[alive].T
            small = (high1 - low1) * (high2 - low2) <= 64
            if small.any():
                counts = ((high1 - low1) * (high2 - low2))[small]
                owner = np.repeat(np.flatnonzero(small), counts)
                step = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                i = low1[owner] + step // (high2 - low2)[owner]
                j = low2[owner] + step % (high2 - low2)[owner]
                near = np.bitwise_count(values[i] ^ values[j]) <= allowance
                groups.link(i[near], j[near])
            low1, high1, low2, high2, cost = (x[~small] for x in (low1, high1, low2, high2, cost))
            if not len(low1):
                continue
            bit = np.uint64(63 - level)
            above = ~((np.uint64(1) << bit) - np.uint64(1))
            mid1, mid2 = (np.clip(np.searchsorted(
                values, (values[low] & above) | (np.uint64(1) << bit)), low, high)
                for low, high in ((low1, high1), (low2, high2)))
            same = (low1 == low2) & (high1 == high2)
            branches = [(low1, mid1, low2, mid2, cost), (mid1, high1, mid2, high2, cost),
                        (low1, mid1, mid2, high2, cost + 1)]
            branches.append(tuple(x[~same] for x in (mid1, high1, low2, mid2, cost + 1)))
            stack.append((level + 1, np.concatenate([np.column_stack(b) for b in branches])))
    return groups.of


def _masks(bits: int, most: int) -> list[int]:
    """All numbers of ``bits`` bits with at most ``most`` of them set."""
    return [sum(1 << k for k in chosen) for n in range(most + 1)
            for chosen in combinations(range(bits), n)]


def near_fingerprints(classes: DataFrame, distance: int) -> DataFrame:
    """Links ``a`` and ``b`` between the ``node``s of distinct ``fingerprint``s.

    They connect every two fingerprints that differ in at most ``distance`` bits, directly or over
    others that are that near to each other.
    """
    bits = min(20, max(0, (classes.count() // SUBTRIE).bit_length()))
    lower = (distance - 1) // 2
    tries = []
    for upper_first, most in ((True, distance - lower - 1), (False, lower)):
        if most < 0:
            continue
        bit_order = F.col("fingerprint") if upper_first else F.shiftleft(
            "fingerprint", 32).bitwiseOR(F.shiftrightunsigned("fingerprint", 32))
        prefix = F.shiftrightunsigned("value", 64 - bits) if bits else F.lit(0).cast("long")
        other = F.explode(F.array(*[F.lit(m).cast("long") for m in _masks(bits, min(most, bits))]))
        tries.append(
            classes.select("node", bit_order.alias("value"))
            .select("node", "value", prefix.alias("own"), other.alias("mask"))
            .select(F.lit(most).alias("most"), "mask", "node", "value",
                    F.least("own", F.col("own").bitwiseXOR(F.col("mask"))).alias("low")))
    both = tries[0] if len(tries) == 1 else tries[0].union(tries[1])

    def join(part: pa.Table) -> pa.Table:
        most, mask = part["most"][0].as_py(), part["mask"][0].as_py()
        values = part["value"].to_numpy().view(np.uint64)
        order = np.argsort(values)
        values, nodes = values[order], part["node"].to_numpy()[order]
        half = len(values)
        if mask:
            top = values >> np.uint64(64 - bits)
            half = int(np.searchsorted(top, top[0], "right"))
            start = (0, half, half, len(values), mask.bit_count())
        else:
            start = (0, half, 0, half, 0)
        found = join_subtries(values, start, bits, distance, most)
        linked = np.flatnonzero(found != np.arange(len(found)))
        return pa.table({"a": nodes[linked], "b": nodes[found[linked]]})

    return both.groupBy("most", "low", "mask").applyInArrow(join, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id``, the smallest key among all documents reachable
    over fingerprints that differ in at most ``distance`` bits. Keys must be integers. Rows without one
    link nothing, and have no component unless their text has the fingerprint of a row with one."""
    marked = simhash(docs, key, text, shingle).checkpoint()
    classes = marked.where(F.col(key).isNotNull()).groupBy("fingerprint").agg(
        F.min(key).cast("long").alias("node")).checkpoint()
    merged = connected_components(near_fingerprints(classes, distance))
    classes = classes.join(merged, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(classes, "fingerprint", "left").select(key, "fingerprint", "component_id")
